SELECT 'order without product' AS CheckName, count(*) AS Lines FROM supplier_orders o
  WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.ProductID = o.ProductID)
UNION ALL SELECT 'stock without product', count(*) FROM inventory i
  WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.ProductID = i.ProductID)
UNION ALL SELECT 'shipment without order', count(*) FROM transportation t
  WHERE NOT EXISTS (SELECT 1 FROM supplier_orders o WHERE o.OrderID = t.OrderID)
UNION ALL SELECT 'repeated order', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM supplier_orders GROUP BY OrderID) WHERE n > 1
UNION ALL SELECT 'repeated shipment', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM transportation GROUP BY OrderID) WHERE n > 1
UNION ALL SELECT 'repeated stock count', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM inventory GROUP BY ProductID, WarehouseLocation) WHERE n > 1
UNION ALL SELECT 'order without shipment', count(*) FROM supplier_orders o
  WHERE OrderStatus IS DISTINCT FROM 'Cancelled' AND NOT EXISTS (SELECT 1 FROM transportation t WHERE t.OrderID = o.OrderID)
UNION ALL SELECT 'cancelled but shipped', count(*) FROM supplier_orders o
  WHERE OrderStatus = 'Cancelled' AND EXISTS (SELECT 1 FROM transportation t WHERE t.OrderID = o.OrderID)
