SELECT s.WarehouseLocation, CAST(sum(s.CurrentStock) AS BIGINT) AS CurrentStock,
  CAST(sum(s.StockValue) AS DECIMAL(38,4)) AS InventoryValue,
  CAST(sum(CASE WHEN l.ProductID IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS LowStockProducts,
  CAST(sum(CASE WHEN s.CurrentStock < s.SafetyStock THEN 1 ELSE 0 END) AS BIGINT) AS LowStockHere
FROM stock_fact s
LEFT JOIN (SELECT DISTINCT ProductID FROM stock_fact WHERE CurrentStock < SafetyStock) l ON s.ProductID = l.ProductID
GROUP BY s.WarehouseLocation
