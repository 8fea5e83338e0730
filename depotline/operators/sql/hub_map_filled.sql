SELECT h.Warehouse, h.Region, h.lat, h.lon, coalesce(g.Cost, 0.0) AS Cost, greatest(5, coalesce(g.Shipments, 10))::BIGINT AS Shipments
FROM hubs h LEFT JOIN (SELECT WarehouseLocation, CAST(sum(ShippingCost) AS DOUBLE) AS Cost, CAST(count(DISTINCT OrderID) AS BIGINT) AS Shipments
  FROM order_fact GROUP BY 1) g ON h.Warehouse = g.WarehouseLocation
