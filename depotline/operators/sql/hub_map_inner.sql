SELECT h.Warehouse, h.Region, h.lat, h.lon, g.Cost, g.Shipments
FROM hubs h JOIN (SELECT WarehouseLocation, CAST(sum(ShippingCost) AS DOUBLE) AS Cost, CAST(count(*) AS BIGINT) AS Shipments
  FROM order_fact GROUP BY 1) g ON h.Warehouse = g.WarehouseLocation
