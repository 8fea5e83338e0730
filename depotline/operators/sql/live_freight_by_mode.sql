SELECT t.TransitMode, CAST(count(*) AS BIGINT) AS Shipments, CAST(sum(t.ShippingCost) AS DOUBLE) AS TotalShippingCost,
  CAST(sum(t.DistanceMiles) AS DOUBLE) AS TotalDistance
FROM typed_transport t JOIN supplier_orders o ON t.OrderID = o.OrderID
WHERE t.TransitMode IS NOT NULL GROUP BY 1
