SELECT TransitMode, CAST(count(*) AS BIGINT) AS Shipments, CAST(sum(ShippingCost) AS DOUBLE) AS TotalShippingCost,
  CAST(sum(DistanceMiles) AS DOUBLE) AS TotalDistance
FROM order_fact WHERE TransitMode IS NOT NULL GROUP BY 1
