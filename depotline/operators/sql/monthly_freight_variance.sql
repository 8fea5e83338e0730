SELECT strftime(ShipDate, '%Y-%m') AS Month, CAST(sum(ShippingCost) AS DOUBLE) AS ActualCost,
  CAST(sum(DistanceMiles) AS DOUBLE) AS TotalDistance, CAST(sum(DistanceMiles) * 2 AS DOUBLE) AS ExpectedCost,
  CAST(sum(ShippingCost) - sum(DistanceMiles) * 2 AS DOUBLE) AS Variance
FROM order_fact WHERE ShipDate IS NOT NULL GROUP BY 1
