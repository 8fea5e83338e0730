SELECT TotalCost, TotalDistance, Shipments,
  CASE WHEN Shipments > 0 THEN TotalCost / Shipments ELSE 0.0 END AS AvgCostPerShipment,
  CASE WHEN TotalDistance > 0 THEN TotalCost / TotalDistance ELSE 0.0 END AS CostPerMile
FROM (SELECT CAST(coalesce(sum(ShippingCost), 0) AS DOUBLE) AS TotalCost, CAST(coalesce(sum(DistanceMiles), 0) AS DOUBLE) AS TotalDistance,
  CAST(count(DISTINCT OrderID) AS BIGINT) AS Shipments FROM order_fact)
