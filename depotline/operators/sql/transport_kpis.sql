SELECT TotalCost, TotalCost * 0.25 AS FuelCost, Shipments, Units, Distance,
  CASE WHEN Shipments > 0 THEN TotalCost / Shipments ELSE 0.0 END AS CostPerShipment,
  CASE WHEN Units > 0 THEN TotalCost / Units ELSE 0.0 END AS CostPerUnit,
  CASE WHEN Distance > 0 THEN TotalCost / Distance ELSE 0.0 END AS CostPerMile,
  AvgTransitDays
FROM (SELECT CAST(coalesce(sum(ShippingCost), 0) AS DOUBLE) AS TotalCost, CAST(count(DISTINCT OrderID) AS BIGINT) AS Shipments,
  CAST(coalesce(sum(UnitsForCost), 0) AS BIGINT) AS Units, CAST(coalesce(sum(DistanceMiles), 0) AS DOUBLE) AS Distance,
  coalesce(avg(TransitDays::DOUBLE) FILTER (WHERE TransitDays >= 0), 0.0) AS AvgTransitDays FROM order_fact)
