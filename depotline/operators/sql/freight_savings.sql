SELECT AirCost, RoadCost, CostDifference, NonUrgentAir,
  CASE WHEN CostDifference > 0 THEN NonUrgentAir * CostDifference ELSE 0.0 END AS PotentialSavings,
  ActualSpend, ActualSpend - CASE WHEN CostDifference > 0 THEN NonUrgentAir * CostDifference ELSE 0.0 END AS OptimizedSpend
FROM (
  SELECT CASE WHEN air_n > 0 THEN air END AS AirCost, CASE WHEN road_n > 0 THEN road END AS RoadCost, CASE WHEN air_n > 0 AND road_n > 0 THEN air - road ELSE 0.0 END AS CostDifference, NonUrgentAir, ActualSpend
  FROM (SELECT CAST(sum(ShippingCost) FILTER (WHERE TransitMode = 'Air') AS DOUBLE) / count(*) FILTER (WHERE TransitMode = 'Air') AS air,
    CAST(sum(ShippingCost) FILTER (WHERE TransitMode = 'Road') AS DOUBLE) / count(*) FILTER (WHERE TransitMode = 'Road') AS road,
    count(*) FILTER (WHERE TransitMode = 'Air') AS air_n, count(*) FILTER (WHERE TransitMode = 'Road') AS road_n,
    CAST(count(*) FILTER (WHERE TransitMode = 'Air' AND Delay <= 0) AS BIGINT) AS NonUrgentAir,
    CAST(coalesce(sum(ShippingCost), 0) AS DOUBLE) AS ActualSpend
  FROM delivered_rows)
)
