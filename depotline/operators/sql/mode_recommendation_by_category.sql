SELECT Category, AirCost, RoadCost, AirTransitDays, RoadTransitDays,
  CASE WHEN RoadCost < AirCost THEN AirCost - RoadCost ELSE RoadCost - AirCost END AS CostDifference,
  CASE WHEN RoadCost < AirCost THEN 'Road recommended' ELSE 'Air recommended' END AS Recommendation
FROM (SELECT Category,
  CAST(sum(ShippingCost) FILTER (WHERE TransitMode = 'Air') AS DOUBLE) / count(*) FILTER (WHERE TransitMode = 'Air') AS AirCost,
  CAST(sum(ShippingCost) FILTER (WHERE TransitMode = 'Road') AS DOUBLE) / count(*) FILTER (WHERE TransitMode = 'Road') AS RoadCost,
  avg(TransitDays::DOUBLE) FILTER (WHERE TransitMode = 'Air') AS AirTransitDays,
  avg(TransitDays::DOUBLE) FILTER (WHERE TransitMode = 'Road') AS RoadTransitDays
  FROM order_fact WHERE Category IS NOT NULL GROUP BY 1
  HAVING count(*) FILTER (WHERE TransitMode = 'Air') > 0 AND count(*) FILTER (WHERE TransitMode = 'Road') > 0)
