SELECT * FROM (
  SELECT TransitMode AS Mode, CAST(sum(ShippingCost) AS DOUBLE) / count(*) AS AverageCost, avg(TransitDays::DOUBLE) AS AverageTransitDays
  FROM order_fact WHERE TransitMode IN ('Air', 'Road') GROUP BY 1)
WHERE (SELECT count(DISTINCT TransitMode) FROM order_fact WHERE TransitMode IN ('Air', 'Road')) = 2
