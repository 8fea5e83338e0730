SELECT *, CASE WHEN OTDPercent >= 90 AND DelayedShipments = 0 THEN 'Preferred' WHEN OTDPercent >= 75 THEN 'Satisfied' ELSE 'Requires Audit' END AS RouteStatus
FROM (SELECT WarehouseLocation, TransitMode, CAST(count(*) AS BIGINT) AS TotalShipments, avg(TransitDays::DOUBLE) AS AvgTransitTime,
  CAST(sum(DistanceMiles) AS DOUBLE) AS TotalDistance, CAST(sum(ShippingCost) AS DOUBLE) AS TotalCost,
  CAST(count(*) FILTER (WHERE OnTime) AS BIGINT) AS OnTimeCount, CAST(count(*) FILTER (WHERE Delay > 3) AS BIGINT) AS DelayedShipments,
  count(*) FILTER (WHERE OnTime)::DOUBLE / count(*) * 100 AS OTDPercent
  FROM order_fact WHERE WarehouseLocation IS NOT NULL AND TransitMode IS NOT NULL GROUP BY 1, 2)
