SELECT CAST(count(*) AS BIGINT) AS TotalOrders,
  CAST(count(*) FILTER (WHERE OrderStatus = 'Delivered') AS BIGINT) AS Delivered,
  CAST(count(*) FILTER (WHERE OrderStatus = 'Cancelled') AS BIGINT) AS Cancelled,
  CAST(count(*) FILTER (WHERE OrderStatus = 'In Transit') AS BIGINT) AS InTransit,
  CASE WHEN count(*) - count(*) FILTER (WHERE OrderStatus = 'In Transit') > 0
    THEN count(*) FILTER (WHERE OrderStatus = 'Delivered')::DOUBLE / (count(*) - count(*) FILTER (WHERE OrderStatus = 'In Transit')) * 100 ELSE 0.0 END AS SuccessRate,
  CASE WHEN count(*) FILTER (WHERE OrderStatus = 'Delivered') > 0
    THEN count(*) FILTER (WHERE OrderStatus = 'Delivered' AND OnTime)::DOUBLE / count(*) FILTER (WHERE OrderStatus = 'Delivered') * 100 ELSE 0.0 END AS OTDPercent,
  coalesce(avg(LeadTime::DOUBLE) FILTER (WHERE OrderStatus = 'Delivered'), 0.0) AS AvgLeadTime,
  CAST(coalesce(sum(QuantityReceived) FILTER (WHERE OrderStatus = 'Delivered'), 0) AS BIGINT) AS QuantityReceived,
  CAST(coalesce(sum(DefectQuantity) FILTER (WHERE OrderStatus = 'Delivered'), 0) AS BIGINT) AS Defects,
  CASE WHEN coalesce(sum(QuantityReceived) FILTER (WHERE OrderStatus = 'Delivered'), 0) > 0
    THEN sum(DefectQuantity) FILTER (WHERE OrderStatus = 'Delivered')::DOUBLE / sum(QuantityReceived) FILTER (WHERE OrderStatus = 'Delivered') * 100 ELSE 0.0 END AS DefectRate
FROM order_fact
