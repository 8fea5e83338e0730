SELECT CAST(count(DISTINCT SupplierName) AS BIGINT) AS ActiveSuppliers, coalesce(avg(LeadTime::DOUBLE), 0.0) AS AvgLeadTime,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE OnTime)::DOUBLE / count(*) * 100 ELSE 0.0 END AS OTDPercent,
  CAST(count(*) FILTER (WHERE NOT OnTime) AS BIGINT) AS DelayedOrders
FROM delivered_rows
