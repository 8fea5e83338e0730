SELECT CarrierName, CAST(count(*) AS BIGINT) AS Deliveries, avg(LeadTime::DOUBLE) AS AvgLeadTime, avg(Delay::DOUBLE) AS AvgDelay,
  CAST(sum(DefectQuantity) AS BIGINT) AS DefectQuantity, CAST(sum(QuantityReceived) AS BIGINT) AS QuantityReceived,
  sum(DefectQuantity)::DOUBLE / (CASE WHEN sum(QuantityReceived) = 0 THEN 1 ELSE sum(QuantityReceived) END) * 100 AS DamageRate
FROM delivered_rows WHERE CarrierName IS NOT NULL GROUP BY CarrierName
