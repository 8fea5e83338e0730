SELECT *, CASE WHEN DamageRate > 2.5 THEN 'Use Air' WHEN AvgDelay > 2.0 THEN 'Expedite Carrier' ELSE 'Safe for Road' END AS Recommendation
FROM (SELECT CarrierName, TransitMode, CAST(count(*) AS BIGINT) AS Deliveries, avg(LeadTime::DOUBLE) AS AvgLeadTime,
  avg(Delay::DOUBLE) AS AvgDelay, CAST(sum(DefectQuantity) AS BIGINT) AS TotalDefects, CAST(sum(QuantityReceived) AS BIGINT) AS Units,
  sum(DefectQuantity)::DOUBLE / (CASE WHEN sum(QuantityReceived) = 0 THEN 1 ELSE sum(QuantityReceived) END) * 100 AS DamageRate
  FROM delivered_rows WHERE CarrierName IS NOT NULL AND TransitMode IS NOT NULL GROUP BY 1, 2)
