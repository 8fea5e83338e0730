SELECT OTDPercent, CASE WHEN OTDPercent >= 90 THEN 'Compliant' WHEN OTDPercent >= 75 THEN 'Performance Review Required' ELSE 'Critical' END AS Band
FROM (SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE OnTime)::DOUBLE / count(*) * 100 ELSE 0.0 END AS OTDPercent FROM delivered_rows)
