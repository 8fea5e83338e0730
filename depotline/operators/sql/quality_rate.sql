SELECT CASE WHEN r > 0 THEN greatest(0.0, 100.0 - d::DOUBLE / r * 100) ELSE 0.0 END AS SummaryQuality,
  CASE WHEN n > 0 THEN (1 - d::DOUBLE / (CASE WHEN r > 0 THEN r ELSE 1 END)) * 100 ELSE 0.0 END AS RibbonQuality
FROM (SELECT coalesce(sum(QuantityReceived), 0) AS r, coalesce(sum(DefectQuantity), 0) AS d, count(*) AS n FROM delivered_rows)
