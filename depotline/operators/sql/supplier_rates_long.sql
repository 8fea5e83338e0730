SELECT SupplierName, 'OTD %' AS Metric, OTDPercent AS Percentage FROM scorecard_b_rows
UNION ALL SELECT SupplierName, 'Quality Rate %', QualityRate FROM scorecard_b_rows
