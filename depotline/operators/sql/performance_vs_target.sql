SELECT 'On-Time Delivery' AS Metric, 'Actual' AS Measure, OTDPercent AS Percentage FROM summary_row
UNION ALL SELECT 'On-Time Delivery', 'Target', 95.0
UNION ALL SELECT 'Supplier OTD', 'Actual', SupplierOTD FROM summary_row
UNION ALL SELECT 'Supplier OTD', 'Target', 95.0
UNION ALL SELECT 'Quality Rate', 'Actual', QualityRate FROM summary_row
UNION ALL SELECT 'Quality Rate', 'Target', 98.0
