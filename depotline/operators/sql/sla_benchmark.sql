SELECT 'On-Time Delivery' AS CoreMetric, 'Actual' AS Type, OTDPercent AS Percentage FROM ribbon_row
UNION ALL SELECT 'On-Time Delivery', 'Target Standard', 95.0
UNION ALL SELECT 'Quality Rate', 'Actual', QualityRate FROM ribbon_row
UNION ALL SELECT 'Quality Rate', 'Target Standard', 98.0
UNION ALL SELECT 'Accuracy Rate', 'Actual', 100.0
UNION ALL SELECT 'Accuracy Rate', 'Target Standard', 100.0
