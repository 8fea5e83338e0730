SELECT * FROM (SELECT 'Most expensive mode' AS Extreme, TransitMode, CAST(NULL AS VARCHAR) AS CarrierName, CostPerShipment AS Value
  FROM mode_rows ORDER BY CostPerShipment DESC, TransitMode ASC LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'Cheapest mode', TransitMode, CAST(NULL AS VARCHAR), CostPerShipment FROM mode_rows ORDER BY CostPerShipment ASC, TransitMode ASC LIMIT 1)
UNION ALL
SELECT 'Most expensive carrier', TransitMode, CarrierName, AvgCost FROM carrier_mode_rows WHERE Rank = 1
