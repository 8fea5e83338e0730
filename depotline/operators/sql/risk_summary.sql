SELECT 'Inventory' AS Area, CASE WHEN Stockouts > 0 THEN 'Critical' WHEN LowStockProducts > 0 THEN 'Warning' ELSE 'OK' END AS Level,
  CAST(CASE WHEN Stockouts > 0 THEN Stockouts WHEN LowStockProducts > 0 THEN LowStockProducts ELSE 0 END AS DOUBLE) AS Value,
  CAST(NULL AS DOUBLE) AS Detail FROM summary_row
UNION ALL SELECT 'Delivery', CASE WHEN OTDPercent < 95 THEN 'Warning' ELSE 'OK' END, OTDPercent, NULL FROM summary_row
UNION ALL SELECT 'Suppliers', CASE WHEN SupplierCount > 0 AND SupplierOTD < 95 THEN 'Warning' WHEN SupplierCount > 0 THEN 'OK' ELSE 'No data' END,
  SupplierOTD, NULL FROM summary_row
UNION ALL SELECT 'Transportation', 'Info', CAST(Shipments AS DOUBLE), AvgFreightPerShipment FROM summary_row
