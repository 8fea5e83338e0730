SELECT 'Inventory' AS Block, 'Inventory value' AS Metric, CAST(InventoryValue AS DOUBLE) AS Value FROM summary_row
UNION ALL SELECT 'Inventory', 'Low stock', CAST(LowStockProducts AS DOUBLE) FROM summary_row
UNION ALL SELECT 'Inventory', 'Stockouts', CAST(Stockouts AS DOUBLE) FROM summary_row
UNION ALL SELECT 'Operations & Suppliers', 'Total orders', CAST(TotalOrders AS DOUBLE) FROM summary_row
UNION ALL SELECT 'Operations & Suppliers', 'On-time delivery', OTDPercent FROM summary_row
UNION ALL SELECT 'Operations & Suppliers', 'Avg delivery time', AvgDeliveryDays FROM summary_row
UNION ALL SELECT 'Operations & Suppliers', 'Supplier OTD', SupplierOTD FROM summary_row
UNION ALL SELECT 'Transportation', 'Freight cost', TotalFreight FROM summary_row
UNION ALL SELECT 'Transportation', 'Shipments', CAST(Shipments AS DOUBLE) FROM summary_row
UNION ALL SELECT 'Transportation', 'Avg cost per shipment', AvgFreightPerShipment FROM summary_row
