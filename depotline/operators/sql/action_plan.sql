SELECT k.LowStockProducts AS LowStockItems, k.Stockouts, r.OTDPercent, r.AvgLeadTime,
  coalesce((SELECT SupplierName FROM scorecard_b_rows WHERE Rank = 1), 'Top Supplier') AS BestSupplier, r.QualityRate
FROM stock_kpis k, ribbon_row r
