SELECT CASE WHEN Stockouts > 0 THEN 'Critical' WHEN LowStockProducts > 0 THEN 'Needs Attention' ELSE 'Healthy' END AS Status,
  Stockouts, LowStockProducts
FROM stock_kpis
