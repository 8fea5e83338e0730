SELECT CASE WHEN Stockouts > 0 THEN 'Critical' WHEN LowStockProducts > 0 THEN 'Needs Attention' ELSE 'Healthy' END AS Level,
  CASE WHEN Stockouts > 0 THEN Stockouts WHEN LowStockProducts > 0 THEN LowStockProducts ELSE 0 END::BIGINT AS Products,
  CASE WHEN Stockouts > 0 THEN 'out of stock' WHEN LowStockProducts > 0 THEN 'below safety stock' ELSE 'stock levels healthy' END AS Message
FROM stock_kpis
