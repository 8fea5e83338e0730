SELECT * FROM stock_kpis
