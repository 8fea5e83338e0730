SELECT * FROM stock_fact
