SELECT WarehouseLocation, CAST(sum(StockValue) AS DECIMAL(38,4)) AS StockValue FROM stock_fact GROUP BY WarehouseLocation
