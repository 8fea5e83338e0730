SELECT ProductName, CAST(sum(StockValue) * CAST(0.02 AS DECIMAL(6,4)) AS DECIMAL(38,6)) AS MonthlyHoldingCost
FROM stock_fact WHERE ProductName IS NOT NULL GROUP BY ProductName
