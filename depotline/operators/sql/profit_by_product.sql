SELECT ProductName, CAST(sum(Profit) AS DECIMAL(38,4)) AS Profit FROM delivered_rows WHERE ProductName IS NOT NULL GROUP BY 1
