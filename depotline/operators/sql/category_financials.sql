SELECT Category, CAST(sum(Revenue) AS DECIMAL(38,4)) AS Revenue, CAST(sum(Profit) AS DECIMAL(38,4)) AS Profit
FROM delivered_rows WHERE Category IS NOT NULL GROUP BY 1
