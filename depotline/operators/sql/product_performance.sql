SELECT row_number() OVER (ORDER BY NetProfit DESC, ProductName ASC)::INTEGER AS Rank, *
FROM (SELECT ProductName, CAST(sum(QuantityReceived) AS BIGINT) AS UnitsSold, CAST(sum(Profit) AS DECIMAL(38,4)) AS NetProfit
  FROM delivered_rows WHERE ProductName IS NOT NULL GROUP BY 1)
