SELECT ProductName, CAST(sum(QuantityReceived) AS BIGINT) AS QuantityReceived FROM delivered_rows WHERE ProductName IS NOT NULL GROUP BY 1
