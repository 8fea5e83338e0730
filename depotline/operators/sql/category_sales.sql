SELECT Category, CAST(sum(QuantityReceived) AS BIGINT) AS QuantityReceived FROM delivered_rows WHERE Category IS NOT NULL GROUP BY 1
