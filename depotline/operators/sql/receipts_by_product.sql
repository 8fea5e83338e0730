SELECT ProductID, CAST(coalesce(sum(QuantityReceived), 0) AS BIGINT) AS TotalReceived
FROM order_fact WHERE ProductID IS NOT NULL GROUP BY ProductID
