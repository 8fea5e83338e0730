SELECT OrderMonth, QuantityReceived, avg(QuantityReceived::DOUBLE) OVER () * 1.05 AS TargetSales
FROM (SELECT strftime(OrderDate, '%Y-%m') AS OrderMonth, CAST(sum(QuantityReceived) AS BIGINT) AS QuantityReceived
  FROM delivered_rows WHERE OrderDate IS NOT NULL GROUP BY 1)
