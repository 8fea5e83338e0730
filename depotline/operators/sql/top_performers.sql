SELECT * FROM (SELECT 'Best seller' AS Leader, ProductName AS Name, CAST(q AS DOUBLE) AS Value
  FROM (SELECT ProductName, sum(QuantityReceived) AS q FROM delivered_rows WHERE ProductName IS NOT NULL GROUP BY 1) ORDER BY q DESC, ProductName ASC LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'Top profit product', ProductName, CAST(p AS DOUBLE)
  FROM (SELECT ProductName, sum(Profit) AS p FROM delivered_rows WHERE ProductName IS NOT NULL GROUP BY 1) ORDER BY p DESC, ProductName ASC LIMIT 1)
UNION ALL SELECT 'Best supplier A', SupplierName, PerformanceScore FROM scorecard_a_rows WHERE Rank = 1
UNION ALL SELECT 'Best supplier B', SupplierName, PerformanceScore FROM scorecard_b_rows WHERE Rank = 1
