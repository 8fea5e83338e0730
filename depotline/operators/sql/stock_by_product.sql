SELECT ProductName, CAST(sum(CurrentStock) AS BIGINT) AS CurrentStock, CAST(sum(ReorderPoint) AS BIGINT) AS ReorderPoint,
  CAST(sum(SafetyStock) AS BIGINT) AS SafetyStock
FROM stock_fact WHERE ProductName IS NOT NULL GROUP BY ProductName
