SELECT s.ProductName,
  sum(coalesce(r.TotalReceived, 0)::DOUBLE / (CASE WHEN s.CurrentStock = 0 THEN 1 ELSE s.CurrentStock END)) AS InventoryTurnover
FROM stock_fact s
LEFT JOIN (SELECT ProductID, sum(QuantityReceived) AS TotalReceived FROM order_fact WHERE ProductID IS NOT NULL GROUP BY ProductID) r
  ON s.ProductID = r.ProductID
WHERE s.ProductName IS NOT NULL GROUP BY s.ProductName
