SELECT row_number() OVER (ORDER BY CurrentStock, ProductID, WarehouseLocation, LineNo)::INTEGER AS Position,
  LineNo, ProductID, WarehouseLocation, ProductName, Category, CurrentStock, SafetyStock, ReorderPoint, MaxCapacity
FROM stock_fact WHERE CurrentStock < SafetyStock
