SELECT LineNo, ProductID, WarehouseLocation, ProductName, Category, CurrentStock, SafetyStock, ReorderPoint, MaxCapacity,
  UnitCost, StockValue FROM stock_fact
