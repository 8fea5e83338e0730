SELECT * FROM (
  SELECT row_number() OVER (ORDER BY ReorderPoint - CurrentStock DESC, ProductID, WarehouseLocation, LineNo)::INTEGER AS Position,
    LineNo, ProductID, ProductName, WarehouseLocation, CurrentStock, ReorderPoint, SafetyStock,
    ReorderPoint - CurrentStock AS ReplenishmentQty
  FROM stock_fact WHERE CurrentStock < ReorderPoint
) WHERE Position <= 10
