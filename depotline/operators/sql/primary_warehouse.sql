SELECT ProductID, WarehouseLocation FROM first_warehouse
