SELECT 'Best' AS Which, SupplierName, OnTimeDeliveryRate, AverageDeliveryTime FROM supplier_ranked WHERE Position = 1
UNION ALL
SELECT 'Worst', SupplierName, OnTimeDeliveryRate, AverageDeliveryTime FROM supplier_ranked WHERE Position = (SELECT max(Position) FROM supplier_ranked)
