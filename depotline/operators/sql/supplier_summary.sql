SELECT Position, SupplierName, TotalOrders, OnTimeOrders, AverageDeliveryTime, QuantityReceived, Defects, OnTimeDeliveryRate,
  DelayedOrders, DefectRate FROM supplier_ranked
