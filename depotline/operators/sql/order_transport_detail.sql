SELECT OrderID, ProductID, ProductName, Category, SupplierName, OrderStatus, OrderDate, ExpectedDeliveryDate, ActualDeliveryDate,
  QuantityOrdered, QuantityReceived, DefectQuantity, CarrierName, TransitMode, ShippingCost, DistanceMiles, ShipDate,
  WarehouseLocation, LeadTime, Delay, OnTime
FROM order_fact
