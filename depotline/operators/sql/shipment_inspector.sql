SELECT OrderID, SupplierName, ProductName, WarehouseLocation, CarrierName, TransitMode, ShippingCost, ExpectedDeliveryDate,
  ActualDeliveryDate,
  CASE WHEN Delay > 3 THEN 'Late (>3 Days)' WHEN OnTime THEN 'On Time' ELSE 'Delayed' END AS DeliveryStatus
FROM order_fact
