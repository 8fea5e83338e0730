SELECT OrderID, SupplierName, ProductName, ExpectedDeliveryDate, ActualDeliveryDate, Delay FROM delivered_rows WHERE Delay > 3
