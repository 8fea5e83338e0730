SELECT OrderID, ProductName, Category, QuantityOrdered, QuantityReceived, UnitPrice, UnitCost, Revenue, Profit, OrderStatus,
  OrderDate, ExpectedDeliveryDate, ActualDeliveryDate, LeadTime FROM order_fact
