SELECT CAST(coalesce(sum(QuantityReceived) FILTER (WHERE OrderStatus = 'Delivered'), 0) AS BIGINT) AS GadgetsSold,
  CAST(coalesce(sum(Revenue), 0) AS DECIMAL(38,4)) AS Revenue, CAST(coalesce(sum(Profit), 0) AS DECIMAL(38,4)) AS Profit,
  CAST(count(DISTINCT OrderID) AS BIGINT) AS Orders,
  coalesce(avg(LeadTime::DOUBLE) FILTER (WHERE OrderStatus = 'Delivered'), 0.0) AS AvgDeliveryTime
FROM order_fact
