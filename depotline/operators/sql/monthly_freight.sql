SELECT strftime(ShipDate, '%Y-%m') AS Month, CAST(sum(ShippingCost) AS DOUBLE) AS TransportationCost
FROM order_fact WHERE ShipDate IS NOT NULL GROUP BY 1
