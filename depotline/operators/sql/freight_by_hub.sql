SELECT WarehouseLocation, CAST(sum(ShippingCost) AS DOUBLE) AS ShippingCost FROM order_fact WHERE WarehouseLocation IS NOT NULL GROUP BY 1
