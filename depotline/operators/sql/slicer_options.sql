SELECT row_number() OVER (ORDER BY Value)::INTEGER AS Position, Value
FROM (SELECT DISTINCT SupplierName AS Value FROM order_fact WHERE SupplierName IS NOT NULL)
