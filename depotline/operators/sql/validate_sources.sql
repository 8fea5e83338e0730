SELECT TableName, ColumnName, CAST(Lines AS BIGINT) AS Lines, CAST(Missing AS BIGINT) AS Missing,
  CAST(Invalid AS BIGINT) AS Invalid, CAST(Lines - Missing - Invalid AS BIGINT) AS Readable
FROM (
  SELECT TableName, ColumnName, count(*) AS Lines,
    sum(CASE WHEN v IS NULL OR trim(v) = '' THEN 1 ELSE 0 END) AS Missing,
    sum(CASE WHEN v IS NULL OR trim(v) = '' THEN 0
      WHEN kind = 'integer' AND regexp_full_match(trim(v), '-?[0-9]+') AND try_cast(trim(v) AS BIGINT) IS NOT NULL THEN 0
      WHEN kind = 'money' AND regexp_full_match(trim(v), '-?[0-9]+(\.[0-9]+)?') AND try_cast(trim(v) AS DECIMAL(18,4)) IS NOT NULL THEN 0
      WHEN kind = 'date' AND regexp_full_match(trim(v), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(trim(v), 1, 4) <> '0000' AND try_cast(trim(v) AS DATE) IS NOT NULL THEN 0
      ELSE 1 END) AS Invalid
  FROM (
    SELECT 'products' AS TableName, c.ColumnName, c.kind, c.v FROM products,
      LATERAL (VALUES ('UnitCost', 'money', UnitCost), ('UnitPrice', 'money', UnitPrice)) AS c(ColumnName, kind, v)
    UNION ALL
    SELECT 'inventory', c.ColumnName, c.kind, c.v FROM inventory,
      LATERAL (VALUES ('CurrentStock', 'integer', CurrentStock), ('SafetyStock', 'integer', SafetyStock),
        ('ReorderPoint', 'integer', ReorderPoint), ('MaxCapacity', 'integer', MaxCapacity)) AS c(ColumnName, kind, v)
    UNION ALL
    SELECT 'supplier_orders', c.ColumnName, c.kind, c.v FROM supplier_orders,
      LATERAL (VALUES ('OrderDate', 'date', OrderDate), ('ExpectedDeliveryDate', 'date', ExpectedDeliveryDate),
        ('ActualDeliveryDate', 'date', ActualDeliveryDate), ('QuantityOrdered', 'integer', QuantityOrdered),
        ('QuantityReceived', 'integer', QuantityReceived), ('DefectQuantity', 'integer', DefectQuantity)) AS c(ColumnName, kind, v)
    UNION ALL
    SELECT 'transportation', c.ColumnName, c.kind, c.v FROM transportation,
      LATERAL (VALUES ('ShippingCost', 'money', ShippingCost), ('DistanceMiles', 'money', DistanceMiles),
        ('ShipDate', 'date', ShipDate)) AS c(ColumnName, kind, v)
  )
  GROUP BY TableName, ColumnName
)
