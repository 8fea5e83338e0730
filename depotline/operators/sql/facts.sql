-- Typed source tables and the two shared facts, as common table expressions
-- for DuckDB.  Reading rules: integer text = optional minus and digits after
-- trimming blanks; money text = optional minus, digits, optional point and
-- digits; dates = exactly yyyy-MM-dd naming a real day.  Anything else is 0
-- for numbers and null for dates.
typed_products AS (
  SELECT ProductID, ProductName, Category,
    coalesce(CASE WHEN regexp_full_match(trim(UnitCost), '-?[0-9]+(\.[0-9]+)?') THEN try_cast(trim(UnitCost) AS DECIMAL(18,4)) END, CAST(0 AS DECIMAL(18,4))) AS UnitCost,
    coalesce(CASE WHEN regexp_full_match(trim(UnitPrice), '-?[0-9]+(\.[0-9]+)?') THEN try_cast(trim(UnitPrice) AS DECIMAL(18,4)) END, CAST(0 AS DECIMAL(18,4))) AS UnitPrice
  FROM products
),
typed_inventory AS (
  SELECT LineNo, ProductID, WarehouseLocation,
    coalesce(CASE WHEN regexp_full_match(trim(CurrentStock), '-?[0-9]+') THEN try_cast(trim(CurrentStock) AS BIGINT) END, 0) AS CurrentStock,
    coalesce(CASE WHEN regexp_full_match(trim(SafetyStock), '-?[0-9]+') THEN try_cast(trim(SafetyStock) AS BIGINT) END, 0) AS SafetyStock,
    coalesce(CASE WHEN regexp_full_match(trim(ReorderPoint), '-?[0-9]+') THEN try_cast(trim(ReorderPoint) AS BIGINT) END, 0) AS ReorderPoint,
    coalesce(CASE WHEN regexp_full_match(trim(MaxCapacity), '-?[0-9]+') THEN try_cast(trim(MaxCapacity) AS BIGINT) END, 0) AS MaxCapacity
  FROM inventory
),
typed_orders AS (
  SELECT OrderID, ProductID, SupplierName, OrderStatus,
    CASE WHEN regexp_full_match(trim(OrderDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(trim(OrderDate), 1, 4) <> '0000' THEN try_cast(trim(OrderDate) AS DATE) END AS OrderDate,
    CASE WHEN regexp_full_match(trim(ExpectedDeliveryDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(trim(ExpectedDeliveryDate), 1, 4) <> '0000' THEN try_cast(trim(ExpectedDeliveryDate) AS DATE) END AS ExpectedDeliveryDate,
    CASE WHEN regexp_full_match(trim(ActualDeliveryDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(trim(ActualDeliveryDate), 1, 4) <> '0000' THEN try_cast(trim(ActualDeliveryDate) AS DATE) END AS ActualDeliveryDate,
    coalesce(CASE WHEN regexp_full_match(trim(QuantityOrdered), '-?[0-9]+') THEN try_cast(trim(QuantityOrdered) AS BIGINT) END, 0) AS QuantityOrdered,
    coalesce(CASE WHEN regexp_full_match(trim(QuantityReceived), '-?[0-9]+') THEN try_cast(trim(QuantityReceived) AS BIGINT) END, 0) AS QuantityReceived,
    coalesce(CASE WHEN regexp_full_match(trim(DefectQuantity), '-?[0-9]+') THEN try_cast(trim(DefectQuantity) AS BIGINT) END, 0) AS DefectQuantity
  FROM supplier_orders
),
typed_transport AS (
  SELECT OrderID, CarrierName, TransitMode,
    coalesce(CASE WHEN regexp_full_match(trim(ShippingCost), '-?[0-9]+(\.[0-9]+)?') THEN try_cast(trim(ShippingCost) AS DECIMAL(18,4)) END, CAST(0 AS DECIMAL(18,4))) AS ShippingCost,
    coalesce(CASE WHEN regexp_full_match(trim(DistanceMiles), '-?[0-9]+(\.[0-9]+)?') THEN try_cast(trim(DistanceMiles) AS DECIMAL(18,4)) END, CAST(0 AS DECIMAL(18,4))) AS DistanceMiles,
    CASE WHEN regexp_full_match(trim(ShipDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(trim(ShipDate), 1, 4) <> '0000' THEN try_cast(trim(ShipDate) AS DATE) END AS ShipDate
  FROM transportation
),
stock_fact AS (
  SELECT i.LineNo, i.ProductID, i.WarehouseLocation, i.CurrentStock, i.SafetyStock, i.ReorderPoint, i.MaxCapacity,
    p.ProductName, p.Category,
    coalesce(p.UnitCost, CAST(0 AS DECIMAL(18,4))) AS UnitCost,
    coalesce(p.UnitPrice, CAST(0 AS DECIMAL(18,4))) AS UnitPrice,
    CAST(CAST(i.CurrentStock AS DECIMAL(38,0)) * coalesce(p.UnitCost, 0) AS DECIMAL(38,4)) AS StockValue
  FROM typed_inventory i LEFT JOIN typed_products p ON i.ProductID = p.ProductID
),
first_warehouse AS (
  SELECT ProductID, arg_min(WarehouseLocation, LineNo) AS WarehouseLocation FROM inventory GROUP BY ProductID
),
order_fact AS (
  SELECT o.OrderID, o.ProductID, o.SupplierName, o.OrderStatus, o.OrderDate, o.ExpectedDeliveryDate, o.ActualDeliveryDate,
    o.QuantityOrdered, o.QuantityReceived, o.DefectQuantity,
    p.ProductName, p.Category,
    coalesce(p.UnitCost, CAST(0 AS DECIMAL(18,4))) AS UnitCost,
    coalesce(p.UnitPrice, CAST(0 AS DECIMAL(18,4))) AS UnitPrice,
    t.CarrierName, t.TransitMode,
    coalesce(t.ShippingCost, CAST(0 AS DECIMAL(18,4))) AS ShippingCost,
    coalesce(t.DistanceMiles, CAST(0 AS DECIMAL(18,4))) AS DistanceMiles,
    t.ShipDate,
    coalesce(w.WarehouseLocation, 'Central Warehouse') AS WarehouseLocation,
    CAST(datediff('day', o.OrderDate, o.ActualDeliveryDate) AS INTEGER) AS LeadTime,
    CAST(datediff('day', o.ExpectedDeliveryDate, o.ActualDeliveryDate) AS INTEGER) AS Delay,
    CAST(datediff('day', t.ShipDate, o.ActualDeliveryDate) AS INTEGER) AS TransitDays,
    coalesce(o.ActualDeliveryDate <= o.ExpectedDeliveryDate, false) AS OnTime,
    CAST(CAST(o.QuantityReceived AS DECIMAL(38,0)) * coalesce(p.UnitPrice, 0) AS DECIMAL(38,4)) AS Revenue,
    CAST(CAST(o.QuantityReceived AS DECIMAL(38,0)) * coalesce(p.UnitCost, 0) AS DECIMAL(38,4)) AS ProductCost,
    CAST(CAST(o.QuantityReceived AS DECIMAL(38,0)) * coalesce(p.UnitPrice, 0) - CAST(o.QuantityReceived AS DECIMAL(38,0)) * coalesce(p.UnitCost, 0) AS DECIMAL(38,4)) AS Profit,
    CASE WHEN o.QuantityReceived > 0 THEN o.QuantityReceived ELSE o.QuantityOrdered END AS UnitsForCost
  FROM typed_orders o
  LEFT JOIN typed_transport t ON o.OrderID = t.OrderID
  LEFT JOIN typed_products p ON o.ProductID = p.ProductID
  LEFT JOIN first_warehouse w ON o.ProductID = w.ProductID
),
delivered_rows AS (
  SELECT * FROM order_fact WHERE OrderStatus = 'Delivered'
)
