-- Stretches of missing and of spare units per product, and their overlaps.
SELECT ProductID, ToWarehouse, Source, CAST(Quantity AS BIGINT) AS Quantity FROM (
  WITH stock AS (
    SELECT ProductID, WarehouseLocation AS w, sum(ReorderPoint) - sum(CurrentStock) AS gap
    FROM typed_inventory GROUP BY ProductID, WarehouseLocation
  ),
  missing AS (SELECT ProductID, w, gap AS n, sum(gap) OVER (PARTITION BY ProductID ORDER BY w) AS upto FROM stock WHERE gap > 0),
  spare AS (SELECT ProductID, w, -gap AS n, sum(-gap) OVER (PARTITION BY ProductID ORDER BY w) AS upto FROM stock WHERE gap < 0),
  moved AS (
    SELECT m.ProductID, m.w AS ToWarehouse, s.w AS Source,
      least(m.upto, s.upto) - greatest(m.upto - m.n, s.upto - s.n) AS Quantity
    FROM missing m JOIN spare s ON m.ProductID = s.ProductID
  ),
  totals AS (SELECT ProductID, max(upto) AS total FROM spare GROUP BY ProductID)
  SELECT * FROM moved
  UNION ALL
  SELECT m.ProductID, m.w, 'Purchase', m.upto - greatest(m.upto - m.n, coalesce(t.total, 0))
  FROM missing m LEFT JOIN totals t ON m.ProductID = t.ProductID
) WHERE Quantity > 0
