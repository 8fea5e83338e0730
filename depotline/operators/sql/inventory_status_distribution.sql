SELECT 'Healthy' AS Status, CAST(count(*) FILTER (WHERE CurrentStock >= ReorderPoint) AS BIGINT) AS Lines FROM stock_fact
UNION ALL SELECT 'Low Stock', CAST(count(*) FILTER (WHERE CurrentStock < ReorderPoint AND CurrentStock > 0) AS BIGINT) FROM stock_fact
UNION ALL SELECT 'Out of Stock', CAST(count(*) FILTER (WHERE CurrentStock = 0) AS BIGINT) FROM stock_fact
