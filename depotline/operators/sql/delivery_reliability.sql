SELECT 'On Time' AS DeliveryStatus, CAST(count(*) FILTER (WHERE OnTime) AS BIGINT) AS Orders FROM delivered_rows
UNION ALL SELECT 'Delayed', CAST(count(*) FILTER (WHERE NOT OnTime) AS BIGINT) FROM delivered_rows
