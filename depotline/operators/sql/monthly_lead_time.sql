SELECT strftime(OrderDate, '%Y-%m') AS OrderMonth, avg(LeadTime::DOUBLE) AS AvgLeadTime, 8 AS TargetDays
FROM delivered_rows WHERE OrderDate IS NOT NULL GROUP BY 1
