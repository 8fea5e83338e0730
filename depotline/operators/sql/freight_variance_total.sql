SELECT v AS TotalVariance, CASE WHEN v > 0 THEN 'Overspend' ELSE 'Below baseline' END AS Verdict
FROM (SELECT CAST(coalesce(sum(ShippingCost - DistanceMiles * 2), 0) AS DOUBLE) AS v FROM order_fact WHERE ShipDate IS NOT NULL)
