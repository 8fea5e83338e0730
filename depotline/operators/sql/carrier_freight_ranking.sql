SELECT row_number() OVER (ORDER BY FreightCost DESC, CarrierName ASC)::INTEGER AS Rank, *
FROM (SELECT CarrierName, CAST(count(DISTINCT OrderID) AS BIGINT) AS Shipments, CAST(sum(ShippingCost) AS DOUBLE) AS FreightCost,
  CAST(sum(DistanceMiles) AS DOUBLE) AS Distance FROM order_fact WHERE CarrierName IS NOT NULL GROUP BY 1)
