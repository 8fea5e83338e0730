SELECT row_number() OVER (ORDER BY FreightCost DESC, TransitMode ASC)::INTEGER AS Rank, *
FROM (SELECT TransitMode, CAST(count(DISTINCT OrderID) AS BIGINT) AS Shipments, CAST(sum(ShippingCost) AS DOUBLE) AS FreightCost
  FROM order_fact WHERE TransitMode IS NOT NULL GROUP BY 1)
