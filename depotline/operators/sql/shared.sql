-- Intermediate results several reference queries build on (DuckDB).
stock_kpis AS (
  SELECT CAST(coalesce(sum(CurrentStock), 0) AS BIGINT) AS TotalStock,
    CAST(coalesce(sum(StockValue), 0) AS DECIMAL(38,4)) AS TotalValue,
    CAST(count(DISTINCT CASE WHEN CurrentStock < SafetyStock THEN ProductID END) AS BIGINT) AS LowStockProducts,
    CAST(count(DISTINCT CASE WHEN CurrentStock = 0 THEN ProductID END) AS BIGINT) AS Stockouts
  FROM stock_fact
),
supplier_rows AS (
  SELECT SupplierName, TotalOrders, OnTimeOrders, AverageDeliveryTime, QuantityReceived, Defects,
    OnTimeOrders::DOUBLE / (CASE WHEN TotalOrders = 0 THEN 1 ELSE TotalOrders END) * 100 AS OnTimeDeliveryRate,
    TotalOrders - OnTimeOrders AS DelayedOrders,
    Defects::DOUBLE / (CASE WHEN QuantityReceived = 0 THEN 1 ELSE QuantityReceived END) * 100 AS DefectRate
  FROM (
    SELECT SupplierName, CAST(count(DISTINCT OrderID) AS BIGINT) AS TotalOrders,
      CAST(sum(CASE WHEN OnTime THEN 1 ELSE 0 END) AS BIGINT) AS OnTimeOrders,
      avg(LeadTime::DOUBLE) AS AverageDeliveryTime,
      CAST(sum(QuantityReceived) AS BIGINT) AS QuantityReceived,
      CAST(sum(DefectQuantity) AS BIGINT) AS Defects
    FROM delivered_rows WHERE SupplierName IS NOT NULL GROUP BY SupplierName
  )
),
supplier_ranked AS (
  SELECT row_number() OVER (ORDER BY OnTimeDeliveryRate DESC, AverageDeliveryTime ASC NULLS LAST, SupplierName ASC)::INTEGER AS Position, *
  FROM supplier_rows
),
scorecard_rates AS (
  SELECT *, 100 - DefectRate AS QualityRate
  FROM (
    SELECT *,
      OnTimeOrders::DOUBLE / Orders * 100 AS OTDPercent,
      DefectQuantity::DOUBLE / (CASE WHEN QuantityReceived = 0 THEN 1 ELSE QuantityReceived END) * 100 AS DefectRate,
      QuantityReceived::DOUBLE / (CASE WHEN QuantityOrdered = 0 THEN 1 ELSE QuantityOrdered END) * 100 AS OrderAccuracy,
      round(TotalProcurementCost / (CASE WHEN QuantityReceived = 0 THEN 1 ELSE QuantityReceived END), 9) AS CostPerUnit
    FROM (
      SELECT SupplierName, CAST(count(*) AS BIGINT) AS Orders,
        CAST(sum(QuantityOrdered) AS BIGINT) AS QuantityOrdered,
        CAST(sum(QuantityReceived) AS BIGINT) AS QuantityReceived,
        CAST(sum(DefectQuantity) AS BIGINT) AS DefectQuantity,
        CAST(sum(CASE WHEN OnTime THEN 1 ELSE 0 END) AS BIGINT) AS OnTimeOrders,
        avg(LeadTime::DOUBLE) AS AvgLeadTime,
        CAST(sum(ProductCost) AS DOUBLE) AS TotalProcurementCost
      FROM delivered_rows WHERE SupplierName IS NOT NULL GROUP BY SupplierName
    )
  )
),
scorecard_scaled AS (
  SELECT *,
    CASE WHEN max(AvgLeadTime) OVER () = min(AvgLeadTime) OVER () THEN 100.0
      ELSE (max(AvgLeadTime) OVER () - AvgLeadTime) / (max(AvgLeadTime) OVER () - min(AvgLeadTime) OVER ()) * 100 END AS SpeedScore,
    CASE WHEN max(CostPerUnit) OVER () = min(CostPerUnit) OVER () THEN 100.0
      ELSE (max(CostPerUnit) OVER () - CostPerUnit) / (max(CostPerUnit) OVER () - min(CostPerUnit) OVER ()) * 100 END AS CostScore
  FROM scorecard_rates
),
scorecard_a_rows AS (
  SELECT row_number() OVER (ORDER BY PerformanceScore DESC NULLS LAST, SupplierName ASC)::INTEGER AS Rank, *,
    CASE WHEN PerformanceScore >= 90 THEN 'Healthy' WHEN PerformanceScore >= 80 THEN 'Warning' ELSE 'Critical' END AS Status
  FROM (
    SELECT *, 0.30 * CASE WHEN OTDPercent IS NULL THEN NULL ELSE greatest(0.0, least(100.0, OTDPercent)) END
      + 0.25 * CASE WHEN QualityRate IS NULL THEN NULL ELSE greatest(0.0, least(100.0, QualityRate)) END
      + 0.20 * CASE WHEN OrderAccuracy IS NULL THEN NULL ELSE greatest(0.0, least(100.0, OrderAccuracy)) END
      + 0.15 * SpeedScore + 0.10 * CostScore AS PerformanceScore
    FROM scorecard_scaled
  )
),
scorecard_b_rows AS (
  SELECT row_number() OVER (ORDER BY PerformanceScore DESC NULLS LAST, SupplierName ASC)::INTEGER AS Rank, *,
    CASE WHEN PerformanceScore >= 85 THEN 'Preferred' WHEN PerformanceScore >= 75 THEN 'Watchlist' ELSE 'Critical' END AS Status
  FROM (
    SELECT *, 0.35 * CASE WHEN OTDPercent IS NULL THEN NULL ELSE greatest(0.0, least(100.0, OTDPercent)) END
      + 0.30 * CASE WHEN QualityRate IS NULL THEN NULL ELSE greatest(0.0, least(100.0, QualityRate)) END
      + 0.20 * SpeedScore + 0.15 * CostScore AS PerformanceScore
    FROM scorecard_scaled
  )
),
mode_rows AS (
  SELECT TransitMode, Shipments, TotalCost, TotalDistance, AvgTransitDays,
    TotalCost / (CASE WHEN Shipments = 0 THEN 1 ELSE Shipments END) AS CostPerShipment,
    TotalCost / (CASE WHEN TotalDistance = 0 THEN 1 ELSE TotalDistance END) AS CostPerMile
  FROM (
    SELECT TransitMode, CAST(count(DISTINCT OrderID) AS BIGINT) AS Shipments,
      CAST(sum(ShippingCost) AS DOUBLE) AS TotalCost, CAST(sum(DistanceMiles) AS DOUBLE) AS TotalDistance,
      avg(TransitDays::DOUBLE) AS AvgTransitDays
    FROM order_fact WHERE TransitMode IS NOT NULL GROUP BY TransitMode
  )
),
carrier_mode_rows AS (
  SELECT row_number() OVER (ORDER BY AvgCost DESC, TransitMode ASC, CarrierName ASC)::INTEGER AS Rank, *
  FROM (
    SELECT TransitMode, CarrierName, CAST(count(DISTINCT OrderID) AS BIGINT) AS Shipments,
      CAST(sum(ShippingCost) AS DOUBLE) AS TotalCost, CAST(sum(ShippingCost) AS DOUBLE) / count(*) AS AvgCost
    FROM order_fact WHERE TransitMode IS NOT NULL AND CarrierName IS NOT NULL GROUP BY TransitMode, CarrierName
  )
),
order_figures AS (
  SELECT CAST(count(DISTINCT OrderID) AS BIGINT) AS distinct_orders,
    CAST(coalesce(sum(ShippingCost), 0) AS DECIMAL(38,4)) AS freight,
    CAST(coalesce(sum(Revenue), 0) AS DECIMAL(38,4)) AS revenue,
    CAST(coalesce(sum(Profit), 0) AS DECIMAL(38,4)) AS profit,
    CAST(sum(CASE WHEN OrderStatus = 'Delivered' THEN 1 ELSE 0 END) AS BIGINT) AS delivered,
    CAST(sum(CASE WHEN OrderStatus = 'Delivered' AND OnTime THEN 1 ELSE 0 END) AS BIGINT) AS on_time,
    coalesce(avg(CASE WHEN OrderStatus = 'Delivered' THEN LeadTime::DOUBLE END), 0.0) AS lead,
    CAST(coalesce(sum(CASE WHEN OrderStatus = 'Delivered' THEN QuantityReceived END), 0) AS BIGINT) AS received,
    CAST(coalesce(sum(CASE WHEN OrderStatus = 'Delivered' THEN DefectQuantity END), 0) AS BIGINT) AS defects
  FROM order_fact
),
summary_row AS (
  SELECT k.TotalValue AS InventoryValue, k.LowStockProducts, k.Stockouts,
    f.distinct_orders AS TotalOrders,
    CASE WHEN f.delivered > 0 THEN f.on_time::DOUBLE / f.delivered * 100 ELSE 0.0 END AS OTDPercent,
    f.lead AS AvgDeliveryDays,
    CASE WHEN f.received > 0 THEN greatest(0.0, 100.0 - f.defects::DOUBLE / f.received * 100) ELSE 0.0 END AS QualityRate,
    CAST(f.freight AS DOUBLE) AS TotalFreight,
    f.distinct_orders AS Shipments,
    CASE WHEN f.distinct_orders > 0 THEN CAST(f.freight AS DOUBLE) / f.distinct_orders ELSE 0.0 END AS AvgFreightPerShipment,
    s.SupplierOTD, s.SupplierCount
  FROM stock_kpis k, order_figures f,
    (SELECT coalesce(avg(OnTimeDeliveryRate), 0.0) AS SupplierOTD, CAST(count(*) AS BIGINT) AS SupplierCount FROM supplier_rows) s
),
ribbon_row AS (
  SELECT f.received AS GadgetsSold, f.revenue AS TotalRevenue, f.profit AS TotalProfit,
    f.distinct_orders AS TotalOrders, f.lead AS AvgLeadTime,
    CASE WHEN f.delivered > 0 THEN f.on_time::DOUBLE / f.delivered * 100 ELSE 0.0 END AS OTDPercent,
    CASE WHEN f.delivered > 0 THEN f.on_time::DOUBLE / f.delivered * 100 ELSE 0.0 END - 95 AS OTDDelta,
    CASE WHEN f.delivered > 0 THEN (1 - f.defects::DOUBLE / (CASE WHEN f.received > 0 THEN f.received ELSE 1 END)) * 100 ELSE 0.0 END AS QualityRate,
    CASE WHEN f.delivered > 0 THEN (1 - f.defects::DOUBLE / (CASE WHEN f.received > 0 THEN f.received ELSE 1 END)) * 100 ELSE 0.0 END - 98 AS QualityDelta,
    CASE WHEN k.Stockouts > 0 THEN 'Critical' WHEN k.LowStockProducts > 0 THEN 'Needs Attention' ELSE 'Healthy' END AS InventoryHealth,
    f.freight AS TotalFreight
  FROM order_figures f, stock_kpis k
)
