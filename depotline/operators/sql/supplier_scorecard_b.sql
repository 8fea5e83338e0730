SELECT Rank, SupplierName, Orders, QuantityReceived, DefectQuantity, OnTimeOrders, AvgLeadTime, TotalProcurementCost,
  OTDPercent, QualityRate, CostPerUnit, SpeedScore, CostScore, PerformanceScore, Status
FROM scorecard_b_rows
