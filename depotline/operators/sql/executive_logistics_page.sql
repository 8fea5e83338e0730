SELECT Rank, SupplierName, Orders, QuantityOrdered, QuantityReceived, DefectQuantity, OnTimeOrders, AvgLeadTime, TotalProcurementCost,
  OTDPercent, QualityRate, DefectRate, OrderAccuracy, CostPerUnit, SpeedScore, CostScore, PerformanceScore, Status
FROM scorecard_a_rows
