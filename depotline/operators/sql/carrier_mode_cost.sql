SELECT Rank, TransitMode, CarrierName, Shipments, TotalCost, AvgCost FROM carrier_mode_rows
