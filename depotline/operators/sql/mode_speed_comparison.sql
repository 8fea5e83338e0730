SELECT TransitMode, AvgTransitDays FROM mode_rows WHERE AvgTransitDays IS NOT NULL
