"""Bands and rates as parameters, and live figures over tables stored as folders."""

import os

from depotline import reports
from depotline.__main__ import _value


def test_bands_and_rates_reach_the_reports(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    bands = {reports.otd_gauge(spark, data, high=high, low=low).first()[-1] for high, low in ((0, 0), ("101", "0"), (101, 101))}
    assert len(bands) == 3
    total = lambda df, column: sum(float(row[column]) for row in df.collect() if row[column] is not None)
    cost = reports.holding_cost_by_product(spark, data).columns[-1]
    once, twice = (total(reports.holding_cost_by_product(spark, data, rate=rate), cost) for rate in (0.02, 0.04))
    assert once > 0 and abs(twice - 2 * once) < 1e-3 * once
    assert reports.monthly_freight_variance(spark, data, rate=3).collect() != reports.monthly_freight_variance(spark, data).collect()


def test_text_parameters_of_digits_stay_text():
    assert _value("limit", "5") == 5
    assert _value("product", "123") == "123"


def test_live_queries_read_tables_stored_as_folders(spark, data_root, tmp_path):
    for table in ("supplier_orders", "transportation", "products", "inventory"):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    data = str(tmp_path)
    live, batch = reports.live_delivery_kpis(spark, data).collect(), reports.delivery_kpis(spark, data).collect()
    assert live == batch and len(live) == 1
    by_mode = lambda df: sorted(map(str, df.collect()))
    assert by_mode(reports.live_freight_by_mode(spark, data)) == by_mode(reports.freight_by_mode(spark, data))
