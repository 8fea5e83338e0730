"""The live figures: resumed after a stop, equal to the batch figures."""

import os

import pyarrow.parquet as pq

from depotline import reports
from depotline.operators import delivery, freight
from depotline.plans import facts
from depotline.sources.readers import Sources
from depotline.streaming import live
from tests.helpers import assert_same, rows_of


def _split(table_path, out_dir, parts):
    table = pq.read_table(table_path)
    step = (table.num_rows + parts - 1) // parts
    files = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


def _land(files, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for f in files[:upto]:
        target = os.path.join(folder, os.path.basename(f))
        if not os.path.exists(target):
            os.link(f, target)


def test_live_delivery_kpis_resume(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.001")
    files = _split(os.path.join(data, "supplier_orders.parquet"), str(tmp_path), 4)
    landing, location = str(tmp_path / "landing"), str(tmp_path / "stream")
    shipments = Sources(spark, data).shipments()
    for upto in (1, 3, 4, 4):  # stop and restart between arrivals, once with nothing new
        _land(files, landing, upto)
        live.start_live_delivery_kpis(spark, landing, shipments, location, max_files_per_trigger=1).wait()
    got = live.live_delivery_kpis_result(spark, location)
    src = Sources(spark, data)
    expected = delivery.delivery_kpis(facts.build_order_fact(src.orders(), src.shipments()))
    assert_same(got.columns, rows_of(got), (expected.columns, rows_of(expected)), "live_delivery_kpis")


def test_live_freight_by_mode_resume(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.001")
    files = _split(os.path.join(data, "transportation.parquet"), str(tmp_path), 3)
    landing, location = str(tmp_path / "landing"), str(tmp_path / "stream")
    orders = Sources(spark, data).raw("supplier_orders").select("OrderID")
    for upto in (2, 3):
        _land(files, landing, upto)
        live.start_live_freight_by_mode(spark, landing, orders, location).wait()
    got = live.live_freight_by_mode_result(spark, location)
    expected = reports.freight_by_mode(spark, data)
    assert_same(got.columns, rows_of(got), (expected.columns, rows_of(expected)), "live_freight_by_mode")
    assert freight.freight_by_mode is not None
