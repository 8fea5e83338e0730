"""The same facts and figures from CSV exports as from Parquet."""

import os

from pyspark.sql import functions as F

from depotline.operators import delivery, inventory
from depotline.plans import facts
from depotline.sources.readers import Sources


def test_csv_exports_give_the_same_figures(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.001")
    parquet = Sources(spark, data)
    out = str(tmp_path)
    for name in ("products", "inventory", "supplier_orders", "transportation"):
        raw = parquet.raw(name)
        # CSV keeps empty text distinct from a missing value only by quoting; both read as missing here.
        (
            raw.select([F.col(c) for c in raw.columns])
            .write.option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(os.path.join(out, f"{name}.csv"))
        )
    csv = Sources(spark, out, fmt="csv")

    def figures(src):
        orders = facts.build_order_fact(src.orders(), src.shipments())
        stock = facts.build_inventory_fact(src.inventory(), src.products())
        return delivery.delivery_kpis(orders).collect(), inventory.inventory_kpis(stock).collect()

    assert figures(csv) == figures(parquet)
