"""Distributed numbering, the product join with a hot product, and scan pushdown."""

import os
import shutil
import tempfile
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from depotline import reports
from depotline.plans import facts
from depotline.plans.ranking import number_rows, top_rows
from depotline.sources.readers import Sources


def test_number_rows_matches_a_single_window(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 97).alias("a"), F.col("id").cast("string").alias("b")
    ).repartition(13)
    order = [F.col("a").desc(), F.col("b").asc()]
    ours = {(r.a, r.b): r.Position for r in number_rows(df, order).collect()}
    ref = df.withColumn("Position", F.row_number().over(Window.orderBy(*order)))
    assert ours == {(r.a, r.b): r.Position for r in ref.collect()}


def test_top_rows(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("v"))
    got = [(r.Position, r.v) for r in top_rows(df, [F.col("v").desc()], 3).orderBy("Position").collect()]
    assert got == [(1, 999), (2, 998), (3, 997)]


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    src = Sources(spark, os.path.join(data_root, "sf0.001"))
    df = src.raw("supplier_orders").where(F.col("SupplierName") == "x").select("OrderID")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(SupplierName), EqualTo(SupplierName,x)]" in plan
    assert "ReadSchema: struct<OrderID:string,SupplierName:string>" in plan


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stock_reports_aggregate_before_joining(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    for name in ("warehouse_inventory", "turnover_by_product", "inventory_kpis"):
        plan = _plan(getattr(reports, name)(spark, data))
        assert "Window" not in plan, name


def test_reports_without_product_columns_skip_the_catalog(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    for name in ("delivery_kpis", "transport_kpis", "freight_by_mode", "supplier_summary"):
        plan = _plan(getattr(reports, name)(spark, data))
        assert "products.parquet" not in plan and "inventory.parquet" not in plan, name


@pytest.fixture
def small_skew_limits(spark):
    """Settings under which some ten kilobytes count as a skewed partition."""
    limits = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {key: spark.conf.get(key, None) for key in limits}
    for key, value in limits.items():
        spark.conf.set(key, value)
    yield
    for key, value in saved.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_lines_of_a_hot_product_are_split_over_tasks(spark, data_root, small_skew_limits):
    src = Sources(spark, os.path.join(data_root, "sf0.01"))
    hot = src.products().orderBy("ProductID").first().ProductID
    half = F.when(F.xxhash64("OrderID") % 2 == 0, hot).otherwise(F.col("ProductID"))
    orders = src.orders().withColumn("ProductID", half)
    fact = facts.build_order_fact(orders, src.shipments(), src.products(), src.inventory())
    tasks = fact.select("ProductID", "ProductName", "Revenue", F.spark_partition_id().alias("task"))
    rows = tasks.collect()
    assert "SortMergeJoin(skew=true)" in _plan(tasks)

    per_task = Counter(row.task for row in rows if row.ProductID == hot)
    assert len(per_task) > 2 and max(per_task.values()) < sum(per_task.values()) / 2

    names = {row.ProductID: row.ProductName for row in src.products().collect()}
    assert all(row.ProductName == names.get(row.ProductID) for row in rows)
    assert len(rows) == facts.build_order_fact(src.orders(), src.shipments()).count()


def test_stored_orders_join_many_products_without_sorting_the_lines(spark, small_skew_limits, monkeypatch):
    def typed(schema, rows):
        return spark.createDataFrame(rows, schema)

    src = Sources(spark, "")
    hot = [(f"o{i}", "p1" if i % 2 else f"p{i}", "Acme", "Delivered", None, None, None, 1, 1, 0) for i in range(4_000)]
    orders = typed("OrderID string, ProductID string, SupplierName string, OrderStatus string, OrderDate date, ExpectedDeliveryDate date, ActualDeliveryDate date, QuantityOrdered long, QuantityReceived long, DefectQuantity long", hot)
    shipments = typed("OrderID string, CarrierName string, TransitMode string, ShippingCost decimal(18,2), DistanceMiles decimal(18,2), ShipDate date", [("o1", "Swift", "Air", None, None, None)])
    products = typed("ProductID string, ProductName string, Category string, UnitCost decimal(18,2), UnitPrice decimal(18,2)", [("p1", "Lamp", "Home", None, None), ("p2", "Fan", "Home", None, None)])
    stock = typed("LineNo long, ProductID string, WarehouseLocation string", [(1, "p2", "North")])
    for name, table in (("orders", orders), ("shipments", shipments), ("products", products), ("inventory", stock)):
        monkeypatch.setattr(src, name, lambda table=table: table)
    monkeypatch.setattr(facts, "BROADCAST_PRODUCTS", 1)
    monkeypatch.setattr(facts.StoredFacts, "get", lambda self, name, paths, build: build())

    fact = facts.stored_orders(src).select("OrderID", "ProductName", "CarrierName", "WarehouseLocation")
    rows = {row.OrderID: tuple(row)[1:] for row in fact.collect()}
    assert "ShuffledHashJoin" in _plan(fact) and _plan(fact).split("Initial Plan")[-1].count("SortMergeJoin") == 1
    assert len(rows) == 4_000
    assert rows["o1"] == ("Lamp", "Swift", "Central Warehouse") and rows["o2"] == ("Fan", None, "North") and rows["o4"] == (None, None, "Central Warehouse")


def test_lines_of_a_hot_order_are_split_over_tasks(spark, data_root, small_skew_limits):
    src = Sources(spark, os.path.join(data_root, "sf0.01"))
    hot = src.shipments().orderBy("OrderID").first().OrderID
    half = F.when(F.xxhash64("ProductID", "OrderID") % 2 == 0, hot).otherwise(F.col("OrderID"))
    orders = src.orders().withColumn("OrderID", half).repartition(8)  # as from a table of several files
    tasks = facts.build_order_fact(orders, src.shipments()).select("OrderID", "ProductID", "SupplierName", "LeadTime", "CarrierName", F.spark_partition_id().alias("task"))
    per_task = Counter(row.task for row in tasks.where(F.col("OrderID") == hot).collect())
    assert len(per_task) > 2 and max(per_task.values()) < sum(per_task.values()) / 2


def test_scorecard_reads_orders_once(spark, data_root):
    with tempfile.TemporaryDirectory() as copy:  # no facts are stored for copies; plans cut longer paths off
        for name in ("products", "inventory", "supplier_orders", "transportation"):
            shutil.copyfile(os.path.join(data_root, "sf0.001", f"{name}.parquet"), os.path.join(copy, f"{name}.parquet"))
        plan = _plan(reports.supplier_scorecard_a(spark, copy))
    assert plan.count("supplier_orders.parquet") == 1


def test_number_rows_of_nothing(spark):
    empty = spark.createDataFrame([], "k long")
    out = number_rows(empty, [F.col("k").asc()])
    assert out.columns == ["k", "Position"] and out.count() == 0
