"""CSV exports with odd lines, the orders' history in them, and the live order book, against plain versions."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from depotline import reports
from depotline.plans import facts
from depotline.sources.exports import by_header
from depotline.sources.readers import ExportSources, Sources
from depotline.streaming import order_book

LINES = "ExportName string, FileName string, LineNo long, Line string"
ORDER_HEADER = "OrderID,ProductID,SupplierName,OrderDate,ExpectedDeliveryDate,ActualDeliveryDate,QuantityOrdered,QuantityReceived,DefectQuantity,OrderStatus"


def test_lines_are_split_by_header(spark):
    """All lines are made up for the test."""
    files = {
        "a": ["﻿x,y,z", "1,2,3", "1", "", " ,,3", "1,2,3,4", '"a,""b""",2,""', '1,"2', '1,2"2,3', '"1"1,2', "," * 2, '"' + "q" * 30_000 + '"'],
        "b": ['"z","other","x"', "3,0,1"],
        "only a header": ["x,y"],
    }
    rows = [(file, at, line) for file, lines in files.items() for at, line in enumerate(lines, 5)]
    found = by_header(spark.createDataFrame(rows, "FileName string, LineNo long, Line string").repartition(4), ["x", "y", "z"])
    got = {(row.FileName, row.LineNo): (row.x, row.y, row.z) for row in found.collect()}
    assert got == {
        ("a", 6): ("1", "2", "3"), ("a", 7): ("1", None, None), ("a", 9): (" ", None, "3"), ("a", 11): ('a,"b"', "2", None),
        ("a", 15): (None, None, None), ("a", 16): ("q" * 30_000, None, None), ("b", 6): ("1", None, "3"),
    }


def test_csv_files_are_read_by_name_and_in_order(spark, tmp_path):
    (tmp_path / "inventory.csv").write_text(
        "WarehouseLocation,ProductID,CurrentStock\n" + "".join(f"W{i},P{i % 7},{i}\n" for i in range(5_000))
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")  # several splits of one file
    try:
        src = Sources(spark, str(tmp_path), fmt="csv")
        first = facts.primary_warehouse(src.inventory()).collect()
        numbers = src.inventory().select("LineNo", "CurrentStock").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {tuple(row) for row in first} == {(f"P{i}", f"W{i}") for i in range(7)}
    assert all(row.LineNo == row.CurrentStock + 2 for row in numbers) and len(numbers) == 5_000


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def exports(request, spark, data_root):
    return spark.read.parquet(os.path.join(data_root, request.param, "export_lines.parquet")).cache()


def _typed(exports, name, parse):
    src = ExportSources(exports)
    return sorted(parse(src.listed(name), "FileName", "LineNo").collect(), key=lambda row: row.LineNo)


def _current(orders):
    return {row.OrderID: row for row in orders if row.OrderID is not None}


def test_exported_facts_use_the_last_listing(spark, exports):
    src = ExportSources(exports)
    products = {row.ProductID: row for row in _typed(exports, "products", reports.typed_products)}
    stock = facts.build_inventory_fact(src.inventory(), src.products()).collect()
    assert len(stock) == src.listed("inventory").count()
    for row in stock:
        known = products.get(row.ProductID)
        assert row.UnitCost == (known.UnitCost if known else 0) and row.ProductName == (known and known.ProductName)


def test_months_are_restated_file_by_file(spark, data_root, exports):
    folder = os.path.join(data_root, "sf0.001")
    orders = _typed(exports, "supplier_orders", reports.typed_orders)
    files = exports.where(F.col("ExportName") == "supplier_orders")
    first = {row.FileName: row.n for row in files.groupBy("FileName").agg(F.min("LineNo").alias("n")).collect()}
    expected, sales = [], {}
    for number, name in enumerate(sorted(first, key=first.get), 1):
        landed = [row for row in orders if first[row.FileName] <= first[name]]
        now = {}
        for row in _current(landed).values():
            if row.OrderStatus == "Delivered" and row.OrderDate:
                month = f"{row.OrderDate:%Y-%m}"
                now[month] = now.get(month, 0) + row.QuantityReceived
        months = {month for month in {*now, *sales} if now.get(month, 0) != sales.get(month, 0)}
        expected += [(number, name, month, sales.get(month, 0), now.get(month, 0)) for month in months]
        sales = now
    from depotline.operators import order_history

    lines = reports.typed_orders(ExportSources(exports).listed("supplier_orders"), "FileName", "LineNo")
    found = order_history.month_restatements(lines, order_history.number_files(files))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert {row.OrderMonth: row.QuantityReceived for row in order_history.monthly_units(found).where("QuantityReceived != 0").collect()} == {month: units for month, units in sales.items() if units}
    assert reports.month_restatements(spark, folder).count() > 0


def test_orders_are_valued_at_the_price_of_their_day(exports):
    from depotline.operators import order_history

    orders = _typed(exports, "supplier_orders", reports.typed_orders)
    listed = _typed(exports, "products", reports.typed_products)
    placed = {}
    for row in orders:
        placed.setdefault(row.OrderID, row.LineNo)
    expected = []
    for row in _current(orders).values():
        if row.OrderStatus == "Delivered":
            own = [price for price in listed if price.ProductID == row.ProductID is not None]
            then = ([price for price in own if price.LineNo < placed[row.OrderID]] or own[:1])[-1:]
            cost, price = (then[0].UnitCost, then[0].UnitPrice) if then else (Decimal(0), Decimal(0))
            units, latest = row.QuantityReceived, own[-1].UnitPrice if own else Decimal(0)
            expected.append((row.OrderID, row.ProductID, units, cost, price, units * price, units * (price - cost), units * latest))
    typed = lambda name, parse: parse(ExportSources(exports).listed(name), "LineNo")
    found = order_history.profit_at_order_price(typed("supplier_orders", reports.typed_orders), typed("products", reports.typed_products))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr) or sorted(found.collect()) == sorted(expected)


@pytest.mark.parametrize("at_once", [1, None])
def test_order_book_does_not_depend_on_arrival(spark, exports, tmp_path, at_once):
    landing, location = str(tmp_path / "landing"), str(tmp_path / "book")
    files = exports.where(F.col("ExportName") == "supplier_orders").select("FileName", "LineNo", "Line")
    names = sorted(row.FileName for row in files.select("FileName").distinct().collect())[:6]
    assert order_book.read_order_book(spark, location).count() == 0
    for some in (names[4:], names[:1], names[1:4], []):  # later files first, and a start without news
        if some:
            files.where(F.col("FileName").isin(some)).repartition("FileName").write.mode("append").partitionBy("FileName").parquet(landing)
        order_book.start_order_book(spark, landing, location, at_once).awaitTermination()
    book = order_book.read_order_book(spark, location)
    orders = [row for row in _typed(exports, "supplier_orders", reports.typed_orders) if row.FileName in names]
    current, count = _current(orders), {}
    for row in orders:
        count[row.OrderID] = count.get(row.OrderID, 0) + 1
    columns = [name for name in book.columns if name not in ("LastLineNo", "Lines")]
    assert len(columns) == 10 and book.columns[-2:] == ["LastLineNo", "Lines"]
    expected = {tuple(row[name] for name in columns) + (row.LineNo, count[key]) for key, row in current.items()}
    found = book.collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_a_repeated_batch_counts_once(spark, tmp_path):
    """A stop after writing a batch makes the stream write it again."""
    lines = [("f", 1, ORDER_HEADER), ("f", 2, "O1,P1,S,2025-01-01,,,5,5,0,Delivered"), ("f", 3, "O1,P1,S,2025-01-01,,,5,4,0,Delivered")]
    orders = order_book.current_orders(order_book.read_orders(spark.createDataFrame(lines, order_book.LANDED)))
    for _ in range(2):
        orders.withColumn("batch", F.lit(0)).write.mode("append").partitionBy("batch").parquet(str(tmp_path / "orders"))
    (row,) = order_book.read_order_book(spark, str(tmp_path)).collect()
    assert (row.QuantityReceived, row.LastLineNo, row.Lines) == (4, 3, 2)
