"""What successive export files say about the same orders: current state, restated months, prices of the day.

An order appears on a line of every export file that mentions it.  ``lines`` are such lines, typed, with
the file and the number of the text line; a later line replaces an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotline.functions.derive import VALUE_TYPE, money_or_zero
from depotline.functions.expr import month_text

_COUNTED = ("LastLineNo", "Lines")


def current_orders(lines: DataFrame) -> DataFrame:
    """One row per OrderID: the columns of its last line, that line's number and the number of its lines."""
    rest = [name for name in lines.columns if name not in ("OrderID", "FileName", "LineNo")]
    found = lines.where(F.col("OrderID").isNotNull()).groupBy("OrderID").agg(
        F.max_by(F.struct(*rest), "LineNo").alias("last"),
        F.max("LineNo").alias("LastLineNo"),
        F.count(F.lit(1)).alias("Lines"),
        F.min("LineNo").alias("FirstLineNo"),
    )
    return found.select("OrderID", "last.*", *_COUNTED, "FirstLineNo")


def number_files(lines: DataFrame) -> DataFrame:
    """FileNo of each file, in order of its first line; ``lines`` include headers."""
    first = lines.groupBy("FileName").agg(F.min("LineNo").alias("first"))
    return first.select("FileName", F.row_number().over(Window.orderBy("first")).alias("FileNo"))


def month_restatements(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Months whose delivered units a newly landed file changed, with the units before and after.

    An order's units move from the month of its former line to that of its new one, so each file
    changes sums only by differences; no month is computed anew.
    """
    counts = (F.col("OrderStatus") == "Delivered") & F.col("OrderDate").isNotNull()
    line = F.struct("LineNo", F.when(counts, month_text("OrderDate")).alias("month"), F.when(counts, F.col("QuantityReceived")).alias("units"))
    by_file = lines.where(F.col("OrderID").isNotNull()).groupBy("OrderID", "FileName").agg(F.max(line).alias("line"))
    order = Window.partitionBy("OrderID").orderBy("FileNo")
    so_far = by_file.join(files, "FileName").select("OrderID", "FileNo", "FileName", F.max("line").over(order).alias("now"))
    moves = so_far.select("FileNo", "FileName", "now", F.lag("now").over(order).alias("before"))
    moves = moves.where(F.col("before").isNull() | (F.col("before.LineNo") != F.col("now.LineNo")))
    part = lambda side, sign: F.struct(F.col(f"{side}.month").alias("OrderMonth"), (sign * F.col(f"{side}.units")).alias("units"))
    changes = moves.select("FileNo", "FileName", F.inline(F.array(part("before", -1), part("now", 1)))).where("OrderMonth IS NOT NULL")
    changed = changes.groupBy("FileNo", "FileName", "OrderMonth").agg(F.sum("units").alias("change")).where("change != 0")
    after = F.sum("change").over(Window.partitionBy("OrderMonth").orderBy("FileNo"))
    return changed.select("FileNo", "FileName", "OrderMonth", (after - F.col("change")).alias("UnitsBefore"), after.alias("UnitsAfter"))


def monthly_units(restatements: DataFrame) -> DataFrame:
    """Delivered units per month after the last file."""
    return restatements.groupBy("OrderMonth").agg(F.max_by("UnitsAfter", "FileNo").alias("QuantityReceived"))


def profit_at_order_price(lines: DataFrame, price_lines: DataFrame) -> DataFrame:
    """Revenue and profit of delivered orders at the prices in force when they were placed.

    An order was placed at its first line.  ``price_lines`` are all catalog lines with their numbers; each holds
    from its line up to the product's next one, and the first one for earlier orders too.
    """
    product = Window.partitionBy("ProductID")
    in_order = product.orderBy("LineNo")
    prices = price_lines.where(F.col("ProductID").isNotNull()).select(
        F.col("ProductID").alias("_product"),
        "UnitCost",
        "UnitPrice",
        F.when(F.row_number().over(in_order) == 1, 0).otherwise(F.col("LineNo")).alias("_from"),
        F.coalesce(F.lead("LineNo").over(in_order), F.lit(2**63 - 1)).alias("_to"),
        F.max_by("UnitPrice", "LineNo").over(product).alias("_latest"),
    )
    delivered = current_orders(lines).where(F.col("OrderStatus") == "Delivered")
    in_force = (F.col("ProductID") == F.col("_product")) & (F.col("FirstLineNo") > F.col("_from")) & (F.col("FirstLineNo") <= F.col("_to"))
    # The rebalanced side lets adaptive execution split the orders of a product that sells most.
    valued = delivered.join(prices.hint("rebalance"), in_force, "left")
    amount = lambda price: (F.col("QuantityReceived") * money_or_zero(price)).cast(VALUE_TYPE)
    return valued.select(
        "OrderID",
        "ProductID",
        "QuantityReceived",
        money_or_zero("UnitCost").alias("UnitCost"),
        money_or_zero("UnitPrice").alias("UnitPrice"),
        amount("UnitPrice").alias("Revenue"),
        (amount("UnitPrice") - amount("UnitCost")).cast(VALUE_TYPE).alias("Profit"),
        amount("_latest").alias("LatestRevenue"),
    )
