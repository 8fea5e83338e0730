"""One spelling for every name in the exports.

Two values of a column are spellings of one name if they differ only in white space at their ends and in
upper and lower case.  The form that most lines use becomes the standard one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns that hold names, by table.
NAMED = {
    "supplier_orders": ["SupplierName", "OrderStatus"],
    "transportation": ["CarrierName", "TransitMode"],
    "inventory": ["WarehouseLocation"],
    "products": ["ProductName", "Category"],
}
#: White space of any kind at either end.
ENDS = r"(?U)^\s+|\s+\z"


def spellings(tables: dict[str, DataFrame]) -> DataFrame:
    """ColumnName, Spelling, Standard and Lines for every distinct value of the named columns.

    Of forms on equally many lines the smallest by code point becomes the standard.
    """

    def counted(table: str) -> DataFrame:
        values = F.array(*[F.struct(F.lit(name).alias("ColumnName"), F.col(name).alias("Spelling")) for name in NAMED[table]])
        return tables[table].select(F.inline(values)).where("Spelling IS NOT NULL").groupBy("ColumnName", "Spelling").agg(F.count(F.lit(1)).alias("Lines"))

    form = F.regexp_replace("Spelling", ENDS, "")
    found = reduce(DataFrame.unionByName, map(counted, NAMED)).withColumns({"form": form, "name": F.lower(form)})
    forms = found.groupBy("ColumnName", "name", "form").agg(F.sum("Lines").alias("on"))
    standard = forms.groupBy("ColumnName", "name").agg(F.min_by("form", F.struct(-F.col("on"), "form")).alias("Standard"))
    return found.join(standard, ["ColumnName", "name"]).select("ColumnName", "Spelling", "Standard", "Lines")


def in_standard_spelling(lines: DataFrame, table: str, known: DataFrame) -> DataFrame:
    """The lines of a table with each name in its standard spelling; all else stays as it is."""
    columns = lines.columns
    for name in NAMED[table]:
        other = known.where((F.col("ColumnName") == name) & (F.col("Spelling") != F.col("Standard")))
        other = other.select(F.col("Spelling").alias(name), F.col("Standard").alias("_standard"))
        # The rebalanced side lets adaptive execution split the lines of a frequent name.
        lines = lines.join(other.hint("rebalance"), name, "left").withColumn(name, F.coalesce("_standard", name)).drop("_standard")
    return lines.select(*columns)
