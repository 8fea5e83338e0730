"""Standard spellings against a plain count, and a second run that changes nothing."""

import os
from collections import Counter

import pytest

from depotline import reports
from depotline.sources import names
from depotline.sources.readers import Sources


def test_most_frequent_form_is_the_standard(spark):
    """All names are made up for the test."""
    values = ["Acme", "Acme ", " acme", "ACME", "ACME", "ACME　", "b", "B", "b  c", "b c", "", " ", None, "É ", "é", "é"]
    empty = {table: spark.createDataFrame([], ", ".join(f"{column} string" for column in columns)) for table, columns in names.NAMED.items()}
    tables = empty | {"inventory": spark.createDataFrame([(value,) for value in values], "WarehouseLocation string")}
    found = {row.Spelling: (row.Standard, row.Lines) for row in names.spellings(tables).collect()}
    assert found == {
        "Acme": ("ACME", 1), "Acme ": ("ACME", 1), " acme": ("ACME", 1), "ACME": ("ACME", 2), "ACME　": ("ACME", 1), "b": ("B", 1), "B": ("B", 1),
        "b  c": ("b  c", 1), "b c": ("b c", 1), "": ("", 1), " ": ("", 1), "É ": ("é", 1), "é": ("é", 2),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_are_delivered_in_standard_spelling(spark, data_root, tmp_path, folder):
    source, out = os.path.join(data_root, folder), str(tmp_path / "standard")
    known = {(row.ColumnName, row.Spelling): row.Standard for row in reports.standardise_names(spark, source, out).collect()}
    for table, columns in names.NAMED.items():
        before, after = Sources(spark, source).raw(table), Sources(spark, out).raw(table)
        expected = Counter(tuple(known[name, value] if name in columns and value is not None else value for name, value in row.asDict().items()) for row in before.collect())
        assert Counter(map(tuple, after.collect())) == expected
    again = reports.standardise_names(spark, out).collect()
    assert again and all(row.Spelling == row.Standard for row in again)
