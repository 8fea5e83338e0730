"""The command-line entry and the display rounding helper."""

import os
from decimal import Decimal

from depotline.__main__ import main
from depotline.functions import display_round


def test_display_round_half_even(spark):
    df = spark.createDataFrame([(0.125, Decimal("2.345"), "x", 7)], "d double, m decimal(10,3), s string, n int")
    row = display_round(df, 2).first()
    assert (row.d, row.m, row.s, row.n) == (0.12, Decimal("2.34"), "x", 7)


def test_command_line_writes_a_report(spark, data_root, tmp_path):
    out = str(tmp_path / "replenishment")
    main(["replenishment_list", os.path.join(data_root, "sf0.001"), "--param", "limit=3", "--out", out])
    rows = spark.read.parquet(out).orderBy("Position").collect()
    assert [r.Position for r in rows] == [1, 2, 3]


def test_command_line_prints_a_report(spark, data_root, capsys):
    main(["inventory_health", os.path.join(data_root, "sf0.001"), "--show", "1"])
    assert "Status" in capsys.readouterr().out
