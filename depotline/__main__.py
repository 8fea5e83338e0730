"""Run one report or page job from the command line.

    python -m depotline REPORT DATA_DIR [--out PATH] [--show N] [--param KEY=VALUE ...]

REPORT is a function name of :mod:`depotline.reports` (for example
``supplier_scorecard_a`` or ``control_tower_page``).  The result is written
as Parquet to ``--out`` when given, otherwise its first rows are printed.
``--param`` passes keyword arguments such as ``category=Phones`` or
``limit=5`` (numbers are passed as integers).  The Spark session is taken
from the environment (``spark-submit`` settings or a local default).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from depotline import reports


def _runnable() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(reports, inspect.isfunction)
        if fn.__module__ == reports.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
        and name not in ("stock_fact", "order_fact", "hubs")
    }


def _value(name: str, text: str):
    """Only a limit is a whole number; a product or warehouse name made of digits stays text."""
    return int(text) if name == "limit" else text


def main(argv: list[str] | None = None) -> None:
    runnable = _runnable()
    parser = argparse.ArgumentParser(prog="python -m depotline", description=__doc__.split("\n\n")[0])
    parser.add_argument("report", choices=sorted(runnable))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--param", action="append", default=[], help="KEY=VALUE passed to the report")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"depotline-{args.report}").getOrCreate()
    result = runnable[args.report](spark, args.data_dir, **{k: _value(k, v) for k, v in params.items()})
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
