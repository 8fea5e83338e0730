"""Every report against its reference SQL, on the smallest tables and on the
copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from depotline import reports
from depotline.operators.reference_sql import available, reference_sql
from tests.helpers import assert_same, duck, rows_of, run_sql

NAMES = [n for n in available() if hasattr(reports, n)]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference(spark, folder, con, name):
    df = getattr(reports, name)(spark, folder)
    assert_same(df.columns, rows_of(df), run_sql(con, reference_sql(name)), name)
