"""Reports on landed and fetched tables against their DuckDB reference SQL, on
the odd tables (nulls, repeated rows and keys) and the 0.01 scale tables."""

import pytest

import compare
from loadcurve.plans import reports
from loadcurve.plans.reference_sql import REFERENCE_SQL


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_report_matches_sql(spark, data_root, folder, name):
    tables_dir = str(data_root / folder)
    got = compare.spark_rows(getattr(reports, name)(spark, tables_dir))
    want = compare.duck_rows(compare.duck(tables_dir), REFERENCE_SQL[name])
    assert got == want, compare.diff(got, want)
