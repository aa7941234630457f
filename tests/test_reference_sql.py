"""Every job with reference SQL returns exactly the rows the SQL states.

The SQL runs in DuckDB over the same Parquet tables, so it is an
independent statement of each result; both run on the small and the medium
tables and on a copy seeded with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck, rows_of_spark, rows_of_sql, sf_dir
from viewpulse.plans import JOBS, SQL_DIR, reference_sql

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem in JOBS)
FOLDERS = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    root = sf_dir(folder)
    df = JOBS[name](spark, root)
    con = duck(root)
    want = rows_of_sql(con, reference_sql(name))
    got = rows_of_spark(df)
    assert_same_rows(got, want, f"{name}@{folder}")
