"""Jobs whose result SQL can state, compared with that SQL on a small table folder."""

import duckdb
import pytest

from strata.llm import jobs
from tests.helpers import multiset

CASES = {"exact_copies": jobs.EXACT_COPIES_SQL}


@pytest.mark.parametrize("name", CASES)
def test_job_equals_sql(spark, small, name):
    con = duckdb.connect()
    for table in ("documents", "pages"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{small}/{table}.parquet'")
    want = con.execute(CASES[name])
    columns = [c[0] for c in want.description]
    got = getattr(jobs, name)(spark, small).select(*columns)
    assert multiset(map(tuple, got.collect())) == multiset(want.fetchall())
