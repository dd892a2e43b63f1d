"""Each library query equals its reference SQL (DuckDB) on the small tables."""

import pytest

from tests.compare import compare_rows, duck_connect
from tillroll import jobs
from tillroll.plans import basket_sql, clean_sql, eda_sql, features_sql, modeling_sql, returns_sql, segment_sql
from tillroll.sources import ingest_sql
from tillroll.streaming import feed_sql

MODULES = (clean_sql, eda_sql, features_sql, segment_sql, modeling_sql, basket_sql, returns_sql, ingest_sql, feed_sql)
CASES = sorted({name[:-4].lower(): getattr(m, name) for m in MODULES for name in dir(m)
                if name.endswith("_SQL") and isinstance(getattr(m, name), str)}.items())
CASES = [(name, sql) for name, sql in CASES if hasattr(jobs, name)]


@pytest.fixture(scope="module")
def duck(small_dir):
    return duck_connect(small_dir)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, small_dir, duck, name, sql):
    rows = getattr(jobs, name)(spark, small_dir).collect()
    assert compare_rows(rows, duck.execute(sql).fetchall()) is None
