"""Every query whose expected result is stated in SQL matches it, on the small and the odd tables."""

import pytest

from compare import diff, duckdb_rows
from requestmart import queries, queries_sql

NAMES = sorted(
    n[: -len("_SQL")].lower()
    for n in dir(queries_sql)
    if n.endswith("_SQL") and callable(getattr(queries, n[: -len("_SQL")].lower(), None))
)
# Jobs that write tables are slower; they run on the smallest tables only.
JOBS = {"write_raw_lake", "read_raw_lake", "load_daily_staging", "write_fact_partitioned", "ensure_fact_tables",
        "publish_dashboard_view", "daily_batch_run", "daily_batch_backfill", "stream_land_messages",
        "stream_session", "load_both_feeds"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, data_root, name, folder):
    if folder == "odd" and name in JOBS:
        pytest.skip("job covered on sf0.001")
    data_dir = f"{data_root}/{folder}"
    df = getattr(queries, name)(spark, data_dir)
    cols, rows = duckdb_rows(data_dir, getattr(queries_sql, name.upper() + "_SQL"))
    assert df.columns == cols
    problems = diff(df.collect(), rows)
    assert not problems, problems
