"""Raw lake and fact storage: layout, day replacement and moved keys."""

import glob
import gzip
import os
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from requestmart import schema as S
from requestmart.operators.conform import stamp_lineage
from requestmart.sources import lake, warehouse
from requestmart.sources.warehouse import Warehouse, ensure_fact_table, persist_upsert, read_fact, write_fact
from test_merge import fact_rows

X = datetime(2024, 1, 2, 5, tzinfo=timezone.utc)


def source_rows(spark, rows):
    data = [dict(unique_key=k, created_date=c, incident_zip=z, city=city) for k, c, z, city in rows]
    df = spark.createDataFrame(data, "unique_key string, created_date string, incident_zip string, city string")
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c)
                       for c, t in ((f.name, f.dataType) for f in S.SOURCE_SCHEMA.fields)])


def stamped(spark, day, rows):
    return stamp_lineage(source_rows(spark, rows), "sr7k-q2vd", day, X)


def test_lake_round_trip_and_day_replacement(spark, scratch):
    root = f"{scratch}/lake"
    d1, d2 = date(2024, 1, 1), date(2024, 1, 2)
    lake.write_raw_lake(stamped(spark, d1, [("1", "2024-01-01T10:59:00.000", "00083", "São Paulo"),
                                            ("2", "2024-01-01T23:59:59.999", None, "中")]), root)
    lake.write_raw_lake(stamped(spark, d2, [("3", "2024-01-02T00:00:00.000", "01234", "X")]), root)
    folders = sorted(f for f in os.listdir(root) if not f.startswith(("_", ".")))
    assert folders == ["source_partition_date=2024-01-01", "source_partition_date=2024-01-02"]
    files = glob.glob(f"{root}/source_partition_date=2024-01-01/*.json.gz")
    text = "".join(gzip.open(f, "rt", encoding="utf-8").read() for f in files)
    assert "São Paulo" in text and "中" in text
    day1 = {r.unique_key: r for r in lake.read_raw_lake(spark, root, d1).collect()}
    assert day1["1"].created_date == "2024-01-01T10:59:00.000" and day1["1"].incident_zip == "00083"
    assert day1["2"].incident_zip is None and day1["2"].source_partition_date == "2024-01-01"
    # Rewriting day 1 replaces it and leaves day 2 alone.
    lake.write_raw_lake(stamped(spark, d1, [("9", "2024-01-01T08:00:00.000", "00001", "Y")]), root)
    assert [r.unique_key for r in lake.read_raw_lake(spark, root, d1).collect()] == ["9"]
    assert [r.unique_key for r in lake.read_raw_lake(spark, root, d2).collect()] == ["3"]


def test_folder_named_after_created_date_keeps_time(spark, scratch):
    folder = f"{scratch}/created_date=2024-01-01"
    source_rows(spark, [("1", "2024-01-01T10:59:00.000", None, None)]).write.json(folder)
    back = spark.read.schema(S.SOURCE_SCHEMA).json(folder).first()
    assert back.created_date == "2024-01-01T10:59:00.000"


def day_folders(path):
    return sorted(os.path.basename(p) for p in glob.glob(f"{path}/created_day=*")
                  if glob.glob(f"{p}/*.parquet"))


def rows_in_day(spark, path, day):
    return spark.read.parquet(path).where(F.col("created_day") == F.lit(day)).count()


def test_merge_moves_key_and_empties_old_day(spark, scratch):
    path = f"{scratch}/fact"
    ensure_fact_table(spark, path, fact_rows(spark, [("1", "Open", 1, 1), ("2", "Open", 1, 2), ("3", "Open", 1, 3)]))
    untouched = sorted(glob.glob(f"{path}/created_day=2024-01-03/*.parquet"))
    mtimes = [os.path.getmtime(p) for p in untouched]
    moved = fact_rows(spark, [("1", "Closed", 2, 2)])
    result = persist_upsert(spark, path, moved)
    assert result["emptied_days"] == [date(2024, 1, 1)]
    assert rows_in_day(spark, path, date(2024, 1, 1)) == 0
    assert rows_in_day(spark, path, date(2024, 1, 2)) == 2
    assert sorted(glob.glob(f"{path}/created_day=2024-01-03/*.parquet")) == untouched
    assert [os.path.getmtime(p) for p in untouched] == mtimes
    fact = {r.unique_key: r.status for r in read_fact(spark, path).collect()}
    assert fact == {"1": "Closed", "2": "Open", "3": "Open"}
    # A key whose creation time disappears moves to the NULL day.
    persist_upsert(spark, path, fact_rows(spark, [("2", "Reopened", 3, None)]))
    assert spark.read.parquet(path).where(F.col("created_day").isNull()).count() == 1
    assert read_fact(spark, path).count() == 3


def test_fact_layout_is_sorted_within_days(spark, scratch):
    path = f"{scratch}/fact"
    rows = [(str(i), s, 1, 1 + i % 2) for i, s in enumerate(["b", "a", "c", "a", "b", "c"])]
    write_fact(fact_rows(spark, rows), path, replace_days_only=False)
    for f in glob.glob(f"{path}/created_day=*/*.parquet"):
        statuses = [r.status for r in spark.read.parquet(f).collect()]
        assert statuses == sorted(statuses)


def test_older_fact_gains_ingestion_source(spark, scratch):
    old = fact_rows(spark, [("1", "Open", 1, 1)]).drop("ingestion_source")
    path = f"{scratch}/fact"
    assert ensure_fact_table(spark, path, old)
    fact = read_fact(spark, path)
    assert fact.columns == list(S.FACT_COLUMNS)
    assert fact.first().ingestion_source is None
    assert not ensure_fact_table(spark, path, old)
    assert read_fact(spark, path).count() == 1
    w = Warehouse(scratch)
    assert w.fact.startswith(scratch)


def test_merge_into_new_empty_fact(spark, scratch):
    path = f"{scratch}/fact"
    assert ensure_fact_table(spark, path)
    assert read_fact(spark, path).count() == 0
    result = persist_upsert(spark, path, fact_rows(spark, [("1", "Open", 1, 1), ("2", "Open", 1, None)]),
                            with_counts=True)
    assert (result["updated_rows"], result["inserted_rows"]) == (0, 2)
    assert sorted(r.unique_key for r in read_fact(spark, path).collect()) == ["1", "2"]


@pytest.mark.parametrize("stop_at", ["pending", "half", "noted"])
def test_stopped_merge_is_finished_by_the_next(spark, scratch, monkeypatch, stop_at):
    path = f"{scratch}/fact"
    ensure_fact_table(spark, path, fact_rows(spark, [("1", "Open", 1, 1), ("2", "Open", 1, 2)]))
    moved = fact_rows(spark, [("1", "Closed", 2, 3)])

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        if stop_at == "pending":  # before the days are rewritten
            m.setattr(warehouse, "_publish_days", stop)
        elif stop_at == "half":  # the new day is written, the old one still holds the request
            m.setattr(warehouse, "_empty_day", stop)
        else:  # the rewrite is done but not recorded
            note = warehouse._note_rewrite
            m.setattr(warehouse, "_note_rewrite", lambda s, p, days: stop() if days is None else note(s, p, days))
        with pytest.raises(KeyboardInterrupt):
            persist_upsert(spark, path, moved)
    persist_upsert(spark, path, moved)
    assert sorted((r.unique_key, r.status) for r in read_fact(spark, path).collect()) == [("1", "Closed"), ("2", "Open")]


def test_stopped_creation_keeps_the_older_fact(spark, scratch, monkeypatch):
    path, old = f"{scratch}/fact", fact_rows(spark, [("1", "Open", 1, 1)])
    with monkeypatch.context() as m:
        m.setattr(warehouse, "_note_rewrite", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ensure_fact_table(spark, path, old)
    os.makedirs(f"{path}/_temporary")  # what a stopped write leaves
    assert ensure_fact_table(spark, path, old)
    assert [r.unique_key for r in read_fact(spark, path).collect()] == ["1"]


def test_first_load_that_stopped_half_way_is_repeated(spark, scratch, monkeypatch):
    path, old = f"{scratch}/fact", fact_rows(spark, [("1", "Open", 1, 1), ("2", "Open", 1, 2)])
    write = warehouse.write_fact

    def half(rows, *args, **kwargs):
        write(rows.where("unique_key = '1'"), *args, **kwargs)
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(warehouse, "write_fact", half)
        with pytest.raises(KeyboardInterrupt):
            ensure_fact_table(spark, path, old)
    with pytest.raises(RuntimeError, match="first load"):
        persist_upsert(spark, path, fact_rows(spark, [("3", "Open", 1, 1)]))
    assert ensure_fact_table(spark, path, old)
    assert sorted(r.unique_key for r in read_fact(spark, path).collect()) == ["1", "2"]
    assert not ensure_fact_table(spark, path, old)


@pytest.mark.parametrize("stop_at", ["_rewrite_days", "_note_rewrite", "_publish_days", "_empty_day"])
def test_whole_replacement_takes_effect_whole(spark, scratch, monkeypatch, stop_at):
    path = f"{scratch}/fact"
    ensure_fact_table(spark, path, fact_rows(spark, [("1", "Open", 1, 1), ("2", "Open", 1, 2), ("3", "Open", 1, None)]))
    before = sorted(r.unique_key for r in read_fact(spark, path).collect())
    new = read_fact(spark, path).where("unique_key = '2'").unionByName(fact_rows(spark, [("4", "Open", 1, 3)])).checkpoint()
    with monkeypatch.context() as m:
        m.setattr(warehouse, stop_at, lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            warehouse.replace_fact(spark, path, new)
    if stop_at != "_empty_day":
        assert sorted(r.unique_key for r in read_fact(spark, path).collect()) == before
    warehouse.replace_fact(spark, path, new)
    assert sorted(r.unique_key for r in read_fact(spark, path).collect()) == ["2", "4"]


def test_merged_rows_are_shuffled_for_writing_once(spark, scratch, monkeypatch):
    path, writes = f"{scratch}/fact", []
    write = warehouse._write_days
    monkeypatch.setattr(warehouse, "_write_days", lambda rows, *a, **k: (
        writes.append(rows._jdf.queryExecution().executedPlan().toString()), write(rows, *a, **k)))
    ensure_fact_table(spark, path, fact_rows(spark, [("1", "Open", 1, 1)]))
    assert len(writes) == 1
    persist_upsert(spark, path, fact_rows(spark, [("1", "Closed", 2, 2)]))
    assert ["rangepartitioning" in plan for plan in writes] == [True, True, False]


@pytest.mark.parametrize("broadcast", [True, False])
def test_merge_joins_the_fact_with_keys_only(spark, scratch, monkeypatch, broadcast):
    path, plans = f"{scratch}/fact", []
    rewrite = warehouse._rewrite_days
    monkeypatch.setattr(warehouse, "_rewrite_days", lambda spark, path, rows, days: (
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString()), rewrite(spark, path, rows, days))[1])
    ensure_fact_table(spark, path, fact_rows(spark, [("1", "Open", 1, 1), ("1", "Open", 1, 2), ("2", "Open", 1, 1), ("4", "Open", 1, 3)]))
    persist_upsert(spark, path, fact_rows(spark, [("1", "Closed", 2, 1), ("2", "Closed", 2, 4), ("3", "New", 2, 1)]), broadcast_source=broadcast)
    stored = read_fact(spark, path).select("unique_key", "status").collect()
    assert sorted(map(tuple, stored)) == [("1", "Closed"), ("1", "Closed"), ("2", "Closed"), ("3", "New"), ("4", "Open")]
    assert "LeftAnti" in plans[0] and "FullOuter" not in plans[0] and "LeftOuter" not in plans[0]


def test_merge_of_nearly_all_rows_shuffles_keys_only(spark, scratch, monkeypatch):
    path, plans = f"{scratch}/fact", []
    rewrite = warehouse._rewrite_days
    monkeypatch.setattr(warehouse, "_rewrite_days", lambda spark, path, rows, days: (
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString()), rewrite(spark, path, rows, days))[1])
    # Room for the one key that stays, not for those of the source.
    monkeypatch.setattr(warehouse, "DEFAULT_BROADCAST_LIMIT_BYTES", 4 * warehouse.HASHED_KEY_BYTES)
    old = [(str(i), "Open", 1, 1) for i in range(20)]
    ensure_fact_table(spark, path, fact_rows(spark, [*old, ("x", "Open", 1, 1), (None, "Open", 1, 1), ("3", "Open", 1, 2)]))
    persist_upsert(spark, path, fact_rows(spark, [(str(i), "Closed", 2, 1) for i in range(20)]))
    stored = sorted(((r.unique_key, r.status) for r in read_fact(spark, path).collect()), key=repr)
    assert stored == sorted([*((str(i), "Closed") for i in range(20)), ("3", "Closed"), ("x", "Open"), (None, "Open")], key=repr)
    kept = plans[0].split("Join LeftSemi", 1)[1]
    assert "rightHint=(strategy=broadcast)" in kept.split("\n")[0]


def test_similar_lake_records_lie_side_by_side(spark, scratch):
    day, kinds = date(2024, 1, 1), ["b", "a", "c"] * 4
    rows = stamped(spark, day, [(str(i), "2024-01-01T10:00:00.000", None, k) for i, k in enumerate(kinds)])
    lake.write_raw_lake(rows.withColumn("agency", F.col("city")).coalesce(1), f"{scratch}/lake")
    for f in glob.glob(f"{scratch}/lake/*/*.json.gz"):
        agencies = [r.agency for r in spark.read.json(f).collect()]
        assert agencies == sorted(agencies)
    assert lake.read_raw_lake(spark, f"{scratch}/lake", day).count() == len(kinds)


def test_typing_of_a_merge_is_compiled(spark, scratch, monkeypatch):
    from requestmart.operators.conform import typed_projection

    path, limits = f"{scratch}/fact", []
    usual = spark.conf.get("spark.sql.codegen.hugeMethodLimit")
    conform = warehouse.conform_fact
    monkeypatch.setattr(warehouse, "conform_fact", lambda rows: (limits.append(spark.conf.get("spark.sql.codegen.hugeMethodLimit")), conform(rows))[1])
    ensure_fact_table(spark, path)
    limits.clear()
    persist_upsert(spark, path, typed_projection(stamped(spark, date(2024, 1, 1), [("1", "2024-01-01T10:00:00.000", None, "A")])))
    assert limits[0] == "8000" and spark.conf.get("spark.sql.codegen.hugeMethodLimit") == usual
    assert read_fact(spark, path).first().city == "A"
