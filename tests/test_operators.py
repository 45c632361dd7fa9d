"""Properties of the generic operators: ranks, history, upserts, schema checks and layout.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from rows import day, source_df, ts
from stratum.operators import layout
from stratum.operators.checks import freshness
from stratum.operators.history import (
    apply_change_feed, change_feed, empty_history, scd2_apply, scd2_replay, upsert, upsert_latest, version_start,
)
from stratum.operators.latest import latest_per_key


def _address_rows(rng: random.Random, n_keys: int, n_days: int) -> list[dict]:
    rows = []
    for k in range(n_keys):
        for _ in range(rng.randint(1, 4)):
            d = rng.randint(1, n_days)
            modified = None if rng.random() < 0.15 else ts(rng.randint(1, d))
            rows.append({"AddressID": k, "City": rng.choice(["x", "y", None]), "CountryRegion": "c",
                         "ModifiedDate": modified, "ingest_date": day(d), "rowguid": f"r{k}"})
    return rows


def test_replayed_history_equals_one_snapshot_run_per_landing_day(spark):
    rng = random.Random(3)
    src = source_df(spark, "address", _address_rows(rng, 12, 8))
    keys, cmp = ["AddressID"], ["City", "CountryRegion"]
    replayed = scd2_replay(src, keys, cmp)
    history = empty_history(spark, src, keys, cmp)
    for d in sorted({r.ingest_date for r in src.select("ingest_date").distinct().collect()}):
        state = latest_per_key(src.filter(F.col("ingest_date") <= F.lit(d)), keys).select(*keys, *cmp)
        history = scd2_apply(history, state, keys, cmp, version_start(F.lit(d), 2))
        history = spark.createDataFrame(history.collect(), history.schema)
    assert sorted(replayed.collect(), key=repr) == sorted(history.collect(), key=repr)
    open_per_key = replayed.filter("dbt_valid_to IS NULL").groupBy("AddressID").count()
    assert open_per_key.filter("count > 1").count() == 0


def test_history_value_changes_deletes_and_return(spark):
    keys, cmp = ["AddressID"], ["City"]
    schema = "AddressID bigint, City string"
    states = [[(1, None)], [(1, "x")], [(1, "x")], [], [(1, "x")]]
    history = empty_history(spark, spark.createDataFrame([], schema), keys, cmp)
    for i, rows in enumerate(states):
        run = F.lit(dt.datetime(2024, 1, i + 1, 2, tzinfo=dt.timezone.utc)).cast("timestamp")
        history = scd2_apply(history, spark.createDataFrame(rows, schema), keys, cmp, run)
        history = spark.createDataFrame(history.collect(), history.schema)
    versions = sorted(history.collect(), key=lambda r: r.dbt_valid_from)
    assert [v.City for v in versions] == [None, "x", "x"]
    assert versions[1].dbt_valid_to.day == 4 and versions[2].dbt_valid_from.day == 5
    assert versions[2].dbt_valid_to is None
    rerun = scd2_apply(history, spark.createDataFrame([(1, "x")], schema), keys, cmp,
                       F.lit(dt.datetime(2024, 1, 5, 2, tzinfo=dt.timezone.utc)).cast("timestamp"))
    assert sorted(rerun.collect(), key=repr) == sorted(history.collect(), key=repr)


def test_touch_without_change_opens_no_version(spark):
    rows = [{"AddressID": 1, "City": "x", "ModifiedDate": ts(1), "ingest_date": day(2), "rowguid": "r"},
            {"AddressID": 1, "City": "x", "ModifiedDate": ts(5), "ingest_date": day(6), "rowguid": "r"}]
    assert scd2_replay(source_df(spark, "address", rows), ["AddressID"], ["City"]).count() == 1


def test_upsert_replaces_matches_and_inserts_new_keys(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string")
    assert sorted(map(tuple, upsert(target, source, ["k"]).collect())) == [(1, "a"), (2, "c"), (3, "d")]


def test_upsert_latest_ignores_batch_order_and_repeats(spark):
    rng = random.Random(5)
    rows = _address_rows(rng, 10, 6)
    full = latest_per_key(source_df(spark, "address", rows), ["AddressID"])
    rng.shuffle(rows)
    batches = [rows[i::3] for i in range(3)]
    table = source_df(spark, "address", batches[0])
    for b in batches[1:] + [batches[0]]:
        table = upsert_latest(table, source_df(spark, "address", b), ["AddressID"])
    assert sorted(table.collect(), key=repr) == sorted(full.collect(), key=repr)


def test_change_feed_applied_to_before_gives_after(spark):
    schema = "k int, v string"
    before = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], schema)
    after = spark.createDataFrame([(2, "b2"), (3, None), (4, "d")], schema)
    feed = change_feed(before, after, ["k"], ["v"])
    kinds = sorted((r._change_type, r.k) for r in feed.collect())
    assert kinds == [("delete", 1), ("insert", 4), ("update_postimage", 2), ("update_preimage", 2)]
    assert sorted(apply_change_feed(before, feed, ["k"], ["v"]).collect()) == sorted(after.collect(), key=repr)


def test_freshness_limits_are_strict(spark):
    as_of = dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc)
    statuses = []
    for hours in (24, 25, 49):
        df = spark.createDataFrame([(as_of - dt.timedelta(hours=hours),)], "ModifiedDate timestamp")
        statuses.append(freshness(df, "t", "2024-01-10 00:00:00").first().status)
    assert statuses == ["pass", "warn", "error"]
    empty = spark.createDataFrame([(None,)], "ModifiedDate timestamp")
    assert freshness(empty, "t", "2024-01-10 00:00:00").first().status == "error"


def test_zorder_keeps_rows_and_narrows_files_per_filter(spark, scratch_dir):
    rng = random.Random(9)
    data = [(i, rng.randint(0, 999), rng.randint(0, 999)) for i in range(4000)]
    df = spark.createDataFrame(data, "id bigint, a bigint, b bigint")
    plain = f"{scratch_dir}/plain"
    df.repartition(8).write.parquet(plain)
    clustered = f"{scratch_dir}/z"
    layout.zorder_rewrite(spark.read.parquet(plain), ["a", "b"], 8, bits=6).write.parquet(clustered)
    z = spark.read.parquet(clustered)
    assert sorted(z.collect(), key=repr) == sorted(df.collect(), key=repr)

    def files_hit(path):
        return spark.read.parquet(path).filter("a < 100").select(F.input_file_name()).distinct().count()

    assert files_hit(clustered) < files_hit(plain)


def test_lenient_casts_turn_bad_values_into_null(spark):
    from stratum.operators.clean import cast_columns, require_not_null

    df = spark.createDataFrame([("1",), ("x",), (None,)], "v string")
    assert [r.v for r in cast_columns(df, {"v": "int"}, lenient=True).collect()] == [1, None, None]
    assert require_not_null(cast_columns(df, {"v": "int"}, lenient=True), ["v"]).count() == 1
    with pytest.raises(Exception):
        cast_columns(df, {"v": "int"}).collect()


def test_history_as_of_each_run_returns_that_days_state(spark):
    from stratum.operators.history import scd2_as_of

    rng = random.Random(11)
    src = source_df(spark, "address", _address_rows(rng, 15, 7))
    keys, cmp = ["AddressID"], ["City", "CountryRegion"]
    history = scd2_replay(src, keys, cmp)
    for d in sorted({r.ingest_date for r in src.select("ingest_date").distinct().collect()}):
        state = latest_per_key(src.filter(F.col("ingest_date") <= F.lit(d)), keys).select(*keys, *cmp)
        as_of = scd2_as_of(history, version_start(F.lit(d), 2)).select(*keys, *cmp)
        assert sorted(as_of.collect(), key=repr) == sorted(state.collect(), key=repr)
    versions = sorted(history.collect(), key=lambda r: (r.AddressID, r.dbt_valid_from))
    for a, b in zip(versions, versions[1:]):
        if a.AddressID == b.AddressID:
            assert a.dbt_valid_to == b.dbt_valid_from


def test_upsert_is_idempotent_and_order_free_for_generated_batches(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    row = st.fixed_dictionaries({
        "AddressID": st.integers(0, 4),
        "City": st.sampled_from(["x", "y", None]),
        "ModifiedDate": st.one_of(st.none(), st.integers(1, 5).map(ts)),
        "ingest_date": st.integers(1, 5).map(day),
        "rowguid": st.just("r"),
    })

    @settings(max_examples=5, deadline=None)
    @given(st.lists(row, min_size=1, max_size=12), st.lists(row, min_size=1, max_size=12))
    def check(first, second):
        a, b = source_df(spark, "address", first), source_df(spark, "address", second)
        ab = upsert_latest(upsert_latest(a.limit(0), a, ["AddressID"]), b, ["AddressID"])
        ba = upsert_latest(upsert_latest(b.limit(0), b, ["AddressID"]), a, ["AddressID"])
        again = upsert_latest(ab, b, ["AddressID"])
        assert sorted(ab.collect(), key=repr) == sorted(ba.collect(), key=repr)
        assert sorted(again.collect(), key=repr) == sorted(ab.collect(), key=repr)

    check()
