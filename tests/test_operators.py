"""Operators on small hand-built rows, odd rows included, against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lodgeflow.operators import (
    check_count_match,
    check_not_null,
    check_unique,
    connected_components,
    dedup_latest,
    history_from_changes,
    interval_report,
    merge_upsert,
    point_in_time_join,
    scd2_check,
)
from lodgeflow.operators.merge import DuplicateSourceKeys
from lodgeflow.operators.ranking import dense_rank_desc

UTC = dt.timezone.utc


def t(day: int, month: int = 1) -> dt.datetime:
    return dt.datetime(2024, month, day, tzinfo=UTC)


def u(value):
    """A collected timestamp (naive, local time) as an aware UTC datetime."""
    return None if value is None else value.astimezone(UTC)


def test_merge_updates_listed_columns_only(spark):
    target = spark.createDataFrame(
        [(1, "a", 10, "x"), (2, "b", 20, "y"), (None, "n", 0, "z")], "k bigint, frozen string, v int, w string"
    )
    source = spark.createDataFrame(
        [(1, "A", None, "X"), (3, "c", 30, "q"), (None, "m", 1, "r")], "k bigint, frozen string, v int, w string"
    )
    out = merge_upsert(target, source, ["k"], ["v", "w"], with_action=True).collect()
    rows = sorted((r.k or -1, r.frozen, r.v, r.w, r._merge_action) for r in out)
    assert rows == [
        (-1, "m", 1, "r", "insert"),
        (-1, "n", 0, "z", "keep"),
        (1, "a", None, "X", "update"),
        (2, "b", 20, "y", "keep"),
        (3, "c", 30, "q", "insert"),
    ]


def test_merge_into_nothing_inserts_all(spark):
    source = spark.createDataFrame([(1, 5)], "k bigint, v int")
    assert merge_upsert(None, source, ["k"], ["v"]).count() == 1


def test_merge_validate_rejects_repeated_source_keys(spark):
    target = spark.createDataFrame([(1, 1)], "k bigint, v int")
    source = spark.createDataFrame([(2, 1), (2, 2)], "k bigint, v int")
    with pytest.raises(DuplicateSourceKeys):
        merge_upsert(target, source, ["k"], ["v"], validate=True)


def test_dedup_latest_is_deterministic_with_nulls(spark):
    rows = [(1, t(1), "a"), (1, t(2), None), (1, t(2), "b"), (1, None, "z"), (None, t(1), "n"), (None, t(3), "m")]
    df = spark.createDataFrame(rows, "k bigint, ts timestamp, v string")
    out = {r.k: r.v for r in dedup_latest(df, ["k"], ["ts", "v"]).collect()}
    assert out == {1: "b", None: "m"}


def scd(history, rows, run_at, spark, check=("v",)):
    src = spark.createDataFrame(rows, "k bigint, v string, u string")
    return scd2_check(history, src, "k", list(check), run_at).cache()


def test_scd2_transitions(spark):
    h1 = scd(None, [(1, "a", "p"), (2, "b", "p"), (None, "x", "p")], t(1), spark)
    assert h1.count() == 2
    h2 = scd(h1, [(1, "a", "CHANGED"), (2, "B", "p")], t(2), spark)
    rows = sorted((r.k, r.v, r.u, u(r.dbt_valid_from), u(r.dbt_valid_to)) for r in h2.collect())
    assert rows == [
        (1, "a", "p", t(1), None),
        (2, "B", "p", t(2), None),
        (2, "b", "p", t(1), t(2)),
    ]
    h3 = scd(h2, [(2, "B", "p")], t(3), spark)
    closed = {(r.k, u(r.dbt_valid_from)): u(r.dbt_valid_to) for r in h3.collect()}
    assert closed[(1, t(1))] == t(3)
    h4 = scd(h3, [(1, "a", "p"), (2, "B", "p")], t(4), spark)
    back = sorted((u(r.dbt_valid_from), u(r.dbt_valid_to)) for r in h4.where("k = 1").collect())
    assert back == [(t(1), t(3)), (t(4), None)]


def test_scd2_null_equals_null(spark):
    h1 = scd(None, [(1, None, "p")], t(1), spark)
    h2 = scd(h1, [(1, None, "q")], t(2), spark)
    assert h2.count() == 1
    h3 = scd(h2, [(1, "now", "q")], t(3), spark)
    assert h3.count() == 2


def _brute_history(rows, attrs):
    by_key = {}
    for r in rows:
        if r["k"] is None or r["ts"] is None:
            continue
        by_key.setdefault(r["k"], []).append(r)
    out = []
    for k, items in by_key.items():
        best = {}
        for r in items:
            cur = best.get(r["ts"])
            key = tuple((x is not None, x) for x in (r[a] for a in attrs))
            if cur is None or key > tuple((x is not None, x) for x in (cur[a] for a in attrs)):
                best[r["ts"]] = r
        versions = []
        for ts in sorted(best):
            r = best[ts]
            if not versions or any(versions[-1][a] != r[a] for a in attrs):
                versions.append(dict(r))
        for i, v in enumerate(versions):
            nxt = versions[i + 1]["ts"] if i + 1 < len(versions) else None
            out.append((k, *(v[a] for a in attrs), v["ts"], nxt))
    return sorted(out, key=repr)


def test_history_from_changes_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for _ in range(400):
        rows.append(
            {
                "k": rnd.choice([1, 2, 3, 4, None]),
                "ts": rnd.choice([t(d) for d in range(1, 8)] + [None]),
                "a": rnd.choice(["x", "y", None]),
                "b": rnd.choice([1, 2, None]),
            }
        )
    df = spark.createDataFrame([(r["k"], r["ts"], r["a"], r["b"]) for r in rows], "k bigint, ts timestamp, a string, b int")
    got = history_from_changes(df, "k", ["a", "b"], ts="ts").collect()
    got = sorted(((r.k, r.a, r.b, u(r.valid_from), u(r.valid_to)) for r in got), key=repr)
    assert got == _brute_history(rows, ["a", "b"])


def test_point_in_time_join_bounds(spark):
    dim = spark.createDataFrame(
        [(10, "v1", t(10), t(20)), (10, "v2", t(20), None), (11, "w", t(5), None)],
        "id bigint, name string, f timestamp, e timestamp",
    )
    facts = spark.createDataFrame(
        [(1, 10, dt.date(2024, 1, 10)), (2, 10, dt.date(2024, 1, 20)), (3, 10, dt.date(2024, 1, 9)),
         (4, 99, dt.date(2024, 1, 9)), (5, None, dt.date(2024, 1, 9)), (6, 11, None)],
        "b bigint, id bigint, d date",
    )
    out = point_in_time_join(facts, dim, "id", "id", F.col("d").cast("timestamp"), "f", "e", {"name": "name"})
    got = {r.b: r.name for r in out.collect()}
    assert got == {1: "v1", 2: "v2", 3: None, 4: None, 5: None, 6: None}


def test_interval_report_counts_overlaps_without_pairs(spark):
    rows = [
        (1, t(1), t(5)), (1, t(3), t(8)), (1, t(4), None),  # three mutually overlapping
        (2, t(1), t(2)), (2, t(2), None),                     # touching, not overlapping
        (3, t(5), t(5)),                                      # empty interval
        (4, t(1), None), (4, t(9), None),                     # two open versions
    ]
    df = spark.createDataFrame(rows, "k bigint, s timestamp, e timestamp")
    r = interval_report(df, "k", "s", "e").first()
    assert (r.versions, r.distinct_keys, r.open_versions) == (8, 4, 4)
    assert r.keys_with_several_open == 1
    assert r.overlapping_pairs == 3 + 1
    assert r.empty_intervals == 1


def test_connected_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(rnd.randint(1, 60), rnd.randint(1, 60)) for _ in range(50)] + [(7, None)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None or a == b:
            continue
        parent[find(a)] = find(b)
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    expected = {n: min(g) for g in groups.values() for n in g}
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == expected


def test_checks_find_seeded_faults(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (2,)], "k bigint")
    assert check_not_null(df, "k").count() == 1
    assert [(r.k, r["count"]) for r in check_unique(df, "k").collect()] == [(1, 2)]
    other = spark.createDataFrame([(1,)], "k bigint")
    r = check_count_match(df, other).first()
    assert (r.source_count, r.bronze_count, r.difference) == (4, 1, 3)
    assert check_count_match(df, df).count() == 0


def test_dense_rank_matches_brute_force(spark):
    rnd = random.Random(11)
    values = [rnd.choice([None, *range(40)]) for _ in range(300)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r.id: r.rank for r in dense_rank_desc(df, "v", "rank", partitions=5).collect()}
    distinct = sorted({v for v in values if v is not None}, reverse=True)
    position = {v: i + 1 for i, v in enumerate(distinct)}
    expected = {i: position.get(v, len(distinct) + 1) for i, v in enumerate(values)}
    assert got == expected
