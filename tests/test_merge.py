"""The upsert by record id rewrites only what a batch changes."""

from __future__ import annotations

import os

from spanwatch.plans import merge

SCHEMA = "record_id long, a double, b double"


def files(path: str) -> dict[str, set[str]]:
    return {d: {f for f in os.listdir(f"{path}/{d}") if f.endswith(".parquet")} for d in os.listdir(path) if d.startswith(merge.BUCKET)}


def test_only_buckets_with_new_or_changed_rows_are_rewritten(spark, tmp_path):
    path = str(tmp_path / "clean")
    merge.create_table(spark.createDataFrame([(i, float(i), None) for i in range(200)], SCHEMA), path, buckets=8)
    first = files(path)
    same = spark.createDataFrame([(i, float(i), None) for i in range(50)], SCHEMA)
    merge.merge(spark, path, same, buckets=8)
    assert files(path) == first

    moved = same.unionByName(spark.createDataFrame([(60, None, 60.0)], SCHEMA))  # the value changed its column
    for _ in range(2):
        table = merge.merge(spark, path, moved, buckets=8)
        now = files(path)
        assert sum(now[d] != first[d] for d in first) == 1
    rows = {r.record_id: (r.a, r.b) for r in table.collect()}
    assert rows == {i: (float(i), None) for i in range(200)} | {60: (None, 60.0)}
    assert table.count() == 200

    table = merge.merge(spark, path, spark.createDataFrame([(1000, 1.0, 2.0)], SCHEMA), buckets=8)
    assert table.count() == 201
