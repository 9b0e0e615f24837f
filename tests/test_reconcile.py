"""Lost, added and changed rows are named with their counts; equal tables give none."""

from __future__ import annotations

import re

from paddock.plans.compaction import CAR_SETUP, LAPS, run_all
from paddock.plans.reconcile import reconcile_tables, row_differences
from paddock.sinks.tables import Target

SCHEMA = "part int, a double, b string"


def test_multisets_with_nulls_nan_and_repeats(spark):
    nan = float("nan")
    expected = [(1, nan, None), (1, nan, None), (1, 0.0, "x"), (2, None, "y"), (None, 1.0, "z"), (3, None, "1"), (4, 5.0, "same")]
    stored = [(1, nan, None), (1, -0.0, "x"), (2, None, "y"), (2, None, "y"), (None, 2.0, "z"), (3, 1.0, None), (4, 5.0, "same")]
    rows = row_differences(spark.createDataFrame(expected, SCHEMA), spark.createDataFrame(stored, SCHEMA), ("part",)).collect()
    assert sorted(map(repr, map(tuple, rows))) == sorted(
        map(repr, [(1, nan, None, "lost", 1), (2, None, "y", "added", 1), (None, 1.0, "z", "lost", 1), (None, 2.0, "z", "added", 1), (3, None, "1", "lost", 1), (3, 1.0, None, "added", 1)])
    )


def test_only_rows_of_differing_days_are_shuffled(spark, tmp_path):
    days = [(2024, 9, 1), (2024, 9, 2), (2024, 10, 2), (2024, 9, None), (None, None, None)]
    rows = [(i, *day) for i in range(3) for day in days]
    schema = "a int, year int, month int, day int"
    spark.createDataFrame([*rows, (9, 2024, 9, None), (9, 2024, 9, 31)], schema).write.partitionBy("year", "month", "day").parquet(str(tmp_path / "stored"))
    stored = spark.read.schema(schema).parquet(str(tmp_path / "stored")).select("a", "year", "month", "day")
    date = ("year", "month", "day")
    found = row_differences(spark.createDataFrame([*rows, (8, 2024, 9, 2)], schema), stored, date, date)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and re.search(r"PartitionFilters: \[[^\]]*day", plan)
    assert {tuple(r) for r in found.collect()} == {(9, 2024, 9, None, "added", 1), (9, 2024, 9, 31, "added", 1), (8, 2024, 9, 2, "lost", 1)}
    same = row_differences(stored, stored, date, date)
    assert same.collect() == []


def test_undamaged_tables_give_no_rows_and_a_missing_one_all(spark, sf0001, tmp_path):
    targets = {spec.name: Target(path=str(tmp_path / spec.name)) for spec in (LAPS, CAR_SETUP)}
    run_all(spark, sf0001, targets, specs=(LAPS, CAR_SETUP))
    assert reconcile_tables(spark, sf0001, targets).collect() == []
    missing = reconcile_tables(spark, sf0001, {"laps": Target(path=str(tmp_path / "nothing"))})
    assert missing.where("change = 'lost'").agg({"rows": "sum"}).first()[0] == spark.read.parquet(targets["laps"].path).count()
