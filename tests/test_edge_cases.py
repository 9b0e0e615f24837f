"""Hand-built edge cases for the operators and the incremental runner.

Rows are made up for the tests: one session and one day unless stated, with
``t`` the sessionTime and ``f`` the frameIdentifier.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paddock.functions.arrays import wheel_columns
from paddock.functions.dates import date_from_parts, day_equals, day_range
from paddock.functions.names import canonical_name, canonical_name_py
from paddock.plans import compaction as C
from paddock.schemas import RAW_SCHEMAS, SETUP_VALUES
from paddock.sinks.tables import Target, append_days, last_stored_day


def raw(spark, stream, rows, cols):
    """A raw packet frame with the declared schema; columns not given are NULL."""
    schema = RAW_SCHEMAS[stream]
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    ddl = ", ".join(f"{c} {types[c]}" for c in cols)
    df = spark.createDataFrame(rows, ddl)
    return df.select(*[F.col(c) if c in cols else F.lit(None).cast(types[c]).alias(c) for c in types])


def test_day_filter_needs_all_three_parts(spark):
    rows = [(2024, 9, 19), (2024, 9, 20), (2024, 10, 19), (2023, 9, 19), (2024, 9, None)]
    df = spark.createDataFrame(rows, "year int, month int, day int")
    assert df.where(day_equals(dt.date(2024, 9, 19))).collect() == [(2024, 9, 19)]


def test_text_date_parts_match_the_day(spark):
    df = spark.createDataFrame([("2024", "09", "19")], "year string, month string, day string")
    assert df.where(day_equals(dt.date(2024, 9, 19))).count() == 1
    assert df.select(date_from_parts()).first()[0] == dt.date(2024, 9, 19)


def test_flatten_pads_short_and_ignores_extra_elements(spark):
    rows = [([1.0, 2.0, 3.0, 4.0],), ([1.0, 2.0],), ([1.0, 2.0, 3.0, 4.0, 5.0],), ([],), (None,)]
    df = spark.createDataFrame(rows, "a array<double>")
    out = df.select(*wheel_columns(["a"])).collect()
    assert [tuple(r) for r in out] == [
        (1.0, 2.0, 3.0, 4.0), (1.0, 2.0, None, None), (1.0, 2.0, 3.0, 4.0),
        (None, None, None, None), (None, None, None, None),
    ]


def _setups(spark, rows):
    cols = ["packetId", "sessionUID", "sessionTime", "frameIdentifier", "frontWing", "fuelLoad", "year", "month", "day"]
    return raw(spark, "car_setups", rows, cols)


def test_setup_returning_to_earlier_value_is_a_distinct(spark):
    df = _setups(spark, [(5, 1, 1.0, 1, 5, 20.0, 2024, 9, 19), (5, 1, 2.0, 2, 5, 20.0, 2024, 9, 19),
                         (5, 1, 3.0, 3, 6, 20.0, 2024, 9, 19), (5, 1, 4.0, 4, 5, 20.0, 2024, 9, 19)])
    out = C.car_setup_transform({"car_setups": df}).orderBy("sessionTime").select("sessionTime").collect()
    assert [r[0] for r in out] == [1.0, 3.0]


def test_setup_tie_keeps_least_frame(spark):
    df = _setups(spark, [(5, 1, 1.0, 9, 5, 20.0, 2024, 9, 19), (5, 1, 1.0, 8, 5, 20.0, 2024, 9, 19)])
    assert C.car_setup_transform({"car_setups": df}).select("frameIdentifier").collect() == [(8,)]


def test_same_setup_on_two_days_gives_two_rows(spark):
    df = _setups(spark, [(5, 1, 1.0, 1, 5, 20.0, 2024, 9, 19), (5, 1, 2.0, 2, 5, 20.0, 2024, 9, 20)])
    assert C.car_setup_transform({"car_setups": df}).count() == 2


def test_float_keys_treat_signed_zero_and_nan_as_equal(spark):
    loads = [0.0, -0.0, float("nan"), float("nan"), None, None]
    df = _setups(spark, [(5, 1, float(i), i, 5, v, 2024, 9, 19) for i, v in enumerate(loads)])
    assert C.car_setup_transform({"car_setups": df}).count() == 3


def _sessions(spark, rows):
    cols = ["packetId", "sessionUID", "sessionTime", "frameIdentifier", "trackTemperature", "airTemperature",
            "year", "month", "day"]
    return raw(spark, "session_packets", rows, cols)


def _people(spark, rows):
    cols = ["packetId", "sessionUID", "sessionTime", "frameIdentifier", "name", "teamId", "year", "month", "day"]
    return raw(spark, "participants", rows, cols)


def test_columnwise_max_and_first_participant_keeps_null(spark):
    s = _sessions(spark, [(1, 1, 1.0, 1, 30, 25, 2024, 9, 19), (1, 1, 2.0, 2, 35, 20, 2024, 9, 19),
                          (1, 1, 3.0, 3, None, 22, 2024, 9, 19)])
    p = _people(spark, [(4, 1, 1.0, 1, None, 3, 2024, 9, 19), (4, 1, 2.0, 2, "b", 4, 2024, 9, 19)])
    row = C.session_transform({"session_packets": s, "participants": p}).first()
    assert (row["trackTemperature"], row["airTemperature"]) == (35, 25)
    assert (row["name"], row["teamId"]) == (None, 3)


def test_inner_join_drops_unmatched_and_null_sessions(spark):
    s = _sessions(spark, [(1, 1, 1.0, 1, 30, 25, 2024, 9, 19), (1, 2, 1.0, 1, 30, 25, 2024, 9, 19),
                          (1, None, 1.0, 1, 30, 25, 2024, 9, 19)])
    p = _people(spark, [(4, 1, 1.0, 1, "a", 3, 2024, 9, 19), (4, 3, 1.0, 1, "c", 3, 2024, 9, 19),
                        (4, None, 1.0, 1, "n", 3, 2024, 9, 19)])
    out = C.session_transform({"session_packets": s, "participants": p}).select("sessionUID").collect()
    assert out == [(1,)]


def test_session_over_midnight_keeps_days_apart(spark):
    s = _sessions(spark, [(1, 1, 1.0, 1, 30, 25, 2024, 9, 19), (1, 1, 9.0, 9, 40, 35, 2024, 9, 20)])
    p = _people(spark, [(4, 1, 1.0, 1, "a", 3, 2024, 9, 19)])
    out = C.session_transform({"session_packets": s, "participants": p}).collect()
    assert len(out) == 1 and out[0]["day"] == 19 and out[0]["trackTemperature"] == 30


def test_impossible_or_null_date_parts_give_null(spark):
    df = spark.createDataFrame([(2024, 2, 30), (2024, None, 5), (2024, 9, 31), (2024, 9, 0)], "y int, m int, d int")
    assert [r[0] for r in df.select(date_from_parts("y", "m", "d")).collect()] == [None] * 4


# --- the runner against real files -------------------------------------------------


def _telemetry_rows(days, per_day=3, session=1, ingest_lag=0):
    rows = []
    for d in days:
        for i in range(per_day):
            t = float(i * 10 + d.day)
            ingest = dt.datetime.combine(d + dt.timedelta(days=ingest_lag), dt.time(12))
            rows.append((6, session, t, d.day * 100 + i, 200 + i, d.year, d.month, d.day, ingest))
    return rows


TEL_COLS = ["packetId", "sessionUID", "sessionTime", "frameIdentifier", "speed", "year", "month", "day", "ingestTime"]


def _write_source(spark, rows, folder, partitions=1):
    raw(spark, "car_telemetry", rows, TEL_COLS).repartition(partitions).write.mode("overwrite").parquet(
        os.path.join(folder, "car_telemetry.parquet")
    )


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_resume_after_last_stored_day(spark, workdir):
    target = Target(path=os.path.join(workdir, "t"))
    days = [dt.date(2024, 9, 30), dt.date(2024, 10, 1)]
    append_days(raw(spark, "car_telemetry", _telemetry_rows(days), TEL_COLS).select(*C.TELEMETRY_COLUMNS), target)
    assert C.resume_day(spark, target) == dt.date(2024, 10, 2)


def test_first_run_when_target_missing_or_empty(spark, workdir):
    missing = Target(path=os.path.join(workdir, "none"))
    assert C.resume_day(spark, missing) == C.DEFAULT_START
    empty = Target(path=os.path.join(workdir, "empty"))
    append_days(raw(spark, "car_telemetry", [], TEL_COLS).select(*C.TELEMETRY_COLUMNS), empty)
    assert C.resume_day(spark, empty) == C.DEFAULT_START


def test_up_to_date_target_late_rows_and_trailing_empty_day(spark, workdir):
    src = os.path.join(workdir, "src")
    days = [dt.date(2024, 9, 19), dt.date(2024, 9, 20)]
    _write_source(spark, _telemetry_rows(days), src)
    target = Target(path=os.path.join(workdir, "t"))
    first = C.run_incremental(spark, C.TELEMETRY, src, target, as_of=dt.date(2024, 9, 22))
    assert first.committed == [(dt.date(2024, 9, 19), dt.date(2024, 9, 21))]
    assert last_stored_day(spark, target) == dt.date(2024, 9, 20)
    # The target already ends on the day before as_of: nothing to do.
    assert C.run_incremental(spark, C.TELEMETRY, src, target, as_of=dt.date(2024, 9, 21)).committed == []
    # Late rows for day 19 arrive, and day 21 (empty at the last run) now has rows.
    late = _telemetry_rows([dt.date(2024, 9, 19)], session=2) + _telemetry_rows([dt.date(2024, 9, 21)], session=3)
    _write_source(spark, _telemetry_rows(days) + late, src)
    C.run_incremental(spark, C.TELEMETRY, src, target, as_of=dt.date(2024, 9, 22))
    stored = spark.read.parquet(target.path)
    assert stored.where("day = 19 AND sessionUID = 2").count() == 0
    assert stored.where("day = 21 AND sessionUID = 3").count() == 3


def test_compaction_writes_ordered_day_files(spark, workdir):
    src = os.path.join(workdir, "src")
    days = [dt.date(2024, 9, 19), dt.date(2024, 9, 20), dt.date(2024, 9, 21)]
    rows = _telemetry_rows(days, per_day=40)
    raw(spark, "car_telemetry", rows, TEL_COLS).orderBy(F.rand(3)).repartition(60).write.parquet(
        os.path.join(src, "car_telemetry.parquet")
    )
    target = Target(path=os.path.join(workdir, "t"))
    C.run_incremental(spark, C.TELEMETRY, src, target, as_of=dt.date(2024, 9, 22))
    files = glob.glob(os.path.join(target.path, "year=*", "month=*", "day=*", "*.parquet"))
    folders = {os.path.dirname(f) for f in files}
    assert len(folders) == 3
    for f in files:
        t = pq.read_table(f, columns=["sessionTime"]).column(0).to_pylist()
        assert t == sorted(t)
    assert spark.read.parquet(target.path).count() == len(rows)


# --- laws ------------------------------------------------------------------------------


def test_range_load_equals_single_day_loads_and_rerun_adds_nothing(spark, workdir, sf0001):
    one = Target(path=os.path.join(workdir, "one"))
    daily = Target(path=os.path.join(workdir, "daily"))
    C.run_incremental(spark, C.SESSION, sf0001, one, as_of=C.DEFAULT_AS_OF)
    C.run_incremental(spark, C.SESSION, sf0001, daily, as_of=C.DEFAULT_AS_OF, days_per_commit=1)
    C.run_incremental(spark, C.SESSION, sf0001, daily, as_of=C.DEFAULT_AS_OF)
    a = spark.read.parquet(one.path).select(*C.SESSION.columns)
    b = spark.read.parquet(daily.path).select(*C.SESSION.columns)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_result_does_not_depend_on_input_partitioning(spark, sf0001):
    frames = {"car_setups": spark.read.schema(RAW_SCHEMAS["car_setups"]).parquet(f"{sf0001}/car_setups.parquet")}
    a = C.car_setup_transform(frames)
    b = C.car_setup_transform({"car_setups": frames["car_setups"].repartition(7).orderBy(F.rand(1))})
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_day_range_filter_reaches_the_scan(spark, sf0001):
    df = spark.read.schema(RAW_SCHEMAS["car_telemetry"]).parquet(f"{sf0001}/car_telemetry.parquet")
    plan = df.where(day_range(dt.date(2024, 9, 19), dt.date(2024, 9, 30))).select("speed")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(year)" in plan and "GreaterThanOrEqual(year,2024)" in plan
    assert "ReadSchema: struct<speed:int,year:int,month:int,day:int>" in plan


def test_compaction_plans_run_without_python(spark, sf0001):
    for spec in C.ALL_COMPACTIONS:
        df = C.load_days(spark, spec, sf0001, dt.date(2024, 9, 19), dt.date(2024, 11, 7))
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_canonical_names(spark):
    # Made-up names with padding, odd spacing and case.
    names = ["Zoë  Müller\x00\x00", "  zoë müller ", "ZOË MÜLLER", "Straße", "\x00\x00", None]
    out = spark.createDataFrame([(n,) for n in names], "n string").select(canonical_name("n")).collect()
    got = [r[0] for r in out]
    assert got == [canonical_name_py(n) for n in names]
    assert got[0] == got[1] == got[2] == "zoë müller"
    assert got[3] == "strasse" and got[4] is None and got[5] is None
    assert all(canonical_name_py(g) == g for g in got if g)


def test_setup_values_are_the_twenty_two_payload_columns():
    assert len(SETUP_VALUES) == 22


def test_missing_declared_column_fails_loudly(spark, workdir):
    from paddock.sources.packets import MissingColumnsError, read_packets

    folder = os.path.join(workdir, "src")
    raw(spark, "car_telemetry", _telemetry_rows([dt.date(2024, 9, 19)]), TEL_COLS).drop("engineRPM").write.parquet(
        os.path.join(folder, "car_telemetry.parquet")
    )
    with pytest.raises(MissingColumnsError, match="engineRPM"):
        read_packets(spark, folder, "car_telemetry")


def test_number_within_chunks_matches_a_plain_window(spark):
    from pyspark.sql import Window

    from paddock.operators.ordered import number_within

    rows = [(s, float(t)) for s in (1, 2) for t in range(0, 5000, 7)] + [(3, 5.0)]
    df = spark.createDataFrame(rows, "s int, t double")
    got = number_within(df, ["s"], ["t"], F.floor(F.col("t") / 600), "n")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("s").orderBy("t")))
    assert got.exceptAll(want.select(*got.columns)).count() == 0 and got.count() == want.count()


def test_compacted_files_each_hold_one_day_in_order(spark, sf001):
    layout = C.compacted_file_layout(spark, sf001).toPandas()
    compacted = spark.read.parquet(f"{sf001}/car_telemetry.parquet").where(
        day_range(C.DEFAULT_START, C.DEFAULT_AS_OF - dt.timedelta(days=1))
    ).count()
    assert layout.rows.sum() == compacted
    assert (layout.days == 1).all() and layout.sorted.all()
    assert (layout.first_session_time <= layout.last_session_time).all()


def test_packet_type_folders_keep_the_packet_id(spark, workdir, sf0001):
    from paddock.sources.packets import read_packets

    src = os.path.join(workdir, "topics")
    tel = spark.read.parquet(f"{sf0001}/car_telemetry.parquet")
    # The sink connector's layout: one packetId=N folder per type, packetId only in the folder name.
    tel.drop("packetId").write.parquet(os.path.join(src, "packetId=6"))
    back = read_packets(spark, src, "car_telemetry")
    assert back.columns == [f.name for f in RAW_SCHEMAS["car_telemetry"].fields]
    assert back.where(F.col("packetId") != 6).count() == 0 and back.count() == tel.count()


def test_results_do_not_depend_on_ansi_mode(spark, odd):
    from paddock.plans import days as D
    from paddock.plans import laps as L
    from paddock.plans import telemetry as Tm

    jobs = [
        lambda: C.load_days(spark, C.MOTION, odd, C.DEFAULT_START, C.DEFAULT_AS_OF),
        lambda: D.event_dates_from_parts(spark, odd),
        lambda: L.completed_laps(spark, odd),
        lambda: Tm.driving_style_summary(spark, odd),
    ]
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = {}
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results[mode] = [sorted(map(repr, job().collect())) for job in jobs]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert results["true"] == results["false"]


def test_one_failing_compaction_keeps_the_others_commits(spark, workdir, sf0001):
    def broken(frames):
        raise RuntimeError("transform failed")

    failing = C.Compaction("broken", ("lap_data",), broken, C.LAPS_COLUMNS)
    targets = {
        "telemetry": Target(path=os.path.join(workdir, "telemetry")),
        "broken": Target(path=os.path.join(workdir, "broken")),
    }
    with pytest.raises(C.CompactionFailed) as err:
        C.run_all(spark, sf0001, targets, specs=(C.TELEMETRY, failing))
    assert set(err.value.errors) == {"broken"}
    assert err.value.results["telemetry"].committed
    assert spark.read.parquet(targets["telemetry"].path).count() > 0


def test_catalog_target_resumes_from_listed_partitions(spark, workdir, sf0001):
    import uuid

    name = f"telemetry_{uuid.uuid4().hex[:8]}"
    target = Target(table=name)
    C.run_incremental(spark, C.TELEMETRY, sf0001, target, as_of=dt.date(2024, 10, 1))
    assert last_stored_day(spark, target) == spark.table(name).select(
        F.max(date_from_parts())
    ).first()[0]
    first = spark.table(name).count()
    C.run_incremental(spark, C.TELEMETRY, sf0001, target, as_of=dt.date(2024, 10, 1))
    assert spark.table(name).count() == first
    # A later run appends the following days to the existing table.
    C.run_incremental(spark, C.TELEMETRY, sf0001, target, as_of=C.DEFAULT_AS_OF)
    full = spark.read.parquet(f"{sf0001}/car_telemetry.parquet").where(
        day_range(C.DEFAULT_START, C.DEFAULT_AS_OF - dt.timedelta(days=1))
    )
    stored = spark.table(name).select(*C.TELEMETRY_COLUMNS)
    assert stored.exceptAll(full.select(*C.TELEMETRY_COLUMNS)).count() == 0 and stored.count() == full.count()


def test_command_line_compacts_and_resumes(spark, workdir, sf0001, capsys):
    from paddock.__main__ import main

    args = ["compact", "--source", sf0001, "--target-root", os.path.join(workdir, "out"),
            "--as-of", "2024-11-08", "--days-per-commit", "10"]
    assert main(args, spark=spark) == 0
    printed = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert {p[0] for p in printed} == {"telemetry", "laps", "motion", "car_setup", "session"}
    stored = spark.read.parquet(os.path.join(workdir, "out", "telemetry")).count()
    assert stored == sum(int(p[2]) for p in printed if p[0] == "telemetry")
    # A second run on the same day finds nothing to load.
    assert main(args, spark=spark) == 0
    assert capsys.readouterr().out == ""


def test_rebuilding_days_of_a_catalog_table_replaces_only_those_days(spark, sf0001):
    import uuid

    from paddock.plans.reloads import recompute_days

    name = f"laps_{uuid.uuid4().hex[:8]}"
    target = Target(table=name)
    C.run_incremental(spark, C.LAPS, sf0001, target, as_of=C.DEFAULT_AS_OF)
    before = spark.table(name).select(*C.LAPS_COLUMNS)
    snapshot = before.collect()
    days = [dt.date(2024, 9, 28), dt.date(2024, 9, 29)]
    recompute_days(spark, C.LAPS, sf0001, target, days)
    recompute_days(spark, C.LAPS, sf0001, target, days)
    after = spark.table(name).select(*C.LAPS_COLUMNS)
    expected = spark.createDataFrame(snapshot, before.schema)
    assert after.count() == expected.count() and after.exceptAll(expected).count() == 0


def test_command_line_reports_a_failed_stream_and_keeps_the_others(spark, workdir, sf0001, capsys):
    import shutil

    from paddock.__main__ import main

    src = os.path.join(workdir, "raw")
    os.makedirs(src)
    # A source folder that lacks the lap stream.
    for stream in ("car_telemetry", "car_motion", "car_setups", "session_packets", "participants"):
        shutil.copy(f"{sf0001}/{stream}.parquet", os.path.join(src, f"{stream}.parquet"))
    out = os.path.join(workdir, "out")
    status = main(["compact", "--source", src, "--target-root", out, "--as-of", "2024-11-08"], spark=spark)
    captured = capsys.readouterr()
    assert status == 1 and "laps: failed" in captured.err
    assert {line.split("\t")[0] for line in captured.out.splitlines()} == {"telemetry", "motion", "car_setup", "session"}
