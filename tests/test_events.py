# Every row in this module (chat turns, e-mails, keys, corrupted bytes, truncated JSON) is made up for the test.
import datetime as dt

import pytest

from helpers import rows
from oracle import assert_matches
from rillet.operators import events as ev
from rillet.plans import events as plans

SCHEMA = ("object_key string, line_no long, event_type string, event_timestamp string, "
          "user_ref string, client string, landed_at timestamp")
LANDED = dt.datetime(2026, 5, 3, 12, 0, 0)


def _events(spark, data):
    return spark.createDataFrame([("k", i + 1, t, ts, "u-1", "web", LANDED) for i, (t, ts) in enumerate(data)],
                                 SCHEMA)


def test_categories_are_first_case_sensitive_match(spark):
    df = _events(spark, [("login_error", "2026-05-01T00:00:00Z"), ("upload_error", "2026-05-01T00:00:00Z"),
                         ("LOGIN", "2026-05-01T00:00:00Z"), ("logout", "2026-05-01T00:00:00Z"),
                         ("lögin", "2026-05-01T00:00:00Z"), ("", "2026-05-01T00:00:00Z"),
                         ("file_download", "2026-05-01T00:00:00Z"), ("error", "2026-05-01T00:00:00Z"),
                         (None, "2026-05-01T00:00:00Z")])
    got = rows(ev.curate_events(df), "event_type", "event_category")
    assert got == sorted([("login_error", "authentication"), ("upload_error", "data_operation"),
                          ("LOGIN", "other"), ("logout", "other"), ("lögin", "other"), ("", "other"),
                          ("file_download", "data_operation"), ("error", "system")], key=repr)


@pytest.mark.parametrize("text, expected", [
    ("2026-05-01T23:30:00Z", (2026, 5, 1)),
    ("2026-01-31T23:30:00-02:00", (2026, 2, 1)),
    ("2026-03-01T00:30:00+02:00", (2026, 2, 28)),
    ("2026-05-01 10:00:00", (2026, 5, 1)),
    ("2026-05-01T10:00Z", (2026, 5, 1)),
    ("2026-05-01T10:00:00.123456789Z", (2026, 5, 1)),
    ("2026-05-01", (2026, 5, 1)),
    ("2026-02-30T00:00:00Z", (None, None, None)),
    ("junk", (None, None, None)),
    ("1767225600", (None, None, None)),
    ("2026/05/01 10:00", (None, None, None)),
    ("", (None, None, None)),
    (None, (None, None, None)),
])
def test_timestamps_parse_strictly_in_utc(spark, text, expected):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = ev.add_date_parts(_events(spark, [("login", text)])).select(*ev.DATE_PARTS).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(got) == expected


def test_untyped_rows_dropped_but_bad_timestamps_kept(spark):
    df = _events(spark, [(None, "2026-05-01T00:00:00Z"), ("login", "junk"), ("  ", "2026-05-01T00:00:00Z")])
    got = rows(ev.curate_events(df), "event_type", "event_year")
    assert got == sorted([("login", None), ("  ", 2026)], key=repr)


def test_batch_lake_is_partitioned_and_appends(spark, small_dir, tmp_path):
    from rillet.sources.sinks import write_partitioned_events
    curated = ev.curate_events(plans._events(spark, small_dir))
    lake = str(tmp_path / "lake")
    write_partitioned_events(curated, lake)
    write_partitioned_events(curated, lake)
    back = plans.read_lake(spark, lake)
    assert back.count() == 2 * curated.count()
    parts = {p.name for p in (tmp_path / "lake").iterdir() if p.is_dir()}
    assert any(p.startswith("event_year=2026") for p in parts)
    assert "event_year=__HIVE_DEFAULT_PARTITION__" in parts or curated.where("event_year is null").count() == 0


def test_merge_is_idempotent_and_picks_latest(spark, tmp_path):
    older = dt.datetime(2026, 5, 1)
    df = spark.createDataFrame([
        ("k", 1, "login", "2026-05-01T00:00:00Z", "u-1", None, older),
        ("k", 1, "logout", "2026-05-01T00:00:00Z", "u-1", None, LANDED),
        ("k", 2, "a", "t", None, None, LANDED),
        ("k", 2, "b", "t", None, None, LANDED),
        ("k", 2, "b", "t", None, None, LANDED),
    ], SCHEMA)
    table = plans.curated_events_table(spark, str(tmp_path / "t"))
    table.merge(ev.curate_events(df))
    first = rows(table.read(), "object_key", "line_no", "event_type")
    table.merge(ev.curate_events(df))
    assert rows(table.read(), "object_key", "line_no", "event_type") == first
    assert first == [("k", 1, "logout"), ("k", 2, "b")]


@pytest.mark.parametrize("name", ["daily_event_category_counts", "event_file_quality",
                                  "top_event_types_per_day", "late_event_arrivals"])
def test_reports_match_duckdb_sql(spark, small_dir, name):
    sql = getattr(plans, name.upper() + "_SQL")
    assert_matches(getattr(plans, name)(spark, small_dir), small_dir, sql)


def test_sessions_match_brute_force_across_slot_edges(spark):
    import random

    pick = random.Random(7)
    start = dt.datetime(2026, 5, 1, 23, 0)
    times = sorted({start + dt.timedelta(seconds=pick.choice([1, 599, 900, 1799, 1800, 1801, 3600]) * k) for k in range(60)})
    data = [("u", t) for t in times] + [("v", start), ("v", start + dt.timedelta(minutes=30)), ("w", start), ("w", start + dt.timedelta(minutes=30, seconds=1))]
    rows_ = [("k", n, "error" if n % 3 else "file_upload", t.isoformat(), u, None, LANDED) for n, (u, t) in enumerate(data)]
    odd = [("k", 1, None, start.isoformat(), "u", None, LANDED), ("k", 2, "x", "junk", "u", None, LANDED), ("k", 3, "x", start.isoformat(), None, None, LANDED)]
    expected = []
    for _, _, kind, t, u, *_ in rows_:
        t = dt.datetime.fromisoformat(t)
        if not expected or expected[-1][0] != u or t - expected[-1][2] > dt.timedelta(minutes=30):
            expected.append([u, t, t, 0, 0, 0])
        expected[-1][2] = t
        expected[-1][3] += 1
        expected[-1][4 if kind == "file_upload" else 5] += 1
    found = ev.user_sessions(spark.createDataFrame(rows_ + rows_[:9] + odd, SCHEMA))
    assert rows(found, "user_ref", "started_at", "ended_at", "events", "data_operations", "errors") == sorted(map(tuple, expected), key=repr)
