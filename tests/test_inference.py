# Every row in this module (chat turns, e-mails, keys, corrupted bytes, truncated JSON) is made up for the test.
import datetime as dt
import json

from helpers import rows
from rillet.operators import calls as cl

LINES = "file_key string, line_no long, line string, landed_at timestamp"
CALLS = ("file_key string, line_no long, attempt int, runtime string, started_at timestamp, ended_at timestamp, "
         "error string, cause string, response string, cleanup_error string")
T0 = dt.datetime(2026, 5, 1)


def _lines(spark, lines):
    return spark.createDataFrame([("f", i + 1, line, T0) for i, line in enumerate(lines)], LINES)


def _req(rid, prompt):
    return json.dumps({"id": rid, "prompt": prompt})


def _call(line_no, attempt, error=None, response=None, cleanup=None):
    return ("f", line_no, attempt, "rt", T0, T0 + dt.timedelta(seconds=1), error,
            f"cause {attempt}" if error else None, response, cleanup)


def test_alarm_windows_split_at_boundary(spark):
    base = dt.datetime(2026, 5, 1, 0, 0, 0)
    calls = spark.createDataFrame([
        ("f", 1, 1, "rt", base, base + dt.timedelta(minutes=4, seconds=59), "E", None, None, None),
        ("f", 2, 1, "rt", base, base + dt.timedelta(minutes=5), "E", None, None, None),
        ("f", 3, 1, "rt", base, base + dt.timedelta(minutes=5, seconds=1), None, None, None, None),
        ("f", 3, 1, "rt", base, base + dt.timedelta(minutes=5, seconds=1), None, None, None, None),
    ], CALLS)
    got = rows(cl.error_alarm(cl.error_series(cl.distinct_calls(calls))), "window_start", "errors", "alarm")
    assert got == [(base, 1, True), (base + dt.timedelta(minutes=5), 1, True)]


def test_peak_calls(spark):
    def call(runtime, start, end):
        return runtime, T0 + dt.timedelta(seconds=start), T0 + dt.timedelta(seconds=end)
    day = 86_400
    calls = spark.createDataFrame(
        [call("relay", 10, 20), call("relay", 20, 30),  # one ends as the other starts: never two at once
         call("relay", 40, 40), call("relay", 60, 50),  # never in flight
         *[call("night", day - 1.5, day + 2)] * 3, call("night", day + 5, day + 6),  # past midnight
         call("exact", day - 5, day),  # ends at midnight, so the next date has none
         call("long", 3_000, 2 * day + 1), call("long", 7_200, 7_200.25), call("long", 9_000, 9_001)],
        "runtime string, started_at timestamp, ended_at timestamp")
    got = {(r.runtime, r.call_date.day): (r.peak, (r.peak_at - T0).total_seconds(), r.seconds_over) for r in cl.peak_calls(calls, limit=1).collect()}
    assert got == {("relay", 1): (1, 10, 0), ("night", 1): (3, day - 1.5, 1.5), ("night", 2): (3, day, 2), ("exact", 1): (1, day - 5, 0),
                   ("long", 1): (2, 7_200, 1.25), ("long", 2): (1, day, 0), ("long", 3): (1, 2 * day, 0)}
