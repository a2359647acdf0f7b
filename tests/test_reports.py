# Every row in this module (chat turns, e-mails, keys, corrupted bytes, truncated JSON) is made up for the test.
import datetime as dt

from helpers import rows
from rillet.operators import reports as rp

SEC = ("report_id long, topic string, pos int, name string, description string, text string, "
       "written_at timestamp")
T0 = dt.datetime(2026, 5, 1)
T1 = T0 + dt.timedelta(hours=1)


def test_assembly_uses_latest_rewrite_in_plan_order(spark):
    df = spark.createDataFrame([
        (1, "topic A", 1, "n", "d", "second", T0), (1, "topic A", 0, "n", "d", "old", T0),
        (1, "topic A", 0, "n", "d", "first", T1), (1, "topic A", 2, "n", "d", None, T1),
        (1, "topic A", 2, "n", "d", "dropped", T0), (1, "topic A", 1, "n", "d", "second", T0),
        (2, "topic B", 0, "n", "d", None, T0), (3, "T", 1, "n", "d", "b", T0), (3, "T", 1, "n", "d", "a", T0),
    ], SEC)
    got = rows(rp.assemble_reports(df), "report_id", "topic", "sections", "final_report")
    assert got == [(1, "topic A", 2, "first\n\n---\n\nsecond"), (2, "topic B", 0, ""), (3, "T", 1, "a")]
    comp = rows(rp.report_completeness(df))
    assert comp == [(1, 3, 2, [2]), (2, 1, 0, [0]), (3, 2, 1, [0])]
