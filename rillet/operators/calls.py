"""Analytics over the model-call log (one row per attempt)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.select import filtered_top_k
from rillet.functions.timestamps import seconds_between, utc_date

CALL_KEY = ("file_key", "line_no", "attempt")


def distinct_calls(invocations: DataFrame) -> DataFrame:
    """Exact repeats once; rows sharing (file_key, line_no, attempt) are copies of one call."""
    return invocations.dropDuplicates(list(CALL_KEY))


def latency_quantiles(calls: DataFrame, quantiles=(0.5, 0.95, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Exact call counts and approximate latency quantiles per runtime and UTC day.

    ``percentile_approx`` keeps a bounded sketch per group, so a runtime with
    most of the calls needs no more memory than a small one.
    """
    lat = seconds_between("started_at", "ended_at")
    q = F.percentile_approx(lat, list(quantiles), accuracy)
    return (calls.groupBy("runtime", utc_date("started_at").alias("call_date"))
            .agg(F.count(F.lit(1)).alias("calls"), q.alias("q"))
            .select("runtime", "call_date", "calls",
                    *[F.col("q")[i].cast("double").alias(f"p{int(round(p * 100))}")
                      for i, p in enumerate(quantiles)]))


def slowest_calls(calls: DataFrame, k: int = 50, min_seconds: float = 100.0) -> DataFrame:
    """The ``k`` slowest calls above ``min_seconds``, ranked; planned as a top-k, not a full sort."""
    lat = calls.select("file_key", "line_no", "attempt", seconds_between("started_at", "ended_at").alias("latency_s"))
    order = [F.col("latency_s").desc(), F.col("file_key"), F.col("line_no"), F.col("attempt")]
    return filtered_top_k(lat, ["file_key", "line_no", "attempt", "latency_s"], F.col("latency_s") > min_seconds,
                          order, k)


def runtime_error_rates(calls: DataFrame) -> DataFrame:
    """Attempts, failed attempts and error rate per runtime and UTC day."""
    return (calls.groupBy("runtime", utc_date("started_at").alias("call_date"))
            .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("error").isNotNull()).alias("failed_attempts"))
            .withColumn("error_rate", F.col("failed_attempts") / F.col("attempts")))


def error_series(calls: DataFrame) -> DataFrame:
    """``name, ts, errors``: one point per call, 1 when it failed."""
    return calls.select(F.col("runtime").alias("name"), F.col("ended_at").alias("ts"),
                        F.when(F.col("error").isNotNull(), 1).otherwise(0).cast("long").alias("errors"))


def error_alarm(series: DataFrame, period: str = "5 minutes", threshold: int = 0) -> DataFrame:
    """Sum errors per name in epoch-aligned tumbling windows; alarm when the sum exceeds ``threshold``.

    Works on a batch or a streaming DataFrame; windows without points do not appear.
    """
    return (series.groupBy("name", F.window("ts", period).alias("w"))
            .agg(F.sum("errors").cast("long").alias("errors"))
            .select("name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "errors", (F.col("errors") > threshold).alias("alarm")))


def peak_calls(calls: DataFrame, limit: int = 10, stretch_minutes: int = 60) -> DataFrame:
    """Per runtime and UTC date: most calls in flight at once, when first, and the seconds with more than ``limit``.

    A call is in flight from its start up to, not including, its end.  Calls are
    cut at the borders of fixed stretches of time (a divisor of a day), so each
    stretch is swept alone: no running count is carried over, and the busiest
    runtime's calls are spread over as many tasks as it has stretches.
    """
    stretch, day = stretch_minutes * 60_000_000, 86_400_000_000
    start, end = F.unix_micros("started_at"), F.unix_micros("ended_at")
    flying = calls.select("runtime", start.alias("start"), end.alias("end")).where(F.col("end") > F.col("start"))
    last = F.col("end") - 1
    begins = F.sequence(F.col("start") - F.pmod("start", F.lit(stretch)), last - F.pmod(last, F.lit(stretch)), F.lit(stretch))
    pieces = flying.select("*", F.explode(begins).alias("stretch"))
    changes = pieces.select("runtime", "stretch", F.inline(F.array(
        F.struct(F.greatest("start", "stretch").alias("at"), F.lit(1).alias("change")),
        F.struct(F.least(F.col("end"), F.col("stretch") + stretch).alias("at"), F.lit(-1).alias("change")))))
    in_order = Window.partitionBy("runtime", "stretch").orderBy("at")
    # The running sum takes in every change of the same moment; only the last of them has time until the next.
    swept = changes.select("runtime", "stretch", "at", F.sum("change").over(in_order).alias("calls"),
                           (F.lead("at").over(in_order) - F.col("at")).alias("lasts"))
    top = F.max(F.struct("calls", (-F.col("at")).alias("before")))
    over = F.sum(F.when(F.col("calls") > limit, F.col("lasts")).otherwise(0))
    call_date = F.date_from_unix_date(((F.col("stretch") - F.pmod("stretch", F.lit(day))) / day).cast("int"))
    return (swept.groupBy("runtime", call_date.alias("call_date")).agg(top.alias("top"), over.alias("over"))
            .select("runtime", "call_date", F.col("top.calls").alias("peak"), F.timestamp_micros(-F.col("top.before")).alias("peak_at"),
                    (F.col("over") / 1_000_000).alias("seconds_over")))


def file_turnaround(lines: DataFrame, calls: DataFrame) -> DataFrame:
    """Per request file: when it landed, its first call start, last call end, calls made and the
    seconds from landing to the last call's end (null when no call was made).

    Both sides are reduced to one row per file before the join (combined
    map-side), so a very large file costs one partial aggregate per task.
    """
    landed = lines.groupBy("file_key").agg(F.min("landed_at").alias("landed_at"))
    made = calls.groupBy("file_key").agg(F.min("started_at").alias("first_call_at"),
                                         F.max("ended_at").alias("last_call_end"),
                                         F.count(F.lit(1)).alias("calls"))
    return (landed.join(made, "file_key", "left")
            .select("file_key", "landed_at", "first_call_at", "last_call_end",
                    F.coalesce("calls", F.lit(0)).alias("calls"),
                    seconds_between("landed_at", "last_call_end").alias("turnaround_s")))
