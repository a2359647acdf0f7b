"""Event curation: drop untyped rows, add UTC date parts and a category.

These are the steps of the landing-file transform, written as column
expressions so they run inside whole-stage code generation, in batch and in
streams alike.  No step shuffles; only the reports at the bottom aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.select import distinct_estimate, pick_one_per_key, with_columns_once
from rillet.functions.text import first_substring_rule
from rillet.functions.timestamps import parse_iso_timestamp, utc_date

# Category rules, first match wins, case-sensitive substring test on the type.
CATEGORY_RULES: tuple[tuple[str, str], ...] = (
    ("login", "authentication"),
    ("signup", "authentication"),
    ("upload", "data_operation"),
    ("download", "data_operation"),
    ("error", "system"),
)
DEFAULT_CATEGORY = "other"

DATE_PARTS = ("event_year", "event_month", "event_day")


def drop_untyped_events(df: DataFrame, type_col: str = "event_type") -> DataFrame:
    """Keep rows whose type is not null; empty and blank types stay."""
    return df.filter(F.col(type_col).isNotNull())


def add_date_parts(df: DataFrame, ts_col: str = "event_timestamp") -> DataFrame:
    """Add ``event_year``, ``event_month``, ``event_day`` (UTC); all null when unparsed."""
    dated = with_columns_once(df, {"_day": utc_date(parse_iso_timestamp(ts_col))})
    return dated.select(*df.columns, F.year("_day").alias("event_year"), F.month("_day").alias("event_month"),
                        F.dayofmonth("_day").alias("event_day"))


def categorize_events(df: DataFrame, rules: Sequence[tuple[str, str]] = CATEGORY_RULES,
                      default: str = DEFAULT_CATEGORY, type_col: str = "event_type") -> DataFrame:
    """Add ``event_category`` from the first substring rule matching the type."""
    return df.withColumn("event_category", first_substring_rule(type_col, rules, default))


def curate_events(df: DataFrame, rules: Sequence[tuple[str, str]] = CATEGORY_RULES,
                  default: str = DEFAULT_CATEGORY) -> DataFrame:
    """The landing transform: filter, date parts, category; every input column passes through."""
    return categorize_events(add_date_parts(drop_untyped_events(df)), rules, default)


def with_event_date(df: DataFrame, ts_col: str = "event_timestamp") -> DataFrame:
    """Add ``event_date``, the UTC date of a strictly parsed timestamp (null when unparsed)."""
    return with_columns_once(df, {"event_date": utc_date(parse_iso_timestamp(ts_col))})


def daily_category_counts(curated: DataFrame) -> DataFrame:
    """Events per UTC day and category; the unparsed-date rows form their own group."""
    return curated.groupBy(*DATE_PARTS, "event_category").agg(F.count(F.lit(1)).alias("events"))


def late_arrivals(events: DataFrame) -> DataFrame:
    """Rows per landing day and number of days the event date precedes it (at least one)."""
    dated = with_event_date(drop_untyped_events(events))
    return (dated
            .where(F.col("event_date").isNotNull())
            .select(utc_date("landed_at").alias("landed_date"),
                    F.datediff(utc_date("landed_at"), "event_date").alias("lateness_days"))
            .where(F.col("lateness_days") >= 1)
            .groupBy("landed_date", "lateness_days").agg(F.count(F.lit(1)).alias("events")))


def rerun_duplicates(events: DataFrame) -> DataFrame:
    """Landing files whose lines were loaded more than once, with the extra rows they added."""
    per_line = events.groupBy("object_key", "line_no").agg(F.count(F.lit(1)).alias("copies"))
    return (per_line.groupBy("object_key")
            .agg(F.sum("copies").alias("total_rows"), F.count(F.lit(1)).alias("distinct_lines"))
            .withColumn("extra_rows", F.col("total_rows") - F.col("distinct_lines"))
            .where(F.col("extra_rows") > 0))


def top_types_per_day(events: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent types of each UTC event day (ties by type, code-point order).

    The window runs over the already aggregated (day, type) counts, so its
    partitions hold one row per distinct type of a day, not the raw events.
    """
    counts = (with_event_date(drop_untyped_events(events))
              .where(F.col("event_date").isNotNull())
              .groupBy("event_date", "event_type").agg(F.count(F.lit(1)).alias("events")))
    w = Window.partitionBy("event_date").orderBy(F.col("events").desc(), F.col("event_type").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("event_date", F.col("rank").cast("int"), "event_type", "events"))


def file_quality(events: DataFrame) -> DataFrame:
    """Per landing file: rows, untyped rows, unusable timestamps, rows lacking a client, late rows."""
    ts = parse_iso_timestamp("event_timestamp")
    late = utc_date(ts) < utc_date("landed_at")
    return events.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("event_type").isNull()).alias("untyped_rows"),
        F.count_if(ts.isNull()).alias("bad_timestamp_rows"),
        F.count_if(F.col("client").isNull() | (F.col("client") == "")).alias("no_client_rows"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
    )


def approx_actors(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct ``user_ref`` per UTC event day and category (mergeable HLL sketches)."""
    curated = with_event_date(categorize_events(drop_untyped_events(events)))
    return (curated.where(F.col("event_date").isNotNull() & F.col("user_ref").isNotNull())
            .groupBy("event_date", "event_category")
            .agg(distinct_estimate("user_ref", lg_config_k).alias("actors_estimate")))


def top_users(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most typed events, ties by ``user_ref``; ranked from 1."""
    counts = (drop_untyped_events(events).where(F.col("user_ref").isNotNull())
              .groupBy("user_ref").agg(F.count(F.lit(1)).alias("events")))
    top = counts.orderBy(F.col("events").desc(), F.col("user_ref").asc()).limit(k)
    w = Window.orderBy(F.col("events").desc(), F.col("user_ref").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_ref", "events")


def user_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each user's events, ended by more than ``gap_minutes`` without one.

    Events in one time slot of that length always belong together, so each slot is
    first reduced to its first and last event and its counts, wherever its rows lie.
    Only slots are then compared in order: at most 48 a day and user, however busy
    an account is.  Exact repeats count once; untyped events, unknown users and
    unparsed timestamps are left out.
    """
    gap = gap_minutes * 60_000_000
    known = categorize_events(drop_untyped_events(events.dropDuplicates())).where(F.col("user_ref").isNotNull())
    timed = with_columns_once(known, {"_ts": parse_iso_timestamp("event_timestamp")}).where(F.col("_ts").isNotNull())
    slots = timed.groupBy("user_ref", F.floor(F.unix_micros("_ts") / gap).alias("_slot")).agg(
        F.min("_ts").alias("started_at"), F.max("_ts").alias("ended_at"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_category") == "data_operation").alias("data_operations"),
        F.count_if(F.col("event_category") == "system").alias("errors"))
    by_user = Window.partitionBy("user_ref").orderBy("_slot")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(by_user))
    opened = slots.withColumn("_new", F.when(pause <= gap, 0).otherwise(1))
    return (opened.withColumn("_session", F.sum("_new").over(by_user)).groupBy("user_ref", "_session")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                 *[F.sum(c).alias(c) for c in ("events", "data_operations", "errors")]).drop("_session"))


def weekly_retention(events: DataFrame) -> DataFrame:
    """Users by the week of their first event, and how many of them are active in each week from then on.

    Weeks begin on Monday in UTC.  A user counts once a week however busy, so only
    user and week pairs are joined.  Weeks without active users give no row.
    """
    known = with_event_date(drop_untyped_events(events).where(F.col("user_ref").isNotNull())).where(F.col("event_date").isNotNull())
    active = known.select("user_ref", F.trunc("event_date", "week").alias("_week")).distinct()
    first = active.groupBy("user_ref").agg(F.min("_week").alias("cohort_week"))
    later = (F.datediff("_week", "cohort_week") / 7).cast("int")
    counts = active.join(first, "user_ref").groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("active_users"))
    cohorts = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    return (counts.join(cohorts, "cohort_week").select("cohort_week", "weeks_later", "active_users", "cohort_users",
                                                       (F.col("active_users") / F.col("cohort_users")).alias("retention")))


# Winner among rows sharing (object_key, line_no): latest landing, then the
# greatest (event_type, event_timestamp, user_ref, client) with null lowest.
MERGE_KEYS = ("object_key", "line_no")


def reduce_to_latest(curated: DataFrame) -> DataFrame:
    """One row per (object_key, line_no): the merge winner."""
    order = [F.col(c) for c in ("landed_at", "event_type", "event_timestamp", "user_ref", "client")]
    return pick_one_per_key(curated, MERGE_KEYS, order, largest=True)
