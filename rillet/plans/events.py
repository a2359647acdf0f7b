"""Event lake jobs over the ``event_rows`` table (rows of landed event CSV files).

Each function takes ``(spark, data_dir)`` and returns the job's result
DataFrame.  Jobs with a sink write it under a fresh folder of the session's
checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import events as ev
from rillet.session import new_run_dir
from rillet.sources.files import CSV_FORMAT, read_events_csv
from rillet.sources.sinks import write_partitioned_events
from rillet.sources.tables import read_table
from rillet.sources.upsert import UpsertTable

CURATED_COLUMNS = ["object_key", "line_no", "event_type", "event_timestamp", "user_ref", "client",
                   "landed_at", "event_year", "event_month", "event_day", "event_category"]

CURATED_SCHEMA = ("object_key string, line_no long, event_type string, event_timestamp string, user_ref string, client string, "
                  "landed_at timestamp, event_category string, event_year int, event_month int, event_day int")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_rows")


def read_lake(spark: SparkSession, lake: str) -> DataFrame:
    """Read the partitioned lake back with typed date parts, in curated column order."""
    return spark.read.schema(CURATED_SCHEMA).parquet(lake).select(*CURATED_COLUMNS)


def event_etl_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate every landed event row and append it to the date-partitioned lake."""
    lake = new_run_dir(spark, "event_lake")
    write_partitioned_events(ev.curate_events(_events(spark, data_dir)), lake)
    return read_lake(spark, lake)


def load_event_files(spark: SparkSession, landing: str, lake: str) -> DataFrame:
    """Curate the event CSV files below ``landing`` and append them as CSV to the date-partitioned ``lake``; returns the lake."""
    curated = ev.curate_events(read_events_csv(spark, landing))
    write_partitioned_events(curated, lake, fmt="csv")
    plain = [c for c in curated.columns if c not in ev.DATE_PARTS]
    schema = ", ".join([*(f"`{c}` string" for c in plain), *(f"{c} int" for c in ev.DATE_PARTS)])
    stored = spark.read.schema(schema).options(**CSV_FORMAT).option("header", True).csv(lake)
    return stored.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) if c in plain else F.col(c) for c in curated.columns])


def daily_event_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated events per UTC day and category."""
    return ev.daily_category_counts(ev.curate_events(_events(spark, data_dir)))


def late_event_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows by landing day and by how many days their event date precedes it."""
    return ev.late_arrivals(_events(spark, data_dir))


def event_rerun_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files loaded more than once and the extra rows they added."""
    return ev.rerun_duplicates(_events(spark, data_dir))


def top_event_types_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent event types of each UTC event day."""
    return ev.top_types_per_day(_events(spark, data_dir), 3)


def event_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation counts per landing file."""
    return ev.file_quality(_events(spark, data_dir))


def approx_daily_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per UTC event day and category."""
    return ev.approx_actors(_events(spark, data_dir))


def top_event_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten users with the most curated events."""
    return ev.top_users(_events(spark, data_dir), 10)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's events in sessions that 30 minutes without an event separate."""
    return ev.user_sessions(_events(spark, data_dir))


def weekly_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each week's newcomers come back in later weeks."""
    return ev.weekly_retention(_events(spark, data_dir))


def curated_events_table(spark: SparkSession, path: str) -> UpsertTable:
    """The curated event table keyed by (object_key, line_no) at ``path``."""
    order = lambda: [F.col(c) for c in ("landed_at", "event_type", "event_timestamp", "user_ref", "client")]
    return UpsertTable(spark, path, ev.MERGE_KEYS, order, largest=True)


def curated_events_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert curated events into a table keyed by landing file and line."""
    table = curated_events_table(spark, new_run_dir(spark, "curated_events"))
    table.merge(ev.curate_events(_events(spark, data_dir)))
    return table.read().select(*CURATED_COLUMNS)


# DuckDB SQL stating the same results for the reports above, used by the tests as an
# independent second implementation.  ``parsed_events`` applies the same strict
# timestamp rule and the same category rules.
PARSED_EVENTS_SQL = r"""
WITH src AS (
  SELECT *, regexp_extract(event_timestamp,
      '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$',
      ['d', 'hm', 'sec', 'zone']) AS m,
    regexp_full_match(coalesce(event_timestamp, ''),
      '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?') AS ok
  FROM event_rows
), parsed AS (
  SELECT *, CASE WHEN ok THEN try_cast(m.d || 'T' || coalesce(nullif(m.hm, ''), '00:00')
      || coalesce(nullif(m.sec, ''), ':00') || coalesce(nullif(m.zone, ''), 'Z') AS TIMESTAMPTZ) END AS ts
  FROM src
)
SELECT * EXCLUDE (m, ok), CAST(ts AS DATE) AS event_date,
  CASE WHEN contains(event_type, 'login') OR contains(event_type, 'signup') THEN 'authentication'
       WHEN contains(event_type, 'upload') OR contains(event_type, 'download') THEN 'data_operation'
       WHEN contains(event_type, 'error') THEN 'system' ELSE 'other' END AS event_category
FROM parsed
"""

DAILY_EVENT_CATEGORY_COUNTS_SQL = f"""
WITH e AS ({PARSED_EVENTS_SQL})
SELECT CAST(year(event_date) AS INT) AS event_year, CAST(month(event_date) AS INT) AS event_month,
       CAST(day(event_date) AS INT) AS event_day, event_category, count(*) AS events
FROM e WHERE event_type IS NOT NULL GROUP BY ALL
"""

EVENT_FILE_QUALITY_SQL = f"""
WITH e AS ({PARSED_EVENTS_SQL})
SELECT object_key, count(*) AS rows, count(*) FILTER (WHERE event_type IS NULL) AS untyped_rows,
  count(*) FILTER (WHERE ts IS NULL) AS bad_timestamp_rows,
  count(*) FILTER (WHERE client IS NULL OR client = '') AS no_client_rows,
  count(*) FILTER (WHERE event_date < CAST(landed_at AS DATE)) AS late_rows
FROM e GROUP BY object_key
"""

TOP_EVENT_TYPES_PER_DAY_SQL = f"""
WITH e AS ({PARSED_EVENTS_SQL}),
c AS (SELECT event_date, event_type, count(*) AS events FROM e
      WHERE event_type IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY event_date
        ORDER BY events DESC, event_type COLLATE "C" ASC) AS INT) AS rank FROM c)
SELECT event_date, rank, event_type, events FROM r WHERE rank <= 3
"""

LATE_EVENT_ARRIVALS_SQL = f"""
WITH e AS ({PARSED_EVENTS_SQL}),
l AS (SELECT CAST(landed_at AS DATE) AS landed_date,
        CAST(date_diff('day', event_date, CAST(landed_at AS DATE)) AS INT) AS lateness_days
      FROM e WHERE event_type IS NOT NULL AND event_date IS NOT NULL)
SELECT landed_date, lateness_days, count(*) AS events FROM l WHERE lateness_days >= 1 GROUP BY ALL
"""

EVENT_RERUN_DUPLICATES_SQL = r"""
SELECT object_key, count(*) AS total_rows, count(DISTINCT line_no) AS distinct_lines,
  count(*) - count(DISTINCT line_no) AS extra_rows
FROM event_rows GROUP BY object_key HAVING count(*) > count(DISTINCT line_no)
"""

TOP_EVENT_USERS_SQL = r"""
WITH c AS (SELECT user_ref, count(*) AS events FROM event_rows
           WHERE event_type IS NOT NULL AND user_ref IS NOT NULL GROUP BY user_ref)
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_ref COLLATE "C") AS INT) AS rank, user_ref, events
FROM c ORDER BY events DESC, user_ref COLLATE "C" LIMIT 10
"""

USER_SESSIONS_SQL = f"""
WITH e AS (SELECT user_ref, ts, event_category,
             coalesce(ts - lag(ts) OVER (PARTITION BY user_ref ORDER BY ts) > INTERVAL 30 MINUTE, true) AS new
           FROM (SELECT DISTINCT * FROM ({PARSED_EVENTS_SQL})) WHERE event_type IS NOT NULL AND user_ref IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, sum(new::INT) OVER (PARTITION BY user_ref ORDER BY ts) AS session FROM e)
SELECT user_ref, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS events,
  count(*) FILTER (event_category = 'data_operation') AS data_operations, count(*) FILTER (event_category = 'system') AS errors
FROM s GROUP BY user_ref, session
"""

WEEKLY_USER_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT user_ref, CAST(date_trunc('week', event_date) AS DATE) AS week FROM ({PARSED_EVENTS_SQL})
           WHERE event_type IS NOT NULL AND user_ref IS NOT NULL AND event_date IS NOT NULL),
c AS (SELECT *, min(week) OVER (PARTITION BY user_ref) AS cohort_week FROM a),
n AS (SELECT cohort_week, CAST((week - cohort_week) // 7 AS INT) AS weeks_later, count(*) AS active_users FROM c GROUP BY ALL)
SELECT *, max(active_users) FILTER (weeks_later = 0) OVER (PARTITION BY cohort_week) AS cohort_users,
  active_users / max(active_users) FILTER (weeks_later = 0) OVER (PARTITION BY cohort_week) AS retention
FROM n
"""

CURATED_EVENTS_MERGE_SQL = f"""
WITH e AS ({PARSED_EVENTS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY object_key, line_no ORDER BY landed_at DESC,
        event_type COLLATE "C" DESC NULLS LAST, event_timestamp COLLATE "C" DESC NULLS LAST,
        user_ref COLLATE "C" DESC NULLS LAST, client COLLATE "C" DESC NULLS LAST) AS rn
      FROM e WHERE event_type IS NOT NULL)
SELECT object_key, line_no, event_type, event_timestamp, user_ref, client, landed_at,
  CAST(year(event_date) AS INT) AS event_year, CAST(month(event_date) AS INT) AS event_month,
  CAST(day(event_date) AS INT) AS event_day, event_category
FROM r WHERE rn = 1
"""

EVENT_ETL_BATCH_SQL = f"""
WITH e AS ({PARSED_EVENTS_SQL})
SELECT object_key, line_no, event_type, event_timestamp, user_ref, client, landed_at,
  CAST(year(event_date) AS INT) AS event_year, CAST(month(event_date) AS INT) AS event_month,
  CAST(day(event_date) AS INT) AS event_day, event_category
FROM e WHERE event_type IS NOT NULL
"""
