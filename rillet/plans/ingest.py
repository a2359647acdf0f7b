"""Notification-driven jobs: trigger matching, training input, admission and the landing run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import catalog as cat
from rillet.operators import events as ev
from rillet.operators import notifications as nt
from rillet.plans.events import DAILY_EVENT_CATEGORY_COUNTS_SQL
from rillet.session import materialize, new_run_dir, path_exists
from rillet.sources.sinks import write_partitioned_events
from rillet.sources.tables import read_table


def _notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "notifications")


def match_object_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notifications that should trigger the event transform or request inference."""
    return nt.match_object_events(_notifications(spark, data_dir))


def derive_training_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training input (or validation error) per notification with a JSON object body."""
    return nt.derive_training_input(_notifications(spark, data_dir))


LEDGER_SCHEMA = "message_id string, arrived_at timestamp, run_name string, status string, reason string, batch int"


def admit_with_ledger(spark: SparkSession, notifications: DataFrame, ledger: str, batch: int) -> DataFrame:
    """Admit batch number ``batch``, whose runs start unless an earlier batch in the ``ledger`` folder started them.

    The ledger holds each batch's outcome in a folder of its own, written in one
    step.  Running a batch again sees the same earlier batches and replaces its own
    outcome with an equal one, so a retry starts the same runs.
    """
    started = None
    if path_exists(spark, ledger):
        started = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where((F.col("batch") < batch) & (F.col("status") == nt.STARTED))
    nt.admit_notifications(notifications, started).write.mode("overwrite").parquet(f"{ledger}/batch={batch}")
    return spark.read.parquet(f"{ledger}/batch={batch}")


def notification_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admit each (key, etag) once; admitted runs go to a ledger that later batches consult."""
    admitted = admit_with_ledger(spark, _notifications(spark, data_dir), f"{new_run_dir(spark, 'admission')}/ledger", 0)
    return admitted.select("message_id", "run_name", "status", "reason")


def admission_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of admitted, skipped and failed notifications."""
    return nt.daily_admission_summary(nt.admit_notifications(_notifications(spark, data_dir)))


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_entries")


def _training_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive_training_input(spark, data_dir).where(F.col("prefix").isNotNull()).select("prefix").distinct()


def count_files_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog files under each training prefix derived from the notifications."""
    return cat.count_files_by_prefix(_training_prefixes(spark, data_dir), _catalog(spark, data_dir))


def classify_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type each training prefix as file, directory, unknown or not_found in the catalog."""
    paths = _training_prefixes(spark, data_dir).withColumnRenamed("prefix", "path")
    return cat.classify_paths(paths, _catalog(spark, data_dir))


def path_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many checked paths are files, directories, unknown or missing, with two examples each."""
    return cat.path_type_counts(materialize(classify_paths(spark, data_dir), "typed-paths"))


TRANSFORM, PREPARE = "transform", "prepare_training_input"
OBJECT_NOT_FOUND = "object not found"


def run_event_landing(notifications: DataFrame, event_rows: DataFrame, catalog: DataFrame,
                      lake: str, manifest: str) -> DataFrame:
    """The landing pipeline for matching event-file notifications.

    Stages per notification: transform (the file's rows must exist; its curated
    rows are appended to the lake), prepare_training_input (key checks and
    derivation), then the training manifest with the number of curated files
    under the prefix.  A failed stage stops the later ones for that row.
    """
    matched = nt.match_object_events(notifications).where(F.col("rule") == "events")
    keys = matched.select("object_key").distinct()
    landed = event_rows.join(keys, "object_key", "left_semi")
    write_partitioned_events(ev.curate_events(landed), lake)
    written = landed.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("event_type").alias("rows_written"))
    training = nt.derive_training_input(notifications).select(
        "message_id", "prefix", "state_machine_name", F.col("error").alias("_prep_error"))
    files = cat.count_files_by_prefix(training.select("prefix"), catalog)
    runs = (matched.join(written, "object_key", "left").join(training, "message_id", "left")
            .join(files, "prefix", "left"))
    no_object = F.col("_rows").isNull()
    prep_failed = F.col("_prep_error").isNotNull()
    ok = ~no_object & ~prep_failed
    result = runs.select(
        "message_id", "object_key",
        F.when(ok, F.lit("SUCCEEDED")).otherwise(F.lit("FAILED")).alias("status"),
        F.when(no_object, F.lit(TRANSFORM)).when(prep_failed, F.lit(PREPARE)).alias("stage"),
        F.when(no_object, F.lit(OBJECT_NOT_FOUND)).when(prep_failed, F.col("_prep_error")).alias("error"),
        F.coalesce("rows_written", F.lit(0)).alias("rows_written"),
        F.when(ok, F.col("state_machine_name")).alias("target_name"),
        F.when(ok, F.to_json(F.struct("bucket", "prefix"))).alias("parameters"),
        F.when(ok, F.coalesce("files", F.lit(0))).alias("file_count"),
    )
    result.write.mode("append").parquet(manifest)
    return result.sparkSession.read.parquet(manifest)


def event_landing_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate each notified event file, derive its training input and report the run."""
    run = new_run_dir(spark, "event_landing")
    return run_event_landing(_notifications(spark, data_dir), read_table(spark, data_dir, "event_rows"),
                             _catalog(spark, data_dir), f"{run}/lake", f"{run}/manifest")


def training_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated events per date folder, and whether any successful landing run handed that folder to training."""
    runs = event_landing_run(spark, data_dir).where(F.col("status") == "SUCCEEDED")
    prefixes = runs.select(F.get_json_object("parameters", "$.prefix").alias("prefix"))
    return nt.training_coverage(ev.curate_events(read_table(spark, data_dir, "event_rows")), prefixes)


# DuckDB SQL stating the same results, independent second implementations used by the tests.
NOTIFICATION_FIELDS_SQL = r"""
SELECT *,
  CASE WHEN obj AND json_type(jb, '$.bucket.name') = 'VARCHAR' THEN json_extract_string(jb, '$.bucket.name') END
    AS bucket,
  CASE WHEN obj AND json_type(jb, '$.object.key') = 'VARCHAR' THEN json_extract_string(jb, '$.object.key') END
    AS object_key,
  CASE WHEN obj AND json_type(jb, '$.object.etag') = 'VARCHAR' THEN json_extract_string(jb, '$.object.etag') END
    AS etag,
  CASE WHEN obj AND json_type(jb, '$.object.size') IN ('BIGINT', 'UBIGINT')
    THEN CAST(json_extract(jb, '$.object.size') AS BIGINT) END AS size
FROM (SELECT * EXCLUDE (jb), coalesce(json_type(jb) = 'OBJECT', false) AS obj, jb
      FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM notifications))
"""

MATCH_OBJECT_EVENTS_SQL = f"""
WITH n AS ({NOTIFICATION_FIELDS_SQL})
SELECT message_id, arrived_at,
  CASE WHEN bucket = 'lake-raw-7f3a'
         AND regexp_full_match(object_key, '(?s)raw/events/event_year=.*/event_month=.*/event_day=.*/.*\\.csv')
       THEN 'events' ELSE 'requests' END AS rule,
  bucket, object_key, etag, size
FROM n
WHERE source = 'object.store' AND detail_type = 'Object Created'
  AND ((bucket = 'lake-raw-7f3a'
        AND regexp_full_match(object_key, '(?s)raw/events/event_year=.*/event_month=.*/event_day=.*/.*\\.csv'))
    OR (bucket = 'requests-in-2c91' AND suffix(object_key, '.jsonl')))
"""

DERIVE_TRAINING_INPUT_SQL = f"""
WITH n AS ({NOTIFICATION_FIELDS_SQL}),
p AS (SELECT *, string_split(object_key, '/') AS parts FROM n WHERE obj),
e AS (SELECT *, CASE WHEN bucket IS NULL THEN 'Missing required field: bucket'
                     WHEN object_key IS NULL THEN 'Missing required field: key'
                     WHEN len(parts) <> 6 THEN 'Unexpected key format: ' || object_key
                     WHEN parts[1] <> 'raw' THEN 'Unexpected prefix: ' || parts[1] END AS error FROM p),
d AS (SELECT *, array_to_string(list_transform(string_split(parts[2], '_'),
                  lambda x: upper(x[1]) || lower(x[2:])), '') AS pascal FROM e)
SELECT message_id, bucket, object_key,
  CASE WHEN error IS NULL THEN 'transformed/' || array_to_string(parts[2:5], '/') END AS prefix,
  CASE WHEN error IS NULL THEN parts[2] END AS project,
  CASE WHEN error IS NULL THEN pascal END AS project_pascal,
  CASE WHEN error IS NULL THEN 'Metaflow' || pascal END AS state_machine_name,
  error
FROM d
"""

NOTIFICATION_ADMISSION_SQL = f"""
WITH n AS (SELECT *, object_key || '_' || etag AS run_name FROM ({NOTIFICATION_FIELDS_SQL})),
r AS (SELECT *, row_number() OVER (PARTITION BY run_name ORDER BY arrived_at, message_id) AS rn FROM n)
SELECT message_id, run_name,
  CASE WHEN run_name IS NULL THEN 'FAILED' WHEN rn = 1 THEN 'STARTED' ELSE 'SKIPPED' END AS status,
  CASE WHEN run_name IS NULL THEN 'Message body does not contain required keys'
       WHEN rn = 1 THEN NULL ELSE 'Execution already exists (duplicate message)' END AS reason
FROM r
"""

COUNT_FILES_BY_PREFIX_SQL = f"""
WITH t AS ({DERIVE_TRAINING_INPUT_SQL}),
p AS (SELECT DISTINCT prefix FROM t WHERE prefix IS NOT NULL)
SELECT prefix, count(f.path) AS files
FROM p LEFT JOIN file_entries f ON f.kind = 'file' AND starts_with(f.path, p.prefix || '/')
GROUP BY prefix
"""

ADMISSION_DAILY_SUMMARY_SQL = f"""
WITH a AS ({NOTIFICATION_ADMISSION_SQL.replace("SELECT message_id, run_name,", "SELECT message_id, arrived_at, run_name,")})
SELECT CAST(arrived_at AS DATE) AS arrival_date, status, count(*) AS messages FROM a GROUP BY ALL
"""

CLASSIFY_PATHS_SQL = f"""
WITH t AS ({DERIVE_TRAINING_INPUT_SQL}),
p AS (SELECT DISTINCT prefix AS path FROM t WHERE prefix IS NOT NULL),
parts AS (SELECT path, string_split(path, '/') AS s FROM file_entries),
anc AS (SELECT DISTINCT array_to_string(s[1:i], '/') AS path
        FROM parts, LATERAL generate_series(1, len(s) - 1) AS g(i) WHERE len(s) > 1)
SELECT p.path, CASE WHEN f.kind = 'file' THEN 'file' WHEN f.kind = 'directory' THEN 'directory'
                    WHEN f.kind IS NOT NULL THEN 'unknown' WHEN a.path IS NOT NULL THEN 'directory'
                    ELSE 'not_found' END AS path_type
FROM p LEFT JOIN file_entries f ON f.path = p.path LEFT JOIN anc a ON a.path = p.path
"""

PATH_TYPE_COUNTS_SQL = f"""
WITH c AS ({CLASSIFY_PATHS_SQL}),
t AS (SELECT * FROM (VALUES ('file'), ('directory'), ('not_found'), ('unknown')) v(path_type)),
g AS (SELECT path_type, count(*) AS paths, list(path ORDER BY path COLLATE "C") AS ps FROM c GROUP BY path_type)
SELECT t.path_type, coalesce(g.paths, 0) AS paths, coalesce(g.ps[1:2], []) AS examples
FROM t LEFT JOIN g USING (path_type) WHERE t.path_type <> 'unknown' OR coalesce(g.paths, 0) > 0
"""

EVENT_LANDING_RUN_SQL = f"""
WITH m AS (SELECT * FROM ({MATCH_OBJECT_EVENTS_SQL}) WHERE rule = 'events'),
w AS (SELECT object_key, count(*) AS n, count(event_type) AS typed FROM event_rows GROUP BY object_key),
t AS ({DERIVE_TRAINING_INPUT_SQL}),
f AS ({COUNT_FILES_BY_PREFIX_SQL}),
j AS (SELECT m.message_id, m.object_key, m.bucket, w.n, w.typed, t.error AS perr, t.prefix, t.state_machine_name,
        f.files
      FROM m LEFT JOIN w USING (object_key) LEFT JOIN t USING (message_id) LEFT JOIN f ON f.prefix = t.prefix)
SELECT message_id, object_key,
  CASE WHEN n IS NULL OR perr IS NOT NULL THEN 'FAILED' ELSE 'SUCCEEDED' END AS status,
  CASE WHEN n IS NULL THEN 'transform' WHEN perr IS NOT NULL THEN 'prepare_training_input' END AS stage,
  CASE WHEN n IS NULL THEN 'object not found' ELSE perr END AS error,
  coalesce(typed, 0) AS rows_written,
  CASE WHEN n IS NOT NULL AND perr IS NULL THEN state_machine_name END AS target_name,
  CASE WHEN n IS NOT NULL AND perr IS NULL THEN '{{"bucket":"' || bucket || '","prefix":"' || prefix || '"}}' END
    AS parameters,
  CASE WHEN n IS NOT NULL AND perr IS NULL THEN coalesce(files, 0) END AS file_count
FROM j
"""

TRAINING_COVERAGE_SQL = f"""
WITH d AS ({DAILY_EVENT_CATEGORY_COUNTS_SQL}),
f AS (SELECT event_year, event_month, event_day, CAST(sum(events) AS BIGINT) AS events,
        'transformed/events/event_year=' || event_year || '/event_month=' || event_month || '/event_day=' || event_day AS folder
      FROM d GROUP BY ALL),
r AS (SELECT 'transformed/' || array_to_string(string_split(object_key, '/')[2:5], '/') AS folder, count(*) AS runs
      FROM ({EVENT_LANDING_RUN_SQL}) WHERE status = 'SUCCEEDED' GROUP BY ALL)
SELECT event_year, event_month, event_day, folder, events, coalesce(runs, 0) AS runs, runs IS NOT NULL AS reached FROM f LEFT JOIN r USING (folder)
"""
