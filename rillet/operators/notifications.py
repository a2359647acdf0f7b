"""Object-store change notifications: matching, training input and run admission."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions import json as J
from rillet.functions.text import glob_to_regex, pascal_case
from rillet.functions.timestamps import utc_date
from rillet.operators.events import DATE_PARTS

# Trigger rules of the two landing zones (source, event type, bucket, key test).
EVENT_SOURCE = "object.store"
CREATED = "Object Created"
EVENT_BUCKET = "lake-raw-7f3a"
EVENT_KEY_GLOB = "raw/events/event_year=*/event_month=*/event_day=*/*.csv"
REQUEST_BUCKET = "requests-in-2c91"
REQUEST_KEY_SUFFIX = ".jsonl"

# Training target naming: prefix root and the name given to the training flow.
TRAINING_ROOT = "transformed"
TARGET_NAME_PREFIX = "Metaflow"

# Admission statuses and reasons.
STARTED, SKIPPED, FAILED = "STARTED", "SKIPPED", "FAILED"
MISSING_KEYS_REASON = "Message body does not contain required keys"
DUPLICATE_REASON = "Execution already exists (duplicate message)"


def parse_notifications(df: DataFrame) -> DataFrame:
    """Add ``bucket``, ``object_key``, ``etag`` (JSON strings only) and ``size`` (JSON integer).

    A body that is not a JSON object gives nulls and ``is_object = false``.
    """
    return J.extract(df, "body", {
        "bucket": ("$.bucket.name", "string"),
        "object_key": ("$.object.key", "string"),
        "etag": ("$.object.etag", "string"),
        "size": ("$.object.size", "integer"),
    }, object_flag="is_object")


def _created_by(source: str, detail_type: str) -> Column:
    return (F.col("source") == source) & (F.col("detail_type") == detail_type)


def match_object_events(df: DataFrame, event_bucket: str = EVENT_BUCKET, event_glob: str = EVENT_KEY_GLOB,
                        request_bucket: str = REQUEST_BUCKET, request_suffix: str = REQUEST_KEY_SUFFIX,
                        source: str = EVENT_SOURCE, detail_type: str = CREATED) -> DataFrame:
    """Notifications that trigger the event transform (``events``) or request inference (``requests``).

    The event key glob's ``*`` crosses ``/``.  Every delivery is kept, repeats included.
    """
    p = parse_notifications(df)
    created = _created_by(source, detail_type)
    rule = (F.when(created & (F.col("bucket") == event_bucket)
                   & F.col("object_key").rlike(glob_to_regex(event_glob)), F.lit("events"))
            .when(created & (F.col("bucket") == request_bucket)
                  & F.col("object_key").endswith(request_suffix), F.lit("requests")))
    return (p.withColumn("rule", rule).where(F.col("rule").isNotNull())
            .select("message_id", "arrived_at", "rule", "bucket", "object_key", "etag", "size"))


def derive_training_input(df: DataFrame, root: str = TRAINING_ROOT,
                          name_prefix: str = TARGET_NAME_PREFIX) -> DataFrame:
    """Training input per notification whose body is a JSON object, or a validation error.

    Checks in order: bucket and key present; key has exactly six ``/`` parts;
    the first part is ``raw``.  ``prefix`` is ``transformed/`` + parts 2..5 verbatim.
    """
    p = parse_notifications(df).where("is_object")
    parts = F.split(F.col("object_key"), "/", -1)
    error = (F.when(F.col("bucket").isNull(), F.lit("Missing required field: bucket"))
             .when(F.col("object_key").isNull(), F.lit("Missing required field: key"))
             .when(F.size(parts) != 6, F.concat(F.lit("Unexpected key format: "), F.col("object_key")))
             .when(F.get(parts, 0) != "raw", F.concat(F.lit("Unexpected prefix: "), F.get(parts, 0))))
    ok = error.isNull()
    project = F.get(parts, 1)
    pascal = pascal_case(project)
    return p.select(
        "message_id", "bucket", "object_key",
        F.when(ok, F.concat(F.lit(root + "/"), F.array_join(F.slice(parts, 2, 4), "/"))).alias("prefix"),
        F.when(ok, project).alias("project"),
        F.when(ok, pascal).alias("project_pascal"),
        F.when(ok, F.concat(F.lit(name_prefix), pascal)).alias("state_machine_name"),
        error.alias("error"),
    )


def training_coverage(curated: DataFrame, prefixes: DataFrame, root: str = TRAINING_ROOT) -> DataFrame:
    """Curated events per date folder, and how many training runs were given exactly that folder.

    ``prefixes`` has a ``prefix`` per run.  Folders are written without leading
    zeros, so a run for ``event_month=05`` reaches nothing.  Events without a date
    have no folder.
    """
    days = curated.groupBy(*DATE_PARTS).agg(F.count(F.lit(1)).alias("events"))
    parts = [F.concat(F.lit(f"/{part}="), F.col(part).cast("string")) for part in DATE_PARTS]
    stored = days.withColumn("folder", F.concat(F.lit(f"{root}/events"), *parts))
    runs = prefixes.groupBy(F.col("prefix").alias("folder")).agg(F.count(F.lit(1)).alias("_runs"))
    return stored.join(runs, "folder", "left").select(
        *DATE_PARTS, "folder", "events", F.coalesce("_runs", F.lit(0)).alias("runs"), F.col("_runs").isNotNull().alias("reached"))


def with_run_name(df: DataFrame) -> DataFrame:
    """``run_name = key + '_' + etag``; null when either is missing (the bucket is not part of it)."""
    return parse_notifications(df).withColumn("run_name", F.concat("object_key", F.lit("_"), "etag"))


def admit_notifications(df: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Admit each run once: ``STARTED`` for the first message of a run, ``SKIPPED`` for later ones.

    Order is (arrived_at, message_id).  A message without string key or etag
    (or with a non-object body) is ``FAILED``.  Runs already in ``ledger``
    (a ``run_name`` column from earlier batches) are skipped too.

    The first message per run comes from a grouped ``min`` (combined map-side,
    so a run redelivered many times costs nothing extra) and is joined back on
    the unique ``message_id``, never on the possibly hot ``run_name``.
    """
    named = with_run_name(df).select("message_id", "arrived_at", "run_name")
    valid = named.where(F.col("run_name").isNotNull())
    if ledger is not None:
        valid = valid.join(ledger.select("run_name").distinct(), "run_name", "left_anti")
    firsts = (valid.groupBy("run_name")
              .agg(F.min(F.struct("arrived_at", "message_id")).alias("first"))
              .select(F.col("first.message_id").alias("message_id"), F.lit(True).alias("is_first")))
    status = (F.when(F.col("run_name").isNull(), F.lit(FAILED))
              .when(F.col("is_first"), F.lit(STARTED)).otherwise(F.lit(SKIPPED)))
    reason = (F.when(F.col("run_name").isNull(), F.lit(MISSING_KEYS_REASON))
              .when(F.col("is_first"), F.lit(None).cast("string")).otherwise(F.lit(DUPLICATE_REASON)))
    return (named.join(firsts, "message_id", "left")
            .select("message_id", "arrived_at", "run_name", status.alias("status"), reason.alias("reason")))


def daily_admission_summary(admitted: DataFrame) -> DataFrame:
    """Messages per UTC arrival day and admission status."""
    return (admitted.groupBy(utc_date("arrived_at").alias("arrival_date"), "status")
            .agg(F.count(F.lit(1)).alias("messages")))
