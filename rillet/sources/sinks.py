"""Sinks: the date-partitioned event lake, JSONL results and text reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.events import DATE_PARTS
from rillet.sources.files import CSV_FORMAT
from rillet.sources.keyed_files import write_keyed_files


def write_partitioned_events(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append curated events partitioned by ``event_year/event_month/event_day``.

    Rows with an unparsed timestamp land in the null (default) partition.  The
    ``REBALANCE`` on the date columns gives each day a few well-sized files
    instead of one small file per task and day; adaptive execution sizes them.
    A rerun appends again, as a plain append lake does.  ``fmt="csv"`` writes
    CSV with a header; every value is quoted, so blanks and line breaks survive.
    """
    out = df.hint("rebalance", *DATE_PARTS)
    writer = out.write.mode("append").partitionBy(*DATE_PARTS)
    if fmt == "csv":
        writer.options(**CSV_FORMAT).option("header", True).option("quoteAll", True).csv(path)
    else:
        writer.format(fmt).save(path)


def write_results_jsonl(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write item results as JSON lines under ``path``, one folder per ``status``.

    ``ignoreNullFields=false`` keeps null fields, so every line has every key.
    """
    (df.write.mode(mode).partitionBy("status").option("ignoreNullFields", False).json(path))


def write_text_reports(df: DataFrame, path: str, key: str, text_col: str = "report") -> int:
    """Write each row's text as a file of its own, ``<key>.txt`` below ``path``; returns how many files there are."""
    named = df.select(F.concat(F.col(key).cast("string"), F.lit(".txt")).alias("name"), text_col)
    return write_keyed_files(named, path, "name", text_col, end="")
