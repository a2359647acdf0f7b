"""Quality rules: per-document statistics and lines that many documents of a host share.

Normalised lines are hashed and counted once per document and host.  Lines
found in too large a share of a host's documents are boilerplate; a document
that consists mostly of such lines is depleted and rejected.  Everything is
built from column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.session import materialize

_SPACES = " \t\n\x0b\x0c\r"
WINDOW = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also inside nested lambdas."""
    return F.transform(F.array(value), body)[0]


def _covered(windows: Column) -> Column:
    """Words inside windows that occur twice or more; equal windows are neighbours after sorting."""
    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = lambda p: F.filter(F.sequence(F.lit(0), F.size(p) - 1),
                               lambda k: (F.get(p, k)["h"] == F.get(p, k - 1)["h"]) | (F.get(p, k)["h"] == F.get(p, k + 1)["h"]))
    places = _let(pairs, lambda p: F.sort_array(F.transform(twice(p), lambda k: F.get(p, k)["i"])))
    return _let(places, lambda at: F.aggregate(
        F.sequence(F.lit(0), F.size(at) - 1), F.lit(0),
        lambda total, k: total + F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - F.get(at, k), F.lit(WINDOW)))))


def repeated_words(words: Column) -> Column:
    """How many words lie in 5-word windows found twice or more in ``words`` (first occurrence included)."""
    window = lambda h: F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW),
                                   lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))
    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.when(F.size(h) <= WINDOW, 0).otherwise(
        _let(window(h), lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(_covered(w)))))


def document_statistics(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``source``, base statistics and its hashed lines.

    Words are runs of characters other than space and tab to carriage return.  A
    null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) != "")
    normal = lambda line: F.xxhash64(F.btrim(F.lower(F.regexp_replace(line, r"[\s\d]+", " "))))
    return docs.select(
        "doc_id", "source", F.xxhash64("text").alias("text_hash"),
        _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                       F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                                       repeated_words(w).cast("long").alias("n_repeat_words"))).alias("w"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda a: F.struct((F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines"),
                                       F.transform(a, lambda line: F.struct(normal(line).alias("line"), F.length(line).alias("chars")))
                                       .alias("lines"))).alias("l"),
    ).select("doc_id", "source", "text_hash", "w.*", "n_symbols", "l.*")


def quality_verdicts(docs: DataFrame, line_share: float = 0.1, line_docs: int = 10, keep_share: float = 0.5) -> DataFrame:
    """Statistics and verdict of every document (``doc_id``, ``text``, ``source`` as its host).

    ``base_failed``: fewer than 10 words, or over a fifth of them in repeated
    5-word windows.  A line is boilerplate if at least ``line_docs`` documents
    and ``line_share`` of the host's documents have it, compared without case,
    digits and spacing; ``boilerplate`` lists a document's such lines by hash.
    ``kept`` is false if ``base_failed`` or if under ``keep_share`` of the
    characters in lines would remain.  Null hosts count as one host; repeated
    rows count as documents of their own; an empty table gives no rows.
    """
    stats = materialize(document_statistics(docs).withColumn("row", F.monotonically_increasing_id()), "quality-rules")
    host_docs = stats.groupBy(F.col("source").alias("host")).agg(F.count("*").alias("host_docs"))
    lines = stats.select("source", F.explode(F.array_distinct(F.transform("lines", lambda x: x["line"]))).alias("line"))
    counts = lines.groupBy(F.col("source").alias("host"), F.col("line").alias("common")).agg(F.count("*").alias("found"))
    common = (counts.where(F.col("found") >= line_docs).alias("c")
              .join(host_docs.alias("h"), F.col("c.host").eqNullSafe(F.col("h.host")))
              .where(F.col("found") >= line_share * F.col("host_docs")).select("c.host", "common"))
    removed = (stats.select("row", "source", F.inline("lines"))
               .join(common, F.col("source").eqNullSafe(F.col("host")) & (F.col("line") == F.col("common")))
               .groupBy("row").agg(F.sum("chars").alias("common_chars"), F.collect_set("line").alias("boilerplate")))
    all_chars = F.aggregate("lines", F.lit(0).cast("long"), lambda total, x: total + x["chars"])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    depleted = F.coalesce(F.col("common_chars") > (1 - keep_share) * all_chars, F.lit(False))
    return (stats.join(removed, "row", "left").withColumn("base_failed", failed)
            .select("doc_id", "source", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", (~failed & ~depleted).alias("kept"),
                    F.coalesce("common_chars", F.lit(0)).alias("common_chars"), "boilerplate"))


def apply_quality_rules(docs: DataFrame, **limits: float) -> DataFrame:
    """Documents that pass, without their boilerplate lines; columns stay as they are.

    ``n_chars`` follows the text if there is such a column.
    """
    passed = quality_verdicts(docs, **limits).where("kept").select(
        F.col("doc_id").alias("passed_id"), F.col("text_hash").alias("passed_text"), "boilerplate").dropDuplicates(["passed_id", "passed_text"])
    normal = lambda line: F.xxhash64(F.btrim(F.lower(F.regexp_replace(line, r"[\s\d]+", " "))))
    text = F.when(F.col("boilerplate").isNull(), F.col("text")).otherwise(F.array_join(
        F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("boilerplate", normal(line))), "\n"))
    out = (docs.join(passed, F.col("doc_id").eqNullSafe(F.col("passed_id")) & (F.xxhash64("text") == F.col("passed_text")))
           .withColumn("text", text))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("boilerplate").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return out.select(*docs.columns)
