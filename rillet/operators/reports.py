"""Planned and written report sections: assembly and completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.select import asc_nulls_last, desc_key, pick_one_per_key

SECTION_SEPARATOR = "\n\n---\n\n"


def current_sections(sections: DataFrame) -> DataFrame:
    """One row per (report_id, pos): latest ``written_at``, ties to the smallest text (null last)."""
    return pick_one_per_key(sections, ["report_id", "pos"], [desc_key("written_at"), *asc_nulls_last("text")],
                            ["topic", "name", "description", "text", "written_at"])


def assemble_reports(sections: DataFrame, separator: str = SECTION_SEPARATOR) -> DataFrame:
    """Join each report's written sections in plan order; topic from the first planned section."""
    cur = current_sections(sections)
    return cur.groupBy("report_id").agg(
        F.min_by("topic", "pos").alias("topic"),
        F.sort_array(F.collect_list(F.when(F.col("text").isNotNull(), F.struct("pos", "text")))).alias("_w"),
    ).select("report_id", "topic", F.size("_w").cast("int").alias("sections"),
             F.array_join(F.transform("_w", lambda s: s["text"]), separator).alias("final_report"))


def finish_reports(planned: DataFrame, sections: DataFrame, separator: str = SECTION_SEPARATOR) -> DataFrame:
    """Per plan the number of ``planned`` and ``written`` sections and the ``final_report``; nulls for an invalid plan."""
    joined = sections.where(F.col("text").isNotNull()).groupBy("report_id").agg(F.sort_array(F.collect_list(F.struct("pos", "text"))).alias("_w"))
    valid = F.col("sections").isNotNull()
    texts = F.transform("_w", lambda s: s["text"])
    return planned.join(joined, "report_id", "left").select(
        "report_id", "topic", F.when(valid, F.size("sections")).alias("planned"),
        F.when(valid, F.coalesce(F.size("_w"), F.lit(0))).alias("written"),
        F.when(valid, F.coalesce(F.array_join(texts, separator), F.lit(""))).alias("final_report"))


def report_completeness(sections: DataFrame) -> DataFrame:
    """Planned sections (greatest pos + 1), written ones, and the positions still missing."""
    cur = current_sections(sections)
    g = cur.groupBy("report_id").agg(
        (F.max("pos") + 1).cast("int").alias("planned"),
        F.collect_set(F.when(F.col("text").isNotNull(), F.col("pos"))).alias("_written"))
    missing = F.filter(F.sequence(F.lit(0), F.col("planned") - 1), lambda p: ~F.array_contains("_written", p))
    return g.select("report_id", "planned", F.size("_written").cast("int").alias("written"),
                    F.when(F.col("planned") > 0, missing).otherwise(F.array().cast("array<int>")).alias("missing"))
