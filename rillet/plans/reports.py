"""Report jobs over ``report_sections``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.operators import reports as rp
from rillet.sources.tables import read_table


def assemble_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final report text per report, sections joined in plan order."""
    return rp.assemble_reports(read_table(spark, data_dir, "report_sections"))


def report_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned, written and missing sections per report."""
    return rp.report_completeness(read_table(spark, data_dir, "report_sections"))


# DuckDB SQL stating the same results, independent second implementations used by the tests.
CURRENT_SECTIONS_SQL = r"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_id, pos ORDER BY written_at DESC,
  text ASC NULLS LAST) AS rn FROM report_sections) WHERE rn = 1
"""

ASSEMBLE_REPORTS_SQL = f"""
WITH c AS ({CURRENT_SECTIONS_SQL})
SELECT report_id, arg_min(topic, pos) AS topic, CAST(count(text) AS INT) AS sections,
  coalesce(string_agg(text, '\n\n---\n\n' ORDER BY pos) FILTER (WHERE text IS NOT NULL), '') AS final_report
FROM c GROUP BY report_id
"""

REPORT_COMPLETENESS_SQL = f"""
WITH c AS ({CURRENT_SECTIONS_SQL}),
g AS (SELECT report_id, CAST(max(pos) + 1 AS INT) AS planned, list(pos) FILTER (WHERE text IS NOT NULL) AS w
      FROM c GROUP BY report_id)
SELECT report_id, planned, CAST(len(coalesce(w, [])) AS INT) AS written,
  CAST(list_filter(range(planned), lambda p: NOT list_contains(coalesce(w, []), p)) AS INT[]) AS missing
FROM g
"""
