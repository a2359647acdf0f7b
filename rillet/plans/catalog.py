"""File catalog jobs over the ``file_entries`` listing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.operators import catalog as cat
from rillet.sources.tables import read_table


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_entries")


def scan_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file and directory, implied directories included, with depth."""
    return cat.scan_catalog(_entries(spark, data_dir))


def read_text_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored file as UTF-8 text, flagging undecodable files."""
    return cat.read_text_objects(_entries(spark, data_dir))


def search_paths(spark: SparkSession, data_dir: str, pattern: str = "*.py") -> DataFrame:
    """Files and directories whose base name matches ``pattern``."""
    return cat.search_paths(_entries(spark, data_dir), pattern)


def directory_size_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and bytes below every directory."""
    return cat.directory_size_rollup(_entries(spark, data_dir))


def duplicate_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """File names that occur in more than one place."""
    return cat.duplicate_file_names(_entries(spark, data_dir))


# DuckDB SQL stating the same results, independent second implementations used by the tests.
CATALOG_SQL = r"""
WITH parts AS (SELECT path, string_split(path, '/') AS p FROM file_entries),
anc AS (SELECT DISTINCT array_to_string(p[1:i], '/') AS path
        FROM parts, LATERAL generate_series(1, len(p) - 1) AS g(i) WHERE len(p) > 1),
implied AS (SELECT path FROM anc WHERE path NOT IN (SELECT path FROM file_entries)),
allp AS (SELECT path, kind, false AS implied FROM file_entries
         UNION ALL SELECT path, 'directory', true FROM implied)
SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name,
  CASE WHEN contains(path, '/') THEN regexp_extract(path, '^(.*)/[^/]*$', 1) END AS parent,
  kind, CAST(len(path) - len(replace(path, '/', '')) AS INT) AS depth, implied
FROM allp
"""

SCAN_FILE_CATALOG_SQL = CATALOG_SQL

DIRECTORY_SIZE_ROLLUP_SQL = f"""
WITH c AS ({CATALOG_SQL})
SELECT d.path, count(f.path) AS files, CAST(coalesce(sum(f.size), 0) AS BIGINT) AS bytes
FROM (SELECT path FROM c WHERE kind = 'directory') d
LEFT JOIN file_entries f ON f.kind = 'file' AND starts_with(f.path, d.path || '/')
GROUP BY d.path
"""

DUPLICATE_FILE_NAMES_SQL = r"""
SELECT name, count(*) AS copies, min(path COLLATE "C") AS first_path
FROM file_entries WHERE kind = 'file' GROUP BY name HAVING count(*) >= 2
"""

SEARCH_PATHS_SQL = f"""
WITH c AS ({CATALOG_SQL})
SELECT path, CASE WHEN kind = 'directory' THEN '[DIR] ' ELSE '[FILE] ' END || path AS label
FROM c WHERE regexp_full_match(name, '(?s).*\\.py')
"""

READ_TEXT_OBJECTS_SQL = r"""
SELECT path, t AS text, CASE WHEN t IS NULL THEN 'invalid UTF-8' END AS error, CAST(length(t) AS BIGINT) AS chars
FROM (SELECT path, try(decode(content)) AS t FROM file_entries WHERE kind = 'file' AND content IS NOT NULL)
"""
