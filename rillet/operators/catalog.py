"""File catalog operators over a listing table of ``path, name, kind, size, content``.

Object-store listings have no directory rows, so directories are derived from
key prefixes ("implied" directories).  Ancestors are produced by exploding each
path's own prefixes (bounded by its depth), so no step compares paths pairwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.text import glob_to_regex

FILE, DIRECTORY, OTHER, UNKNOWN, NOT_FOUND = "file", "directory", "other", "unknown", "not_found"


def ancestors(path_col: str = "path"):
    """Proper ancestors of a ``/``-separated path, nearest last (``a/b/c`` -> ``a``, ``a/b``)."""
    parts = F.split(F.col(path_col), "/", -1)
    return F.when(F.size(parts) > 1,
                  F.transform(F.sequence(F.lit(1), F.size(parts) - 1),
                              lambda i: F.array_join(F.slice(parts, 1, i), "/"))
                  ).otherwise(F.array().cast("array<string>"))


def base_name(path_col: str = "path"):
    return F.regexp_extract(F.col(path_col), r"([^/]*)\z", 1)


def parent_path(path_col: str = "path"):
    return F.when(F.col(path_col).contains("/"), F.regexp_extract(F.col(path_col), r"(?s)^(.*)/[^/]*\z", 1))


def catalog_rollup(entries: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """One row per entry and per implied directory: ``path, kind, implied, files, bytes``.

    Every entry emits itself and one row per ancestor folder (carrying its size
    when it is a file); a single grouped aggregate by path then gives each
    path's own kind (if it has a row), whether it is only implied, and the
    files and bytes below it.  One scan and one shuffle, combined map-side, so
    a top-level folder holding most files costs no more than any other.
    ``wanted`` (distinct ``path``) limits the result, before the shuffle.
    """
    is_file = F.col("kind") == FILE
    own = F.struct(F.col("path").alias("p"), F.col("kind").alias("k"), F.lit(True).alias("own"),
                   F.lit(0).cast("long").alias("f"), F.lit(0).cast("long").alias("b"))
    anc = F.transform(ancestors(), lambda a: F.struct(
        a.alias("p"), F.lit(DIRECTORY).alias("k"), F.lit(False).alias("own"),
        F.when(is_file, 1).otherwise(0).cast("long").alias("f"),
        F.when(is_file, F.col("size")).otherwise(0).cast("long").alias("b")))
    rows = entries.select(F.explode(F.concat(F.array(own), anc)).alias("e")).select("e.*")
    if wanted is not None:
        rows = rows.join(wanted.select(F.col("path").alias("p")), "p", "left_semi")
    g = rows.groupBy(F.col("p").alias("path")).agg(
        F.max("own").alias("_own"), F.max_by("k", "own").alias("kind"),
        F.sum("f").alias("files"), F.sum("b").alias("bytes"))
    return g.select("path", "kind", (~F.col("_own")).alias("implied"), "files", "bytes")


def implied_directories(entries: DataFrame) -> DataFrame:
    """Ancestors of any entry that have no row of their own (one ``path`` column)."""
    return catalog_rollup(entries).where("implied").select("path")


def scan_catalog(entries: DataFrame) -> DataFrame:
    """Every entry plus every implied directory, with name, parent, kind, depth and ``implied``."""
    return catalog_rollup(entries).select(
        "path", base_name().alias("name"), parent_path().alias("parent"), "kind",
        (F.size(F.split("path", "/", -1)) - 1).cast("int").alias("depth"), "implied")


def read_text_objects(entries: DataFrame) -> DataFrame:
    """UTF-8 text of each stored file; undecodable bytes give null text and an error."""
    files = entries.where((F.col("kind") == FILE) & F.col("content").isNotNull())
    text = F.try_validate_utf8(F.col("content").cast("string"))
    return files.select(
        "path", text.alias("text"),
        F.when(text.isNull(), F.lit("invalid UTF-8")).alias("error"),
        F.char_length(text).cast("long").alias("chars"),
    )


def search_paths(entries: DataFrame, pattern: str = "*", root: str | None = None, kind: str | None = None,
                 recursive: bool = True) -> DataFrame:
    """Entries and implied directories whose base name matches a shell glob, labelled by kind.

    ``root`` limits the search to paths below that folder (``None``: the whole
    catalog); ``recursive=False`` keeps only its direct children; ``kind``
    (``file`` or ``directory``) keeps one kind.
    """
    cat = scan_catalog(entries)
    hits = cat.where(F.col("name").rlike(glob_to_regex(pattern)))
    if root is not None:
        base = root.rstrip("/")
        hits = hits.where(F.col("parent") == base) if not recursive else hits.where(
            F.col("path").startswith(base + "/"))
    elif not recursive:
        hits = hits.where(F.col("parent").isNull())
    if kind is not None:
        hits = hits.where((F.col("kind") == kind) if kind == DIRECTORY else (F.col("kind") != DIRECTORY))
    label = F.concat(F.when(F.col("kind") == DIRECTORY, F.lit("[DIR] ")).otherwise(F.lit("[FILE] ")), "path")
    return hits.select("path", label.alias("label"))


def list_child_directories(entries: DataFrame, root: str | None = None) -> DataFrame:
    """Direct child directories of ``root`` (top-level ones when ``None``)."""
    return search_paths(entries, "*", root, DIRECTORY, recursive=False)


def classify_paths(paths: DataFrame, entries: DataFrame) -> DataFrame:
    """Type each distinct path as file, directory, unknown (exists, other kind) or not_found."""
    asked = paths.select("path").where(F.col("path").isNotNull()).distinct()
    typed = asked.join(catalog_rollup(entries, asked).select("path", F.col("kind").alias("_kind")), "path", "left")
    path_type = (F.when(F.col("_kind") == FILE, F.lit(FILE))
                 .when(F.col("_kind") == DIRECTORY, F.lit(DIRECTORY))
                 .when(F.col("_kind").isNotNull(), F.lit(UNKNOWN))
                 .otherwise(F.lit(NOT_FOUND)))
    return typed.select("path", path_type.alias("path_type"))


def path_type_counts(classified: DataFrame, examples: int = 2) -> DataFrame:
    """Paths per type with the first ``examples`` paths in code-point order.

    file, directory and not_found always appear; unknown only when present.
    The examples are found by repeated grouped ``min`` (map-side combined), so a
    type holding most paths never gathers them in one task.
    """
    spark = classified.sparkSession
    counts = classified.groupBy("path_type").agg(F.count(F.lit(1)).alias("paths"))
    found = None
    remaining = classified
    for i in range(examples):
        m = remaining.groupBy("path_type").agg(F.min("path").alias(f"ex{i}"))
        found = m if found is None else found.join(m, "path_type", "full")
        # At most one row per type (four types): a provably tiny broadcast.
        remaining = remaining.join(F.broadcast(m), "path_type").where(F.col("path") > F.col(f"ex{i}")).select(
            "path_type", "path")
    fixed = spark.createDataFrame([(FILE,), (DIRECTORY,), (NOT_FOUND,), (UNKNOWN,)], "path_type string")
    out = fixed.join(counts, "path_type", "left").join(found, "path_type", "left")
    ex = F.filter(F.array(*[F.col(f"ex{i}") for i in range(examples)]), lambda x: x.isNotNull())
    return (out.select("path_type", F.coalesce("paths", F.lit(0)).alias("paths"), ex.alias("examples"))
            .where((F.col("path_type") != UNKNOWN) | (F.col("paths") > 0)))


def directory_size_rollup(entries: DataFrame) -> DataFrame:
    """Files and bytes below every directory (own rows and implied), at any depth; zero when empty."""
    return (catalog_rollup(entries).where(F.col("kind") == DIRECTORY)
            .select("path", "files", F.col("bytes").cast("long").alias("bytes")))


def duplicate_file_names(entries: DataFrame) -> DataFrame:
    """File names held by at least two files, with the count and the smallest path."""
    return (entries.where(F.col("kind") == FILE).groupBy("name")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("path").alias("first_path"))
            .where(F.col("copies") >= 2))


def count_files_by_prefix(prefixes: DataFrame, entries: DataFrame) -> DataFrame:
    """Files under each prefix folder (path starts with prefix + '/'); zero is a valid answer.

    Each file contributes its own ancestor folders, which are joined to the
    prefixes; ``event_day=1`` therefore never counts files under ``event_day=10``.
    """
    wanted = prefixes.select("prefix").where(F.col("prefix").isNotNull()).distinct()
    per_folder = (entries.where(F.col("kind") == FILE)
                  .select(F.explode(ancestors()).alias("prefix"))
                  .join(wanted, "prefix", "left_semi")
                  .groupBy("prefix").agg(F.count(F.lit(1)).alias("files")))
    return wanted.join(per_folder, "prefix", "left").select(
        "prefix", F.coalesce("files", F.lit(0)).alias("files"))
