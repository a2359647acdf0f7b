"""From raw documents to a training mix: filter, de-duplicate, decontaminate, mix.

Each stage takes the documents that the one before kept, written as Parquet
under the session's shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.decontamination import remove_contaminated
from rillet.llm.jaccard_join import keep_one_per_component
from rillet.llm.quality_rules import apply_quality_rules
from rillet.llm.repeated_passages import remove_repeats
from rillet.llm.source_mixing import mix_sources
from rillet.session import materialize
from rillet.sources.tables import read_table


#: Columns that stages read; all others only pass through.
USED = ["doc_id", "text", "source", "n_chars"]


def passing_through(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A stage whose own column names cannot clash with those of the documents.

    Columns that no stage reads have neutral names while it runs.  What the stage
    adds comes last and replaces a column of that name.
    """

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        others = {name: f"other_{k}" for k, name in enumerate(docs.columns) if name not in USED}
        result = stage(spark, docs.withColumnsRenamed(others), data_dir)
        added = [c for c in result.columns if c not in USED and c not in others.values()]
        kept = [c for c in docs.columns if c not in added]
        return result.select(*[F.col(others.get(c, c)).alias(c) for c in kept], *added)

    return run


@passing_through
def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents by rule and drop lines that a large share of a source repeats."""
    return apply_quality_rules(docs)


@passing_through
def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80% or more of their five-word shingles."""
    return keep_one_per_component(docs)


@passing_through
def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    left = remove_repeats(docs, also=others).where("n_removed = 0 OR n_removed < n_bytes")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return left.select(*docs.columns)


@passing_through
def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that contain benchmark passages."""
    return remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


@passing_through
def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's share of the mix; ``taken`` says how many words of a document to use."""
    return mix_sources(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("decontamination", decontamination),
    ("source mix", source_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), "corpus-" + name.replace(" ", "-"))
    return docs
