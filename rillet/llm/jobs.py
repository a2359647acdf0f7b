"""Runnable jobs over the tables ``documents``, ``labels``, ``pages``, ``benchmark`` and ``conversations``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.chat_format import format_chats
from rillet.llm.chat_reading import read_back
from rillet.llm.decontamination import find_benchmark_passages, is_contaminated
from rillet.llm.jaccard_join import jaccard_components
from rillet.llm.language_id import identify_languages, train_languages
from rillet.llm.lm_scores import lm_scores
from rillet.llm.quality_classifier import classify_quality
from rillet.llm.quality_rules import quality_verdicts
from rillet.llm.ranked_search import rank_documents
from rillet.llm.repeated_passages import remove_repeats
from rillet.llm.source_mixing import plan_mix
from rillet.llm.token_files import describe_tokens, write_token_files
from rillet.llm.url_rules import judge_urls
from rillet.session import new_run_dir
from rillet.sources.tables import read_table

#: Host, path and verdict of the crawl's URL rules.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _remainder(modulus: int):
    """A document's fold: crc32 of its id as text, modulo ``modulus``."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base statistics and verdict of every document, with its source as host."""
    return quality_verdicts(read_table(spark, data_dir, "documents")).drop("text_hash", "boilerplate")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations for training and describe what the formatted text says."""
    return read_back(format_chats(turns))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality of every document; a third of the ids is held out from training."""
    labels = read_table(spark, data_dir, "labels").where(_remainder(3) != 1)
    scored = classify_quality(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", F.coalesce(_remainder(3) == 1, F.lit(False)).alias("held_out"), "score", "predicted")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule and verdict for the URL of every crawled page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes from every document."""
    return plan_mix(read_table(spark, data_dir, "documents")).drop("row_key")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in 13-word benchmark passages, and whether they are too many."""
    found = find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), returned=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
                        "longest_match", "longest_start")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document under links of 90% shared 3-word shingles."""
    return jaccard_components(read_table(spark, data_dir, "documents")).drop("row_key", "group_key")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the ids is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    parser = train_languages(docs.where(_remainder(5) != 0))
    return identify_languages(docs, parser).select(
        "doc_id", F.coalesce(_remainder(5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stupid-backoff score of every document under the counts of all others."""
    return lm_scores(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 50-byte strings of earlier documents."""
    return remove_repeats(read_table(spark, data_dir, "documents"), keep_text=False).drop("text")


def token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token ids and describe what the files hold.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    path = new_run_dir(spark, "token-files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer)
    return describe_tokens(spark, path)


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
