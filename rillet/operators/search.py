"""Ranked search of help articles by the words of a question."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.select import pick_one_per_key
from rillet.session import materialize, ship_package

# Ranking parameters: how soon repeats of a word stop counting, and how much long articles are marked down.
SATURATION, LENGTH_SHARE = 1.2, 0.75
# Words of questions and of articles that one task compares at most, and words of questions worth a task of their own.
QUESTION_WORDS, ARTICLE_WORDS, WORTH_A_TASK = 2_000_000, 1_000_000, 50_000


def words(text: Column | str) -> Column:
    """Runs of letters and digits of any script, lower-cased; none for null."""
    found = F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)"), 1)
    return F.coalesce(F.transform(found, F.lower), F.array().cast("array<string>"))


def word_scores(articles: DataFrame) -> DataFrame:
    """``word, guide_name, score``: what each word of an article adds to its rank (BM25).

    ``articles`` holds one row per ``guide_name``, with its ``text``.
    """
    split = articles.select("guide_name", words("text").alias("words")).withColumn("length", F.size("words"))
    size = split.agg(F.count(F.lit(1)).alias("articles"), F.avg("length").alias("mean_length"))
    uses = (split.select("guide_name", "length", F.explode("words").alias("word"))
            .groupBy("word", "guide_name").agg(F.count(F.lit(1)).alias("uses"), F.first("length").alias("length")))
    spread = uses.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    rarity = F.log(1 + (F.col("articles") - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.col("mean_length"))
    score = rarity * (SATURATION + 1) * F.col("uses") / (F.col("uses") + damping)
    return uses.join(spread.hint("merge"), "word").crossJoin(F.broadcast(size)).select("word", "guide_name", score.alias("score"))


def _best_of_block(searches: pa.Table, articles: pa.Table, k: int) -> pa.Table:
    """``search, guide_name, score``: the ``k`` best of these ``articles`` for each of these ``searches``."""
    articles = articles.take(pc.sort_indices(articles["guide_name"]))
    held = articles["words"].combine_chunks()
    words = held.flatten().dictionary_encode()
    by_word = np.argsort(words.indices, kind="stable")
    starts = np.searchsorted(np.asarray(words.indices)[by_word], np.arange(len(words.dictionary) + 1))
    article = np.asarray(pc.list_parent_indices(held), dtype=np.int64)[by_word]
    added = np.asarray(articles["scores"].combine_chunks().flatten())[by_word]

    asked = searches["search"].combine_chunks()
    known = np.asarray(pc.fill_null(pc.index_in(asked.flatten(), words.dictionary), -1))
    ends = np.cumsum(pc.list_value_length(asked))
    rows, found, scores = [], [], []
    for row, search in enumerate(np.split(known, ends[:-1])):
        spans = [slice(starts[w], starts[w + 1]) for w in search if w >= 0]
        if not spans:
            continue
        total = np.bincount(np.concatenate([article[s] for s in spans]), np.concatenate([added[s] for s in spans]), len(articles))
        # Rounded scores decide, so those just below the k-th best may tie with it.
        bar = np.partition(total, -k)[-k] - 2e-6 if len(total) > k else 0
        near = np.flatnonzero(total > max(bar, 0))
        rounded = np.floor(total[near] * 1e6 + 0.5) / 1e6
        best = np.argsort(-rounded, kind="stable")[:k]
        rows.append(np.full(len(best), row))
        found.append(near[best])
        scores.append(rounded[best])
    pick = lambda parts: np.concatenate([np.empty(0, np.int64), *parts])
    return pa.table({"search": asked.take(pa.array(pick(rows))), "guide_name": articles["guide_name"].take(pa.array(pick(found))),
                     "score": pa.array(np.concatenate([np.empty(0), *scores]))})


def best_articles(questions: DataFrame, guides: DataFrame, keys: list[str], k: int = 5) -> DataFrame:
    """The ``k`` help articles that match each question's words best, ranked from 1; ties by ``guide_name``.

    Only the words that some article holds matter, and questions repeat: each
    distinct set of such words is searched once and its answer given to all
    questions that share it.  Articles without a common word never appear.

    Searches and articles are dealt into blocks, and a task adds up the scores of
    one block of each in arrays.  Only its ``k`` best per search go on, so matches
    of common words never become rows.
    """
    spark = questions.sparkSession
    ship_package(spark)
    articles = pick_one_per_key(guides.where(F.col("kind") == "article"), ["guide_name"],
                                [-F.col("version"), -F.unix_micros("updated_at")], ["text"])
    added = F.collect_list(F.struct("word", "score"))
    scored = materialize(word_scores(articles).groupBy("guide_name").agg(added.alias("_a"))
                         .select("guide_name", F.col("_a.word").alias("words"), F.col("_a.score").alias("scores")), "article-words")
    asked = questions.select(*keys, F.explode(F.array_distinct(words("question"))).alias("word"))
    known = asked.join(scored.select(F.explode("words").alias("word")).distinct().hint("merge"), "word", "left_semi")
    searches = materialize(known.groupBy(*keys).agg(F.sort_array(F.collect_list("word")).alias("search")), "searches")

    total = lambda df, words: df.agg(F.sum(F.size(words))).first()[0] or 1
    asked_words = total(searches, "search")
    parts = max(ceil(asked_words / QUESTION_WORDS), min(ceil(asked_words / WORTH_A_TASK), spark.sparkContext.defaultParallelism))
    blocks = ceil(total(scored, "words") / ARTICLE_WORDS)
    deal = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = searches.select("search").distinct().select("search", deal("search", parts).alias("part"), each(blocks).alias("block"))
    right = scored.select("*", deal("guide_name", blocks).alias("block"), each(parts).alias("part"))
    matches = left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInArrow(
        lambda some, against: _best_of_block(some, against, k), "search array<string>, guide_name string, score double")
    best_first = Window.partitionBy("search").orderBy(F.col("score").desc(), "guide_name")
    ranked = matches.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return searches.join(ranked.hint("merge"), "search").select(*keys, "rank", "guide_name", "score")
