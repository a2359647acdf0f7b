"""Language identification by cross-parsing entropy.

A suffix automaton of sample text per language spells a document in longest
matches.  Text of the same language is spelled in few long phrases, other text
in many short ones; the language that needs the fewest phrases wins.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.suffix_automaton import CrossParser
from rillet.llm.words import text_blocks, text_buffer
from rillet.session import ship_package

#: Letters a-z (A-Z count as these), one symbol for everything else in ASCII, then all other bytes.
_SYMBOLS = np.full(256, 0, np.uint8)
_SYMBOLS[97:123] = _SYMBOLS[65:91] = np.arange(1, 27)
_SYMBOLS[128:] = 27 + np.arange(128) % 64
WIDTH = 91
UNKNOWN = "und"


def _symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of each text; runs of other characters count as one space."""
    data, offsets = text_buffer(texts)
    symbols = _SYMBOLS[data]
    keep = np.ones(len(symbols), bool)
    keep[1:] = (symbols[1:] != 0) | (symbols[:-1] != 0)
    kept = np.zeros(len(symbols) + 1, np.int64)
    np.cumsum(keep, out=kept[1:])
    return symbols[keep], kept[offsets]


def train_languages(samples: DataFrame, docs_per_language: int = 200, chars_per_language: int = 40_000, pieces: int = 4) -> CrossParser:
    """Automata from ``text`` and ``lang`` of labelled rows; rows with nulls are left out.

    At most ``docs_per_language`` documents of each language, in hash order, give
    up to ``chars_per_language`` symbols of sample text.  Every document gives
    ``pieces`` pieces spread over its whole text, all of at most one length, so
    neither a long document nor the beginnings of texts dominate.  Only the pieces
    leave the executors.
    """
    known = samples.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counted = known.groupBy("lang").agg(F.least(F.count(F.lit(1)), F.lit(docs_per_language)).alias("docs"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", "text"), "doc_id")
    chosen = (known.select("lang", "doc_id", "text").withColumn("nth", F.row_number().over(order))
              .where(F.col("nth") <= docs_per_language).join(counted, "lang"))
    # Twice a document's share, as shorter documents leave some of theirs.
    size = F.ceil(F.lit(2 * chars_per_language / pieces) / F.col("docs")).cast("int")
    stretch = F.length("text") / pieces
    cut = F.array(*[F.substring("text", (stretch * k).cast("int") + 1, F.least(size, F.ceil(stretch).cast("int"))) for k in range(pieces)])
    rows = chosen.select("lang", "nth", F.posexplode(cut).alias("piece", "text")).toPandas()
    texts = {}
    for lang, own in sorted(rows.groupby("lang")):
        symbols, offsets = _symbols(pa.array(own.sort_values(["nth", "piece"])["text"], pa.string()))
        sizes = np.diff(offsets)
        share = bisect_right(range(int(sizes.max()) + 1), chars_per_language, key=lambda s: np.minimum(sizes, s).sum()) - 1
        texts[lang] = np.concatenate([symbols[a:min(b, a + share)] for a, b in zip(offsets, offsets[1:])])
    return CrossParser.fit(texts, WIDTH)


def identify_languages(docs: DataFrame, parser: CrossParser) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every document, judged by its whole ``text``.

    ``score`` tells how many phrases fewer the winner needs than the runner-up
    (0: as many, near 1: far fewer).  Null texts and texts without a letter get
    ``und`` and 0, as does everything when no language was learned.  Ties go to
    the first language by name.  Other columns are dropped except ``doc_id``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(parser)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = shared.value
        names = np.array([*parser.labels, UNKNOWN], object)
        for block in text_blocks(batches, "text"):
            count = parser.phrases(*_symbols(block.column("text")))
            ranked = np.sort(np.concatenate([count, np.full((2, count.shape[1]), np.inf)]), axis=0)
            best = count.argmin(axis=0) if len(count) else np.zeros(block.num_rows, int)
            known = block.column("has_letter").to_numpy(zero_copy_only=False) & (len(count) > 0)
            score = np.where(known & (ranked[0] > 0), 1 - ranked[0] / np.maximum(ranked[1], 1), 0.0)
            yield pa.record_batch([block.column("doc_id"), pa.array(names[np.where(known, best, -1)], pa.string()), pa.array(score)],
                                  ["doc_id", "lang_pred", "score"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("doc_id", "text", has_letter.alias("has_letter")).mapInArrow(
        identify, "doc_id long, lang_pred string, score double")
