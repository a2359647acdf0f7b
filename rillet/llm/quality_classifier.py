"""Learned quality scores: gradient-boosted trees over statistics of whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.boosted_trees import BoostedTrees, fit_trees
from rillet.llm.words import WHITESPACE, byte_values, split_words, text_blocks, text_buffer
from rillet.session import materialize, ship_package

_KINDS = {"letters": b"abcdefghijklmnopqrstuvwxyz", "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789",
          "stops": b".,;:?", "marks": b"!", "symbols": b"#*$%&|<>@_=+~^/\\{}[]"}
STATISTICS = ["log_words", "word_length", "words_distinct", "log_lines", "lines_distinct", "words_per_line",
              *[f"{kind}_share" for kind in _KINDS]]


def _distinct(rows: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """Distinct hashes per row, by one sort of (row, hash) packed in 64 bits."""
    keys = np.sort(rows.astype(np.uint64) << np.uint64(40) | hashes >> np.uint64(24))
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[first] >> np.uint64(40)).astype(np.int64), minlength=n)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text, in the order of ``STATISTICS``; zeros for an empty text."""
    data, offsets = text_buffer(texts)
    n, size = len(texts), np.maximum(np.diff(offsets), 1)
    words, lines = (split_words(data, offsets, byte_values(s, False)) for s in (WHITESPACE, b"\n"))
    n_words, n_lines = (np.bincount(w.row, minlength=n) for w in (words, lines))
    length = np.bincount(words.row, words.end - words.start, n)
    columns = [np.log1p(n_words), length / np.maximum(n_words, 1), _distinct(words.row, words.hash, n) / np.maximum(n_words, 1),
               np.log1p(n_lines), _distinct(lines.row, lines.hash, n) / np.maximum(n_lines, 1), n_words / np.maximum(n_lines, 1)]
    for chars in _KINDS.values():
        table = np.zeros(256, bool)
        table[np.frombuffer(chars, np.uint8)] = True
        total = np.zeros(len(data) + 1, np.int64)
        np.cumsum(table[data], out=total[1:])
        columns.append(np.diff(total[offsets]) / size)
    return np.column_stack(columns)


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``features`` (array of double) of every document, repeated rows included."""
    ship_package(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            values = statistics(block.column("text"))
            features = pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), values.ravel())
            yield pa.record_batch([block.column("doc_id"), features], ["doc_id", "features"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id long, features array<double>")


def train_quality(features: DataFrame, labels: DataFrame, max_rows: int = 100_000) -> BoostedTrees:
    """Fit on at most ``max_rows`` labelled documents, taken in hash order.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows with nulls are left out.
    """
    rows = (features.join(labels.select("doc_id", "quality").dropna(), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows).toPandas())
    x = np.array(rows["features"].tolist(), float).reshape(-1, len(STATISTICS))
    return fit_trees(x, rows["quality"].to_numpy(float))


def score_quality(features: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add ``score`` (0 to 1, higher: better) and ``predicted`` to documents with ``features``."""

    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        return pd.Series(model.probability(np.array(values.tolist(), float).reshape(-1, len(STATISTICS))))

    return features.withColumn("score", score("features")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def classify_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Learn from ``labels`` and score every document of ``docs``; null and empty texts are scored too."""
    features = materialize(document_statistics(docs), "quality-classifier")
    return score_quality(features, train_quality(features, labels, max_rows)).drop("features")
