"""Group spelling variants of a corpus's words with sorted permuterm rotations.

A word is closed by a terminator and written in all its rotations.  Two words
that differ in one character have a rotation each that agrees up to that
character, and a word lacking a character has one that agrees in full.  Rotations
without their last character therefore bring all such words together, and one
scan over the sorted rotations finds them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.session import materialize, ship_package

LETTERS = "A-Za-zÀ-ÿ"
_END = "$"
#: Characters of a rotation that are kept as they are; the rest of a longer one is hashed.
_HEAD = 48
_PRIME, _BASE = (1 << 127) - 1, 0x9E3779B97F4A7C15F39CC0605CEDC835 >> 2
#: A whole word, one without a character, and one without a character equal to that before it.
_WHOLE, _LACKS, _LACKS_REPEATED = 0, 1, 2


def letter_runs(docs: DataFrame, min_letters: int = 6) -> DataFrame:
    """``doc_id`` and ``word`` for every run of at least ``min_letters`` letters, with A-Z lower-cased.

    A run is never a part of a longer one.  Null texts have none.
    """
    runs = F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0)))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    word = F.when(F.col("run").rlike("[A-Z]"), F.translate("run", upper, lower)).otherwise(F.col("run"))
    return docs.select("doc_id", runs.alias("run")).select("doc_id", word.alias("word"))


def _rotations(word: str) -> Iterator[tuple[str, int]]:
    """Rotations of the closed word: in full, and without each of its letters."""
    size = len(word)
    around = (word + _END) * 2
    sums, powers = [0], [1]
    if size > _HEAD:
        for letter in around:
            sums.append((sums[-1] * _BASE + ord(letter)) % _PRIME)
            powers.append(powers[-1] * _BASE % _PRIME)

    def piece(begin: int, length: int) -> str:
        if length <= _HEAD:
            return around[begin:begin + length]
        cut, end = begin + _HEAD, begin + length
        return f"{around[begin:cut]}#{(sums[end] - sums[cut] * powers[end - cut]) % _PRIME:x}"

    for k in range(size + 1):
        yield piece(k, size + 1), _WHOLE
    for k in range(size):
        yield piece(k + 1, size), _LACKS_REPEATED if k and word[k] == word[k - 1] else _LACKS


def _rotate(frames: Iterator[pd.DataFrame], rows: int = 50_000) -> Iterator[pd.DataFrame]:
    out = []
    for frame in frames:
        for number, word in zip(frame["number"], frame["word"]):
            for rotation, kind in _rotations(word):
                out.append((rotation, number, kind))
                if len(out) == rows:
                    yield pd.DataFrame(out, columns=["rotation", "number", "kind"])
                    out = []
    yield pd.DataFrame(out, columns=["rotation", "number", "kind"])


def _near_words(words: DataFrame) -> DataFrame:
    """``number``, ``n_near`` and ``best`` (the least number) of the words one edit away from each word.

    Words under one rotation differ in a single letter at one place, so there are never more than letters.
    """
    rotations = words.select("number", "word").mapInPandas(_rotate, "rotation string, number long, kind int")
    group = Window.partitionBy("rotation")
    ordered = group.orderBy("number")
    lacking, once = F.count_if(F.col("kind") != _WHOLE).over(group), F.count_if(F.col("kind") == _LACKS).over(group)
    whole = F.count_if(F.col("kind") == _WHOLE).over(group)
    # A word that lacks one of two equal letters is the same whichever goes: it counts at the first.
    near = (F.when(F.col("kind") == _WHOLE, once)
            .when(F.col("kind") == _LACKS, lacking - 1 + whole).otherwise(lacking - 1))
    first = F.first("number").over(ordered)
    scanned = rotations.select("number", near.alias("near"),
                               F.when(first == F.col("number"), F.lead("number").over(ordered)).otherwise(first).alias("other"))
    return (scanned.where(F.col("other").isNotNull()).groupBy("number")
            .agg(F.sum("near").alias("n_near"), F.min("other").alias("best")))


def _last_forms(forms: DataFrame, steps: int) -> DataFrame:
    """Follow ``number`` -> ``form`` to the end for chains of at most ``steps`` forms; each round doubles the reach."""
    reached = forms.select("number", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        further = reached.select(F.col("number").alias("root"), F.col("root").alias("further"))
        reached = materialize(reached.join(further, "root", "left").select("number", F.coalesce("further", "root").alias("root")), "spelling-roots")
    return reached


def group_variants(words: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Count words and name the usual form of each.

    ``words`` has a column ``word`` with a row per occurrence.  Only words of at
    least ``min_letters`` characters and ``min_count`` occurrences take part, null
    words never.  Two words are near if one inserted, deleted or replaced
    character makes them equal.  Returned: ``word``; ``form``, its near word with
    most occurrences (the first in code-point order of several) if it has at least
    ``ratio`` times as many, else null; ``root``, where following forms ends (the
    word itself without one); ``n``, ``n_near`` and ``form_n`` (occurrences, near
    words and the form's occurrences).  ``ratio`` must exceed 1.
    """
    spark = words.sparkSession
    ship_package(spark)
    counted = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
    # Numbered from the most frequent word on, so the least number of several is the one to prefer.
    listed = materialize(counted.orderBy(F.desc("n"), "word").withColumn("number", F.monotonically_increasing_id()), "spelling-words")
    near = materialize(_near_words(listed), "spelling-near")
    form = listed.select(F.col("number").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    known = listed.join(near, "number", "left").join(form, "best", "left")
    known = materialize(known.withColumn("usual", F.coalesce(F.col("form_n") >= ratio * F.col("n"), F.lit(False))), "spelling-forms")
    most = listed.agg(F.max("n")).first()[0] or 1
    roots = _last_forms(known.where("usual").select("number", F.col("best").alias("form")), int(math.log(most, ratio)) + 1)
    named = roots.join(listed.select(F.col("number").alias("root"), F.col("word").alias("root_word")), "root").drop("root")
    return known.join(named, "number", "left").select(
        "word", F.when(F.col("usual"), F.col("form")).alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("usual"), F.col("form_n")).alias("form_n"))
