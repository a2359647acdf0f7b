"""Spelling variants, token files and ranked search against brute-force versions on small made-up rows."""

import math
import os
import random
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from helpers import rows

from rillet.llm.ranked_search import rank_documents
from rillet.llm.spelling import group_variants, letter_runs
from rillet.llm.token_files import compress, decode, describe_tokens, read_tokens, shared_encoder, write_token_files

DOCS = "doc_id long, text string, item string, class long, rotation int, n long"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _documents():
    """Made-up texts: copies, ties, nulls, empty texts, equal ids, one long text, and columns named as in the jobs."""
    pick = random.Random(3)
    texts = [" ".join(pick.choice(["alpha", "Beta", "délta", "x9", "a,b.", "中文"]) for _ in range(pick.randrange(40))) for _ in range(60)]
    texts[7] = texts[8] = texts[9]
    texts[11] = "alpha Beta " * 20_000
    data = [(k, t) for k, t in enumerate(texts)] + [(100, None), (None, "alpha x9"), (101, ""), (102, " \n\t  alpha  ")]
    return [(i, t, "own", 1, 2, 3) for i, t in data]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_documents(), DOCS)


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def test_spelling_variants_match_brute_force(spark):
    pick = random.Random(4)
    long = "ab" * 40  # beyond the part of a rotation that is kept as it is
    base = ["balloon", "ballloon", "baloon", "balloom", "ballots", "aaaaaa", "aaaaaaa", "zzzzzz", "naïvely", "naivelyx", long, long[:50] + long[51:], long + "c", long[:-1] + "c"]
    words = [w for k, w in enumerate(base) for _ in range(pick.choice([4, 5, 9, 30, 160]) + 2 * (k == 0))]
    count = {w: n for w, n in Counter(words).items() if n >= 5 and len(w) >= 6}
    near = {w: [x for x in count if _one_edit(w, x)] for w in count}
    form = {w: min(x, key=lambda y: (-count[y], y)) if (x := near[w]) else None for w in count}
    form = {w: f if f and count[f] >= 5 * count[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    expected = [(w, form[w], root(w), n, len(near[w]), count.get(form[w])) for w, n in count.items()]
    frame = spark.createDataFrame([(w, 1) for w in words] + [(None, 1)], "word string, number int")
    assert rows(group_variants(frame), "word", "form", "root", "n", "n_near", "form_n") == sorted(expected, key=repr)


def test_forms_are_followed_to_the_last(spark):
    chain = [("abcdef", 1), ("abcdeg", 2), ("abcdhg", 4), ("abcihg", 8), ("abjihg", 16), ("akjihg", 32)]
    frame = spark.createDataFrame([(w,) for w, n in chain for _ in range(n)], "word string")
    found = group_variants(frame, min_count=1, ratio=2).collect()
    assert {r.root for r in found} == {"akjihg"} and sum(r.form is None for r in found) == 1


def test_letter_runs_are_whole(spark):
    frame = spark.createDataFrame([(1, "Abcdef-GHIJKL7short ÀÉîôûß_x"), (2, None)], "doc_id long, text string")
    assert rows(letter_runs(frame), "doc_id", "word") == [(1, "abcdef"), (1, "ghijkl"), (1, "ÀÉîôûß")]


@pytest.mark.parametrize("size", [0, 1, 2, 5000])
def test_compressed_ids_decode_from_anywhere(size):
    rng = np.random.default_rng(size)
    ids = np.r_[np.zeros(size, np.int64), np.tile(rng.integers(0, 90_000, 50), size // 50), rng.integers(0, 9, size)].astype(np.uint32)
    grammar = compress(ids, min_count=3)
    assert decode(grammar).tolist() == ids.tolist()
    assert size < 5000 or len(grammar.symbols) < len(ids) // 2
    for first in range(0, len(ids), 777):
        assert decode(grammar, first, min(first + 9, len(ids))).tolist() == ids[first:first + 9].tolist()


def test_words_encode_like_whole_texts(tokenizer):
    pick = random.Random(1)
    parts = ["a", "é", " ", "\n", "\t", "中", "'s", "'", "1", "!", "ß", " ", "\u0085", "　", "<|endoftext|>", "the"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randrange(30))) for _ in range(3000)] + [None, ""]
    with open(tokenizer, encoding="utf-8") as file:
        encoder = shared_encoder(file.read())
    ids, ends = encoder.encode(pa.array(texts), 0)
    whole = [e.ids + [0] for e in encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip([0, *ends], ends)] == whole


def test_token_files_hold_all_texts_in_order(spark, docs, tokenizer, tmp_path):
    path = str(tmp_path / "tokens")
    write_token_files(docs, path, tokenizer, shard_bytes=1000)
    with open(tokenizer, encoding="utf-8") as file:
        whole = shared_encoder(file.read()).tokenizer
    expected, start, ids = [], 0, {}
    for doc_id, text, *_ in sorted(_documents(), key=lambda d: (d[0] is not None, d[0])):
        ids[doc_id] = whole.encode(text or "", add_special_tokens=False).ids + [0]
        expected.append((doc_id, start, len(ids[doc_id]), zlib.crc32(struct.pack(f"<{len(ids[doc_id])}I", *ids[doc_id]))))
        start += len(ids[doc_id])
    assert rows(describe_tokens(spark, path), "doc_id", "start", "n_tokens", "ids_crc32") == sorted(expected, key=repr)
    assert read_tokens(spark, path, [11, 100]) == {11: ids[11], 100: [0]}


@pytest.mark.parametrize("part_bytes", [16 << 20, 40])
def test_ranked_search_matches_brute_force(spark, docs, part_bytes):
    items = [(1, "ALPHA alpha beta"), (2, "délta 中文 b"), (3, "absent"), (4, None), (1, "ALPHA alpha beta"), (5, "x9 a")]
    split = lambda t: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or "")))
    bags = [(i, split(t)) for i, t, *_ in _documents()]
    n_docs, n_words = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    having = Counter(w for _, b in bags for w in b)
    expected = []
    for item, text in set(items):
        scores = []
        for i, bag in bags:
            m = 25 + 75 * bag.total() * n_docs // n_words
            weigh = lambda w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[w] + 1)))
            score = sum(times * weigh(w) * (10**9 * bag[w] // (1000 * bag[w] + 8 * m)) for w, times in split(text).items() if w in bag)
            scores += [(-score, i is None, i)] if score else []
        expected += [(item, k + 1, i, -s) for k, (s, _, i) in enumerate(sorted(scores)[:10])]
    found = rank_documents(docs, spark.createDataFrame(items, "item_id long, text string"), part_bytes=part_bytes)
    assert rows(found, "item_id", "rank", "doc_id", "score") == sorted(expected, key=repr)


def test_empty_tables_give_empty_results(spark, tokenizer, tmp_path):
    none, items = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a")], "item_id long, text string")
    write_token_files(none, str(tmp_path / "none"), tokenizer)
    for result in (group_variants(letter_runs(none)), describe_tokens(spark, str(tmp_path / "none")), rank_documents(none, items),
                   rank_documents(spark.createDataFrame([(1, "a")], "doc_id long, text string"), items.limit(0))):
        assert result.count() == 0
