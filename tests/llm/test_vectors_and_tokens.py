"""Vector codes, hard negatives and byte-pair ids against plain results on small rows.

All vectors, texts and token ranks are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from reviewlake.llm import byte_pairs, hard_negatives, vector_codes

VECTORS = "vec_id bigint, label string, embedding array<float>, code string, row string, error string"


@pytest.fixture(scope="module")
def vectors():
    """Groups of near vectors with many equal ones; a repeated row, null and non-finite values, an empty and a short vector."""
    rnd = random.Random(1)
    centres = [[rnd.uniform(-0.3, 0.3) for _ in range(8)] for _ in range(6)]
    rows = []
    for i in range(400):
        step = 0.0 if i % 5 == 0 else 0.05
        vector = [float(np.float32(c + rnd.uniform(-step, step))) for c in centres[i % 6]]
        rows.append((i, None if i % 50 == 7 else "abc"[i % 3], vector, "own", "own", "own"))
    rows += [rows[9], (400, "a", None, "", "", ""), (401, "a", [0.1] * 7 + [None], "", "", ""), (402, "a", [0.1] * 7 + [float("nan")], "", "", ""),
             (403, "b", [0.1] * 7 + [float("inf")], "", "", ""), (404, "b", [], "", "", ""), (405, "c", [0.1], "", "", ""), (406, "c", [0.0] * 8, "", "", "")]
    return rows


def _usable(rows):
    return [r for r in rows if r[2] and len(r[2]) == 8 and all(x is not None and np.isfinite(x) for x in r[2])]


@pytest.mark.parametrize("count", [5, 1000])
def test_vector_codes_equal_rounds_that_search_everything(spark, vectors, count):
    rows = sorted(_usable(vectors[:count]), key=lambda r: r[0])
    values = np.floor(4096 * np.array([r[2] for r in rows])).astype(int).reshape(len(rows), 4, 2)
    books = values[:16].transpose(1, 0, 2).copy()
    distances = lambda: ((values[:, :, None] - books) ** 2).sum(axis=3)
    for _ in range(6):
        nearest = distances().argmin(axis=2)
        for part in range(4):
            for entry in set(nearest[:, part]):
                mine = values[nearest[:, part] == entry, part]
                books[part, entry] = mine.sum(axis=0) // len(mine)
    nearest, errors = distances().argmin(axis=2), distances().min(axis=2).sum(axis=1)
    coded, codebooks = vector_codes.compress(spark.createDataFrame(vectors[:count], VECTORS).repartition(3), ("label",), parts=4)
    assert (codebooks == books).all()
    assert sorted((r.vec_id, r.label or "", r.code, r.error) for r in coded.collect()) == sorted(
        (r[0], r[1] or "", "".join(f"{n:02x}" for n in code), int(error)) for r, code, error in zip(rows, nearest, errors))


def test_an_entry_that_comes_back_costs_no_search():
    values = np.array([[0, 0], [10, 0], [11, 1], [100, 100]])
    home, away = np.array([[0, 0], [11, 0], [100, 100]]), np.array([[60, 0], [70, 0], [40, 0]])
    memory, _, searched = vector_codes.nearest_entries(values, np.zeros(4, vector_codes._MEMORY), home[None])
    assert searched == 4
    # The steps of the entries add up to far more than the bounds, yet each is where it was.
    again, error, searched = vector_codes.nearest_entries(values, memory, np.stack([home, away, home]))
    assert (searched, error.tolist(), again["entry"].tolist(), again["stamp"].tolist()) == (0, [0, 1, 1, 0], [0, 1, 1, 2], [0] * 4)
    moved, error, searched = vector_codes.nearest_entries(values, memory, np.stack([home, away]))
    assert searched == 4 and moved["entry"].tolist() == [2, 2, 2, 1] and moved["stamp"].tolist() == [1] * 4


def test_hard_negatives_equal_a_full_ranking(spark, vectors):
    rows = {r[0]: r for r in _usable(vectors) if r[1]}
    ids = sorted(rows)
    values = {i: np.floor(256 * np.array(rows[i][2])) for i in ids}
    expected = []
    for anchor in ids:
        if anchor % 20:
            continue
        score = {i: int(values[anchor] @ values[i]) for i in ids}
        ranked = sorted((i for i in ids if i != anchor), key=lambda i: (-score[i], i))
        for positive in [i for i in ranked if rows[i][1] == rows[anchor][1]][:3]:
            fit = [i for i in ranked if rows[i][1] != rows[anchor][1] and 30 * score[positive] <= 100 * score[i] <= 90 * score[positive]]
            expected += [(anchor, positive, n + 1, i, score[positive], score[i]) for n, i in enumerate(fit[:4])]
    got = hard_negatives.mine(spark.createDataFrame(vectors, VECTORS), F.col("vec_id") % 20 == 0, positives=3, negatives=4)
    assert expected and sorted(map(tuple, got.collect())) == sorted(expected)


def test_anchors_without_any_score_above_zero(spark):
    rows = [(0, "a", [0.0, 0.0]), (1, "a", [1.0, 0.0]), (2, "b", [1.0, 1.0]), (3, "b", [-1.0, 0.0]), (4, "a", [0.0, 1.0])]
    got = hard_negatives.mine(spark.createDataFrame(rows, "vec_id bigint, label string, embedding array<double>"), F.col("vec_id") == 0, negatives=1)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 1, 2, 0, 0), (0, 4, 1, 2, 0, 0)]


@pytest.mark.parametrize("rows", ["false", "embedding is null"])
def test_vector_operators_accept_tables_without_vectors(spark, vectors, rows):
    empty = spark.createDataFrame(vectors, VECTORS).filter(rows)
    coded, codebooks = vector_codes.compress(empty, ("label",))
    assert coded.count() == 0 and codebooks.size == 0
    assert hard_negatives.mine(empty, F.lit(True)).count() == 0


@pytest.fixture(scope="module")
def ranks():
    """All bytes and the pairs of a few common words."""
    tokens = [bytes([i]) for i in range(256)] + [b" t", b"he", b" the", b"ing", b"in", b"an", b"  ", b"\n\n", b"12", "é".encode(), b"'s", b"!!"]
    return {token: rank for rank, token in enumerate(tokens)}


def test_ids_equal_those_of_the_whole_text_and_decode_to_it(spark, ranks):
    rnd = random.Random(2)
    encoding = tiktoken.Encoding("test", pat_str=byte_pairs._PATTERN.format(**byte_pairs._CLASSES), mergeable_ranks=ranks, special_tokens={})
    pieces = [" the", "'s", "'S", "the", " ", "  ", "\n\n", "\t", " ", "12", " 3", "!!", " !", "é", "日本", "😀", "՘", "\U00031350", "\x1c", "ing\r\n", "<|endoftext|>", "\0"]
    texts = ["".join(rnd.choices(pieces, k=rnd.randint(1, 60))) for _ in range(300)]
    texts += [None, "", " ", "a" * 5000, " the end" * 20_000, texts[0]]
    rows = [(i if i % 50 else None, t, "own", "own") for i, t in enumerate(texts)] + [(1, texts[1], "own", "own")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string, words string").repartition(3)
    encoded = byte_pairs.encode(docs, ranks)
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.ids) for r in encoded.collect()), key=key) == sorted(((i, encoding.encode_ordinary(t or "")) for i, t, *_ in rows), key=key)
    assert sorted(((r.doc_id, bytes(r.decoded)) for r in byte_pairs.decode(encoded, ranks).collect()), key=key) == sorted(
        ((i, (t or "").encode()) for i, t, *_ in rows), key=key)
    assert byte_pairs.encode(docs.limit(0), ranks).count() == 0
    assert [r.ids for r in byte_pairs.encode(docs.filter("text is null"), ranks).collect()] == [[]]


def test_long_texts_are_split_where_no_token_ends_up_cut():
    text = "ab  cd12 \n ef!?  " * 50
    parts = list(byte_pairs._parts(text, 20))
    assert len(parts) > 20 and "".join(parts) == text
    find = byte_pairs.regex.compile(byte_pairs._PATTERN.format(**byte_pairs._CLASSES)).findall
    assert [w for part in parts for w in find(part)] == find(text)


def test_ids_that_are_null_decode_to_null(spark, ranks):
    rows = [(1, [258, 257]), (2, None), (3, [])]
    got = byte_pairs.decode(spark.createDataFrame(rows, "doc_id bigint, ids array<int>"), ranks).collect()
    assert {r.doc_id: r.decoded for r in got} == {1: b" thehe", 2: None, 3: b""}
