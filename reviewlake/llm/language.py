"""Language of documents and of the spans inside mixed-language documents.

Letters are grouped into words.  A word's script (by Unicode range) narrows the
candidate languages to those that were seen in that script.  Each candidate scores
the word by the log-probabilities of its letter trigrams.  A Viterbi pass over the
words then picks the label sequence with the best total score, where every change
of language costs ``SWITCH_PENALTY``, so single odd words do not break a span.

The model is a table of ``BUCKETS`` trigram buckets by language, counted over all
training documents.  Prediction works on numpy arrays for a slice of documents at
a time; the Viterbi pass advances all documents of the slice together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.frames import read_table
from reviewlake.llm.wordhash import mix, slices

BUCKETS = 1 << 15
SWITCH_PENALTY = 6.0
UNKNOWN = "und"
MIN_SCRIPT_SHARE = 0.001
_SLICE_BYTES = 1 << 21

# First code point of each script's range and the script's name; a range ends where the next begins.
SCRIPT_RANGES = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0700, "Other"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Other"),
    (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Other"), (0x0E00, "Thai"), (0x0E80, "Other"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1380, "Other"), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2000, "Other"), (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"),
    (0xD7B0, "Other"), (0xF900, "Han"), (0xFB00, "Other"), (0x20000, "Han"), (0x32000, "Other"))
_SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})


class Model(NamedTuple):
    """``weights[bucket, language]`` log-probabilities and ``allowed[script, language]``."""

    languages: list[str]
    weights: np.ndarray
    allowed: np.ndarray


class Letters(NamedTuple):
    """The letters of a slice of texts: trigram bucket of each, word starts, script and text of each word."""

    buckets: np.ndarray
    starts: np.ndarray
    scripts: np.ndarray
    texts: np.ndarray


@lru_cache(maxsize=1)
def _letter_table() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _letters(texts: list[str | None]) -> Letters:
    joined = "\n".join(t or "" for t in texts).lower()
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len((t or "").lower()) + 1 for t in texts])
    inside = _letter_table()[codes] if len(codes) else np.zeros(0, bool)
    padded = np.zeros(len(codes) + 2, np.uint64)
    padded[1:-1] = np.where(inside, codes, 0)
    places = np.flatnonzero(inside)
    grams = (padded[places] << np.uint64(42)) ^ (padded[places + 1] << np.uint64(21)) ^ padded[places + 2]
    first = np.ones(len(places), bool)
    first[1:] = places[1:] != places[:-1] + 1
    starts = np.flatnonzero(first)
    ranges = np.searchsorted([start for start, _ in SCRIPT_RANGES], codes[places[starts]], "right") - 1
    names = np.array([_SCRIPTS.index(name) for _, name in SCRIPT_RANGES])
    owner = np.searchsorted(np.cumsum(lengths), places[starts], "right")
    return Letters((mix(grams) % np.uint64(BUCKETS)).astype(np.int64), starts, names[ranges], owner)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of trigram buckets, then of word scripts (cells from ``BUCKETS`` on), by language, for a partition."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in slices(batch, limit=_SLICE_BYTES):
            letters, labels = _letters(part.column("text").to_pylist()), np.array(part.column("lang").to_pylist())
            word_of = np.zeros(len(letters.buckets), np.int64)
            word_of[letters.starts[1:]] = 1
            label_of_word = labels[letters.texts]
            label_of_letter = label_of_word[np.cumsum(word_of)] if len(word_of) else label_of_word
            for label in set(labels.tolist()):
                cells = np.concatenate([letters.buckets[label_of_letter == label],
                                        BUCKETS + letters.scripts[label_of_word == label]])
                found = np.bincount(cells, minlength=BUCKETS + len(_SCRIPTS))
                totals[label] = totals[label] + found if label in totals else found
    for label, found in totals.items():
        cells = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([label] * len(cells), pa.string()), pa.array(cells, pa.int32()), pa.array(found[cells], pa.int64())],
            names=["lang", "cell", "n"])


def learn(labelled: DataFrame) -> Model:
    """Fit the model on all rows of ``labelled(text, lang)`` whose language is known.

    The driver receives one number per used bucket and language.  Without labelled
    text the model knows no language and predicts ``und`` for everything.
    """
    counts = (labelled.select("text", "lang").filter("lang is not null").mapInArrow(_counts, "lang string, cell int, n bigint")
              .groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + len(_SCRIPTS), len(languages)))
    table[counts["cell"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    grams, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
    allowed = scripts > MIN_SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
    allowed[~allowed.any(axis=1)] = True  # a script nobody was seen in narrows nothing
    return Model(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), allowed)


def _best_path(scores: np.ndarray, texts: np.ndarray, count: int) -> np.ndarray:
    """The label of each word on the best path of its text; all texts advance one word a step."""
    lengths = np.bincount(texts, minlength=count)
    order = np.argsort(-lengths, kind="stable")
    first = np.concatenate([[0], np.cumsum(lengths)[:-1]])[order]
    lengths = lengths[order]
    came_from = np.zeros(scores.shape, np.int8 if scores.shape[1] < 128 else np.int32)
    best, live_at = np.zeros((count, scores.shape[1])), np.searchsorted(-lengths, -np.arange(lengths[0] + 1), "left")
    own = np.arange(scores.shape[1])
    for step in range(lengths[0]):
        live = live_at[step]  # texts with more than ``step`` words
        at, now = first[:live] + step, best[:live]
        if step:
            top = now.argmax(axis=1)
            changed = now.max(axis=1) - SWITCH_PENALTY
            stays = now >= changed[:, None]
            came_from[at] = np.where(stays, own, top[:, None])
            now = np.where(stays, now, changed[:, None])
        best[:live] = now + scores[at]
    labels = np.zeros(len(scores), np.int64)
    state = best.argmax(axis=1)
    for step in range(lengths[0] - 1, -1, -1):
        at = first[:live_at[step]] + step
        labels[at] = state[:len(at)]
        state[:len(at)] = came_from[at, state[:len(at)]]
    return labels


def _may_switch(scores: np.ndarray, texts: np.ndarray, main: np.ndarray) -> np.ndarray:
    """Whether some run of a text's words gains more than one switch by leaving its ``main`` language.

    Every excursion of k runs costs at least k switches, so where no single run
    gains that much, one language throughout is the best path.
    """
    gains = scores - scores[np.arange(len(scores)), main[texts]][:, None]
    after = np.cumsum(gains, axis=0, dtype=np.float64)
    drop = texts[:, None] * (np.ptp(after) + 1)  # starts every text below all earlier ones
    lowest = np.minimum.accumulate(after - gains - drop, axis=0)
    found = np.zeros(len(main), bool)
    found[texts[(after - drop - lowest > SWITCH_PENALTY).any(axis=1)]] = True
    return found


def label_words(texts: list[str | None], model: Model) -> tuple[np.ndarray, np.ndarray]:
    """The text and the language index of every word, in order."""
    letters = _letters(texts)
    if not len(letters.starts) or not model.languages:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    scores = np.add.reduceat(model.weights[letters.buckets], letters.starts, axis=0)
    scores = np.where(model.allowed[letters.scripts], scores, scores.min(axis=1, keepdims=True) - 100)
    owner = letters.texts
    totals = np.stack([np.bincount(owner, column, minlength=len(texts)) for column in scores.T], axis=1)
    main = totals.argmax(axis=1)
    labels, mixed = main[owner], _may_switch(scores, owner, main)
    if mixed.any():
        chosen, rank = mixed[owner], np.cumsum(mixed) - 1
        labels[chosen] = _best_path(scores[chosen], rank[owner[chosen]], int(mixed.sum()))
    return owner, labels


SPANS_SCHEMA = "lang_pred string, score double, spans array<struct<lang:string, words:int>>"


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` to ``docs(doc_id, text)``; only the text is looked at.

    ``spans`` lists the language and word count of each run in order.  ``lang_pred``
    is the language of most words and ``score`` its share of them (ties: the first
    in alphabetical order).  A null text or one without letters is ``und``, score 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        size = max(1, len(model.languages))
        for batch in batches:
            for part in slices(batch, limit=_SLICE_BYTES):
                owner, labels = label_words(part.column("text").to_pylist(), model)
                votes = np.bincount(owner * size + labels, minlength=part.num_rows * size).reshape(-1, size)
                total = votes.sum(axis=1)
                chosen = np.where(total > 0, votes.argmax(axis=1), len(model.languages))
                begins = np.ones(len(owner), bool)
                begins[1:] = (owner[1:] != owner[:-1]) | (labels[1:] != labels[:-1])
                at = np.flatnonzero(begins)
                spans = pa.StructArray.from_arrays(
                    [pa.array(names[labels[at]], pa.string()), pa.array(np.diff(np.append(at, len(owner))), pa.int32())],
                    names=["lang", "words"])
                offsets = np.searchsorted(owner[at], np.arange(part.num_rows + 1))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(names[chosen], pa.string()),
                    pa.array(votes.max(axis=1) / np.maximum(total, 1)),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)],
                    names=["doc_id", "lang_pred", "score", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, f"doc_id bigint, {SPANS_SCHEMA}")


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, kept out of training to measure accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, input_dir, "documents")
    model = learn(docs.filter(~held_out(F.col("doc_id"))))
    return predict(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
