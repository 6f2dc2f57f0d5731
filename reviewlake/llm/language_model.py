"""Log-probabilities of documents under a log-bilinear neural language model.

The model predicts the next word from the two before it.  Its vocabulary grows with
the square root of the corpus: the most frequent words, the end of a text and one
symbol for all other words.  A context is the sum of its two word vectors, each
through its own matrix.  Symbols are grouped into classes by frequency; the context
first scores the classes and then the symbols of one class, each by the product of
context and symbol vector plus a bias.  Both choices are normalised by matrix
products over a batch of contexts, at a cost of about the root of the vocabulary.

Training uses noise-contrastive estimation: tell corpus words from words drawn from
the unigram distribution, whose expectation is exact within a class.  Tasks fit the
model to minibatches of their own texts; after each round their changes are averaged.

A word outside the vocabulary adds its smoothed share among such words, so the model
is a proper distribution over all words.  Word counts cover the whole training corpus:
counts of frequent words travel with the tasks, those of rare words are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.frames import read_table
from reviewlake.llm.wordhash import hash_words, slices
from reviewlake.session import materialize

WORDS_PER_ROOT = 2  # words of the vocabulary for each unit of the square root of the corpus size
MIN_VOCABULARY = 4096
FREQUENT_WORDS = 1 << 19
DIMENSIONS = 24
NOISE_WORDS = 10
ROUNDS = 3
READINGS = 1  # how often training reads each text, whatever the size of the corpus; the rounds share the readings
BATCH = 1 << 14  # small corpora use smaller batches, so that a round has MIN_STEPS of them
MIN_STEPS = 256
RATE = 0.1
SMOOTHING = 0.1
_END = np.int64(-1)  # stands for the end of a text among the word hashes
_MERGE_AT = 1 << 21
_PIECE = 1 << 14
_SCORED = 1 << 15


class Vocabulary(NamedTuple):
    """Symbols in order of falling frequency, so that a class is a range of them."""

    words: np.ndarray  # sorted hashes, the end of a text included
    symbols: np.ndarray  # the symbol of each word
    other: int
    boundary: int
    counts: np.ndarray  # by symbol
    bounds: np.ndarray  # the first symbol of each class, then the number of symbols


class Counts(NamedTuple):
    """Word counts of the training text: all as a table, the frequent ones as sorted arrays."""

    table: DataFrame
    tokens: int
    types: int
    words: np.ndarray
    counts: np.ndarray
    vocabulary: Vocabulary


def _tokens(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after every text, and the index of each text's first token."""
    hashes, first = hash_words(part.column("text"))
    return np.insert(hashes.view(np.int64), first[1:], _END), first + np.arange(len(first))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merged(held: list[np.ndarray], sums: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        words, place = np.unique(np.concatenate(held), return_inverse=True)
        return words, np.bincount(place, np.concatenate(sums)).astype(np.int64)

    held, sums, size = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for batch in batches:
        for part in slices(batch):
            words, counts = np.unique(_tokens(part)[0], return_counts=True)
            held.append(words), sums.append(counts)
            size += len(words)
            if size > _MERGE_AT:
                words, counts = merged(held, sums)
                if len(words) > _MERGE_AT // 2:  # keeps the task's memory bounded
                    yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], names=["word", "n"])
                    words, counts = words[:0], counts[:0]
                held, sums, size = [words], [counts], len(words)
    words, counts = merged(held, sums)
    yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], names=["word", "n"])


def _most_frequent(table: DataFrame, by_count: pd.DataFrame, limit: int) -> pd.DataFrame:
    """The end token and all words above the lowest count that leaves at most ``limit`` of them."""
    fits = by_count.loc[by_count["types"].cumsum() <= limit, "n"]
    least = int(fits.min()) if len(fits) else int(by_count["n"].max() if len(by_count) else 0) + 1
    return table.filter((F.col("n") >= least) | (F.col("word") == int(_END))).toPandas().sort_values("word")


def _vocabulary(words: np.ndarray, counts: np.ndarray, tokens: int) -> Vocabulary:
    if _END not in words:
        place = np.searchsorted(words, _END)
        words, counts = np.insert(words, place, _END), np.insert(counts, place, 0)
    by_symbol = np.append(counts, tokens - counts.sum())
    order = np.argsort(-by_symbol, kind="stable")
    symbols = np.argsort(order)
    by_symbol = by_symbol[order]
    # Classes of equal sums of root counts: small ones for frequent symbols, which most lookups need.
    mass = np.cumsum(np.sqrt(by_symbol + 1.0))
    cuts = np.searchsorted(mass, np.linspace(0, mass[-1], int(0.6 * np.sqrt(len(order))) + 2)[1:-1])
    return Vocabulary(words, symbols[:-1], int(symbols[-1]), int(symbols[np.searchsorted(words, _END)]), by_symbol,
                      np.unique(np.concatenate([[0], cuts, [len(order)]])))


def count_words(training: DataFrame, vocabulary: int | None = None, frequent: int = FREQUENT_WORDS) -> Counts:
    """Count every token of ``training(text)``; the driver receives ``frequent`` words and the vocabulary at most."""
    table = materialize(training.select("text").mapInArrow(_count_words, "word bigint, n bigint")
                        .groupBy("word").agg(F.sum("n").alias("n")))
    # One row per distinct count: at most about the square root of twice the corpus size.
    by_count = (table.groupBy("n").agg(F.count(F.lit(1)).alias("types")).toPandas().sort_values("n", ascending=False))
    tokens = int((by_count["n"] * by_count["types"]).sum())
    top = _most_frequent(table, by_count, frequent)
    kept = _most_frequent(table, by_count, vocabulary or max(MIN_VOCABULARY, int(WORDS_PER_ROOT * tokens ** 0.5)))
    return Counts(table, tokens, int(by_count["types"].sum()), top["word"].to_numpy(np.int64), top["n"].to_numpy(np.int64),
                  _vocabulary(kept["word"].to_numpy(np.int64), kept["n"].to_numpy(np.int64), tokens))


def _find(sorted_words: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each word in a sorted array, and whether it is there."""
    if not len(sorted_words):
        return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    place = np.minimum(np.searchsorted(sorted_words, words), len(sorted_words) - 1)
    return place, sorted_words[place] == words


def _triples(tokens: np.ndarray, first: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols two places before, one place before and at every token; texts start after boundaries."""
    place, known = _find(vocabulary.words, tokens)
    symbols = np.where(known, vocabulary.symbols[place], vocabulary.other)
    near, far = np.full(len(symbols), vocabulary.boundary), np.full(len(symbols), vocabulary.boundary)
    near[1:], far[2:] = symbols[:-1], symbols[:-2]
    starts = first[:-1]
    far[np.minimum(starts + 1, len(symbols) - 1)] = vocabulary.boundary
    far[starts] = vocabulary.boundary
    return far, near, symbols


class Model(NamedTuple):
    """Word vectors as context, one matrix per context position, and vectors and biases of symbols and classes."""

    inputs: np.ndarray
    through_far: np.ndarray
    through_near: np.ndarray
    targets: np.ndarray
    bias: np.ndarray
    class_targets: np.ndarray
    class_bias: np.ndarray


def _unigrams(vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The share of each class, and that of each symbol in its class."""
    counts, bounds = vocabulary.counts + 1.0, vocabulary.bounds
    classes = np.add.reduceat(counts, bounds[:-1])
    return (classes / classes.sum()).astype(np.float32), (counts / np.repeat(classes, np.diff(bounds))).astype(np.float32)


def new_model(vocabulary: Vocabulary, dimensions: int = DIMENSIONS, seed: int = 7) -> Model:
    """A model that starts near the unigram distribution."""
    rng = np.random.default_rng(seed)
    normal = lambda rows: rng.normal(0, 0.1, (rows, dimensions)).astype(np.float32)
    classes, symbols = _unigrams(vocabulary)
    eye = np.eye(dimensions, dtype=np.float32)
    return Model(normal(len(symbols)), eye, eye.copy(), normal(len(symbols)), np.log(symbols), normal(len(classes)), np.log(classes))


def _by_class(symbols: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """For each class among sorted ``symbols``: its places there, and its range of symbols."""
    cuts = np.searchsorted(symbols, bounds)
    for i in np.flatnonzero((np.diff(cuts) > 0) & (np.diff(bounds) > 1)):
        yield slice(cuts[i], cuts[i + 1]), slice(bounds[i], bounds[i + 1])


def _slope(context: np.ndarray, targets: np.ndarray, bias: np.ndarray, noise: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The gradient of the noise-contrastive loss by the score of every choice; ``noise`` is their expected number."""
    slope = context @ -targets.T
    slope += np.log(noise) - bias
    np.exp(slope, out=slope)
    slope += 1
    np.divide(noise, slope, out=slope)
    rows = np.arange(len(chosen))
    slope[rows, chosen] -= 1 - slope[rows, chosen] / noise[chosen]
    return slope


def _fit(model: Model, vocabulary: Vocabulary, texts: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Model:
    """Fit a copy of the model to minibatches of ``texts``, the triples of one slice after another."""
    model = Model(*(p.copy() for p in model))
    squares = Model(*(np.full_like(p, 1e-6) for p in model))
    noise_classes, noise_symbols = (NOISE_WORDS * share for share in _unigrams(vocabulary))
    rng = np.random.default_rng(7)
    size = max(64, min(BATCH, int(vocabulary.counts.sum()) // MIN_STEPS))

    def move(name: str, rows: slice | np.ndarray, gradient: np.ndarray) -> None:  # Adagrad
        values, square = getattr(model, name), getattr(squares, name)
        total = square[rows] + gradient ** 2
        square[rows] = total
        values[rows] -= RATE * gradient / np.sqrt(total)

    for triples in texts:
        mixed = rng.permutation(len(triples[0]))
        for start in range(0, len(mixed), size):
            batch = mixed[start:start + size]
            batch = batch[np.argsort(triples[2][batch])]
            far, near, symbols = (side[batch] for side in triples)
            from_far, from_near = model.inputs[far], model.inputs[near]
            context = from_far @ model.through_far + from_near @ model.through_near
            slope = _slope(context, model.class_targets, model.class_bias, noise_classes,
                           np.searchsorted(vocabulary.bounds, symbols, "right") - 1)
            pull = slope @ model.class_targets
            move("class_targets", slice(None), slope.T @ context)
            move("class_bias", slice(None), slope.sum(axis=0))
            for places, members in _by_class(symbols, vocabulary.bounds):
                targets = model.targets[members]
                slope = _slope(context[places], targets, model.bias[members], noise_symbols[members], symbols[places] - members.start)
                pull[places] += slope @ targets
                move("targets", members, slope.T @ context[places])
                move("bias", members, slope.sum(axis=0))
            sides = np.concatenate([far, near])
            order = np.argsort(sides)
            sides = sides[order]
            first = np.flatnonzero(np.diff(sides, prepend=-1))
            by_side = np.concatenate([pull @ model.through_far.T, pull @ model.through_near.T])
            move("through_far", slice(None), from_far.T @ pull)
            move("through_near", slice(None), from_near.T @ pull)
            move("inputs", sides[first], np.add.reduceat(by_side[order], first))
    return model


def _pack(change: np.ndarray) -> bytes:
    """The numbers that changed, in half precision, behind one bit for every number."""
    changed = change != 0
    return np.packbits(changed).tobytes() + change[changed].astype(np.float16).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    """The changes of one piece; numbers that did not change are zero."""
    change, bits = np.zeros(_PIECE, np.float32), np.frombuffer(data, np.uint8, _PIECE // 8)
    change[np.unpackbits(bits).astype(bool)] = np.frombuffer(data, np.float16, offset=_PIECE // 8)
    return change


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean change of every number over the tasks that changed it."""
    sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for piece, change in zip(batch.column("piece").to_pylist(), batch.column("change").to_pylist()):
            change = _unpack(change)
            total, tasks = sums.setdefault(piece, (np.zeros(len(change), np.float32), np.zeros(len(change), np.float32)))
            total += change
            tasks += change != 0
    means = [(total / np.maximum(tasks, 1)).tobytes() for total, tasks in sums.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(means, pa.binary())], names=["piece", "change"])


def train(training: DataFrame, counts: Counts, rounds: int = ROUNDS, readings: int = READINGS) -> Model:
    """Fit the model to all of ``training(text)``, reading every text ``readings`` times (at most ``rounds``).

    A hash deals the texts out to the rounds.  After each, tasks send what they changed and the changes are averaged.
    """
    vocabulary, model = counts.vocabulary, new_model(counts.vocabulary)
    for number in range(rounds):
        texts = training.select("text").filter(F.pmod(F.xxhash64("text") + number, F.lit(rounds)) < readings)

        def run(batches: Iterator[pa.RecordBatch], start: Model = model) -> Iterator[pa.RecordBatch]:
            fitted = _fit(start, vocabulary, (_triples(*_tokens(part), vocabulary) for batch in batches for part in slices(batch)))
            change = np.concatenate([(new - old).ravel() for new, old in zip(fitted, start)])
            change = np.append(change, np.zeros(-len(change) % _PIECE, np.float32)).reshape(-1, _PIECE)
            changed = np.flatnonzero(change.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(changed, pa.int32()), pa.array([_pack(change[i]) for i in changed], pa.binary())],
                                             names=["piece", "change"])

        schema = "piece int, change binary"
        means = texts.mapInArrow(run, schema).repartition("piece").mapInArrow(_average, schema).toPandas()
        if len(means):
            ends = np.cumsum([p.size for p in model])
            change = np.zeros((-(-ends[-1] // _PIECE), _PIECE), np.float32)
            change[means["piece"]] = np.frombuffer(b"".join(means["change"]), np.float32).reshape(-1, _PIECE)
            change = change.ravel()[:ends[-1]]
            model = Model(*(p + part.reshape(p.shape) for p, part in zip(model, np.split(change, ends[:-1]))))
    return model


def _log_shares(context: np.ndarray, targets: np.ndarray, bias: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    scores = context @ targets.T
    scores += bias
    scores -= scores.max(axis=1, keepdims=True)
    picked = scores[np.arange(len(chosen)), chosen]
    return picked - np.log(np.exp(scores, out=scores).sum(axis=1))


def log_probabilities(model: Model, vocabulary: Vocabulary, far: np.ndarray, near: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """``log10 P(symbol | far, near)`` of every triple, normalised over all symbols."""
    result = np.zeros(len(symbols))
    from_far, from_near = model.inputs @ model.through_far, model.inputs @ model.through_near
    for start in range(0, len(symbols), _SCORED):
        batch = start + np.argsort(symbols[start:start + _SCORED])
        context, chosen = from_far[far[batch]] + from_near[near[batch]], symbols[batch]
        logs = _log_shares(context, model.class_targets, model.class_bias,
                           np.searchsorted(vocabulary.bounds, chosen, "right") - 1)
        for places, members in _by_class(chosen, vocabulary.bounds):
            logs[places] += _log_shares(context[places], model.targets[members], model.bias[members], chosen[places] - members.start)
        result[batch] = logs / np.log(10)
    return result


_PARTS_SCHEMA = ("doc_id bigint, n_tokens bigint, n_known bigint, base double, model double, n_other bigint, "
                 "rare array<bigint>")


def score(docs: DataFrame, counts: Counts, model: Model) -> DataFrame:
    """Token counts, unigram score and model score of every row of ``docs(doc_id, text)``.

    A null or empty text is scored as the end token alone.  Scores are log10
    probabilities of the whole text, so they add up over its tokens.
    """
    words, vocabulary = counts.words, counts.vocabulary
    log_counts = np.log10(counts.counts + SMOOTHING)
    other_tokens, other_types = int(vocabulary.counts[vocabulary.other]), max(0, counts.types - len(vocabulary.words))
    share = float(np.log10(other_tokens + SMOOTHING * (other_types + 1)))
    whole = float(np.log10(counts.tokens + SMOOTHING * (counts.types + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                tokens, first = _tokens(part)
                triples = _triples(tokens, first, vocabulary)
                place, frequent = _find(words, tokens)
                logs = np.where(frequent, log_counts[place], 0.0) if len(words) else np.zeros(len(tokens))
                other = triples[2] == vocabulary.other
                sums = lambda values: np.add.reduceat(values, first[:-1])
                rare = np.flatnonzero(~frequent)
                offsets = np.searchsorted(rare, first)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(np.diff(first)), pa.array(sums(frequent.astype(np.int64))),
                    pa.array(sums(logs)), pa.array(sums(log_probabilities(model, vocabulary, *triples) + np.where(other, logs, 0))),
                    pa.array(sums(other.astype(np.int64))),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens[rare]))],
                    names=["doc_id", "n_tokens", "n_known", "base", "model", "n_other", "rare"])

    parts = materialize(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, _PARTS_SCHEMA)
                        .withColumn("row", F.monotonically_increasing_id()))
    rare = (parts.select("row", F.explode("rare").alias("word")).join(counts.table, "word", "left")
            .groupBy("row").agg(F.count("n").alias("rare_known"),
                                F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_sum")))
    rest = F.coalesce("rare_sum", F.lit(0.0))
    return parts.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(counts.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + rest - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("model") + rest - F.col("n_other") * share).alias("score"))


def held_out(doc_id: Column) -> Column:
    """A tenth of all ids, kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def language_model_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Log-probabilities of every document under a model of the documents that are not held out."""
    docs = read_table(spark, input_dir, "documents")
    training = docs.filter(~held_out(F.col("doc_id")))
    counts = count_words(training)
    scored = score(docs, counts, train(training, counts))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
