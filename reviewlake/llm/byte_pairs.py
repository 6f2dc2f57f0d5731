"""Byte-level BPE token ids of whole texts, and texts from ids.

Tokens depend on one pre-token (a word with its space, a number, a run of signs) at
a time, so each distinct pre-token of the corpus is encoded once:

1. Texts are split into pre-tokens.  A chunk of texts lists its distinct pre-tokens and
   keeps, for every position of its texts, the place of the pre-token in that list.
2. The lists are dealt out by a hash of the pre-token.  All copies of one meet in one
   task, which encodes it once and answers every chunk that asked.  However frequent
   a word is, a chunk asks once.
3. Chunk and answers meet again, and the ids are put together by position.

Decoding looks every id up in the table of token bytes.  That table has one row per
token of the vocabulary, whatever the corpus, so it travels with the plan.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.frames import read_table
from reviewlake.llm.wordhash import slices

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
CHUNK_BYTES = 1 << 24
LONGEST_PART = 1 << 22  # characters of a text that are split at a time
BUCKETS_PER_PARTITION = 8  # lists of pre-tokens are dealt out in so many buckets for each shuffle partition

_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^\s{letters}{numbers}]+|\s+(?!\S)|\s+"
_CLASSES = {"letters": r"\p{L}", "numbers": r"\p{N}"}
_CHUNK = "chunk bigint, doc_ids array<bigint>, ends binary, places binary, buckets binary, stops binary, words binary"
_SEPARATOR = b"\xff"  # no UTF-8 text holds this byte
_ASSEMBLED = 1 << 19  # positions that are put together at a time


def read_ranks(path: str) -> dict[bytes, int]:
    """The token of every rank from a file of base64 tokens and ranks; its size is that of the vocabulary."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _encoding(ranks: dict[bytes, int], pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("byte_pairs", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def _ranges(characters: set[str]) -> str:
    """The inside of a regular-expression class with exactly these characters."""
    codes = np.sort(np.fromiter(map(ord, characters), np.int64, len(characters)))
    runs = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)


class Splitting(NamedTuple):
    """How to split texts into pre-tokens as ``tiktoken`` does.

    ``regex`` and ``tiktoken`` may know different Unicode versions and then class some
    rare characters differently.  Texts with such a character need the exact pattern,
    which spells the classes out and is slower.
    """

    plain: str
    exact: str
    rare: frozenset[str]

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> Splitting:
        every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
        exact, rare = {}, set()
        for name, members in _CLASSES.items():
            encoding = _encoding(ranks, members)
            known = set(encoding.decode_bytes(encoding.encode_ordinary(every)).decode())
            rare |= known ^ set(regex.findall(members, every))
            exact[name] = _ranges(known)
        return cls(_PATTERN.format(**_CLASSES), _PATTERN.format(**exact), frozenset(rare))


def _parts(text: str, longest: int = LONGEST_PART) -> Iterator[str]:
    """A long text in parts; no pre-token reaches into white space that follows it."""
    start = 0
    while len(text) - start > longest and (cut := regex.compile(r"\S(?=\s)").search(text, start + longest)):
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]


class _Places(dict):
    """The place of every distinct word in order of first use."""

    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        return place


def _squeeze(data: bytes) -> bytes:
    return pa.compress(data, "zstd", asbytes=True)


def _expand(data: bytes, size: int) -> bytes:
    return pa.decompress(data, size, "zstd", asbytes=True)


def _chunk(number: int, part: pa.RecordBatch, splitting: Splitting, buckets: int) -> pa.RecordBatch:
    """One row for the texts of ``part``: their distinct pre-tokens by bucket, and the place of every position's in that list."""
    words, found, ends = _Places(), [np.zeros(0, np.uint32)], []
    for text in part.column("text").to_pylist():
        text = text or ""
        common = text.isascii() or splitting.rare.isdisjoint(text)
        pattern = regex.compile(splitting.plain if common else splitting.exact)
        size = 0
        for piece in _parts(text):
            found.append(np.fromiter(map(words.__getitem__, pattern.findall(piece)), np.uint32))
            size += len(found[-1])
        ends.append(size)
    spelled = [word.encode() for word in words]
    bucket = np.fromiter((crc32(word) % buckets for word in spelled), np.int32, len(spelled))
    order = np.argsort(bucket, kind="stable")
    moved = np.empty(len(words), np.uint32)
    moved[order] = np.arange(len(words), dtype=np.uint32)
    places = moved[np.concatenate(found)] if len(words) else found[0]
    first = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    lists = [_SEPARATOR.join(spelled[i] for i in group) for group in np.split(order, first[1:]) if len(group)]
    row = {"chunk": pa.array([number]), "doc_ids": pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64()))}
    row |= {name: pa.array([value], pa.binary()) for name, value in (
        ("ends", np.cumsum(ends, dtype=np.int64).tobytes()), ("places", _squeeze(places.tobytes())), ("buckets", bucket[order][first].tobytes()),
        ("stops", np.cumsum([len(words) for words in lists], dtype=np.int64).tobytes()), ("words", _squeeze(b"".join(lists))))}
    return pa.RecordBatch.from_pydict(row)


def _questions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every chunk and bucket with the chunk's pre-tokens in it."""
    for batch in batches:
        for chunk, buckets, stops, words in zip(*[batch.column(c).to_pylist() for c in ("chunk", "buckets", "stops", "words")]):
            buckets, stops = np.frombuffer(buckets, np.int32), np.frombuffer(stops, np.int64)
            words = pa.py_buffer(_expand(words, int(stops[-1]) if len(stops) else 0))
            lists = pa.Array.from_buffers(pa.large_binary(), len(stops), [None, pa.py_buffer(np.append(0, stops)), words])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(buckets), chunk)), pa.array(buckets), lists.cast(pa.binary())],
                                             names=["chunk", "bucket", "words"])


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs(doc_id, text)``; a null or empty text has no ids.

    Repeated rows and null ids are kept, other columns are left out, and a table without
    rows gives none.  ``docs`` should be a stored table, as a lost task reads its part again.
    """
    spark = docs.sparkSession
    buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    splitting = Splitting.of(ranks)
    kind = np.uint16 if max(ranks.values(), default=0) < 1 << 16 else np.uint32

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, limit=CHUNK_BYTES, rows=batch.num_rows):
                yield _chunk(number, part, splitting, buckets)
                number += 1

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, known = _encoding(ranks, splitting.plain), {}
        for batch in batches:
            ids, last = [], []
            for words in batch.column("words").to_pylist():
                words = words.split(_SEPARATOR)
                for word in words:
                    if word not in known:
                        known[word] = encoding.encode_ordinary(word.decode())
                found = [known[word] for word in words]
                ids.append(np.fromiter(chain.from_iterable(found), kind))
                ends = np.zeros(len(ids[-1]), bool)
                ends[np.cumsum([len(f) for f in found]) - 1] = True
                last.append(np.packbits(ends).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("chunk"), batch.column("bucket"), pa.array([i.tobytes() for i in ids], pa.binary()),
                                              pa.array(last, pa.binary())], names=["chunk", "bucket", "ids", "last"])

    def assemble(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("bucket")
        ids = [np.frombuffer(x.as_buffer(), kind) for x in answers.column("ids")]
        last = [np.unpackbits(np.frombuffer(x.as_buffer(), np.uint8), count=len(i)) for x, i in zip(answers.column("last"), ids)]
        ids, stops = np.concatenate([*ids, np.zeros(0, kind)]), np.flatnonzero(np.concatenate([*last, np.zeros(0, np.uint8)])) + 1
        sizes = np.diff(stops, prepend=0).astype(np.int32)
        starts = (stops - sizes).astype(np.int32)
        ends = np.frombuffer(chunk.column("ends")[0].as_buffer(), np.int64)
        places = np.frombuffer(_expand(chunk.column("places")[0].as_buffer(), 4 * int(ends[-1])), np.uint32)
        reached = np.concatenate([[0], np.cumsum(sizes[places])])  # ids before each position
        result = np.empty(reached[-1], np.int32)
        for first in range(0, len(places), _ASSEMBLED):
            some = places[first:first + _ASSEMBLED]
            low, high = reached[first], reached[first + len(some)]
            take = np.repeat(starts[some] - reached[first:first + len(some)] + low, sizes[some]) + np.arange(high - low)
            result[low:high] = ids[take]
        texts = pa.ListArray.from_arrays(pa.array(np.append(0, reached[ends]), pa.int32()), pa.array(result))
        return pa.table({"doc_id": chunk.column("doc_ids")[0].values, "ids": texts})

    chunks = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(split, _CHUNK).repartition("chunk")
    answers = (chunks.mapInArrow(_questions, "chunk bigint, bucket int, words binary").repartition("bucket")
               .mapInArrow(answer, "chunk bigint, bucket int, ids binary, last binary"))
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(assemble, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Replace the column ``ids`` by ``decoded``, the bytes of its tokens in order; other columns stay.

    Null ids give null, and an id without a token adds nothing.  The bytes are not turned
    into a string, because ids that were cut out of a text need not be valid UTF-8.
    """
    tokens = {rank: token.hex() for token, rank in ranks.items()}
    table = F.split(F.lit(",".join(tokens.get(i, "") for i in range(max(tokens, default=0) + 1))), ",")
    spelled = F.array_join(F.transform("ids", lambda i: F.get(table, i)), "")
    return encoded.withColumn("decoded", F.unhex(spelled)).drop("ids")


def tokens_job(spark: SparkSession, input_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text that they decode to.

    ``ranks_path`` defaults to the multilingual ranks in the folder that ``TOKENIZER_DIR`` names.
    """
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    encoded = encode(read_table(spark, input_dir, "documents"), ranks)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    counted = encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), "ids")
    return decode(counted, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
