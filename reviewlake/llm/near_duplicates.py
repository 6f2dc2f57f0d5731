"""Near-duplicate documents by HyperMinHash sketches, with every reported link confirmed on full sets.

A document is the set of its distinct five-word shingles.  Its shingle hashes fall
into ``REGISTERS`` buckets by their top bits; a bucket keeps the smallest hash as
a leading-zero count and ten mantissa bits (16 bits in all).  Empty buckets borrow
a filled one, chosen by a fixed random sequence, so that short documents can be
banded too.  Then:

1. Documents with equal sets collapse to one representative.
2. ``BANDS`` bands of four registers put similar representatives into common
   groups.  Each is compared with one leader per group, which joins the members
   of large families in work linear in the group.
3. Members of a group that are still apart are compared with each other in
   blocks.  The collision-corrected similarity estimate of their sketches rules
   out most pairs, 16-bit prints of all shingles nearly all others that do not
   link.  Prints can only overstate what two documents share, so no link is lost,
   and a large family of merely related documents does not leave as pairs.
4. Each such pair is confirmed on the full shingle sets of its texts.

A pair at exactly 75 % similarity shares no band in about 5 of a million cases, and its
estimate is too low in fewer than one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.frames import connected_components, lookup, read_table
from reviewlake.llm.wordhash import hash_runs, hash_words, mix, slices
from reviewlake.operators.joins import skew_safe_join
from reviewlake.session import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
REGISTERS = 256
BANDS = 32
BLOCK_DOCS = 256
PAIRS_PER_TASK = 4096  # pairs of one document that are compared in one task
_MANTISSA_BITS = 10
_EMPTY = 0xFFFF

SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, registers array<bigint>, prints binary"


def _distinct_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and the text each belongs to."""
    values, owner = hash_runs(hash_words(texts), SHINGLE_WORDS)
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    keep = np.ones(len(values), bool)
    keep[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[keep], owner[keep]


def _leading_zeros(values: np.ndarray) -> np.ndarray:
    zeros = np.zeros(len(values), np.uint64)
    rest = values.copy()
    for step in (32, 16, 8, 4, 2, 1):
        small = rest < (np.uint64(1) << np.uint64(64 - step))
        zeros[small] += np.uint64(step)
        rest[small] <<= np.uint64(step)
    return zeros


def _registers(values: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """One row of 16-bit registers per text; a text without shingles keeps empty registers."""
    bits = REGISTERS.bit_length() - 1
    bucket = owner * REGISTERS + (values >> np.uint64(64 - bits)).astype(np.int64)
    lowest = np.ones(len(bucket), bool)
    lowest[1:] = bucket[1:] != bucket[:-1]
    rest = (values[lowest] << np.uint64(bits)) | np.uint64(1)
    zeros = _leading_zeros(rest)
    mantissa = ((rest << zeros) << np.uint64(1)) >> np.uint64(64 - _MANTISSA_BITS)
    filled = np.full(count * REGISTERS, _EMPTY, np.uint16)
    filled[bucket[lowest]] = ((zeros << np.uint64(_MANTISSA_BITS)) | mantissa).astype(np.uint16)
    out = filled.copy()
    has_any = np.zeros(count, bool)
    has_any[owner] = True
    open_ = np.flatnonzero((filled == _EMPTY) & np.repeat(has_any, REGISTERS))
    attempt = 0
    while len(open_):
        attempt += 1
        register = open_ % REGISTERS
        probe = mix((register + attempt * REGISTERS).astype(np.uint64)) % np.uint64(REGISTERS)
        found = filled[open_ - register + probe.astype(np.int64)]
        out[open_] = found
        open_ = open_[found == _EMPTY]
    return out.reshape(count, REGISTERS)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            values, owner = _distinct_shingles(part.column("text"))
            count = part.num_rows
            ends = np.searchsorted(owner, np.arange(count + 1))
            sums = np.zeros((2, len(values) + 1), np.uint64)
            np.cumsum(mix(values), out=sums[0, 1:])
            np.cumsum(mix(values ^ np.uint64(0xA5A5A5A5A5A5A5A5)), out=sums[1, 1:])
            digest = sums[:, ends[1:]] - sums[:, ends[:-1]]
            packed = np.ascontiguousarray(_registers(values, owner, count)).view(np.int64)
            width = packed.shape[1]
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").cast(pa.int64()), pa.array(np.diff(ends)),
                pa.array(digest[0].view(np.int64)), pa.array(digest[1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(count + 1) * width, pa.int32()),
                                         pa.array(packed.reshape(-1))),
                pa.BinaryArray.from_buffers(pa.binary(), count, [
                    None, pa.py_buffer((ends * 2).astype(np.int32)), pa.py_buffer(values.astype(np.uint16))])],
                names=["doc_id", "n_shingles", "set_a", "set_b", "registers", "prints"])


def sketch(docs: DataFrame) -> DataFrame:
    """Set size, set digest, HyperMinHash registers (four to a long) and 16-bit shingle prints of every document."""
    return docs.select("doc_id", "text").mapInArrow(_sketches, SKETCH_SCHEMA)


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text_a"):
            left, left_owner = _distinct_shingles(part.column("text_a"))
            right, right_owner = _distinct_shingles(part.column("text_b"))
            owner = np.concatenate([left_owner, right_owner])
            values = np.concatenate([left, right])
            order = np.lexsort((values, owner))
            values, owner = values[order], owner[order]
            twice = (values[1:] == values[:-1]) & (owner[1:] == owner[:-1])
            shared = np.bincount(owner[1:][twice], minlength=part.num_rows)
            union = np.bincount(owner, minlength=part.num_rows) - shared
            linked = pa.array((union > 0) & (100 * shared >= SIMILARITY_PERCENT * union))
            yield part.select(["a", "b"]).filter(linked)


def confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough.

    The leader of a large family is in very many pairs, so these are split over several tasks.
    """
    pairs = materialize(pairs)
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    most = max(PAIRS_PER_TASK, -(-pairs.count() // tasks))
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    both = skew_safe_join(skew_safe_join(pairs, left, "a", target_rows=most), right, "b", target_rows=most, spread_by=["a"],
                          key_counts=pairs.groupBy("b").agg(F.count(F.lit(1)).alias("_rows")))
    return both.select("a", "b", "text_a", "text_b").mapInArrow(_confirmed, "a bigint, b bigint")


def _may_link(left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Whether the corrected similarity estimate, with 5 standard errors, and the sizes allow a link."""
    low, high = np.minimum(left_size, right_size), np.maximum(left_size, right_size)
    equal = (left == right).mean(axis=-1)
    ratio = low / np.maximum(high, 1)
    chance = 0.1699 * 2.0 ** -_MANTISSA_BITS * 4 * ratio / (1 + ratio) ** 2
    estimate = (equal - chance) / (1 - chance)
    least = SIMILARITY_PERCENT / 100
    error = np.sqrt(least * (1 - least) * (1 / REGISTERS + 1 / np.maximum(high, 1)))
    return (100 * low >= SIMILARITY_PERCENT * high) & (estimate >= least - 5 * error)


def _pairs_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the sketches of each block pair; the rows of one block pair arrive next to each other."""

    def compare(block: pa.Table) -> pa.RecordBatch:
        ids, component, side = (block.column(c).to_numpy() for c in ("doc_id", "component", "side"))
        size, band = block.column("n_shingles").to_numpy(), block.column("band")[0].as_py()
        packed = block.column("registers").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        flat = np.ascontiguousarray(packed).view(np.uint16)
        diagonal = block.column("block_a")[0].as_py() == block.column("block_b")[0].as_py()
        prints = block.column("prints").combine_chunks()
        print_bytes = np.frombuffer(prints.buffers()[1], np.int32)[prints.offset:prints.offset + len(ids) + 1]
        flat_prints = np.frombuffer(prints.buffers()[2], np.uint16)[print_bytes[0] // 2:print_bytes[-1] // 2]
        own_prints = (print_bytes - print_bytes[0]) // 2
        held_by = np.zeros(1 << 16, bool)
        first = np.arange(len(ids)) if diagonal else np.flatnonzero(side == 0)
        second = np.arange(len(ids)) if diagonal else np.flatnonzero(side == 1)
        found = [np.zeros((0, 2), np.int64)]
        for i in first:
            j = second[(second > i) if diagonal else slice(None)]
            j = j[component[j] != component[i]]
            if len(j):
                j = j[_may_link(flat[i], flat[j], size[i], size[j])]
            if len(j):  # report a pair only in the first band that holds both
                j = j[(packed[i, :BANDS] == packed[j, :BANDS]).argmax(axis=1) == band]
            if len(j):
                own = flat_prints[own_prints[i]:own_prints[i + 1]]
                held_by[own] = True
                most = np.minimum(np.add.reduceat(held_by[flat_prints], own_prints[:-1], dtype=np.int64)[j], size[i])
                held_by[own] = False
                j = j[100 * most >= SIMILARITY_PERCENT * (size[i] + size[j] - most)]
            if len(j):
                found.append(np.stack([np.minimum(ids[i], ids[j]), np.maximum(ids[i], ids[j])], axis=1))
        pairs = np.concatenate(found)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    held: pa.Table | None = None
    keys = ("band", "key", "block_a", "block_b")
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        if not rows.num_rows:
            continue
        change = np.zeros(rows.num_rows - 1, bool)
        for name in keys:
            column = rows.column(name).to_numpy()
            change |= column[1:] != column[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist()]
        for start, end in zip(cuts, cuts[1:]):
            yield compare(rows.slice(start, end - start))
        held = rows.slice(cuts[-1])
    if held is not None:
        yield compare(held)


def link_similar(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    A null or blank text has no shingles and links with nothing; a text of one to
    four words is one shingle.  Rows with a null id are their own component (null).
    Extra columns are ignored.  An empty table gives an empty result.
    """
    sketches = materialize(sketch(docs).drop("prints"))
    real = sketches.filter("n_shingles > 0 and doc_id is not null")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = materialize(real.groupBy(same_set).agg(
        F.min("doc_id").alias("rep"), F.min_by("registers", "doc_id").alias("registers"),
        F.count(F.lit(1)).alias("copies")))

    bands = classes.select(F.col("rep").alias("doc_id"), F.posexplode(F.slice("registers", 1, BANDS)).alias("band", "key"))
    shared = bands.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    members = materialize(lookup(bands, shared.withColumn("shared", F.lit(True)), ["band", "key"], "doc_id")
                          .filter("shared").select("band", "key", "doc_id"))
    wanted = members.select("doc_id").distinct()
    texts = materialize(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]))

    # One leader per group joins large families with a number of pairs linear in their size.
    leaders = members.groupBy("band", "key").agg(F.min("doc_id").alias("a"))
    near_leader = (lookup(members, leaders, ["band", "key"], "doc_id").filter("a <> doc_id")
                   .select("a", F.col("doc_id").alias("b")).distinct())
    links = materialize(confirm(near_leader, texts))
    components = connected_components(links)

    labelled = members.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    labelled = materialize(labelled)
    apart = (labelled.groupBy("band", "key")
             .agg(F.count(F.lit(1)).alias("members"), F.min("component").alias("low"), F.max("component").alias("high"))
             .filter("low <> high and members > 2")
             .select("band", "key", F.ceil(F.col("members") / BLOCK_DOCS).cast("int").alias("blocks")))
    dealt = (lookup(labelled, apart, ["band", "key"], "doc_id").filter("blocks is not null")
             .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("band", "key", "doc_id", "component", F.least("own", "other").alias("block_a"),
                     F.greatest("own", "other").alias("block_b"), (F.col("own") > F.col("other")).cast("int").alias("side")))
    blocks = ["band", "key", "block_a", "block_b"]
    rest = (dealt.join(sketch(texts), "doc_id").repartition(*blocks).sortWithinPartitions(*blocks)
            .select(*blocks, "side", "doc_id", "component", "n_shingles", "registers", "prints")
            .mapInArrow(_pairs_in_blocks, "a bigint, b bigint").distinct().join(near_leader, ["a", "b"], "left_anti"))
    components = connected_components(links.union(confirm(rest, texts)))

    reps = classes.join(components.withColumnRenamed("node", "rep"), "rep", "left").filter(
        "copies > 1 or component is not null").select(*same_set, F.coalesce("component", "rep").alias("component"))
    return lookup(sketches.drop("registers"), reps, same_set, "doc_id").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def near_duplicates_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document with its near-duplicate group; the smallest id of a group is kept."""
    return link_similar(read_table(spark, input_dir, "documents")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
