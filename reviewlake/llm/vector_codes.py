"""Short codes for vectors: each part of a vector becomes the number of the nearest entry of a codebook.

Codebooks are trained by rounds of assigning parts to entries and moving entries to the
mean of their parts, with exact results but few exact searches.  An exact search leaves a
bound behind, the distance to the second nearest entry, stamped with its round.  Later
rounds compare today's entries with those of that round, which are kept: a bound shrinks
by the length of an entry's whole way since then, not by the sum of its steps, so an entry
that swings to and fro costs nothing.  A part whose own entry is nearer than the bound
keeps it; only the others are searched again.

Rounds pass over the stored vectors in place.  The driver holds the codebooks alone, whose
size does not depend on the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.llm.frames import read_table
from reviewlake.llm.vectors import usable_vectors, whole_components
from reviewlake.operators.joins import skew_safe_join
from reviewlake.session import materialize

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
LARGEST = 1 << 24  # components beyond it could overflow a squared distance
# What a round remembers of every part of a vector.
_MEMORY = np.dtype([("entry", "u1"), ("stamp", "u1"), ("bound", "f8")])


def _split(vectors: pa.Array, size: int, parts: int, scale: int) -> np.ndarray:
    whole = whole_components(vectors, size, scale)
    if whole.size and np.abs(whole).max() > LARGEST:
        raise ValueError(f"a vector component is beyond {LARGEST / scale:g}")
    return whole.astype(np.int64).reshape(len(whole), parts, size // parts)


def nearest_entries(values: np.ndarray, memory: np.ndarray, history: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Assign one part of many vectors to the nearest entry of its latest codebook, ties to the lower number.

    ``history`` holds the codebooks of all rounds so far.  Returns the new memory, the
    squared distances and how many parts were searched exactly.
    """
    latest, now = history[-1], len(history) - 1
    way = np.sqrt(((history - latest) ** 2).sum(axis=2, dtype=np.float64))  # of each entry since each round
    # The longest way of any entry but one, since each round.
    longest = np.stack([np.delete(way, entry, axis=1).max(axis=1, initial=0) for entry in range(len(latest))], axis=1)
    memory = memory.copy()
    error = ((values - latest[memory["entry"]]) ** 2).sum(axis=1)
    bound = memory["bound"] - longest[memory["stamp"], memory["entry"]]
    search = np.flatnonzero(np.sqrt(error) >= bound - 1e-9 * (1 + memory["bound"]))
    distances = np.stack([((values[search] - entry) ** 2).sum(axis=1) for entry in latest], axis=1)
    found, rows = distances.argmin(axis=1), np.arange(len(search))
    error[search] = distances[rows, found]
    distances[rows, found] = np.iinfo(np.int64).max
    memory["entry"][search], memory["stamp"][search], memory["bound"][search] = found, now, np.sqrt(distances.min(axis=1))
    return memory, error, len(search)


def compress(vectors: DataFrame, keep: tuple[str, ...] = (), *, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors(vec_id, embedding)`` and the codebooks, indexed by part, entry and component.

    Components count as ``floor(scale * x)``.  Every codebook starts with the vectors of the
    smallest ids, null ids last; with fewer vectors than ``entries`` it is smaller.  An entry
    without parts stays.  The result has ``vec_id``, the columns ``keep``, ``code`` (an entry
    number of two hex digits for each part) and ``error`` (the squared distance).  Vectors
    that are null or hold null or non-finite components are left out, as are those of another
    length than the first; repeated rows each count.  A table without vectors gives no rows.
    """
    usable, size = usable_vectors(vectors.select("vec_id", *keep, "embedding"))
    if size % parts:
        raise ValueError(f"{size} components cannot be cut into {parts} equal parts")
    first = usable.select("vec_id", "embedding").orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).toArrow()
    state = usable.withColumn("memory", F.lit(None).cast("binary"))
    schema = T.StructType([*state.schema, T.StructField("error", T.LongType())])
    start = _split(first.column("embedding").combine_chunks(), size, parts, scale).transpose(1, 0, 2)
    history = start[None]  # by round, part, entry and component
    blank = np.zeros(parts, _MEMORY).tobytes()

    def assign(frame: DataFrame) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch], history: np.ndarray = history) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = _split(batch.column("embedding"), size, parts, scale)
                memory = np.frombuffer(b"".join(m or blank for m in batch.column("memory").to_pylist()), _MEMORY).reshape(-1, parts)
                found = [nearest_entries(values[:, p], memory[:, p], history[:, p]) for p in range(parts)]
                memory, error = np.stack([f[0] for f in found], axis=1), sum(f[1] for f in found)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array([m.tobytes() for m in memory], pa.binary()), pa.array(error)],
                                                 schema=pa.schema([*batch.schema, pa.field("error", pa.int64())]))

        return materialize(frame.select(*state.columns).mapInArrow(run, schema))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(start.shape, np.int64), np.zeros(start.shape, np.int64)
        for batch in batches:
            values = _split(batch.column("embedding"), size, parts, scale)
            memory = np.frombuffer(b"".join(batch.column("memory").to_pylist()), _MEMORY).reshape(-1, parts)
            for part in range(parts):
                np.add.at(total[part], memory["entry"][:, part], values[:, part])
                count[part] += np.bincount(memory["entry"][:, part], minlength=start.shape[1])[:, None]
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel()), pa.array(count.ravel())],
                                         names=["place", "total", "n"])

    if not len(first):
        return assign(state).select("vec_id", *keep, F.lit("").alias("code"), "error"), start
    for _ in range(rounds):
        state = assign(state)
        table = (state.mapInArrow(sums, "place int, total bigint, n bigint").groupBy("place")
                 .agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas().sort_values("place"))
        total, n = (table[c].to_numpy(np.int64).reshape(start.shape) for c in ("total", "n"))
        history = np.concatenate([history, np.where(n > 0, total // np.maximum(n, 1), history[-1])[None]])
        state = state.drop("error")
    width = _MEMORY.itemsize
    code = F.concat(*[F.lower(F.hex(F.substring("memory", 1 + width * part, 1))) for part in range(parts)])
    return assign(state).select("vec_id", *keep, code.alias("code"), "error"), history[-1]


def vector_codes_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Codes of all embeddings with their error, the error of all vectors with the same label and a digest of the codebooks."""
    coded, codebooks = compress(read_table(spark, input_dir, "embeddings"), ("label",))
    coded = coded.withColumn("group", F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit("")))
    by_label = materialize(coded.groupBy("group").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("_rows")))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    joined = skew_safe_join(coded, by_label.drop("_rows"), "group", spread_by=["vec_id"], key_counts=by_label)
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
