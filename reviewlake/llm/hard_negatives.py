"""Hard negatives for training embeddings: vectors of other labels that are nearly as close as true neighbours.

An anchor is paired with its closest vectors of the same label, the positives.  Each
positive opens a window of scores below its own, and the highest-scoring vectors of other
labels in that window are its negatives.

Scores of an anchor with all vectors come from matrix products, a block of anchors at a
time.  Of every batch of vectors only those can matter that lead the batch in some window,
so only they are shuffled.  Their scores are packed into keys (anchor, falling score, id) and
sorted on the way to the anchor's partition.  One pass over the sorted pairs then opens the
windows and hands out negatives; it holds the open windows, never all pairs of an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.vectors import usable_vectors, whole_components
from reviewlake.session import materialize

ANCHOR_BLOCK = 4096  # anchors that travel with the tasks at a time
_SCORED = 128
_POSITIVE, _NEGATIVE = 0, 1  # a positive comes before negatives of the same score
_RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def leaders(scores: np.ndarray, among: np.ndarray, limit: int) -> np.ndarray:
    """Which of ``among`` have the ``limit`` highest scores of their row; of equal scores those further left."""
    scores = np.where(among, scores, -np.inf)
    if scores.shape[1] <= limit:
        return among
    least = np.partition(scores, -limit, axis=1)[:, -limit, None]
    above = scores > least
    level = among & (scores == least)
    return above | level & (np.cumsum(level, axis=1) <= limit - above.sum(axis=1, keepdims=True))


def _packed(anchors: np.ndarray, ids: np.ndarray, scores: np.ndarray, chosen: np.ndarray) -> pa.RecordBatch:
    rows, columns = np.nonzero(chosen)
    return pa.RecordBatch.from_arrays([pa.array(anchors[rows]), pa.array(scores[rows, columns].astype(np.int64)), pa.array(ids[columns])],
                                      names=["anchor", "score", "other"])


def mine(vectors: DataFrame, is_anchor: Column, *, positives: int = 5, negatives: int = 10,
         window: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """Up to ``negatives`` hard negatives for each of the ``positives`` closest vectors of every anchor.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition on
    these.  The score of two vectors is the inner product of their components
    ``floor(scale * x)``; of equal scores the smaller id comes first.  A negative scores
    between ``window`` per cent of the positive's score.  Rows take no part whose id, label or
    vector is null, that hold a null or non-finite component or whose vector is not as long as
    the first.  Of rows that repeat an id the smallest counts.  No usable rows give no result.
    """
    spark = vectors.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    usable, size = usable_vectors(vectors.select("vec_id", "label", "embedding").filter("vec_id is not null and label is not null"))
    rows = materialize(usable.repartition(partitions, "vec_id").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
                       .select(F.col("vec_id").cast("bigint"), "row.label", "row.embedding"))
    anchors = rows.filter(is_anchor)
    blocks = max(1, -(-anchors.count() // ANCHOR_BLOCK))
    pairs = [_pairs_of_block(rows, anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block), size, scale,
                             positives, negatives, window) for block in range(blocks)]
    low, high = window

    def hand_out(sorted_pairs: Iterator[tuple]) -> Iterator[tuple]:
        anchor, open_windows = None, []
        for (current, falling, kind, other), _ in sorted_pairs:
            if current != anchor:
                anchor, open_windows = current, []
            if kind == _POSITIVE:
                open_windows.append([other, -falling, 0])
                continue
            for found in open_windows:
                positive, score, rank = found
                if rank < negatives and low * score <= -100 * falling <= high * score:
                    found[2] += 1
                    yield anchor, positive, found[2], other, score, -falling

    keys = reduce(DataFrame.unionByName, pairs).rdd.map(lambda r: ((r.anchor, -r.score, r.kind, r.other), None))
    # Anchor ids can share a factor with the number of partitions; the hash of a tuple spreads them.
    placed = keys.repartitionAndSortWithinPartitions(partitions, lambda key: hash((key[0],)))
    return spark.createDataFrame(placed.mapPartitions(hand_out), _RESULT)


def _pairs_of_block(rows: DataFrame, anchors: DataFrame, size: int, scale: int, positives: int, negatives: int,
                    window: tuple[int, int]) -> DataFrame:
    """``(anchor, score, other, kind)``: the positives of a block of anchors and every vector that can be a negative."""
    held = anchors.toArrow()
    ids, labels = held.column("vec_id").to_numpy(), pd.Index(held.column("label").to_pandas())
    known = labels.unique()
    codes, matrix = known.get_indexer(labels), whole_components(held.column("embedding").combine_chunks(), size, scale)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Anchors, ids of vectors, their scores and whether the labels are equal; vectors come by rising id."""
        for batch in batches:
            batch = batch.sort_by("vec_id")
            others, values = batch.column("vec_id").to_numpy(), whole_components(batch.column("embedding"), size, scale)
            same = known.get_indexer(batch.column("label").to_pandas())
            for start in range(0, len(ids), _SCORED):
                part = slice(start, start + _SCORED)
                yield part, others, matrix[part] @ values.T, codes[part, None] == same

    def closest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, others, scores, same in scored(batches):
            yield _packed(ids[part], others, scores, leaders(scores, same & (ids[part, None] != others), positives))

    schema = "anchor bigint, score bigint, other bigint"
    # Every batch sends at most ``positives`` rows an anchor.
    ranked = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("falling"), "other"))), 1, positives)
    near = materialize(rows.mapInArrow(closest, schema).groupBy("anchor").agg(ranked.alias("near"))
                       .select("anchor", F.posexplode("near").alias("place", "near"))
                       .select("anchor", "place", (-F.col("near.falling")).alias("score"), "near.other"))
    found = near.toPandas()
    limits = np.full((len(ids), positives), np.nan)  # comparisons with a missing positive are false
    limits[pd.Index(ids).get_indexer(found["anchor"]), found["place"]] = found["score"]
    low, high = window

    def in_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, others, scores, same in scored(batches):
            chosen = np.zeros(scores.shape, bool)
            for limit in limits[part].T[:, :, None]:
                chosen |= leaders(scores, ~same & (low * limit <= 100 * scores) & (100 * scores <= high * limit), negatives)
            yield _packed(ids[part], others, scores, chosen)

    return (rows.mapInArrow(in_windows, schema).withColumn("kind", F.lit(_NEGATIVE))
            .unionByName(near.drop("place").withColumn("kind", F.lit(_POSITIVE))))
