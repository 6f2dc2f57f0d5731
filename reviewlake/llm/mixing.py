"""Mix sources to target weights by hash thresholds, without sorting documents.

Each source gets a word target.  Whole multiples of a source are repeats of all its
documents; the remainder is made of the documents whose hash lies under a threshold.
Word counts by source and leading hash bits show in which bucket the budget ends;
only that bucket is split by its next bits, until it holds a single document.  A
document's hash depends on its id and text alone, so reruns agree, and a larger
budget keeps every document of a smaller one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.llm.frames import WORD_PATTERN, read_table
from reviewlake.session import materialize

WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
DIGIT_BITS = 10
_HASH_BITS = 60
_PLAN_SCHEMA = "key string, source_size bigint, target double, copies int, threshold bigint"
MAX_BROADCAST_SOURCES = 100_000


def text_size(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    """A key whose code-point order is that of the sources, with null last."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source))


def _place(docs: DataFrame) -> Column:
    """A number of ``_HASH_BITS`` bits for every document."""
    return F.call_function("shiftrightunsigned", F.xxhash64("doc_id", "text"), F.lit(64 - _HASH_BITS))


def word_targets(sizes: dict[str, int], weights: tuple[float, ...] = WEIGHTS) -> dict[str, float]:
    """Share the words of all sources by weight; a target stops at ``MAX_REPEATS`` times its source, the excess is reshared."""
    keys = sorted(sizes)
    weight = {k: weights[i % len(weights)] for i, k in enumerate(keys)}
    full: set[str] = set()
    while True:
        left = float(sum(sizes.values()) - MAX_REPEATS * sum(sizes[k] for k in full))
        total = sum(weight[k] for k in keys if k not in full)
        targets = {k: float(MAX_REPEATS * sizes[k]) if k in full else left * weight[k] / total for k in keys}
        above = {k for k in keys if k not in full and targets[k] > MAX_REPEATS * sizes[k]}
        if not above:
            return targets
        full |= above


def plan_mix(docs: DataFrame) -> DataFrame:
    """One row per source: its size, target, whole repeats and the hash threshold of the remainder.

    The driver holds one row per source; documents stay on the executors.
    """
    spark = docs.sparkSession
    sized = materialize(docs.select(_source_key(F.col("source")).alias("key"), text_size(F.col("text")).alias("size"),
                                    _place(docs).alias("place")).filter("size > 0"))
    known = {r.key: r.size for r in docs.select(_source_key(F.col("source")).alias("key")).distinct().join(
        sized.groupBy("key").agg(F.sum("size").alias("size")), "key", "left").select(
        "key", F.coalesce("size", F.lit(0)).alias("size")).collect()}
    targets = word_targets(known)
    copies = {k: min(MAX_REPEATS, int(targets[k] // n)) if n else 0 for k, n in known.items()}
    threshold = dict.fromkeys(known, 0)
    open_ = {k: targets[k] - copies[k] * n for k, n in known.items() if n and targets[k] > copies[k] * n}
    for shift in range(_HASH_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        if not open_:
            break
        state = spark.createDataFrame([(k, threshold[k], float(need)) for k, need in open_.items()],
                                      "key string, low bigint, need double")
        state = F.broadcast(state) if len(open_) <= MAX_BROADCAST_SOURCES else state
        digit = F.shiftright("place", shift)
        buckets = (sized.join(state, "key")
                   .filter(F.shiftright("place", shift + DIGIT_BITS) == F.shiftright("low", shift + DIGIT_BITS))
                   .groupBy("key", "need", digit.alias("digit")).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("docs")))
        # At most 1,024 buckets a source.
        upto = F.sum("size").over(Window.partitionBy("key").orderBy("digit"))
        edge = (buckets.withColumn("upto", upto).filter("upto >= need")
                .groupBy("key").agg(F.min_by(F.struct("digit", "size", "docs", "upto"), "digit").alias("edge")))
        edges = {r.key: r.edge for r in edge.collect()}
        for key, e in edges.items():
            need = open_.pop(key) - (e.upto - e.size)
            if e.docs > 1 and shift:
                threshold[key], open_[key] = e.digit << shift, need
            else:  # take the last document when that comes nearer to the target
                threshold[key] = (e.digit + (2 * need >= e.size)) << shift
    rows = [(k, known[k], targets[k], copies[k], threshold[k]) for k in known]
    plan = spark.createDataFrame(rows, _PLAN_SCHEMA)
    return F.broadcast(plan) if len(rows) <= MAX_BROADCAST_SOURCES else plan


def mix(docs: DataFrame) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` to every row of ``docs(doc_id, text, source)``.

    ``taken`` is the document's words times the number of times the mix uses it,
    0 to ``MAX_REPEATS``.  A null text has size 0; null sources form one source.
    Rows equal in id and text are taken together.  Columns of ``docs`` with the
    names of the added ones are replaced, all others stay.
    """
    own = [c for c in docs.columns if c not in ("size", "source_size", "target", "taken")]
    planned = docs.select(*own, _source_key(F.col("source")).alias("_key"), _place(docs).alias("_place"),
                          text_size(F.col("text")).alias("_size"))
    plan = plan_mix(docs).select(F.col("key").alias("_key"), F.struct("*").alias("_plan"))
    uses = F.col("_plan.copies") + (F.col("_place") < F.col("_plan.threshold")).cast("int")
    return planned.join(plan, "_key").select(*own, F.col("_size").alias("size"), "_plan.source_size", "_plan.target",
                                             (F.col("_size") * uses).alias("taken"))


def mixing_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document with its source's target and the words the mix takes from it."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text", "source")
    return mix(docs).select("doc_id", "size", "source_size", "target", "taken")
