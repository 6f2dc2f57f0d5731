"""Prepare a document corpus for training: five stages, each written as Parquet before the next reads it.

Every stage takes ``(spark, docs, input_dir)`` and works on all documents that the
stage before it kept.  All but the last return the columns of ``documents``; the
last adds how many words the mix takes from each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import decontamination, language, mixing, near_duplicates, quality
from reviewlake.llm.frames import read_table
from reviewlake.session import work_dir

MIN_LANGUAGE_SHARE = 0.5


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not in ``rejected(doc_id)``; documents without an id stay."""
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop documents that break the length and repetition rules or read unlike trusted text."""
    verdicts = quality.judge(docs, read_table(spark, input_dir, "labels"))
    return _without(docs, verdicts.filter("not kept").select("doc_id"))


def known_language(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop documents without letters and those in which no language holds half of the words.

    If no document states its language, there is none to tell apart and all documents with letters stay.
    """
    model = language.learn(docs)
    if not model.languages:
        return _without(docs, docs.filter(~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).select("doc_id"))
    found = language.predict(docs, model)
    unclear = (F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < MIN_LANGUAGE_SHARE)
    return _without(docs, found.filter(unclear).select("doc_id"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group, once."""
    groups = near_duplicates.link_similar(docs)
    kept = _without(docs, groups.filter("doc_id <> component_id").select("doc_id"))
    repeated = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1 and doc_id is not null").select("doc_id")
    twice = kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
    return _without(kept, repeated).unionByName(twice)


def no_benchmark_leaks(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, re-parameterised or not."""
    leaks = decontamination.find_leaks(docs, read_table(spark, input_dir, "benchmark"))
    return _without(docs, leaks.select("doc_id").distinct())


def source_mix(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents that the mix uses, with the words it takes from each."""
    return mixing.mix(docs).filter("taken > 0")


STAGES = [
    ("quality rules", quality_rules),
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark leaks", no_benchmark_leaks),
    ("source mix", source_mix),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``input_dir``."""
    docs, folder = read_table(spark, input_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, input_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
