"""Quality rules: repetition and length limits, then a log-likelihood ratio against trusted text.

Texts are cut into runs of letters and digits and runs of other marks.  Every such
token and every pair of neighbours is hashed to one of ``buckets`` buckets.  Two
multinomials over the buckets are compared: that of trusted documents and that of
the whole corpus.  A document's score is the mean of ``ln(trusted / corpus)`` over
its n-grams, so its length does not matter, and one fixed threshold decides.

All work runs in DataFrame expressions.  What is broadcast is bounded: one row per
bucket, and at most about ``trusted_docs`` document ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.frames import SPACE_PATTERN, read_table
from reviewlake.session import materialize

BUCKETS = 1 << 14
TRUSTED_DOCS = 20_000
THRESHOLD = -0.2
PRIOR_COUNT = 20.0
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SYMBOLS = "#*$%&|<>"


def _shifted(array: Column, by: int) -> Column:
    return F.slice(array, by + 1, F.greatest(F.size(array) - by, F.lit(0)))


def _windows(array: Column) -> Column:
    """A 64-bit hash of every run of ``WINDOW`` words."""
    runs = F.slice(F.arrays_zip(*[_shifted(array, i).alias(f"w{i}") for i in range(WINDOW)]),
                   1, F.greatest(F.size(array) - (WINDOW - 1), F.lit(0)))
    return F.transform(runs, lambda run: F.xxhash64(run))


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _covered(windows: Column) -> Column:
    """How many words lie in a window that occurs twice or more.

    Sorting (hash, position) puts equal windows side by side; a repeated window
    then covers the words up to the next repeated one, five at most.
    """
    placed = F.sort_array(F.arrays_zip(windows.alias("h"), F.sequence(F.lit(1), F.size(windows)).alias("p")))
    twins = _bind(placed, lambda x: F.zip_with(
        x, _shifted(x, 1), lambda a, b: F.when(a["h"] == b["h"], F.array(a["p"], b["p"]))))
    starts = F.sort_array(F.array_distinct(F.flatten(F.filter(twins, lambda t: t.isNotNull()))))
    gaps = _bind(starts, lambda x: F.zip_with(
        x, _shifted(x, 1), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW))))
    return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)


def text_measures(docs: DataFrame) -> DataFrame:
    """Add the word, symbol and repetition counts of ``text`` and ``base_failed``; null text has no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.select(
        "doc_id", F.trim(F.regexp_replace(text, SPACE_PATTERN, " ")).alias("_spaced"), lines.alias("_lines"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"))
    out = out.select(
        "doc_id", "n_symbols", F.array_remove(F.split("_spaced", " "), "").alias("_words"),
        F.char_length(F.replace("_spaced", F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"))
    out = out.select("doc_id", F.size("_words").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
                     _windows(F.col("_words")).alias("_windows"))
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    out = out.withColumn("n_repeat_words", F.when(repeated, _covered(F.col("_windows"))).otherwise(F.lit(0)).cast("long"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return out.drop("_windows").withColumn("base_failed", failed)


def hashed_ngrams(docs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """One row per token of ``text``: the bucket of the token and of its pair with the next one (null at the end)."""
    tokens = F.regexp_extract_all("text", F.lit(r"([\p{L}\p{N}]+|[^\p{L}\p{N}\x20\x09-\x0D]+)"), F.lit(1))
    pairs = docs.select(*[c for c in docs.columns if c != "text"], tokens.alias("t")).select(
        *[c for c in docs.columns if c != "text"],
        F.explode(F.arrays_zip(F.col("t").alias("a"), _shifted(F.col("t"), 1).alias("b"))).alias("g"))
    return pairs.select(
        *[c for c in docs.columns if c != "text"],
        F.pmod(F.xxhash64("g.a"), F.lit(buckets)).cast("int").alias("one"),
        F.when(F.col("g.b").isNotNull(), F.pmod(F.xxhash64("g.a", "g.b"), F.lit(buckets))).cast("int").alias("two"))


def trusted_ids(labels: DataFrame, limit: int = TRUSTED_DOCS) -> DataFrame:
    """About ``limit`` ids of documents labelled good, chosen by hash; fewer when there are fewer."""
    good = labels.filter("quality = 1 and toxic = 0 and doc_id is not null").select("doc_id").distinct()
    total = good.count()
    if total <= limit:
        return good
    share = int(limit / total * 1_000_000)
    return good.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)


def bucket_weights(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``(bucket, weight)``: ln of trusted over corpus probability, for buckets that the corpus uses.

    Both distributions are smoothed by ``PRIOR_COUNT`` trusted-sized counts in every
    bucket, so a bucket with little evidence weighs next to nothing and without
    trusted text all weights are 0.
    """
    # At most about TRUSTED_DOCS ids (see trusted_ids): small enough to broadcast.
    marked = docs.select("doc_id", "text").join(
        F.broadcast(trusted.select("doc_id", F.lit(1).alias("good"))), "doc_id", "left")
    grams = hashed_ngrams(marked.select("text", F.coalesce("good", F.lit(0)).cast("long").alias("good")), buckets)
    both = grams.select(F.explode(F.array("one", "two")).alias("bucket"), "good")
    counts = materialize(both.filter("bucket is not null").groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum("good").alias("good")))
    total, good = counts.agg(F.sum("n"), F.sum("good")).first()
    expected = F.col("n") * F.lit(float(good or 0) / float(total or 1))
    return counts.select("bucket", F.ln((F.col("good") + PRIOR_COUNT) / (expected + PRIOR_COUNT)).alias("weight"))


def likelihood_ratio(docs: DataFrame, weights: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``(doc_id, score)``: the mean weight of a document's n-grams; documents without tokens have no row."""
    # One row per bucket: bounded by ``buckets``.
    one = F.broadcast(weights.select(F.col("bucket").alias("one"), F.col("weight").alias("w1")))
    two = F.broadcast(weights.select(F.col("bucket").alias("two"), F.col("weight").alias("w2")))
    grams = hashed_ngrams(docs.select("doc_id", "text"), buckets).join(one, "one", "left").join(two, "two", "left")
    return grams.groupBy("doc_id").agg(
        ((F.sum(F.coalesce("w1", F.lit(0.0))) + F.sum(F.coalesce("w2", F.lit(0.0))))
         / (F.count("one") + F.count("two"))).alias("score"))


def judge(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Measures, score and ``kept`` for every row of ``docs(doc_id, text)``; other columns are ignored.

    ``labels(doc_id, quality, toxic)`` names the trusted documents.  A document is
    kept when the base rules pass and its score is at least ``threshold``; without
    trusted documents every score is 0.  Rows that repeat an id share one score.
    """
    scores = likelihood_ratio(docs, bucket_weights(docs, trusted_ids(labels)))
    return (text_measures(docs).join(scores, "doc_id", "left")
            .withColumn("score", F.coalesce("score", F.lit(0.0)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold)))


def quality_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quality measures and the verdict for every document."""
    return judge(read_table(spark, input_dir, "documents"), read_table(spark, input_dir, "labels"))
