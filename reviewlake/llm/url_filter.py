"""URL verdicts: host and path rules first, then a list of blocked URLs behind a blocked Bloom filter.

Listed URLs are reduced to a canonical form and hashed into a Bloom filter whose
bits for one URL lie in a single 64-bit word, so a test reads one word.  URLs that
may be listed go on to an exact hash join with the list, which removes the false
positives; all others are settled without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.frames import lookup, lower_ascii

BITS_PER_URL = 16
MAX_WORDS = 1 << 20  # bounds the broadcast filter to about 16 MB; a longer list only passes more false hits
HASHES = 4


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z folded; empty without ``://``."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """Host without ``www.`` or a default port, path without a last slash, and the query without tracking fields."""
    host = F.regexp_replace(F.regexp_replace(url_host(url), r"^www\.", ""), r":(80|443)$", "")
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, r"(^|&)(utm_[^=&]*|ref|fbclid|gclid)(=[^&]*)?(?=&|$)", ""), r"^&", "")
    return F.concat(host, F.regexp_replace(url_path(url), r"/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule of ``(verdict, host, path)`` as text, and its verdict; null when none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1]) + len(r[2])):
        fits = ((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) & F.startswith(path, F.lit(rule_path))
        rule = F.when(fits, F.lit(rule_host + rule_path)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def _word_and_bits(url: Column, words: int) -> tuple[Column, Column]:
    hashed, bits = F.xxhash64(url), F.lit(0).cast("long")
    for i in range(HASHES):
        place = F.call_function("shiftrightunsigned", hashed, F.lit(6 * i)).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return F.pmod(F.call_function("shiftrightunsigned", hashed, F.lit(6 * HASHES)), F.lit(words)), bits


def bloom_filter(listed: DataFrame, words: int) -> DataFrame:
    """``(word, mask)`` of the filter over ``listed(canonical)``; words without bits have no row."""
    word, bits = _word_and_bits(F.col("canonical"), words)
    return listed.select(word.alias("word"), bits.alias("bits")).groupBy("word").agg(F.bit_or("bits").alias("mask"))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages(page_id, url)``.

    ``listed(url)`` holds the URLs to block.  The longest fitting rule decides; a
    page without a rule is blocked exactly when its canonical URL is listed.  A null
    URL or one without ``://`` has an empty host and path and is allowed.
    """
    blocked = listed.select(canonical_url(F.col("url")).alias("canonical")).filter("canonical <> ''").distinct()
    words = min(MAX_WORDS, max(1, blocked.count() * BITS_PER_URL // 64))
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), canonical_url(F.col("url")).alias("canonical"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    word, bits = _word_and_bits(F.col("canonical"), words)
    judged = judged.withColumns({"rule": rule, "verdict": verdict, "word": word, "bits": bits})
    # At most MAX_WORDS rows of two longs.
    judged = judged.join(F.broadcast(bloom_filter(blocked, words)), "word", "left").withColumn(
        "possible", F.col("verdict").isNull() & F.coalesce(F.col("mask").bitwiseAND(F.col("bits")) == F.col("bits"), F.lit(False)))
    columns = ["page_id", "host", "path", "rule"]
    settled = judged.filter(~F.col("possible")).select(*columns, F.coalesce("verdict", F.lit("allow")).alias("verdict"))
    exact = lookup(judged.filter("possible"), blocked.withColumn("listed", F.lit(True)), ["canonical"], "page_id")
    return settled.union(exact.select(*columns, F.when(F.col("listed"), "block").otherwise("allow").alias("verdict")))
