"""Documents that are a known licence text, or state a licence in a line of their own.

Texts are put into a canonical form: case and punctuation go, lines that only state
a copyright go, and equivalent spellings become one.  The digest of the whole form
is looked up among the digests of known licences by a hash join, so a match means
that the entire text agrees.  Each line is looked up in the same way among short
licence notices.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.frames import read_table
from reviewlake.session import materialize

_TEXTS = Path(__file__).with_name("license_texts")

# Spellings that mean the same in a licence; the second replaces the first.
EQUIVALENT_WORDS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze", "artefact": "artifact",
    "authorisation": "authorization", "authorised": "authorized", "catalogue": "catalog", "centre": "center",
    "favour": "favor", "favourite": "favorite", "fulfil": "fulfill", "fulfilment": "fulfillment",
    "initialise": "initialize", "judgement": "judgment", "labelling": "labeling", "labour": "labor",
    "merchantibility": "merchantability", "optimisation": "optimization", "organisation": "organization",
    "organisations": "organizations", "practise": "practice", "programme": "program", "realise": "realize",
    "recognise": "recognize", "utilisation": "utilization", "whilst": "while", "wilful": "willful", "https": "http",
    "v2": "2", "v3": "3"}
_WORD = re.compile(r"[^\W_]+")
_COPYRIGHT = re.compile(r"\s*(?:portions\s+)?(?:copyright\b|©|\(c\))\s*(?:\(c\)|©|\d|<|\[|by\b).*|\s*all rights reserved\W*", re.I)
_END_OF_TERMS = "end of terms and conditions"
_BULLET = re.compile(r"^\s*(?:\(?[0-9a-z]{1,2}[.)]|[*•-])\s+", re.I)


def canonical_lines(text: str | None) -> Iterator[str]:
    """The canonical form of every line that holds a word; copyright lines are left out."""
    for line in (text or "").split("\n"):
        if not _COPYRIGHT.fullmatch(line):
            words = _WORD.findall(_BULLET.sub("", line).lower())
            if words:
                yield " ".join([EQUIVALENT_WORDS.get(w, w) for w in words])


def digest(lines: Iterable[str]) -> bytes:
    """The digest of a canonical text; line breaks do not matter."""
    return hashlib.sha1(" ".join(lines).encode("utf-8", "surrogatepass")).digest()


def known_digests(spark: SparkSession) -> DataFrame:
    """``(digest, license_id, whole)`` of the licence texts and notices that come with the library."""
    rows = set()
    for path in _TEXTS.glob("*.txt"):
        if path.stem != "notices":
            lines = list(canonical_lines(path.read_text("utf-8")))
            rows.add((digest(lines), path.stem, True))
            if _END_OF_TERMS in lines:  # the advice on how to apply a licence is often left out
                end = lines.index(_END_OF_TERMS)
                rows |= {(digest(lines[:end]), path.stem, True), (digest(lines[:end + 1]), path.stem, True)}
    for line in (_TEXTS / "notices.txt").read_text("utf-8").splitlines():
        license_id, _, notice = line.partition("\t")
        rows.add((digest(canonical_lines(notice)), license_id, False))
    return spark.createDataFrame(sorted(rows), "digest binary, license_id string, whole boolean")


def text_digests(docs: DataFrame) -> DataFrame:
    """``(doc_id, digest, notices)``: the digest of the whole text and those of its distinct lines."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            lines = [list(canonical_lines(text)) for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "digest": [digest(x) if x else None for x in lines],
                                "notices": [[digest([x]) for x in dict.fromkeys(found)] for found in lines]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, digest binary, notices array<binary>")


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``(doc_id, license_id, notices)`` for every row of ``docs(doc_id, text)``.

    ``license_id`` names the licence that the whole text is, else null; ``notices``
    lists the licences named by lines of the text in alphabetical order.  Null and
    empty texts match nothing.  Rows that repeat an id are each returned.  ``known`` must be
    small, as it is sent to every task; its size does not depend on the documents.
    """
    digests = materialize(text_digests(docs).withColumn("row", F.monotonically_increasing_id()))
    whole = known.filter("whole").groupBy("digest").agg(F.min("license_id").alias("license_id"))
    short = known.filter("not whole").select(F.col("digest").alias("line"), F.col("license_id").alias("notice"))
    stated = (digests.select("row", F.explode("notices").alias("line")).join(F.broadcast(short), "line")
              .groupBy("row").agg(F.array_sort(F.collect_set("notice")).alias("found")))
    return digests.join(F.broadcast(whole), "digest", "left").join(stated, "row", "left").select(
        "doc_id", "license_id", F.coalesce("found", F.array().cast("array<string>")).alias("notices"))


def licenses_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """The licence that every document is or states."""
    return find_licenses(read_table(spark, input_dir, "documents"), known_digests(spark))
