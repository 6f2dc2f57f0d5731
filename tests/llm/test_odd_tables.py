"""Every corpus operator and pipeline stage on empty tables, rows of nulls and extra columns with clashing names.

All texts and pages are made up for the tests.
"""

from __future__ import annotations

import random
import uuid

import pytest

import corpus_pipeline
from reviewlake.llm import (archives, decontamination, language, language_model, licenses, mixing, near_duplicates,
                            page_text, quality, url_filter)

# Names that the operators use for their own columns.
CLASHING = ("kept score lang_pred n_words n component component_id row word window item_id size source_size target taken copies "
            "threshold key place one two good weight digest notices license_id rule verdict host path canonical first last").split()
DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _with_clashing(frame):
    from pyspark.sql import functions as F
    return frame.select("*", *[F.lit("own").alias(c) for c in CLASHING if c not in frame.columns])


@pytest.fixture(scope="module")
def documents(spark):
    """Forty texts in two languages from three sources, one near copy, one leak, noise, a repeated row, blanks and nulls."""
    rnd = random.Random(11)
    prose = lambda letters, n: " ".join("".join(rnd.choices(letters, k=rnd.randint(3, 7))) for _ in range(n))
    rows = [(i, prose("abcdefgh" if i % 2 else "qrstuvwx", 60), "aa" if i % 2 else "bb", "xyz"[i % 3], 1) for i in range(40)]
    rows += [(40, rows[7][1] + " more", "aa", "x", 1), (41, prose("abcdefgh", 30) + " " + LEAK, "aa", "y", 1), rows[3]]
    rows += [(42, "### $$$ " * 40, "aa", "x", 1), (43, "", "aa", "x", 0), (44, None, None, None, None), (None, None, None, None, None)]
    return _with_clashing(spark.createDataFrame(rows, DOCUMENTS))


LEAK = "gabe had abba dead cafe beef faded bad cab deaf head bead fade"


@pytest.fixture(scope="module")
def folder(spark, scratch, documents):
    path = str(scratch / f"corpus-{uuid.uuid4().hex}")
    documents.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)] + [(None, None, None)], "doc_id bigint, quality int, toxic int"
                          ).write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, LEAK), (2, None), (None, None)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_pipeline_drops_noise_copies_and_leaks_and_keeps_clean_documents(spark, folder, documents):
    got = corpus_pipeline.run(spark, folder)
    assert set(documents.columns) <= set(got.columns)
    ids = [r.doc_id for r in got.collect()]
    assert ids and len(ids) == len(set(ids)) and set(ids) <= set(range(40))
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == documents.columns
    left = [r.doc_id for r in docs.select("doc_id").collect()]
    assert left.count(None) == 1  # a document without an id cannot be named by a verdict and stays
    assert sorted(i for i in left if i is not None) == list(range(40))


@pytest.mark.parametrize("stage", [function for _, function in corpus_pipeline.STAGES])
def test_stages_accept_tables_without_rows_or_values(spark, folder, documents, stage):
    assert stage(spark, documents.limit(0), folder).count() == 0
    assert stage(spark, documents.filter("text is null"), folder).count() <= 2


def test_documents_without_stated_languages_stay_if_they_have_letters(spark, folder):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 + 3", None), (3, None, None), (4, "привет", None)],
                                 "doc_id bigint, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, folder).collect()} == {1, 4}


@pytest.mark.parametrize("rows", ["false", "text is null", "true"])
def test_document_operators_return_one_row_for_every_document(spark, documents, rows):
    docs = documents.filter(rows)
    count = docs.count()
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    counts = language_model.count_words(docs)
    model = language_model.train(docs, counts, rounds=1)
    assert quality.judge(docs, labels).count() == count
    assert language.predict(docs, language.learn(docs)).count() == count
    assert near_duplicates.link_similar(docs).count() == count
    assert language_model.score(docs, counts, model).count() == count
    assert licenses.find_licenses(docs, licenses.known_digests(spark)).count() == count
    assert mixing.mix(docs).count() == count
    assert decontamination.find_leaks(docs, spark.createDataFrame([], "item_id bigint, text string")).count() == 0


@pytest.mark.parametrize("rows", [[], [(None, None, None)], [(1, "http://a.org/x", "<p>Some text"), (1, "http://a.org/x", "<p>Some text")]])
def test_page_operators_return_one_row_for_every_page(spark, scratch, rows):
    pages = _with_clashing(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    path = str(scratch / f"archives-{uuid.uuid4().hex}")
    archives.write_archives(pages, path)
    assert archives.read_archives(spark, path).filter("kind <> 'gap'").count() == len(rows)
    assert page_text.extract(pages, page_text.learn_weights(pages)).count() == len(rows)
    assert url_filter.judge_urls(pages, pages.select("url"), []).count() == len(rows)
