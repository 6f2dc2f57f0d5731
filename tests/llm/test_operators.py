"""Corpus operators against brute-force results or hand-worked cases on small tables with odd rows.

The texts, pages and archives are made up for the tests, the damaged ones on purpose.
"""

from __future__ import annotations

import collections
import gzip
import math
import random
import re
import uuid
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlake.llm import (archives, decontamination, language, language_model, licenses, mixing, near_duplicates,
                            page_text, quality, url_filter)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, lang string, source string, n_shingles string, size string"


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _prose(rnd, count, letters="abcdefgh"):
    return " ".join("".join(rnd.choices(letters, k=rnd.randint(2, 6))) for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    """Clean, copied, nearly copied, repetitive, very long, blank and null texts; repeated rows and null keys."""
    rnd = random.Random(3)
    texts = [_prose(rnd, rnd.randint(1, 120)) for _ in range(40)]
    texts += [texts[0].upper(), texts[1], texts[1] + " more", None, "", " \n\t ", "one two", "One  two", "é ß #1 % |"]
    texts += ["a b c d e " * 30, "same line\nsame line\n\nsame line", _prose(rnd, 30_000)]
    long = texts[5].split() + _prose(rnd, 100).split()
    texts += [" ".join(long), " ".join(long[:60] + ["changed"] + long[61:])]
    out = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, "x", "y") for i, t in enumerate(texts)]
    return [*out, out[3], (None, "a text without an id", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def test_near_duplicates_equal_brute_force(spark, docs, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = _words(text)
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a is not None and b is not None and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    got = near_duplicates.link_similar(docs).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(d, len(s), group[d]) for d, s in sets.items()}
    assert near_duplicates.link_similar(docs.limit(0)).count() == 0


def test_large_family_of_related_texts_is_linked_without_a_common_leader(spark):
    rnd = random.Random(8)
    text, rows = _prose(rnd, 200).split(), []
    for i in range(700):  # a chain: each text changes one more word of the one before
        text[(i * 7) % 200] = f"new{i}"
        rows.append((i, " ".join(text)))
    got = near_duplicates.link_similar(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.component_id for r in got.collect()} == {0}


def test_quality_measures_equal_brute_force(spark, docs, rows):
    labels = spark.createDataFrame([(i, int(i < 30), 0) for i in range(40)] + [(None, 1, 0)], "doc_id bigint, quality int, toxic int")
    expected = collections.Counter()
    for doc_id, text, *_ in rows:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        seen = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {j for i in range(len(words) - 4) if seen[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        expected[(doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                  len(lines) - len(set(lines)), len(covered), failed)] += 1
    got = quality.judge(docs, labels).collect()
    assert collections.Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
                               for r in got) == expected
    assert not any(r.kept and r.base_failed for r in got)
    assert {r.score for r in quality.judge(docs, labels.limit(0)).collect()} == {0.0}


def test_noise_is_rejected_and_prose_kept(spark):
    rnd = random.Random(4)
    good = [(i, _prose(rnd, 80)) for i in range(300)]
    noise = [(1000 + i, " %%% ".join(_prose(rnd, 60).split())) for i in range(30)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(150)], "doc_id bigint, quality int, toxic int")
    got = quality.judge(spark.createDataFrame(good + noise, "doc_id bigint, text string"), labels).collect()
    assert {r.doc_id for r in got if r.kept} == {i for i, _ in good}


def test_language_of_spans_and_odd_texts(spark):
    rnd = random.Random(5)
    train = [(t, lang) for lang, letters in (("aa", "abcde"), ("bb", "vwxyz"), ("el", "αβγδε")) for t in
             (_prose(rnd, 50, letters) for _ in range(20))]
    model = language.learn(spark.createDataFrame([*train, (None, "aa"), ("abc", None)], "text string, lang string"))
    mixed = f"{_prose(rnd, 20, 'abcde')} {_prose(rnd, 30, 'vwxyz')} {_prose(rnd, 10, 'αβγδε')}"
    texts = [(1, mixed), (2, None), (3, "12 + 3"), (4, "привет мир"), (5, _prose(rnd, 5, "αβγδε"))]
    got = {r.doc_id: r for r in language.predict(spark.createDataFrame(texts, "doc_id bigint, text string"), model).collect()}
    assert [tuple(s) for s in got[1].spans] == [("aa", 20), ("bb", 30), ("el", 10)]
    assert (got[1].lang_pred, got[1].score) == ("bb", 0.5)
    assert (got[2].lang_pred, got[3].lang_pred, got[3].score) == ("und", "und", 0.0)
    assert got[4].lang_pred in model.languages and got[5].lang_pred == "el"


def test_reparameterised_benchmark_items_are_found(spark):
    item = "if Anna buys 12 apples and each apple costs 3 dollars then how much do the 12 apples cost in total today"
    changed = "so if Peter buys 40 apples and each apple costs 7 euros then how much do the 40 apples cost in total today ok"
    broken = changed.replace("the 40 apples", "the 41 apples")
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, "five words are a window")], "item_id bigint, text string")
    texts = [(1, changed), (2, broken), (3, None), (4, ""), (5, "other words " * 50), (6, "x " + item), (7, "all five words are a window here")]
    got = decontamination.find_leaks(spark.createDataFrame(texts, "doc_id bigint, text string"), items)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(1, 1), (6, 1), (7, 4)}


def test_each_occurrence_of_a_benchmark_item_counts_by_itself(spark):
    item = "if Anna buys 12 apples and each apple costs 3 dollars then how much do the 12 apples cost in total today"
    variant = lambda name, n, price: item.replace("Anna", name).replace("12", n).replace("3", price)
    # The second item repeats a window with other numbers.
    again = "add 4 to the sum of the first row then add 9 to the sum of the first row and write it down"
    items = spark.createDataFrame([(1, item), (2, again)], "item_id bigint, text string")
    texts = [(1, f"{item} and {variant('Peter', '40', '7')}"), (2, f"{variant('Maria', '8', '5')} or {variant('Peter', '40', '7')}"),
             (3, again), (4, variant("Peter", "40", "7").replace("the 40 apples", "the 41 apples")), (5, variant("Mary Jane", "40", "7"))]
    got = decontamination.find_leaks(spark.createDataFrame(texts, "doc_id bigint, text string"), items)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(1, 1), (2, 1), (3, 2), (5, 1)}


def test_literal_excerpts_and_short_or_numeric_items_are_found(spark):
    rnd = random.Random(12)
    long = _prose(rnd, 500)
    items = [(1, long), (2, "Order 3, 17, 8, 42, 5 and 11"), (3, "Name two primes"), (4, "1 2 3 4 5 6 7 8 9 10 11 12")]
    texts = [(1, "so " + " ".join(long.split()[100:300]) + " end"), (2, "Now order 3, 17, 8, 42, 5 and 11."), (3, "order 4, 17, 8, 42, 5 and 11"),
             (4, "please name two primes"), (5, "name two people"), (6, "0 1 2 3 4 5 6 7 8 9 10 11 12"), (7, " ".join(long.split()[100:120]))]
    got = decontamination.find_leaks(spark.createDataFrame(texts, "doc_id bigint, text string"),
                                     spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(1, 1), (2, 2), (4, 3), (6, 4)}


def test_model_is_a_distribution_and_unigrams_equal_brute_force(spark, docs, rows):
    training = docs.filter("doc_id % 2 = 0")
    counts = language_model.count_words(training, frequent=50)
    model, size = language_model.train(training, counts), len(counts.vocabulary.counts)
    for far, near in [(0, 0), (1, size - 1), (size // 2, 3), (counts.vocabulary.boundary, counts.vocabulary.other)]:
        logs = language_model.log_probabilities(model, counts.vocabulary, np.full(size, far), np.full(size, near), np.arange(size))
        assert abs((10.0 ** logs).sum() - 1) < 1e-3
    seen = collections.Counter(w for d, t, *_ in rows if d is not None and d % 2 == 0 for w in [*_words(t), None])
    total = sum(seen.values())
    whole = math.log10(total + 0.1 * (len(seen) + 1))
    got = collections.Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3))
                              for r in language_model.score(docs, counts, model).collect())
    assert got == collections.Counter(
        (d, len(w), sum(seen[x] > 0 for x in w), total, round(sum(math.log10(seen[x] + 0.1) - whole for x in w), 3))
        for d, w in ((d, [*_words(t), None]) for d, t, *_ in rows))


def test_model_learns_what_follows_words_beyond_the_most_frequent(spark):
    rnd = random.Random(9)
    texts = [(i, " ".join(f"a{n} b{n}" for n in rnd.choices(range(500), k=40))) for i in range(1500)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    counts = language_model.count_words(docs)
    assert len(counts.vocabulary.words) == 1001
    got = language_model.score(docs, counts, language_model.train(docs, counts)).collect()
    # Every second word follows from the one before it; unigrams give each a chance of about one in a thousand.
    assert sum(r.score - r.base_score for r in got) > 0.5 * sum(r.n_tokens for r in got)


def test_mix_comes_near_its_targets(spark, rows):
    rnd = random.Random(6)
    many = [(i, _prose(rnd, rnd.randint(0, 40)), None, rnd.choice(["a", "a", "a", "b", "é", None]), None, None) for i in range(3000)]
    docs = spark.createDataFrame(many, DOCS).drop("size")
    got = mixing.mix(docs).collect()
    taken, target = collections.Counter(), {}
    for r in got:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.size == len(_words(r.text)) and r.taken in (0, r.size, 2 * r.size, 3 * r.size)
    assert all(abs(taken[s] - target[s]) <= 20 for s in target)
    assert sorted((r.doc_id, r.taken) for r in got) == sorted((r.doc_id, r.taken) for r in mixing.mix(docs.repartition(5)).collect())
    assert mixing.word_targets({"0a": 100, "0b": 10, "1": 0}) == {"0a": 100.0 + 10 - 30, "0b": 30.0, "1": 0.0}


def test_url_rules_and_listed_urls(spark):
    urls = ["http://A.net/x", "https://www.bad.org/p/?utm_source=x#f", "http://bad.org/p", "http://bad.org/q", None, "no scheme", "http://net?x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    listed = spark.createDataFrame([("http://bad.org/p/",), (None,)], "url string")
    rules = [("block", "net", "/")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, listed, rules).collect()}
    assert got == {0: ("a.net", "/x", "net/", "block"), 1: ("www.bad.org", "/p/", None, "block"), 2: ("bad.org", "/p", None, "block"),
                   3: ("bad.org", "/q", None, "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("net", "", None, "allow")}
    assert {r.verdict for r in url_filter.judge_urls(pages, listed.limit(0), []).collect()} == {"allow"}


def test_licence_texts_and_notices(spark):
    mit = (licenses._TEXTS / "MIT.txt").read_text("utf-8")
    texts = [(1, "Copyright (c) 2020 Somebody\n\n" + mit.upper().replace(",", " ;")), (2, mit + "\nMore."), (3, None),
             (4, "Prose.\nreleased under the MIT Licence"), (5, "")]
    got = {r.doc_id: (r.license_id, r.notices) for r in licenses.find_licenses(
        spark.createDataFrame(texts, "doc_id bigint, text string"), licenses.known_digests(spark)).collect()}
    assert got == {1: ("MIT", []), 2: (None, []), 3: (None, []), 4: (None, ["MIT"]), 5: (None, [])}


def test_long_licence_texts_are_known_with_and_without_their_appendix(spark):
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"]
    texts = [(licenses._TEXTS / f"{name}.txt").read_text("utf-8") for name in names]
    rows = [*enumerate(texts), (10, texts[0].partition("APPENDIX:")[0]), (11, texts[0][:5000])]
    got = {r.doc_id: r.license_id for r in licenses.find_licenses(
        spark.createDataFrame(rows, "doc_id bigint, text string"), licenses.known_digests(spark)).collect()}
    assert got == {**dict(enumerate(names)), 10: "Apache-2.0", 11: None}


def test_archives_are_read_back_and_damage_is_passed_over(spark, scratch):
    pages = [(1, "http://a/1", "<p>é</p>"), (2, "http://a/2", "<p>é</p>"), (3, None, None), (4, "u\r\nv", ""), (5, "x", "WARC/1.1\r\n\r\n\r\n\r\n")]
    path = str(scratch / f"archives-{uuid.uuid4().hex}")
    archives.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path)
    read = {r.record_id: r for r in archives.read_archives(spark, path).collect()}
    assert {k: (r.kind, r.refers_to, r.payload_bytes) for k, r in read.items()} == {
        "urn:page:1": ("response", None, 9), "urn:page:2": ("revisit", "urn:page:1", 9), "urn:page:3": ("response", None, 0),
        "urn:page:4": ("revisit", "urn:page:3", 0), "urn:page:5": ("response", None, 16)}

    record = lambda n: b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <%d>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" % n
    damaged = record(1) + record(2).replace(b"Length: 3", b"Length: 9") + record(3) + b"junk"
    assert [(e.kind, e.record_id) for e in archives.salvage(damaged)] == [("resource", "1"), ("gap", None), ("resource", "3"), ("gap", None)]
    members = [gzip.compress(record(n)) for n in range(3)]
    members[1] = members[1][:20] + b"\0\0\0" + members[1][23:]
    entries = list(archives.salvage(b"".join(members)))
    assert [(e.kind, e.record_id) for e in entries] == [("resource", "0"), ("gap", None), ("resource", "2")]
    assert (entries[1].offset, entries[1].length) == (len(members[0]), len(members[1]))


def test_damage_in_a_written_archive_costs_one_record(spark, scratch):
    rnd = random.Random(13)
    pages = [(i, f"http://a/{i}", _prose(rnd, 300)) for i in range(50)] + [(50, "http://a/50", "0123456789abcdef" * (1 << 20))]
    path = scratch / f"archives-{uuid.uuid4().hex}"
    archives.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1), str(path))
    read = 0
    for file in path.glob("part-*"):
        data = file.read_bytes()
        whole = list(archives.salvage(data))
        assert "gap" not in {e.kind for e in whole} and gzip.decompress(data).count(b"WARC/1.1") == len(whole)
        hit = whole[len(whole) // 3]
        middle = hit.offset + hit.length // 2  # the damage is made up for the test
        entries = list(archives.salvage(data[:middle] + bytes([data[middle] ^ 255]) + data[middle + 1:]))
        assert [e.record_id for e in entries if e.kind != "gap"] == [e.record_id for e in whole if e is not hit]
        read += len(whole)
    assert read == 51


def test_main_text_leaves_boilerplate_out(spark):
    menu = "<nav><a href=x>Home</a></nav><div class='side-bar sidebar'>Links <div>more</div></div><ul><li><a>One</a><li><a>Two</a></ul>"
    body = "<h1>A &amp; B</h1><p>First <b>bold</b>\n text of the article.<div class=ad>Buy!</div><p>Second<br>part &lt;3 of it.<script>'</p>'</script>"
    page = f"<html><head><title>T</title></head><body>{menu}<article>{body}</article><section id=comments>Nice!</section><footer>©</footer>"
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "plain text")], "page_id bigint, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in page_text.extract(pages, page_text.learn_weights(pages)).collect()}
    text = "A & B\n\nFirst bold text of the article.\n\nSecond part <3 of it."
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0), 4: ("plain text", 10)}


@pytest.fixture(scope="module")
def page_weights(spark):
    """Weights from made-up pages with a marked article, a link list, an advert and a column of notes."""
    rnd = random.Random(21)
    links = "".join(f"<li><a href=x>{w}</a></li>" for w in "home news shop about help".split())
    page = lambda: (f"<body><ul>{links}</ul><div class='grid'><div class='ad'>{_prose(rnd, 12)}</div><article>"
                    f"{''.join(f'<p>{_prose(rnd, 40)}</p>' for _ in range(5))}</article></div><div class=notes>{_prose(rnd, 20)}</div>")
    return page_text.learn_weights(spark.createDataFrame([(i, page()) for i in range(30)], "page_id bigint, html string"))


@pytest.mark.parametrize("tag", ['div style="overflow:hidden"', 'div aria-hidden="false"', 'div class="no-sidebar"', "form action=/", "div class=grid",
                                 "div data-x='hidden'", "div id=addendum"])
def test_common_markup_around_an_article_costs_no_text(page_weights, tag):
    text = [_prose(random.Random(i), 30) for i in range(3)]
    body = "".join(f"<p>{t}</p>" for t in text)
    for inner in (body, f"<article>{body}</article>"):
        assert page_text.main_text(f"<body><{tag}><input type=hidden>{inner}</{tag.split()[0]}>", page_weights) == "\n\n".join(text)
    assert page_text.main_text(f"<body><article><{tag}>{body}</{tag.split()[0]}></article>", page_weights) == "\n\n".join(text)


def test_adverts_comments_and_link_lists_go_by_their_scores(page_weights):
    text = [_prose(random.Random(i), 30) for i in range(4)]
    links = "".join(f"<li><a href=x>{w}</a></li>" for w in "one two three four five six".split())
    drop = ("<div class=notes>read this too</div>", "<div class='ad-slot top'>buy now</div>", "<section id=comments><p>nice one</p></section>",
            "<form><p>our letter</p><input name=mail><button>Go</button></form>", "<div hidden>secret</div>")
    page = f"<body><ul>{links}</ul><div>" + "".join(f"<p>{t}</p>{d}" for t, d in zip([*text, ""], drop)) + f"</div><ul>{links}</ul>"
    assert page_text.main_text(page, page_weights) == "\n\n".join(text)
    # Without scores of tags the link lists would stay.
    assert page_text.main_text(page, {f: 0.0 if f and f[0] != "." else w for f, w in page_weights.items()}) != "\n\n".join(text)
    assert page_text.main_text("<body><div class=notes>all there is</div>", page_weights) == "all there is"


def test_everyday_words_count_as_an_item_only_by_themselves(spark):
    items = spark.createDataFrame([(1, "Yes."), (2, "3.5 km"), (3, "it is 12 Miles from here to the old town gate")], "item_id bigint, text string")
    texts = [(1, "well yes of course it is"), (2, "Is it far?\nyes"), (3, "YES"), (4, "So: 3.5 KM. Not more."), (5, "it is 3.5 km away"),
             (6, "now it is 40 KM from here to the old town gate"), (7, None)]
    got = decontamination.find_leaks(spark.createDataFrame(texts, "doc_id bigint, text string"), items)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(2, 1), (3, 1), (4, 2), (6, 3)}


def test_a_phrase_of_many_items_pairs_no_document_with_them(spark):
    rnd = random.Random(41)
    phrase = "read the passage below and then choose the one best answer from the list"
    items = [(i, f"{phrase} {_prose(rnd, 40)}") for i in range(50)]
    texts = [(1, f"we ask them to {phrase} of words"), (2, f"so {items[7][1]} ok"), (3, None)]
    docs, bench = spark.createDataFrame(texts, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    windows = decontamination.item_windows(bench.withColumn("length", F.lit(8)), [8])
    common = windows.groupBy("window").agg(F.countDistinct("item_id").alias("items")).filter("items = 50").select(F.lit(1).alias("doc_id"), "window")
    assert common.count() > 0 and decontamination.candidates(common, windows).count() == 0
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, bench).collect()} == {(2, 7)}


def test_known_licences_are_not_shuffled_to(spark, docs):
    plan = licenses.find_licenses(docs, licenses.known_digests(spark))._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"(\w+Join) \[(digest|line)#", plan)) == {("BroadcastHashJoin", "digest"), ("BroadcastHashJoin", "line")}


def test_the_pairs_of_a_large_family_are_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PAIRS_PER_TASK", 50)
    rnd = random.Random(31)
    base = _prose(rnd, 300).split()
    rows = [(i, " ".join(base[:k] + [f"x{i}"] + base[k + 1:])) for i, k in ((i, rnd.randrange(300)) for i in range(600))] + [(600, _prose(rnd, 50))]
    got = near_duplicates.link_similar(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.component_id for r in got if r.doc_id < 600} == {0} and len(got) == 601


def test_held_out_documents_follow_the_checksum_of_their_id(spark):
    ids = spark.range(300).withColumn("doc_id", F.when(F.col("id") > 0, F.col("id"))).select("doc_id")
    for held_out, folds, fold in ((language_model.held_out, 10, 0), (language.held_out, 4, 2)):
        for r in ids.select("doc_id", held_out(F.col("doc_id")).alias("out")).collect():
            assert r.out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % folds == fold)
