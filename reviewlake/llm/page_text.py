"""The main text of web pages, found as the best-scoring run of blocks.

A page is read as a sequence of words and tags.  Words score positive, tags score
negative, and the run of blocks with the highest total is the content: long prose
with few tags wins over menus and link lists.  The weights are log-odds counted on
labelled pages, which are pages whose markup says where the article is.

Elements that cannot hold article text (scripts, menus, footers, form controls) are passed
over before scoring.  So are elements whose class, id or role has the score of boilerplate,
such as an advert inside an article, which then does not split it.  These scores are counted
on the labelled pages too, and names that usually mean boilerplate count as such.
If nothing is left of a page, the scores of its names are set aside.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.frames import read_table

LABELLED_PAGES = 2_000
_WORD_FLOOR, _TAG_CEILING = 0.5, -0.01

BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
# Elements that hold no article text.
SKIPPED_TAGS = frozenset(
    "head script style template noscript iframe svg math canvas object audio video nav footer aside button select "
    "textarea label legend datalist output dialog menu".split())
# What classes, ids and roles usually call boilerplate, by themselves or before a hyphen.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
    "notice notices alert alertdialog popup modal overlay newsletter subscribe signup sidebar menu menubar nav navbar navigation "
    "breadcrumb breadcrumbs footer contentinfo complementary masthead topbar search comment comments respond replies disqus share "
    "sharing social related widget".split())
BOILERPLATE_SCORE = -2.0  # about seven words outside of articles for one inside
CONTROL_WORDS = 20  # a form with fewer words for each of its controls is filled in, not read
_VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW_TAGS = "script|style|template|noscript|iframe|svg|textarea|title"

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>{_RAW_TAGS})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|<[/!?a-z][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)", re.IGNORECASE | re.DOTALL)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_CONTROL = re.compile(r"<(?:input|select|textarea|button)\b(?![^>]*type\s*=\s*[\"']?hidden)", re.IGNORECASE)
_FORM_END = re.compile(r"</form\b|<article\b|<main\b|\Z", re.IGNORECASE)


def _names(attributes: str) -> tuple[list[str], bool]:
    """The classes, id and role of an element, and whether it is hidden."""
    names, hidden = [], False
    for key, *values in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values).lower()
        if key in ("class", "id", "role"):
            names += ["." + name for name in value.split()]
        hidden = hidden or key == "hidden" or key == "style" and "display:none" in value.replace(" ", "")
    return names, hidden


def _name_score(name: str, weights: dict[str, float]) -> float:
    """The lower of the usual and the counted score: an advert placed inside articles stays an advert."""
    usual = BOILERPLATE_SCORE if re.split("[-_]", name[1:])[0] in BOILERPLATE_NAMES else 0.0
    return min(usual, weights.get(name, usual))


def _is_boilerplate(name: str, attributes: str, in_article: bool, weights: dict[str, float] | None) -> bool:
    if name in SKIPPED_TAGS or name == "header" and not in_article:
        return True
    if name in ("html", "body", "main", "article") or not attributes:
        return False
    names, hidden = _names(attributes)
    return hidden or weights is not None and sum(_name_score(n, weights) for n in names) <= BOILERPLATE_SCORE


def _is_filled_in(page: str, start: int) -> bool:
    """Whether the form that opens before ``start`` has controls and little text; one around an article has not."""
    end = _FORM_END.search(page, start)
    content = page[start:end.start()]
    words = len(re.sub(r"<[^>]*>", " ", content).split())
    return end[0].lower() in ("</form", "") and words < CONTROL_WORDS * len(_CONTROL.findall(content))


def page_blocks(page: str, weights: dict[str, float] | None = None) -> list[tuple[str, Counter]]:
    """The text blocks of a page in order, each with the tags since the previous one; boilerplate is left out.

    Without ``weights`` only the kind of an element tells boilerplate, not its class, id or role.
    """
    blocks: list[tuple[str, Counter]] = []
    parts: list[str] = []
    tags: Counter = Counter()
    skipped, depth, articles = "", 0, 0

    def end_block() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            blocks.append((text, Counter(tags)))
            tags.clear()

    for token in _TOKEN.finditer(page):
        name = (token["name"] or "").lower()
        if skipped:
            if name == skipped:
                depth += -1 if token["close"] else 1
            # An element left open ends where the article starts, and a paragraph at the next block.
            ended = name in ("article", "main", "body") or skipped == "p" and name in BLOCK_TAGS
            if depth and not ended:
                continue
            skipped, depth = "", 0
            if token["close"]:
                continue
        if token["text"]:
            parts.append(html.unescape(token["text"]))
        elif name:
            if name in BLOCK_TAGS:
                end_block()
            elif name == "br":
                parts.append(" ")
            if name == "article":
                articles = max(0, articles + (-1 if token["close"] else 1))
            if not token["close"] and name not in _VOID_TAGS and (_is_boilerplate(name, token["attrs"], articles > 0, weights)
                                                                  or name == "form" and _is_filled_in(page, token.end())):
                skipped, depth = name, 1
            else:
                tags[name] += 1
    end_block()
    return blocks


def _word_count(text: str) -> int:
    return text.count(" ") + 1 if text else 0


def label_counts(page: str) -> Counter:
    """``(feature, inside)`` counts of a page with one marked article; empty for others.

    Features are words (``""``), tags, and the words in elements of each class, id and role.
    """
    found: Counter = Counter()
    if len(re.findall(r"<article\b", page, re.IGNORECASE)) != 1:
        return found
    inside, named = False, []  # open elements with names: tag, how many of that tag are open since, names
    for token in _TOKEN.finditer(page):
        name = (token["name"] or "").lower()
        if name == "article":
            inside = not token["close"]
        elif name:
            found[name, inside] += 1
        elif token["text"]:
            count = len(token["text"].split())
            for feature in {"", *(n for *_, names in named for n in names)}:
                found[feature, inside] += count
        if name and name not in _VOID_TAGS:
            if named and named[-1][0] == name:
                named[-1][1] += -1 if token["close"] else 1
                if not named[-1][1]:
                    named.pop()
            if not token["close"] and (names := _names(token["attrs"])[0]):
                named.append([name, 1, names])
    return found


def learn_weights(pages: DataFrame, limit: int = LABELLED_PAGES) -> dict[str, float]:
    """Weight of a word (key ``""``), of every tag and of every class, id and role (after a dot).

    They come from about ``limit`` labelled pages of ``pages(page_id, html)``; without any,
    words weigh ``_WORD_FLOOR``.  A tag never scores above zero nor a word below that.  Tags
    that were not seen weigh as much as the mean of those that were.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for frame in frames:
            for page in frame["html"]:
                total.update(label_counts(page))
        yield pd.DataFrame([(k, i, n) for (k, i), n in total.items()], columns=["feature", "inside", "n"])

    labelled = pages.filter(F.lower("html").contains("<article"))
    count = labelled.count()
    share = F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < F.lit(math.ceil(1_000_000 * min(1.0, limit / max(1, count))))
    rows = (labelled.filter(share).select("html").mapInPandas(run, "feature string, inside boolean, n bigint")
            .groupBy("feature", "inside").agg(F.sum("n").alias("n")).collect())  # one row per tag, class, id and role
    counts = {(r.feature, r.inside): r.n for r in rows}
    features = {f for f, _ in counts} | {""}
    size = {side: sum(n for (f, s), n in counts.items() if s == side and f[:1] != ".") + len(features) for side in (True, False)}
    odds = {f: math.log((counts.get((f, True), 0) + 1) / (counts.get((f, False), 0) + 1)) for f in features}
    prior = math.log(size[True] / size[False])
    return {f: w if f[:1] == "." else max(_WORD_FLOOR, w - prior) if f == "" else min(_TAG_CEILING, w - prior) for f, w in odds.items()}


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The blocks of the best-scoring run, joined by an empty line; an empty text if there is none."""
    blocks = page_blocks(page or "", weights) or page_blocks(page or "")
    tag_weights = [w for f, w in weights.items() if f and f[0] != "."]
    unseen = sum(tag_weights) / len(tag_weights) if tag_weights else -1.0
    best, total, start, chosen = 0.0, 0.0, 0, (0, 0)
    for i, (text, tags) in enumerate(blocks):
        total += sum(n * weights.get(tag, unseen) for tag, n in tags.items())
        if total <= 0:
            total, start = 0.0, i
        total += _word_count(text) * weights[""]
        if total > best:
            best, chosen = total, (start, i + 1)
    return "\n\n".join(text for text, _ in blocks[slice(*chosen)])


def extract(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages(page_id, url, html)``, repeated ones included.

    Null html has an empty text, and a table without rows gives none.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["text"] = [main_text(page, weights) for page in frame["html"]]
            yield frame.drop(columns="html")

    return (pages.select("page_id", "url", "html").mapInPandas(run, "page_id bigint, url string, text string")
            .withColumn("n_chars", F.char_length("text").cast("long")))


def page_text_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, input_dir, "pages")
    return extract(pages, learn_weights(pages))
