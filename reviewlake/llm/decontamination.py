"""Benchmark leaks in documents, found by templates so that changed numbers, names and units still match.

A text becomes a sequence of tokens in which numbers, units after a number and
capitalised words inside a sentence are typed placeholders.  Windows of eight
template tokens of each benchmark item are hash-joined with those of every
document.  A document leaks an item when one occurrence in it holds at least half of
the item's windows and its slots are consistent: wherever the item repeats a value,
the occurrence repeats its own value in the same places.

Windows of the tokens as they are find literal copies in the same join: a long run of
an item, whatever its share of the item, and whole items that are short or mostly
numbers.  An item of one or two words is everyday language inside a sentence, so it
counts only where it makes up a whole line or sentence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.llm.frames import lookup, read_table
from reviewlake.session import materialize

WINDOW = 8
MIN_TOKENS = 5  # shorter templates are too common to prove a leak
MIN_RUN = 32  # tokens of a literal excerpt
MIN_PHRASE = 3  # shorter items must be a line or sentence of their own
MIN_COVERAGE = 0.5
MIN_CONSISTENCY = 0.9
MAX_BROADCAST_WINDOWS = 200_000

# Private-use characters stand for the placeholder types.
NAME, NUMBER, UNIT = "\ue000", "\ue001", "\ue002"
# Measures and currencies that may follow a number.
UNITS = ("mm cm m km in ft yd mi g kg lb oz t l ml s sec min h hr hrs ms hz kb mb gb tb usd eur gbp "
         "meter meters metre metres kilometer kilometers mile miles inch inches foot feet gram grams kilogram "
         "kilograms pound pounds liter liters litre litres second seconds minute minutes hour hours day days "
         "week weeks month months year years dollar dollars euro euros cent cents percent degrees").split()

_NUMBER = r"\d+(?:[.,:]\d+)*"
_TOKEN = rf"([{NAME}{NUMBER}{UNIT}]|{_NUMBER}|[\p{{L}}\p{{M}}]+)"
_UNIT = rf"(?<=\d ?)(?i:{'|'.join(sorted(UNITS, key=len, reverse=True))})(?![\p{{L}}\p{{M}}])"
_NAME = r"(?<=[\p{Ll},;] )\p{Lu}\p{Ll}+(?![\p{L}\p{M}])"


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(1))


def _windows(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """One row per token of ``text``, with the windows of each of ``lengths`` that start there.

    ``template_n`` and ``literal_n`` are the hashes of a window of n tokens as a template and
    as it is, null where the text ends before it.  ``kind_i`` and ``token_i`` are the
    token i places further on, for the first and last tokens of the windows.
    """
    others = [c for c in texts.columns if c != "text"]
    template = F.regexp_replace(F.regexp_replace(F.regexp_replace("text", _UNIT, UNIT), _NAME, NAME), _NUMBER, NUMBER)
    arrays = texts.select(*others, _tokens(F.lower("text")).alias("_raw"), _tokens(F.lower(template)).alias("_t"))
    count = F.greatest(F.size("_t") - (min(lengths) - 1), F.lit(0))
    parts = [F.slice(f"_{kind}", i + 1, count).alias(f"{kind}{i}") for kind in ("t", "raw") for i in range(max(lengths))]
    rows = arrays.select(*others, F.posexplode(F.arrays_zip(*parts)).alias("position", "w"))
    whole = lambda n, value: F.when(F.col(f"w.t{n - 1}").isNotNull(), value)
    hashes = [column for n in lengths for column in (
        whole(n, F.xxhash64(*[f"w.t{i}" for i in range(n)])).alias(f"template_{n}"),
        whole(n, F.xxhash64(F.lit("literal"), *[f"w.raw{i}" for i in range(n)])).alias(f"literal_{n}"))]
    slots = [sum((F.col(f"w.t{i}").isin(NAME, NUMBER, UNIT).cast("int") for i in range(n)), F.lit(0)).alias(f"slots_{n}") for n in lengths]
    ends = [F.col(f"w.{field}{i}").alias(f"{name}_{i}") for i in sorted({0, *(n - 1 for n in lengths)}) for field, name in (("t", "kind"), ("raw", "token"))]
    return rows.select(*others, "position", *hashes, *slots, *ends)


def _of_length(lengths: list[int], name: str, back: int = 0) -> Column:
    """The column ``name_n`` that belongs to the row's ``length`` n, or the one ``back`` places before it."""
    return F.coalesce(*[F.when(F.col("length") == n, F.col(f"{name}_{n - back}")) for n in lengths])


def item_windows(items: DataFrame, lengths: list[int]) -> DataFrame:
    """All literal windows of each item, and its template windows that hold at least as many words as slots.

    ``needed`` is the number of windows that prove a leak, ``total`` that of the item's
    windows of the same sort.  ``sure`` tells whether the window has the same values wherever
    the item repeats it.  ``leading`` marks the windows that the fewest items share, just so
    many of them that no leak can do without them all.
    """
    pick = lambda name, back=0: _of_length(lengths, name, back)
    own = materialize(_windows(items, lengths).select(
        "item_id", "length", "position", pick("template").alias("template"), pick("literal").alias("literal"), pick("slots").alias("slots"),
        F.col("token_0").alias("first"), pick("token", 1).alias("last")).filter("literal is not null"))
    kinds = []
    for kind, rows in (("literal", own), ("template", own.filter((F.col("length") >= MIN_TOKENS) & (F.col("slots") * 2 <= F.col("length"))))):
        totals = rows.groupBy("item_id").agg(F.count(F.lit(1)).alias("total"))
        same = rows.groupBy("item_id", kind).agg((F.min(F.struct("first", "last")) == F.max(F.struct("first", "last"))).alias("sure"))
        needed = F.least("total", MIN_RUN - F.col("length") + 1) if kind == "literal" else F.ceil(F.col("total") * MIN_COVERAGE)
        kinds.append(rows.join(totals, "item_id").join(same, ["item_id", kind]).select(
            F.col(kind).alias("window"), F.lit(kind == "literal").alias("literal"), "item_id", "length", F.col("position").alias("item_position"),
            "total", needed.cast("int").alias("needed"), "sure", F.col("first").alias("item_first"), F.col("last").alias("item_last")))
    windows = kinds[0].unionByName(kinds[1])
    shared = windows.groupBy("window").agg(F.count(F.lit(1)).alias("uses"))
    rarest = Window.partitionBy("item_id", "literal").orderBy("uses", "window", "item_position")
    return windows.join(shared, "window").withColumn(
        "leading", F.row_number().over(rarest) <= F.col("total") - F.col("needed") + 1).drop("uses")


def candidates(seen: DataFrame, windows: DataFrame) -> DataFrame:
    """``(doc_id, item_id)`` where the document holds a leading window of the item.

    A phrase that many items share pairs a document with them only if it is most of their text.
    """
    return seen.select("doc_id", "window").distinct().join(windows.filter("leading").select("window", "item_id"), "window").select("doc_id", "item_id").distinct()


def _whole_sentences(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, item_id)`` where a line or sentence of the document is the item and nothing else."""
    spelled = lambda text: F.array_join(_tokens(F.lower(text)), " ")
    sentences = docs.select("doc_id", F.explode(F.split("text", r"\n+|[.!?;:]+(?=\s|$)")).alias("sentence"))
    known = items.select("item_id", spelled(F.col("text")).alias("spelled"))
    return sentences.select("doc_id", spelled(F.col("sentence")).alias("spelled")).join(known, "spelled").select("doc_id", "item_id").distinct()


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, item_id, coverage, consistency)`` of every leak of ``items(item_id, text)`` into ``docs(doc_id, text)``.

    Null and empty texts hold no tokens and match nothing.  Items of fewer than eight
    tokens are matched as one window, those under five literally only, and those under three
    only where they are a line or sentence.  Repeated items are each reported.
    """
    sized = items.select("item_id", "text", F.size(_tokens(F.col("text"))).alias("n")).filter("n > 0")
    sized = materialize(sized.withColumn("length", F.least("n", F.lit(WINDOW))).dropDuplicates(["item_id"]))
    lengths = sorted(r.length for r in sized.select("length").distinct().collect())  # 1 to WINDOW
    phrases = [n for n in lengths if n < MIN_PHRASE]
    lengths = lengths[len(phrases):]
    lengths = lengths or [WINDOW]
    windows = materialize(item_windows(sized.filter(F.col("length") >= MIN_PHRASE).select("item_id", "length", "text"), lengths))
    small = windows.count() <= MAX_BROADCAST_WINDOWS

    # Documents are read once, for the windows that any item has.
    own = _windows(docs.select("doc_id", "text"), lengths)
    hashes = [f"{kind}_{n}" for n in lengths for kind in ("template", "literal")]
    own = own.select("*", F.explode(F.array(*hashes)).alias("window")).drop(*hashes, *[f"slots_{n}" for n in lengths]).filter("window is not null")
    known = windows.select("window", "length").distinct()
    # Past the limit the table is not broadcast: the join shuffles, with common windows split over tasks.
    seen = own.join(F.broadcast(known), "window") if small else lookup(own, known, ["window"], "position").filter("length is not null")
    seen = materialize(seen.select("doc_id", "position", "window", F.col("kind_0").alias("first_kind"), F.col("token_0").alias("first"),
                                   _of_length(lengths, "kind", 1).alias("last_kind"), _of_length(lengths, "token", 1).alias("last")))
    table = F.broadcast(windows) if small else windows
    found = seen.join(candidates(seen, windows).join(table, "item_id"), ["doc_id", "window"])
    # An occurrence is a set of hits at one distance between document and item.  Values of another
    # length move the distance, so ranges as wide as the item count too, in two grids, and the whole document.
    shift, width = F.col("position") - F.col("item_position"), F.col("total") + WINDOW - 1
    ranges = [F.struct(F.lit(grid).alias("grid"), place.cast("bigint").alias("place")) for grid, place in enumerate(
        (shift, F.floor(shift / width), F.floor(shift / width + 0.5), F.lit(0)))]
    # First and last tokens of the windows together pass over the whole item.
    pairs = [F.when(F.col(f"{end}_kind").isin(NAME, NUMBER, UNIT) & ((F.col("grid") == 0) | F.col("sure")),
                    F.struct(F.xxhash64(f"item_{end}").alias("item_value"), F.xxhash64(end).alias("value"))) for end in ("first", "last")]
    placed = found.select("*", F.inline(F.when(F.col("literal"), F.array(ranges[0])).otherwise(F.array(*ranges))))
    seen = placed.groupBy("doc_id", "item_id", "literal", "grid", "place").agg(
        F.size(F.collect_set("item_position")).alias("matched"), F.max("total").alias("total"), F.max("needed").alias("needed"),
        F.array_union(*[F.collect_set(pair) for pair in pairs]).alias("pairs"))
    values = F.size(F.array_distinct(F.col("pairs.item_value")))
    consistency = F.when(F.col("literal") | (F.size("pairs") == 0), 1.0).otherwise(values / F.greatest(F.size("pairs"), F.lit(1)))
    leaks = seen.select("doc_id", "item_id", "literal", "matched", "needed", (F.col("matched") / F.col("total")).alias("coverage"),
                       consistency.alias("consistency")).filter(
        (F.col("matched") >= F.col("needed")) & (F.col("consistency") >= MIN_CONSISTENCY)
    ).groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage"), F.max("consistency").alias("consistency"))
    if not phrases:
        return leaks
    said = _whole_sentences(docs.select("doc_id", "text"), sized.filter(F.col("length") < MIN_PHRASE))
    return leaks.unionByName(said.withColumns({"coverage": F.lit(1.0), "consistency": F.lit(1.0)}))


def decontamination_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document with the benchmark items it leaks."""
    docs = read_table(spark, input_dir, "documents")
    leaks = find_leaks(docs, read_table(spark, input_dir, "benchmark"))
    per_doc = leaks.groupBy("doc_id").agg(
        F.array_sort(F.collect_set("item_id")).alias("items"), F.max("coverage").alias("coverage"))
    return docs.select("doc_id").join(per_doc, "doc_id", "left").select(
        "doc_id", F.col("items").isNotNull().alias("contaminated"),
        F.coalesce("items", F.array().cast("array<bigint>")).alias("items"), F.coalesce("coverage", F.lit(0.0)).alias("coverage"))
