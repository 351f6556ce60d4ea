"""Find and remove personal data, and the terms that give it away.

Patterns find protected entities: e-mail addresses, IP addresses, payment card
numbers and phone numbers.  Other words can still reveal an entity.  How
strongly a term does so is estimated from the corpus: in how many different
surroundings of the entity it stands, against how many documents hold the term
at all.  Terms above the thresholds are marked like the entities themselves.

Everything is DataFrame functions.  Positions count code points from 0, and
the end is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.tables import stored

#: Patterns by kind. Each begins a match where a run of its characters begins or the last match ended (``\\G``), and never
#: gives back what it took; both keep the time linear on long runs without changing any match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = r"[\p{L}\p{M}\p{N}]++"
#: Characters on either side of an entity whose words count as standing with it.
CONTEXT = 80
#: A term reveals an entity if it stands with it in so many different surroundings, if that is so large a share of the
#: documents with the term, and if it tells so many bits about the entity.
SUPPORT, SHARE, BITS = 3, 0.5, 4.0
#: More revealing terms than this are joined by a shuffle, fewer are sent to every task.
SENT_TERMS = 200_000
#: Array elements that are totalled, and characters of a text that are looked through, at a time.
BLOCK, PAGE = 256, 4_096
SPAN = "struct<start:int,rank:int,kind:string,end:int>"


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        def small(part: Column) -> Column:
            short = F.regexp_replace(part, "^0+", "")
            return (F.length(short) < 4) & (F.coalesce(short.try_cast("int"), F.lit(0)) <= 255)
        return F.forall(F.split(match, r"\."), small)
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _before(steps: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each of the int ``steps`` the total of those before it, from 0; ``add`` is a sum or a maximum.

    Adding to an array copies it.  So blocks of steps are totalled one by one
    and their totals after that, which keeps long arrays cheap.
    """
    def scan(values: Column) -> Column:
        begin = F.struct(F.lit(0).alias("total"), F.array().cast("array<int>").alias("seen"))
        return F.aggregate(values, begin, lambda done, step: F.struct(
            add(done["total"], step).alias("total"), F.concat(done["seen"], F.array(done["total"])).alias("seen")))

    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(steps) / BLOCK).cast("int")), lambda i: scan(
        F.slice(steps, i * BLOCK + 1, F.lit(BLOCK))))
    return _let(blocks, lambda found: F.flatten(F.zip_with(
        found, scan(F.transform(found, lambda block: block["total"]))["seen"],
        lambda block, before: F.transform(block["seen"], lambda total: add(before, total)))))


def _starts(gaps: Column, matches: Column) -> Column:
    """Where each match starts, from the lengths of the text between matches."""
    gaps = F.slice(gaps, 1, F.size(matches))
    steps = F.zip_with(gaps, matches, lambda gap, match: gap + F.length(match))
    return F.zip_with(_before(steps, lambda total, step: total + step), gaps, lambda before, gap: before + gap)


def _pages(text: Column) -> Column:
    """The text in pieces of PAGE characters: finding a place in a long text would mean to count from its start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PAGE}}}"), F.lit(0))


def _slice(pages: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to ``end`` of a text given as ``_pages``."""
    first = F.floor(start / PAGE).cast("int")
    held = F.slice(pages, first + 1, F.floor(end / PAGE).cast("int") - first + 1)
    return F.substring(F.array_join(held, ""), start - first * PAGE + 1, F.greatest(end - start, F.lit(0)))


def _matches(df: DataFrame, patterns: dict[str, Column]) -> DataFrame:
    """For each name, the array of matches in ``text``, and where they start.

    The text is split by the same pattern, so the pieces' lengths tell the positions.
    """
    df = df.withColumns({f"{k}_match": F.regexp_extract_all("text", p, F.lit(0)) for k, p in patterns.items()})
    df = df.withColumns({f"{k}_gap": F.when(F.size(f"{k}_match") > 0, F.transform(F.split("text", p, -1), F.length))
                         for k, p in patterns.items()})
    return df.withColumns({f"{k}_start": F.when(F.size(f"{k}_match") > 0, _starts(F.col(f"{k}_gap"), F.col(f"{k}_match")))
                           for k in patterns}).drop(*[f"{k}_gap" for k in patterns])


def _spans(kind: str, rank: int) -> Column:
    pairs = F.zip_with(f"{kind}_start", f"{kind}_match", lambda start, match: F.struct(
        start.alias("start"), match.alias("match")))
    return F.transform(F.filter(F.coalesce(pairs, F.array().cast("array<struct<start:int,match:string>>")),
                                lambda x: _valid(kind, x["match"])),
                       lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                                          (x["start"] + F.length(x["match"])).alias("end")))


def entities(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``base``: the spans of all pattern matches, in order. A null text is empty."""
    df = _matches(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")),
                  {k: F.lit(p) for k, p in PATTERNS.items()})
    spans = F.concat(*[_spans(kind, rank) for rank, kind in enumerate(PATTERNS)])
    return df.select("doc_id", "text", F.array_sort(spans).alias("base"))


def _surroundings(pages: Column, span: Column) -> Column:
    """A hash of the entity at ``span``, and the CONTEXT characters on both sides of it."""
    start, end = span["start"], span["end"]
    return F.struct(F.xxhash64(F.lower(_slice(pages, start, end))).alias("entity"),
                    F.concat_ws(" ", _slice(pages, F.greatest(start - CONTEXT, F.lit(0)), start),
                                _slice(pages, end, end + CONTEXT)).alias("around"))


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def revealing_terms(docs: DataFrame, surroundings: DataFrame) -> DataFrame:
    """``(doc_id, term)`` for the documents that hold a term that reveals some protected entity.

    Copies of a text count once, both where surroundings and where documents are counted.
    """
    together = surroundings.distinct().select("entity", F.explode(_terms(F.col("around"))).alias("term")).groupBy(
        "entity", "term").agg(F.count("*").alias("together")).where(F.col("together") >= SUPPORT)
    pairs = stored(together, "term-entities")
    # Each of n copies of a text counts as 1/n. Only texts with copies are looked up, so that others needn't be shuffled.
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    copied = stored(keyed.groupBy("text_key").agg(F.count("*").alias("copies")).where("copies > 1"), "copied-texts")
    weighted = keyed.join(copied, "text_key", "left").select("text", (1 / F.coalesce("copies", F.lit(1))).alias("part"))
    # Counted before terms are joined, so that common words are gone when documents are listed.
    held = weighted.select("part", F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(
        F.round(F.sum("part")).alias("held"))
    documents = keyed.select("text_key").distinct().count()
    common = pairs.groupBy("entity").agg(F.max("together").alias("seen"))
    share = F.least(F.col("together") / F.col("held"), F.lit(1.0))
    strong = stored(pairs.join(held, "term").where(share >= SHARE).join(common, "entity").where(
        F.log2(share * documents / F.col("seen")) >= BITS).select("term").distinct(), "terms")
    return docs.select("doc_id", F.explode(_terms(F.col("text"))).alias("term")).join(
        F.broadcast(strong) if strong.count() <= SENT_TERMS else strong, "term").select("doc_id", "term")


def disclosures(docs: DataFrame) -> DataFrame:
    """Everything to remove from each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``text_key`` (a hash of the text), ``base`` (pattern
    matches) and ``spans`` (those and revealing terms, kind ``term``), each an
    array of structs sorted by start, then kind.  Documents without any have
    empty arrays.  Rows that repeat a ``doc_id``, or have none, get spans from their own text.
    """
    return _disclosures(docs.select(F.struct("doc_id").alias("doc_id"), "text")).withColumn("doc_id", F.col("doc_id.doc_id"))


def _disclosures(docs: DataFrame) -> DataFrame:
    """As ``disclosures``, for ids that are never null."""
    plain = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = entities(docs)
    around = F.when(F.size("base") > 0, _let(_pages(F.col("text")), lambda pages: F.transform(
        "base", lambda span: _surroundings(pages, span))))
    found = stored(found.select("doc_id", F.xxhash64("text").alias("text_key"), "base", around.alias("seen")), "entities")
    terms = revealing_terms(plain, found.select(F.explode("seen").alias("s")).select("s.*"))
    # Terms hold only letters, their marks and digits, so they can stand in a pattern as they are.
    words = terms.groupBy("doc_id").agg(F.concat_ws("|", F.sort_array(F.collect_set("term"))).alias("words"))
    # The join shuffles at every size, as the documents with such terms grow with the table.
    marked = _matches(plain.join(words.hint("merge"), "doc_id"), {"term": F.concat(
        F.lit(r"(?iu)(?<![\p{L}\p{M}\p{N}])(?:"), F.col("words"), F.lit(r")(?![\p{L}\p{M}\p{N}])"))})
    marked = marked.select("doc_id", F.xxhash64("text").alias("text_key"), _spans("term", len(PATTERNS)).alias("extra"))
    return found.join(marked.dropDuplicates(["doc_id", "text_key"]), ["doc_id", "text_key"], "left").select(
        "doc_id", "text_key", "base", F.array_sort(F.concat("base", F.coalesce(
            "extra", F.array().cast(f"array<{SPAN}>")))).alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with every disclosure in ``text`` replaced: entities by their kind in brackets, terms by nothing."""
    rows = docs.withColumns({"_id": F.struct("doc_id"), "_text": F.coalesce("text", F.lit(""))}).withColumn(
        "_key", F.xxhash64("_text"))
    found = _disclosures(rows.select(F.col("_id").alias("doc_id"), F.col("_text").alias("text"))).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("spans").alias("_spans")).dropDuplicates(["_id", "_key"])
    done = _before(F.transform("_spans", lambda span: span["end"]), lambda end, other: F.greatest(end, other))

    def replace(pages: Column) -> Column:
        """The text before each span that isn't part of an earlier one, each followed by the span's label; then the rest."""
        parts = F.zip_with("_spans", done, lambda span, at: F.concat(
            _slice(pages, at, F.greatest(at, span["start"])), F.when((span["start"] >= at) & (span["kind"] != "term"), F.concat(
                F.lit("["), span["kind"], F.lit("]"))).otherwise("")))
        last = F.array_max(F.transform("_spans", lambda span: span["end"]))
        return F.concat(F.array_join(parts, ""), _slice(pages, last, F.length("_text")))

    return rows.join(found, ["_id", "_key"], "left").withColumn("text", F.when(
        F.size("_spans") > 0, _let(_pages(F.col("_text")), replace)).otherwise(F.col("text"))).select(docs.columns)
