"""Personal data in texts, and the terms that give it away.

Email addresses, IP addresses, card and phone numbers are found by pattern.
Removing them is not enough where the words around them identify the same
person, so corpus co-occurrence decides which of those go too (after Sánchez
and Batet's C-sanitisation). An address or number found in a share p(e) of the
documents carries -log p(e) of information; a term t reveals
log p(e, t) / (p(e) p(t)) of that, where p(e, t) is the share of documents that
have both, however far apart. A term that reveals at least the share
``DISCLOSED`` is a disclosing term, and each of its occurrences in any document
is one to remove. To count, the two must meet in at least ``LEAST_CONTEXTS``
different surroundings of the address or number: copies of one text prove
nothing. A document gives one such surroundings to all its terms, and to a term
within ``REACH`` of several mentions one for each.

All steps are DataFrame expressions. Positions count code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.tables import stored

DISCLOSED = 0.8
LEAST_CONTEXTS = 3
REACH = 80  # characters on either side that tell one mention's surroundings from another's

KINDS = ("email", "ip", "card", "phone", "term")

# A match begins where a run of its first characters does, or where the last match ended; saying so
# spares the search from trying every character of a long run.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OCTET = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
TERM = r"[\p{L}\p{N}]{3,}+"
SPAN = "struct<start:int,end:int,value:string>"
MENTIONS = "array<struct<start:int,kind:int,end:int,value:string,left:string,right:string>>"
BLOCK = 256  # values in a list before the next one begins
CHUNK = 4096  # characters


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _in_turn(items: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """The values that ``step`` makes of the items from left to right, without nulls.

    ``step`` gets the position reached and an item; it returns the next position and a value of type
    ``kind``. Appending copies a list, so values are gathered in blocks, which keeps long lists cheap.
    """
    nothing = F.array().cast(f"array<{kind}>")

    def append(s: Column, item: Column) -> Column:
        at, value = step(s["at"], item)
        return F.struct(at.alias("at"), F.array_append(s["values"], value).alias("values"))

    def gather(items: Column) -> Column:
        def block(s: Column, k: Column) -> Column:
            values = F.aggregate(F.slice(items, k * BLOCK + 1, F.lit(BLOCK)),
                                 F.struct(s["at"].alias("at"), nothing.alias("values")), append)
            return _with(values, lambda v: F.struct(
                v["at"].alias("at"), F.array_append(s["blocks"], v["values"]).alias("blocks")))
        state = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{kind}>>").alias("blocks"))
        last = F.floor(F.size(items) / BLOCK).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last), state, block, lambda s: F.flatten(s["blocks"]))
    return F.filter(_with(items, gather), lambda v: v.isNotNull())


def _chunks(text: Column) -> Column:
    """A text in chunks, so that a part deep inside is reached without walking there from the start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))


def _cut(chunks: Column, start: Column, length: Column) -> Column:
    """``length`` characters of a text in chunks."""
    first = F.floor(start / CHUNK).cast("int")
    last = F.floor((start + length) / CHUNK).cast("int")
    return F.substring(F.array_join(F.slice(chunks, first + 1, last - first + 1), ""), start - first * CHUNK + 1, length)


def matches(text: Column, pattern: str, wanted: Callable[[Column], Column] | None = None) -> Column:
    """All matches of a pattern, or those with a ``wanted`` value, as ``start``, ``end`` and ``value``, in order."""
    # What lies between the matches gives their places.
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))

    def step(at: Column, part: Column) -> tuple[Column, Column]:
        start = at + part["gap"]
        end = start + F.length(part["value"])
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return end, F.when(wanted(part["value"]), span) if wanted else span
    return _in_turn(F.filter(parts, lambda p: p["value"].isNotNull()), SPAN, step)


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def personal_spans(text: Column) -> Column:
    """Spans found by pattern, by start, then kind: ``start``, ``kind`` (its place in ``KINDS``), ``end``, ``value``."""
    def of(kind: str) -> Column:
        found = F.filter(matches(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))
        spans = F.transform(found, lambda s: F.struct(
            s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end"),
            s["value"].alias("value")))
        needed = {"email": text.contains("@"), "phone": text.contains("+")}.get(kind, text.rlike("[0-9][0-9. -]{5}"))
        return F.when(needed, spans).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>"))
    return F.array_sort(F.concat(*map(of, PATTERNS)))


def _key(doc_id: str, text: Column) -> Column:
    """Names a document by id and text, so that rows with one id and different texts stay apart."""
    return F.unhex(F.md5(F.concat(F.coalesce(F.col(doc_id).cast("string"), F.lit("")), F.lit(":"), text)
                         .cast("binary")))


def _terms(text: Column) -> Column:
    """The distinct terms of a text, in lower case."""
    words = F.filter(F.array_distinct(F.split(text, r"[^\p{L}\p{N}]++")), lambda w: F.length(w) >= 3)
    return F.array_distinct(F.transform(words, F.lower))


def _replaced(text: Column, spans: Column, labels: list[str] | None = None) -> Column:
    """``text`` with the label of its kind in place of every span; of overlapping spans the first counts.

    Without labels, blanks take the place of every character in a span.
    """
    end = F.struct(F.length(text).alias("start"), F.lit(-1).alias("kind"), F.length(text).alias("end"))
    places = F.concat(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))), F.array(end))

    def join(chunks: Column) -> Column:
        def step(at: Column, span: Column) -> tuple[Column, Column]:
            free = span["start"] >= at
            before = _cut(chunks, at, span["start"] - at)
            if labels:
                label = F.coalesce(F.get(F.array(*map(F.lit, labels)), span["kind"]), F.lit(""))
                part = F.when(free, F.concat(before, label))
            else:
                blanks = F.repeat(F.lit(" "), span["end"] - F.greatest(at, span["start"]))
                part = F.when(free, F.concat(before, blanks)).otherwise(blanks)
            return F.greatest(at, span["end"]), part
        return F.array_join(_in_turn(places, "string", step), "")
    return _with(_chunks(text), join)


def mark(docs: DataFrame) -> DataFrame:
    """Pattern spans of every document with their surroundings, and its terms outside them, for the other steps.

    To be stored before use: ``row`` numbers the rows anew each time.
    """
    text = F.col("text")
    around = _with(_chunks(text), lambda chunks: F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), s["value"].alias("value"),
        _cut(chunks, F.greatest(s["start"] - REACH, F.lit(0)), F.least(s["start"], F.lit(REACH))).alias("left"),
        _cut(chunks, s["end"], F.lit(REACH)).alias("right"))))
    around = F.when(F.size("spans") == 0, F.array().cast(MENTIONS)).otherwise(around)
    rest = F.when(F.size("spans") == 0, text).otherwise(_replaced(text, F.col("spans"), [" "] * len(KINDS)))
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .select("doc_id", "text", personal_spans(text).alias("spans"))
            .select("doc_id", "text", "spans", rest.alias("rest"))
            .select(F.monotonically_increasing_id().alias("row"), _key("doc_id", text).alias("key"),
                    around.alias("spans"), _terms(F.col("rest")).alias("terms")))


def disclosing_terms(marked: DataFrame) -> DataFrame:
    """Every ``term`` that gives some address or number away."""
    found = marked.where(F.size("spans") > 0)
    mentions = (found.select("row", F.explode("spans").alias("s"))
                .select("row", "s.left", "s.right",
                        F.concat(F.col("s.kind").cast("string"), F.lit(":"), F.lower("s.value")).alias("entity"),
                        F.xxhash64("s.left", "s.right").alias("context")))
    entities = (mentions.groupBy("entity").agg(F.countDistinct("row").alias("n_entity"),
                                               F.countDistinct("context").alias("contexts"))
                .where(F.col("contexts") >= LEAST_CONTEXTS).drop("contexts"))
    mentions = mentions.join(entities.select("entity"), "entity")
    together = (mentions.groupBy("row", "entity").agg(F.min("context").alias("context"))
                .join(found.select("row", "terms"), "row")
                .select("entity", "context", F.explode("terms").alias("term"), F.lit(1).alias("documents")))
    near = mentions.select("entity", "context", F.explode(_terms(F.concat_ws(" ", "left", "right"))).alias("term"),
                           F.lit(0).alias("documents"))
    pairs = (together.union(near).groupBy("entity", "term", "context").agg(F.sum("documents").alias("documents"))
             .groupBy("entity", "term").agg(F.sum("documents").alias("n_both"), F.count("*").alias("contexts"))
             .where((F.col("contexts") >= LEAST_CONTEXTS) & (F.col("n_both") > 0)).join(entities, "entity"))
    frequency = marked.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    total = marked.agg(F.count("*").alias("n"))  # one row
    revealed = F.log(F.col("n") * F.col("n_both") / (F.col("n_entity") * F.col("n_term")))
    return (pairs.join(frequency, "term").join(F.broadcast(total))
            .where(revealed >= DISCLOSED * F.log(F.col("n") / F.col("n_entity")))
            .where("n > n_entity").select("term").distinct())


def _with_spans(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """Every document as the struct ``d``, with the pattern spans (``base``) and all spans (``found``) of its text.

    Both are null where nothing is found.
    """
    # Stored, so that its size is known: a short list goes to the documents, a long one is joined by term.
    disclosing = stored(disclosing_terms(marked), "disclosing")
    terms = (marked.select("key", F.explode("terms").alias("term")).join(disclosing, "term", "left_semi")
             .groupBy("key").agg(F.collect_set("term").alias("terms")))
    base = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"),
                                                   s["end"].alias("end")))
    about = (marked.select("key", base.alias("base")).join(terms, "key", "left")
             .where((F.size("base") > 0) | F.col("terms").isNotNull()).dropDuplicates(["key"]))
    text = F.col("d.text")
    # Terms are looked for outside the pattern spans only, as they were counted.
    outside = F.when(F.size("f.base") > 0, _replaced(text, F.col("f.base"))).otherwise(text)
    places = F.transform(matches(outside, TERM, lambda w: F.array_contains("f.terms", F.lower(w))), lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index("term")).alias("kind"), s["end"].alias("end")))
    same = _key("d.doc_id", F.coalesce(text, F.lit(""))) == F.col("f.key")
    # The texts grow with the corpus: they are joined by key at every size.
    return (docs.alias("d").join(about.alias("f").hint("merge"), same, "left")
            .select(F.struct("d.*").alias("d"), "f.base", F.when(F.col("f.terms").isNotNull(), places).alias("places"))
            .select("d", "base", _all_spans(F.col("base"), F.col("places")).alias("found")))


def _all_spans(spans: Column, terms: Column) -> Column:
    """Pattern spans and disclosing terms by start, then kind."""
    return F.when(terms.isNull(), spans).otherwise(F.array_sort(F.concat(spans, terms)))


def _written(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.coalesce(F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","), F.lit(""))


def find_personal_data(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """Personal data of every document.

    Columns: ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``,
    ``base`` (``kind:start:end`` of what the patterns find, by start, then
    kind, joined by commas) and ``spans`` (the same with disclosing terms).
    Null texts count as empty. Repeated rows get one row each; other columns
    are ignored. ``marked`` is ``mark(docs)``, stored.
    """
    count = lambda kind: F.when(F.col("base").isNull(), 0).otherwise(
        F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind)))).cast("long")
    return (_with_spans(docs.select("doc_id", "text"), marked)
            .select("d.doc_id", *(count(k).alias(f"n_{k}") for k in PATTERNS),
                    _written(F.col("base")).alias("base"), _written(F.col("found")).alias("spans")))


def sanitise(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """``docs`` with personal data and disclosing terms generalised to their kind, as in ``[EMAIL]``.

    All columns stay; null texts stay null. ``marked`` is ``mark(docs)``, stored.
    """
    text = F.col("d.text")
    clean = F.when(F.col("found").isNull(), text).otherwise(
        _replaced(text, F.col("found"), [f"[{k.upper()}]" for k in KINDS]))
    return (_with_spans(docs, marked)
            .select(*(clean.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns)))
