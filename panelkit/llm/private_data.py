"""Personal data in texts, and the words that give it away, with built-in functions only.

Emails, IP addresses, card numbers and phone numbers are found by pattern. Words that keep appearing
in documents with one of these values reveal it even after the value is gone. How strongly they do is estimated
from the corpus: with p(e) the share of documents that hold value e and p(e|t) the share among
documents with word t, the disclosure of e by t is their pointwise mutual information relative to the
information in e, ``1 - log p(e|t) / log p(e)``: 0 for an unrelated word and 1 for one that occurs with
e alone. Words at or above a threshold are removed from every text, also from those without the value,
which a reader could link to it by the word. The values themselves become their kind's name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.lineage import stored

DISCLOSURE = 0.8
CONTEXTS = 3

#: Runs of the same characters are taken whole and once, so that long runs need linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
_WORD = r"\p{L}{3,}+"
_FILTER_BITS = 22
_BLOCK = 4096
_GROUP = 128
_SPANS = "array<struct<start:int,rank:int,end:int,value:string>>"


def _located(text: Column, pattern: Column, kind: str) -> Column:
    """Every match as start, rank of the kind, end and value, in code points."""
    none = F.array().cast(_SPANS)

    def span(start: Column, end: Column, value: Column) -> Column:
        return F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), value.alias("value"))

    def add(seen: Column, piece: Column) -> Column:
        start = seen["at"] + F.length(piece["gap"])
        end = start + F.length(piece["found"])
        return F.struct(end.alias("at"), F.concat(seen["spans"], F.array(span(start, end, piece["found"]))).alias("spans"))

    def add_group(seen: Column, group: Column) -> Column:
        at = seen["at"]
        moved = F.transform(group["spans"], lambda s: span(at + s["start"], at + s["end"], s["value"]))
        return F.struct((at + group["at"]).alias("at"), F.concat(seen["groups"], F.array(moved)).alias("groups"))

    def located(pieces: Column) -> Column:
        # an array is copied whenever it grows, so places are counted within groups and the groups then moved
        groups = F.transform(
            F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / _GROUP).cast("int")),
            lambda i: F.aggregate(F.slice(pieces, i * _GROUP + 1, _GROUP), F.struct(F.lit(0).alias("at"), none.alias("spans")), add),
        )
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("groups"))
        return F.aggregate(groups, start, add_group, lambda seen: F.flatten(seen["groups"]))

    # the text after the last match pairs with no match and is left out
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"))
    spans = F.get(F.transform(F.array(F.filter(pieces, lambda p: p["found"].isNotNull())), located), F.lit(0))
    return F.when(F.regexp_like(text, pattern), spans).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the check sum of card numbers."""
    number = F.reverse(_digits(value))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(number, i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def _small_part(part: Column) -> Column:
    number = F.regexp_replace(part, "^0+(?=.)", "")
    return (F.length(number) <= 3) & (F.substring(number, 1, 3).cast("int") <= 255)


_VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), _small_part),
    "card": lambda v: F.when(F.length(_digits(v)).between(14, 19), _luhn(v)).otherwise(False),
    "phone": lambda v: F.length(_digits(v)).between(10, 15),
}


def find_values(documents: DataFrame) -> DataFrame:
    """Add ``spans``, the personal data in ``text`` in order of place and kind."""

    def valid(kind: str) -> Column:
        return F.filter(_located(F.col("text"), F.lit(PATTERNS[kind]), kind), lambda s: _VALID[kind](s["value"]))

    return documents.withColumn("spans", F.sort_array(F.concat(*map(valid, PATTERNS))))


def revealing_terms(hits: DataFrame, corpus: DataFrame, disclosure: float = DISCLOSURE, contexts: int = CONTEXTS) -> DataFrame:
    """``(value, term)`` for each word that discloses a value.

    ``hits`` has ``id``, ``text`` and ``spans`` of the texts with personal data, ``corpus`` the ``text`` of all.
    Candidates stand anywhere in at least ``contexts`` different texts with the value, so copies of one
    text are no evidence. Their document counts cover the whole corpus.
    """
    bare = _cleaned(F.col("text"), F.col("spans"), [" "] * len(KINDS))
    copies = hits.select(
        "id", F.xxhash64("text").alias("copy"), F.array_distinct("spans.value").alias("values"),
        F.array_distinct(F.regexp_extract_all(F.lower(bare), F.lit(_WORD), F.lit(0))).alias("terms"),
    )
    texts = copies.groupBy("copy").agg(F.countDistinct("id").alias("n"), F.first("values").alias("values"), F.first("terms").alias("terms"))
    places = texts.select("n", "terms", F.explode("values").alias("value"))
    held = places.groupBy("value").agg(F.sum("n").alias("holders"), F.count("*").alias("texts")).where(F.col("texts") >= contexts)
    candidates = places.join(held, "value").select("value", "n", "holders", F.explode("terms").alias("term")).groupBy("value", "term").agg(
        F.count("*").alias("met"), F.sum("n").alias("together"), F.first("holders").alias("holders")
    ).where(F.col("met") >= contexts)
    words = corpus.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0)))).alias("term"))
    spread = words.groupBy("term").agg(F.count("*").alias("documents"))
    size = corpus.agg(F.count("*").alias("corpus"))
    given = F.least(F.col("together") / F.col("documents"), F.lit(1.0))
    share = F.col("holders") / (F.col("corpus") + 1)
    return candidates.join(spread, "term").crossJoin(F.broadcast(size)).where(1 - F.log(given) / F.log(share) >= disclosure).select("value", "term")


def _cleaned(text: Column, spans: Column, names: list[str]) -> Column:
    """The text with each span replaced by the name of its kind.

    Characters are looked up in blocks, as a place far into a text can only be found by counting from its start.
    """
    names = F.array(*map(F.lit, names))

    def replaced(blocks: Column) -> Column:
        def between(a: Column, b: Column) -> Column:
            first = F.floor(a / _BLOCK).cast("int")
            near = F.slice(blocks, first + 1, F.floor(b / _BLOCK).cast("int") - first + 1)
            return F.substring(F.array_join(near, ""), a % _BLOCK + 1, b - a)

        def step(seen: Column, span: Column) -> Column:
            kept = F.concat(seen["out"], between(seen["at"], span["start"]), F.get(names, span["rank"]))
            inside = span["start"] < seen["at"]
            return F.struct(F.greatest(seen["at"], span["end"]).alias("at"), F.when(inside, seen["out"]).otherwise(kept).alias("out"))

        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
        return F.aggregate(spans, start, step, lambda seen: F.concat(seen["out"], between(seen["at"], F.length(text))))

    # a one-element array binds the blocks, which are then cut once
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK}}}+"), F.lit(0))
    return F.when(F.size(spans) > 0, F.get(F.transform(F.array(blocks), replaced), F.lit(0))).otherwise(text)


def _terms_held(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """``(key, terms)`` for each of ``texts`` that holds some of ``terms``.

    A bit table of fixed size first leaves out nearly all words that are none of the terms, so that only few are shuffled.
    """
    slot = F.shiftrightunsigned(F.xxhash64("term"), 64 - _FILTER_BITS)
    part, bit = F.shiftright(slot, 6).cast("int"), slot.bitwiseAND(F.lit(63)).cast("int")
    set_bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    parts = terms.groupBy(part.alias("part")).agg(F.bit_or(set_bit).alias("bits"))
    every = texts.sparkSession.range(1 << (_FILTER_BITS - 6)).select(F.col("id").cast("int").alias("part")).join(parts, "part", "left")
    table = every.agg(F.sort_array(F.collect_list(F.struct("part", F.coalesce("bits", F.lit(0)).alias("bits"))))["bits"].alias("bits"))
    words = texts.select("key", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0)))).alias("term"))
    likely = words.where(F.getbit(F.get(table.scalar(), part), bit) == 1)
    return likely.join(terms, "term").groupBy("key").agg(F.collect_set("term").alias("terms"))


def sanitise(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", disclosure: float = DISCLOSURE,
    carried: Sequence[str] = (),
) -> DataFrame:
    """``(doc_id, spans, clean_text)`` for each row, and a struct ``carried`` of the other columns that it names.

    ``spans`` holds start, end (exclusive), value and ``rank``, the place of its kind in ``KINDS``, in code
    points. Null texts are empty. Revealing words go from every row, whether its id is null, repeated or
    unique. Columns that are not named are ignored.
    """
    rest = [F.struct(*carried).alias("carried")] if carried else []
    source = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"), *rest)
    found = find_values(source)
    hits = stored(found.where(F.size("spans") > 0).select("id", "text", "spans"))
    telling = stored(revealing_terms(hits, source, disclosure).select("term").distinct())
    # rows that share a key are searched for each other's words too, which changes nothing: all of these words go everywhere
    key = F.coalesce("id", F.xxhash64("text")).alias("key")
    held = _terms_held(source.select(key, "text"), telling)
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    terms = F.when(F.col("terms").isNull(), F.array().cast(_SPANS)).otherwise(_located(F.col("text"), pattern, "term"))
    whole = found.withColumn("key", key).join(held, "key", "left").withColumn("spans", F.sort_array(F.concat("spans", terms)))
    clean = _cleaned(F.col("text"), F.col("spans"), [*[f"[{k.upper()}]" for k in PATTERNS], ""]).alias("clean_text")
    return whole.select(F.col("id").alias(id_column), "spans", clean, *(["carried"] if carried else []))


def spelled(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def document_private_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the pattern matches, and all spans."""
    found = sanitise(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["rank"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    base = spelled(F.filter("spans", lambda s: s["rank"] < len(PATTERNS)))
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(base.cast("binary"), 256).alias("base_sha256"), spelled(F.col("spans")).alias("spans"))
