"""Index member lists extracted from stored web pages.

The member list is the page's *first* ``<table>``: its first row holds a header
cell whose text is exactly ``Symbol``, and every later row gives one symbol in
that column. Later tables (recent removals, for instance) never count.

Extraction runs in the JVM with regular expressions and higher-order array
functions, one row per page, so it needs no join and no Python worker. It is
not a full HTML parser: nested tables and ``rowspan`` or ``colspan`` are not
supported, and only the common named entities below are decoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.columns import strip_space

# First table of a page, up to its closing tag (or the end of the page).
TABLE_RE = r"(?is)<table\b.*?(?:</table\s*>|$)"
# A table row, ending at its closing tag, at the next row, or at the end.
ROW_RE = r"(?is)<tr\b.*?(?:</tr\s*>|(?=<tr\b)|$)"
# A header or data cell; group 1 is its inner HTML.
CELL_RE = r"(?is)<t[hd]\b[^>]*>(.*?)(?:</t[hd]\s*>|(?=<t[hd]\b)|(?=</tr)|$)"
HAS_TABLE_RE = r"(?i)<table\b"

# HTML entities decoded in cell text, in the order applied (&amp; last).
ENTITIES = [
    ("&nbsp;", " "),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&apos;", "'"),
    ("&amp;", "&"),
]

SHARE_CLASS_MARK = ".B"


def _numbered(text: Column) -> Column:
    """Decode numeric entities, decimal and hexadecimal; numbers that are no character stay as written."""

    def decoded(done: Column, entity: Column) -> Column:
        digits = F.regexp_extract(entity, "([0-9a-fA-F]+);", 1)
        code = F.lpad(F.when(entity.rlike("^&#[xX]"), F.conv(digits, 16, 16)).otherwise(F.conv(digits, 10, 16)), 8, "0")
        real = (code <= "0010FFFF") & ~code.between("0000D800", "0000DFFF")
        return F.when(real, F.replace(done, entity, F.decode(F.unhex(F.when(real, code)), "UTF-32"))).otherwise(done)

    entities = F.array_distinct(F.regexp_extract_all(text, F.lit("&#(?:[0-9]{1,7}|[xX][0-9a-fA-F]{1,6});"), F.lit(0)))
    return F.aggregate(entities, text, decoded)


def cell_text(c: Column) -> Column:
    """Cell text: tags removed, entities decoded, surrounding space trimmed."""
    text = F.regexp_replace(c, r"<[^>]*>", "")
    text = F.when(text.contains("&#"), _numbered(text)).otherwise(text)
    for entity, char in ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return strip_space(text)


def _cells(row: Column) -> Column:
    return F.transform(F.regexp_extract_all(row, F.lit(CELL_RE), 1), cell_text)


def parse_member_table(pages: DataFrame) -> DataFrame:
    """Per page: whether it has a table, the Symbol column position and symbols.

    Returns the input's columns other than ``html``, then ``has_table``, ``symbol_pos`` (1-based, 0 when the
    first table has no Symbol header) and ``symbols`` (distinct, non-empty,
    case kept; empty unless the header exists).
    """
    keep = [c for c in pages.columns if c != "html"]
    table = F.regexp_extract(F.col("html"), TABLE_RE, 0)
    rows = F.regexp_extract_all(table, F.lit(ROW_RE), 0)
    parsed = pages.select(
        *keep,
        F.col("html").rlike(HAS_TABLE_RE).alias("has_table"),
        rows.alias("rows"),
    )
    # each row's cells are worked out once; the header is the first row with a Symbol cell
    parsed = parsed.select(*keep, "has_table", F.transform("rows", _cells).alias("rows"))
    places = F.transform("rows", lambda r: F.coalesce(F.array_position(r, "Symbol"), F.lit(0)).cast("int"))
    parsed = parsed.select(*keep, "has_table", "rows", places.alias("places"))
    header = F.coalesce(F.array_position(F.transform("places", lambda p: p > 0), True), F.lit(0)).cast("int")
    parsed = parsed.select(*keep, "has_table", "rows", header.alias("header"), F.coalesce(F.get("places", header - 1), F.lit(0)).alias("symbol_pos"))
    body = F.slice("rows", F.col("header") + 1, F.greatest(F.size("rows") - F.col("header"), F.lit(0)))
    symbols = F.transform(body, lambda r: F.get(r, F.col("symbol_pos") - 1))
    symbols = F.array_distinct(F.filter(symbols, lambda s: s.isNotNull() & (s != "")))
    return parsed.select(
        *keep,
        "has_table",
        "symbol_pos",
        F.when(F.col("has_table") & (F.col("symbol_pos") > 0), symbols)
        .otherwise(F.array().cast("array<string>"))
        .alias("symbols"),
    )


def member_symbols(pages: DataFrame) -> DataFrame:
    """One row per ``(page_id, ticker)`` listed in a page's member table.

    ``explode_outer`` plus a NULL filter rather than ``explode``: the optimizer
    turns an inner explode into a ``size(symbols) > 0`` filter pushed below the
    parse, which would run the whole table extraction again inside the filter.
    """
    parsed = parse_member_table(pages.select("page_id", "html"))
    exploded = parsed.select("page_id", F.explode_outer("symbols").alias("ticker"))
    return exploded.filter(F.col("ticker").isNotNull())


def exclude_share_class(df: DataFrame, column: str = "ticker", mark: str = SHARE_CLASS_MARK) -> DataFrame:
    """Drop symbols that contain ``mark`` anywhere (``X.B`` and ``X.BC`` go)."""
    return df.filter(~F.col(column).contains(mark))


def current_universe(pages: DataFrame) -> DataFrame:
    """Symbols on the latest fetch of each list, share classes excluded.

    ``(ticker, n_lists)``: ``n_lists`` counts the urls whose latest page (ties:
    larger ``page_id``) lists the symbol. Pages are parsed where they are read,
    so only symbols are shuffled, never HTML.
    """
    parsed = parse_member_table(pages.select("page_id", "url", "fetched_at", "html"))
    latest = parsed.groupBy("url").agg(F.max_by("symbols", F.struct("fetched_at", "page_id")).alias("symbols"))
    return (
        exclude_share_class(latest.select(F.explode("symbols").alias("ticker")))
        .groupBy("ticker")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_lists"))
    )


def validate_member_pages(pages: DataFrame) -> DataFrame:
    """Status of every stored page and the symbols it yields.

    ``status``: ``no_table``, ``no_symbol_column`` or ``ok``. ``is_latest``
    marks the latest fetch of its url.
    """
    parsed = parse_member_table(pages.select("page_id", "url", "fetched_at", "html"))
    status = (
        F.when(~F.col("has_table"), "no_table")
        .when(F.col("symbol_pos") == 0, "no_symbol_column")
        .otherwise("ok")
    )
    share_classes = F.filter("symbols", lambda s: s.contains(SHARE_CLASS_MARK))
    counted = parsed.select(
        "page_id",
        "url",
        "fetched_at",
        status.alias("status"),
        F.size("symbols").cast("bigint").alias("n_symbols"),
        F.size(share_classes).cast("bigint").alias("n_share_class"),
    )
    w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return counted.withColumn("is_latest", F.row_number().over(w) == 1).drop("fetched_at")


def membership_changes(pages: DataFrame) -> DataFrame:
    """Symbols added to and removed from each list between consecutive fetches.

    Each page is parsed once and its symbols are compared with those of the page before.
    """
    parsed = parse_member_table(pages.select("url", "page_id", "fetched_at", "html"))
    w = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    pairs = parsed.select("url", "page_id", "fetched_at", "symbols", F.lag("symbols").over(w).alias("before"))

    def marked(symbols: Column, change: str) -> Column:
        return F.transform(symbols, lambda s: F.struct(s.alias("ticker"), F.lit(change).alias("change")))

    added = marked(F.array_except("symbols", "before"), "added")
    removed = marked(F.array_except("before", "symbols"), "removed")
    return pairs.filter(F.col("before").isNotNull()).select("url", "page_id", "fetched_at", F.inline(F.concat(added, removed)))


def membership_periods(pages: DataFrame) -> DataFrame:
    """When each symbol that any page lists was listed, share classes excluded: ``(ticker, periods)``.

    A page counts from the day of its fetch until the day of its list's next fetch. ``periods`` is an array
    of ``(start, end)``, ``end`` excluded and NULL while the page is its list's latest. Periods of
    different lists may overlap, and one replaced on the day of its fetch is empty.
    """
    parsed = parse_member_table(pages.select("url", "page_id", "fetched_at", "html"))
    following = F.lead("fetched_at").over(Window.partitionBy("url").orderBy("fetched_at", "page_id"))
    period = F.struct(F.to_date("fetched_at").alias("start"), F.to_date(following).alias("end"))
    spans = parsed.select("symbols", period.alias("period"))
    listed = exclude_share_class(spans.select(F.explode("symbols").alias("ticker"), "period"))
    return listed.groupBy("ticker").agg(F.collect_set("period").alias("periods"))
