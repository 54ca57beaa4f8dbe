"""Document fingerprints as Merkle trees over sections and paragraphs, with built-in functions only.

Blank lines part sections and line breaks part paragraphs. A paragraph's node is the SHA-256 of its text,
a section's that of its paragraphs' nodes, and the root's that of its sections' nodes, so equal roots mean
equal texts and unequal nodes lead to the edits. Below each paragraph the fingerprint lists 24-bit marks
of its runs of words, which tell how much of a changed paragraph is still the same. A run ends at a word
whose hash is a multiple of five, so runs after an inserted or deleted word stay as they were.

A fingerprint reads ``root:section;section``; a section is ``paragraph,paragraph`` and a paragraph is the
first 12 digits of its node, ``-`` and the marks of its runs, six digits each.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_RUN_WORDS = 5
_NODE, _MARK = 12, 6


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text; a null text counts as empty."""

    def mark(run: Column) -> Column:
        return F.right(F.lpad(F.hex(F.xxhash64(run)), 16, "0"), F.lit(_MARK))

    def ended(word: Column) -> Column:
        return F.concat(word, F.when(F.xxhash64(word) % _RUN_WORDS == 0, "\n").otherwise(" "))

    def paragraph(line: Column) -> Column:
        words = F.regexp_extract_all(line, F.lit(r"\S++"), F.lit(0))
        runs = F.filter(F.split(F.array_join(F.transform(words, ended), ""), "\n", -1), lambda run: run != "")
        marks = F.array_join(F.transform(runs, mark), "")
        return F.struct(_digest(line).alias("node"), marks.alias("marks"))

    def section(part: Column) -> Column:
        return F.transform(F.split(part, "\n", -1), paragraph)

    def shown(section: Column) -> Column:
        return F.struct(
            _digest(F.array_join(F.transform(section, lambda p: p["node"]), "")).alias("node"),
            F.array_join(F.transform(section, lambda p: F.concat(F.left(p["node"], F.lit(_NODE)), F.lit("-"), p["marks"])), ",").alias("text"),
        )

    sections = F.transform(F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n", -1), section), shown)

    def joined(all_: Column) -> Column:
        root = _digest(F.array_join(F.transform(all_, lambda s: s["node"]), ""))
        return F.concat(root, F.lit(":"), F.array_join(F.transform(all_, lambda s: s["text"]), ";"))

    # a one-element array binds the sections, which are then worked out once
    return F.get(F.transform(F.array(sections), joined), F.lit(0))


def _marks(print_: Column) -> Column:
    """Distinct run marks of a fingerprint."""
    runs = F.regexp_replace(print_, "^[0-9a-f]+:|[0-9a-f]+-|[,;]", "")
    return F.array_distinct(F.regexp_extract_all(runs, F.lit(f".{{{_MARK}}}"), F.lit(0)))


def likeness(a: Column, b: Column) -> Column:
    """Share of runs that two fingerprints have in common: 1 for equal texts, 0 for nothing shared."""

    def share(both: Column) -> Column:
        total = F.size(both["a"]) + F.size(both["b"])
        return F.when(total > 0, 2.0 * F.size(F.array_intersect(both["a"], both["b"])) / total).otherwise(0.0)

    marks = F.array(F.struct(_marks(a).alias("a"), _marks(b).alias("b")))
    return F.when(a == b, 1.0).otherwise(F.get(F.transform(marks, share), F.lit(0)))


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Places, from 0, of the paragraphs of ``a`` that ``b`` does not hold; none when the roots agree."""

    def nodes(print_: Column) -> Column:
        return F.regexp_extract_all(print_, F.lit(f"([0-9a-f]{{{_NODE}}})-"), F.lit(1))

    def missing(both: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(both["a"]) - 1)
        return F.filter(places, lambda i: ~F.array_contains(both["b"], F.get(both["a"], i)))

    found = F.get(F.transform(F.array(F.struct(nodes(a).alias("a"), nodes(b).alias("b"))), missing), F.lit(0))
    return F.when(F.substring(a, 1, 64) == F.substring(b, 1, 64), F.array().cast("array<int>")).otherwise(found)


def edited_stretch(a: Column, b: Column) -> Column:
    """The paragraphs between which two texts differ, as ``(start, end, other_end)``; null when the roots agree.

    Outside places ``start`` to ``end`` (exclusive) of ``a`` and ``start`` to ``other_end`` of ``b`` both hold the same
    paragraphs in the same order, parted into sections alike. An equal ``start`` and ``end`` tells a pure insertion.
    """

    def nodes(print_: Column) -> Column:
        found = F.regexp_extract_all(print_, F.lit(f"[:;,][0-9a-f]{{{_NODE}}}-"), F.lit(0))
        return F.transform(found, lambda node: F.translate(node, ":", ","))

    def agreeing(x: Column, y: Column) -> Column:
        first_apart = F.array_position(F.zip_with(x, y, lambda i, j: i.eqNullSafe(j)), False).cast("int")
        return F.when(first_apart > 0, first_apart - 1).otherwise(F.size(x))

    def located(both: Column) -> Column:
        x, y = both["a"], both["b"]
        start = agreeing(x, y)
        after = F.least(agreeing(F.reverse(x), F.reverse(y)), F.least(F.size(x), F.size(y)) - start)
        return F.struct(start.alias("start"), (F.size(x) - after).alias("end"), (F.size(y) - after).alias("other_end"))

    found = F.get(F.transform(F.array(F.struct(nodes(a).alias("a"), nodes(b).alias("b"))), located), F.lit(0))
    return F.when(F.substring(a, 1, 64) != F.substring(b, 1, 64), found)
