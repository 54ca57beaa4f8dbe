"""Personal data against the same patterns in plain Python, and revealing words on a made-up corpus."""

from __future__ import annotations

import random
import re
import time

from panelkit.llm.private_data import PATTERNS, sanitise, spelled

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "phone":
        return 10 <= len(digits) <= 15
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return True


def plain_spans(text: str) -> str:
    found = [(m.start(), i, m.end(), k) for i, (k, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text) if _valid(k, m[0])]
    return ",".join(f"{k}:{s}:{e}" for s, _, e, k in sorted(found))


def test_spans_equal_plain_search(spark):
    draw = random.Random(2)
    # values made up for the test
    parts = ["a.b@c.de", "x@y", "@", "1.2.3.4", "999.1.1.1", "0001.02.3.255", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (988) 555-2485", "+12", "é👍", " ", "-", ".", "_", "7", "\n", "ab"]
    texts = [None, "", "a@b.com_x@y.com", "1.2.3.4.5.6.7.8", "9" * 30000, "a" * 5000 + "@", "+1" + " " * 5000]
    texts += ["".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.s for r in sanitise(docs).select("doc_id", spelled("spans").alias("s")).collect()}
    wrong = [(t, got[i], plain_spans(t or "")) for i, t in enumerate(texts) if got[i] != plain_spans(t or "")]
    assert not wrong, wrong[0]
    assert set(PLAIN) == set(PATTERNS)


def test_words_that_keep_company_with_a_value_go(spark):
    # a made-up person whose name stands beside one address in different sentences
    rows = [(i, f"{w} wrote Quillon at q@mail.example.com about {w}", None) for i, w in enumerate(["tea", "rain", "music", "chess"])]
    rows += [(i, f"someone wrote about the {i} and tea", "x") for i in range(10, 60)]
    rows += [(None, "q@mail.example.com", "x"), (70, "Quillon alone", "x"), (71, "QUILLON, Quillons", "x"), (71, "no name", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, value string")
    rows = sanitise(docs).collect()
    out = {r.doc_id: r.clean_text for r in rows}
    assert {r.clean_text for r in rows if r.doc_id == 71} == {", Quillons", "no name"}
    assert out[0] == "tea wrote  at [EMAIL] about tea"
    assert out[None] == "[EMAIL]" and out[70] == " alone" and out[10] == "someone wrote about the 10 and tea"
    assert sanitise(docs.limit(0)).count() == 0


def test_copies_of_one_text_reveal_nothing(spark):
    docs = spark.createDataFrame([(i, "Rare words beside q@mail.example.com here") for i in range(20)], "doc_id long, text string")
    assert {r.clean_text for r in sanitise(docs).collect()} == {"Rare words beside [EMAIL] here"}


def test_words_far_from_a_value_and_in_repeated_footers_go(spark):
    # made-up people: one named at the top of pages with the address at the bottom, one in a footer that never changes
    filler = "someone wrote about the weather and tea " * 9
    rows = [(i, f"Quillon {i} {filler} q@mail.example.com") for i in range(4)]
    rows += [(i, f"{filler} {i} Contact Brambleby at b@mail.example.com") for i in range(10, 14)] + [(i, f"{filler} contact {i}") for i in range(20, 80)]
    out = {r.doc_id: r.clean_text for r in sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all("Quillon" not in out[i] and "weather" in out[i] for i in range(4))
    assert all("Brambleby" not in out[i] and "Contact" in out[i] for i in range(10, 14))


def test_many_values_in_one_text_are_replaced_in_linear_time(spark):
    text = "é👍 a@b.example.com " * 16000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    began = time.monotonic()
    (row,) = sanitise(docs).collect()
    assert row.clean_text == "é👍 [EMAIL] " * 16000 and time.monotonic() - began < 60
