"""Near-duplicates, repeated passages and benchmark leaks against brute force on made-up texts."""

from __future__ import annotations

import random
import time

import numpy as np
import pyarrow as pa
import pytest
from panelkit.llm.benchmark_leaks import benchmark_leaks
from panelkit.llm.components import connected_components
from panelkit.llm.lineage import stored
from panelkit.llm.near_duplicates import near_duplicates

DRAW = random.Random(8)
WORDS = ["".join(DRAW.choices("abcdefghij", k=5)) for _ in range(3000)]


def prose(n: int) -> list[str]:
    return DRAW.choices(WORDS, k=n)


def shingle_set(text: str | None) -> frozenset:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))


def edited(words: list[str], edits: int) -> list[str]:
    words = list(words)
    for _ in range(edits):
        words[DRAW.randrange(len(words))] = DRAW.choice(WORDS)
    return words


def groups(links: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def test_components_of_chains_stars_and_nulls(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(500 + i, 500) for i in range(50)] + [(7, 7)] + [(DRAW.randrange(60), DRAW.randrange(60)) for _ in range(40)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()}
    assert got == {n: c for n, c in groups(links, sorted({x for l in links for x in l})).items() if any(a != b and n in (a, b) for a, b in links)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    base = prose(120)
    texts = [" ".join(edited(base, DRAW.randrange(0, 8))) for _ in range(120)] + [" ".join(prose(n)) for n in (1, 3, 4, 5, 6, 400)] * 3
    texts += [None, "", " \t\n", "Aa bb cc", "aA  bb\ncc", " ".join(base).upper(), "Äa bb cc", "äa bb cc", "x " * 3000, "x " * 9]
    sets = [shingle_set(t) for t in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = groups(links, list(range(len(texts))))
    docs = spark.createDataFrame([(i, t, 1, "z") for i, t in enumerate(texts)], "doc_id long, text string, n int, component string")
    rows = near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == want and len(rows) == len(texts)
    assert all(r.kept == (want[r.doc_id] == r.doc_id) and r.n_shingles == len(sets[r.doc_id]) for r in rows)
    odd = near_duplicates(spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in odd) == [(0, True), (1, True), (1, True)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_leaks_of_whole_and_slightly_edited_items(spark):
    items = {i: prose(n) for i, n in enumerate([12, 20, 45, 60, 3])}
    longer = list(items[3])
    longer[0] = "changed"
    docs = {1: prose(50) + items[1] + prose(9), 2: prose(500), 3: longer + prose(5), 4: items[4], 5: prose(4) + items[4], 6: items[2][:20] + prose(60), 7: items[0]}
    table = spark.createDataFrame([(i, " ".join(w).upper(), 1) for i, w in docs.items()] + [(8, None, 1), (None, " ".join(items[1]), 1)], "doc_id long, text string, id int")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(9, None), (10, "")], "item_id long, text string")
    rows = {(r.doc_id, r.item_id): r for r in benchmark_leaks(table, bench).collect()}
    assert set(rows) == {(1, 1), (3, 3), (4, 4), (7, 0)}
    assert rows[1, 1].start_word == 50 and rows[1, 1].similarity == 1 and rows[3, 3].similarity == pytest.approx(55 / 57)
    assert benchmark_leaks(table.limit(0), bench).count() == benchmark_leaks(table, bench.limit(0)).count() == 0


def test_neighbours_of_benchmark_items_are_not_gathered_in_the_driver(spark):
    item = " ".join(f"w{i}" for i in range(40))
    found = benchmark_leaks(
        spark.createDataFrame([(1, f"before {item} after"), (2, "other words")], "doc_id long, text string"),
        spark.createDataFrame([(7, item)], "item_id long, text string"),
    )
    assert [(r.doc_id, r.item_id, r.start_word) for r in found.collect()] == [(1, 7, 1)]
    final = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "SortMergeJoin [size" in final


def test_leak_of_an_item_that_is_longer_than_the_document(spark):
    items = {1: prose(38), 2: prose(30)}
    docs = [(1, " ".join(items[1][:-1])), (2, " ".join(items[2][:20])), (3, " ".join(items[1][:3]))]
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string"))
    (row,) = found.collect()
    assert (row.doc_id, row.item_id, row.start_word, row.n_words) == (1, 1, 0, 37) and row.similarity == pytest.approx(33 / 34)


def test_every_leak_at_the_least_similarity_is_found(spark):
    items = {i: prose(15 + i % 45) for i in range(900)}
    docs, want = [], set()
    for i, item in items.items():
        runs = len(item) - 4
        changed = next(c for c in range(runs, -1, -1) if (runs - c) >= 0.8 * (runs + c))
        docs.append((i, " ".join(item[: len(item) - changed] + prose(changed + 30))))
        want.add((i, i))
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want


def test_shuffle_files_go_once_a_table_is_stored(spark):
    def shuffle_files() -> set[str]:
        disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        files = disk.getAllFiles()
        names = {files.apply(i).getName() for i in range(files.size())}
        return {name for name in names if name.startswith("shuffle_")}

    before = shuffle_files()
    kept = stored(spark.range(1000).repartition(4, "id"), release=True)
    deadline = time.monotonic() + 20
    while shuffle_files() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffle_files() - before
    assert kept.count() == 1000
