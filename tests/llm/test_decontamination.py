"""Benchmark windows found through the index, against a plain search of every document."""

from __future__ import annotations

import random
import re

from carelake.llm.decontamination import drop_contaminated, find_benchmark_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain(text, items):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        all_words = words(item)
        size = min(10, len(all_words))
        for w in {tuple(all_words[i : i + size]) for i in range(len(all_words) - size + 1)} if size else ():
            for at in range(len(own) - size + 1):
                if tuple(own[at : at + size]) == w:
                    hit.update(range(at, at + size))
                    found.add(str(item_id) if item_id is not None else "")
    return len(own), len(hit), sorted(found)


def test_exact_windows_match_a_plain_search(spark):
    pick = random.Random(5)
    vocabulary = [f"wé{i}" for i in range(30)] + ["the", "of", "a", "1"]
    items = [(i, " ".join(pick.choices(vocabulary, k=pick.choice([1, 4, 12, 30])))) for i in range(12)]
    items += [(20, None), (21, "--"), (None, "only here once"), (3, "second text with this id"), (40, "the " * 14)]
    texts = [None, "", "only here, ONCE", "the " * 60, "x" * 3000]
    for _ in range(60):
        text = pick.choices(vocabulary, k=pick.randrange(1, 80))
        source = (pick.choice(items)[1] or "").split()
        cut = pick.randrange(len(source) + 1)
        at = pick.randrange(len(text))
        texts.append(pick.choice([" ", ", ", "\n"]).join(text[:at] + source[cut:] + source[:cut] + text[at:]))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_text(table, benchmark).collect()
    assert len(found) == len(texts)
    by_shard = find_benchmark_text(table, benchmark, broadcast_parts=0).collect()
    assert sorted(map(str, by_shard)) == sorted(map(str, found))
    for r in found:
        assert (r.n_words, r.n_hit, r["items"]) == plain(texts[r.doc_id], items)
        assert set(r["items"]) <= set(r.near_items)


def test_displaced_words_are_a_proximity_match(spark):
    item = "one two three four five six seven eight nine ten"
    rows = [(1, item), (2, item.replace("two three", "three two")), (3, item.replace("five", "other")),
            (4, item.replace("five", "five, well,"))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([("q", item)], "item_id string, text string")
    found = {r.doc_id: r for r in find_benchmark_text(table, items).collect()}
    assert [found[i].n_hit for i in (1, 2, 3, 4)] == [10, 0, 0, 0]
    assert [found[i].near_items for i in (1, 2, 3, 4)] == [["q"], ["q"], [], ["q"]]
    assert sorted(r.doc_id for r in drop_contaminated(table, items).collect()) == [2, 3, 4]


def test_empty_tables_and_clashing_names(spark):
    rows = [(None, "some words", "x", 7), (1, "some words", "y", None), (1, "some words", "y", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, word string, row int")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_words for r in find_benchmark_text(table, none).collect()] == [2, 2, 2]
    assert find_benchmark_text(table.limit(0), none).count() == 0
    assert drop_contaminated(table, none).columns == table.columns
