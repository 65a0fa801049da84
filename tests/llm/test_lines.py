"""Shared text blocks leave the later document."""

from __future__ import annotations

import random

import numpy as np

from carelake.llm.lines import alignments, remove_shared_blocks

SCHEMA = "doc_id long, text string, key string, row string"


def sentence(pick, n):
    return " ".join(pick.choices([f"w{i}" for i in range(5000)], k=n)).capitalize() + "."


def cleaned(spark, rows, **options):
    table = spark.createDataFrame([(i, t, "k", None) for i, t in rows], SCHEMA).repartition(4)
    return {r.doc_id: r for r in remove_shared_blocks(table, **options).collect()}


def test_shared_blocks_leave_the_later_document_only(spark):
    pick = random.Random(1)
    passage = " ".join(sentence(pick, 9) for _ in range(7))
    own = [sentence(pick, 12) for _ in range(12)]
    footer = "All pages of this site. Read more."
    rows = [(1, f"{own[0]}\n{passage}\n{footer}"), (2, f"{own[1]} {passage} {own[2]}\n{footer}"), (3, passage),
            (4, f"{own[3]}\n{footer}"), (5, None), (6, ""), (7, footer), (8, " \n--\n"),
            (9, f"{own[4]} {passage.upper()}"), (None, f"{own[5]}\n{passage}")]
    found = cleaned(spark, rows)
    assert found[1].text == rows[0][1]
    assert found[2].text == f"{own[1]} {own[2]}\n{footer}" and found[2].removed_words == 63
    assert found[3].text == ""
    assert [found[i].text for i in (4, 5, 6, 7, 8)] == [dict(rows)[i] for i in (4, 5, 6, 7, 8)]
    assert found[9].text == own[4]
    assert found[None].text == f"{own[5]}\n"
    assert found[1].__fields__ == ["doc_id", "text", "key", "row", "removed_words", "copied_from"]


def test_many_copies_and_two_sources(spark):
    pick = random.Random(2)
    a, b = (" ".join(sentence(pick, 11) for _ in range(4)) for _ in range(2))
    rows = [(0, a), (1, b)] + [(i, a) for i in range(2, 60)] + [(60, f"{b}\n{a}")]
    found = cleaned(spark, rows)
    assert found[0].text == a and found[1].text == b
    assert all(not found[i].text.strip() for i in range(2, 61))


def test_blocks_in_another_order_are_aligned_apart():
    assert alignments(np.array([5, 6, 7, 0])).tolist() == [0, 0, 0, 1]
    assert alignments(np.array([3, 1, 2, 1, 4])).tolist() == [0, 1, 1, 2, 0]
    assert alignments(np.array([1, 2, 9])).tolist() == [0, 0, 0]
    assert len(set(alignments(np.arange(200_000)[::-1]).tolist())) == 200_000
    assert alignments(np.array([], dtype=int)).tolist() == []


def plainly_cleaned(rows, min_words):
    """Every range of lines with enough words is looked for in every earlier document."""
    out = {}
    for i, lines in rows:
        gone = set()
        for low in range(len(lines)):
            for high in range(low + 1, len(lines) + 1):
                part = lines[low:high]
                if sum(len(x.split()) for x in part) >= min_words and any(
                        other[at : at + len(part)] == part for j, other in rows if j < i for at in range(len(other))):
                    gone |= set(range(low, high))
        out[i] = "".join(x for n, x in enumerate(lines) if n not in gone)
    return out


def test_result_equals_that_of_comparing_all_documents(spark):
    pick = random.Random(9)
    pool = [sentence(pick, n) + "\n" for n in (1, 2, 3, 4, 5, 6, 7, 9, 11, 12)]
    rows = [(i, pick.choices(pool, k=pick.randrange(12))) for i in range(120)]
    found = cleaned(spark, [(i, "".join(lines)) for i, lines in rows], min_words=12)
    assert {i: r.text for i, r in found.items()} == plainly_cleaned(rows, 12)


def test_the_longest_alignment_names_the_source(spark):
    pick = random.Random(10)
    long, short, own = (" ".join(sentence(pick, 21) for _ in range(n)) for n in (5, 2, 1))
    found = cleaned(spark, [(1, short), (2, long), (3, f"{short}\n{own}\n{long}"), (4, own), (5, None), (None, own)])
    assert [found[i].copied_from for i in (1, 2, 3, 4, 5, None)] == [None, None, 2, 3, None, 3]


def test_null_text_beside_a_repeated_id(spark):
    pick = random.Random(12)
    text = " ".join(sentence(pick, 15) for _ in range(3))
    table = spark.createDataFrame([(1, text, None, None), (2, None, None, None), (2, text, None, None)], SCHEMA)
    assert sorted(((r.doc_id, r.text) for r in remove_shared_blocks(table).collect()), key=str) == [(1, text), (2, ""), (2, None)]


def test_a_copy_of_text_that_repeats_itself_goes_whole(spark):
    pick = random.Random(4)
    a, b, c = (" ".join(sentence(pick, 13) for _ in range(3)) for _ in range(3))
    rows = [(1, f"{a}\n{b}\n{a}\n{c}\n{a}"), (2, f"{a}\n{b}\n{a}\n{c}\n{a}"), (3, f"{a}\n{a}\n{a}\n{a}\n{a}")]
    found = cleaned(spark, rows)
    assert found[1].text == rows[0][1]
    assert [found[i].text.strip() for i in (2, 3)] == ["", ""]


def test_passages_of_several_documents_leave_in_any_order(spark):
    pick = random.Random(5)
    p, q, r, a, b = (" ".join(sentence(pick, 13) for _ in range(3)) for _ in range(5))
    rows = [(1, f"{p}\n{q}\n{p}\n{r}"), (2, f"{q}\n{p}\n{r}"), (3, f"{a}\n{b}"), (4, b), (5, f"{b}\n{a}")]
    found = cleaned(spark, rows)
    assert [found[i].text for i in (1, 3)] == [rows[0][1], rows[2][1]]
    assert [found[i].text.strip() for i in (2, 4, 5)] == ["", "", ""]


def test_short_lines_at_the_end_of_a_passage_leave_with_it(spark):
    pick = random.Random(6)
    copy = f"{sentence(pick, 25)}\n{sentence(pick, 15)}"
    inside = f"{sentence(pick, 15)} {sentence(pick, 2)} {sentence(pick, 15)} {sentence(pick, 3)}"
    own = [sentence(pick, 12) for _ in range(4)]
    rows = [(1, copy), (2, copy), (3, f"{own[0]}\n{inside}\n{own[1]}"), (4, f"{own[2]}\n{inside}\n{own[3]}")]
    found = cleaned(spark, rows)
    assert [found[i].text for i in (1, 2, 3, 4)] == [copy, "", rows[2][1], f"{own[2]}\n{own[3]}"]


def test_passages_without_spaces_count_by_their_characters(spark):
    pick = random.Random(7)  # the characters make no sense, they are picked at random for this test
    a, b, c, d = ("".join(chr(pick.randrange(0x4E00, 0x9F00)) for _ in range(25)) + "。" for _ in range(4))
    found = cleaned(spark, [(1, a + b), (2, a + b), (3, c + a + b + d), (4, d), (5, "é" * 60), (6, "é" * 60)])
    assert [found[i].text for i in range(1, 7)] == [a + b, "", c + d, d, "é" * 60, "é" * 60]


def test_repeated_rows_and_empty_table(spark):
    pick = random.Random(3)
    text = " ".join(sentence(pick, 15) for _ in range(3))
    table = spark.createDataFrame([(1, text, None, None)] * 3, SCHEMA).coalesce(1)
    assert sorted(r.text for r in remove_shared_blocks(table).collect()) == [text] * 3
    assert remove_shared_blocks(table.limit(0)).count() == 0
