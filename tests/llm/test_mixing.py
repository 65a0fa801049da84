"""Source weights, repetitions and budgets of the mix."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from carelake.llm.mixing import mix_sources, mixing_exponent, mixing_schedule

SCHEMA = "doc_id long, text string, source string, block string"


def documents(spark, sizes):
    rows, n = [], 0
    for source, count in sizes.items():
        for i in range(count):
            rows.append((n, "word " * (1 + i % 7), source, "x"))
            n += 1
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_every_document_is_used_and_small_sources_repeat_up_to_the_limit(spark):
    table = documents(spark, {"big": 700, "mid": 210, "small": 70, None: 7})
    rows = mixing_schedule(table, max_repetition=3.0, stripe_tokens=200, block_tokens=500).collect()
    uses = Counter((r.source, r.doc_id) for r in rows)
    assert len(uses) == 987
    tokens = Counter()
    for r in rows:
        tokens[r.source] += r.tokens
    naturals = {"big": 2800, "mid": 840, "small": 280, None: 28}
    exponent = 1 - math.log(3) / math.log(100)
    for source, natural in naturals.items():
        expected = natural * (2800 / natural) ** (1 - exponent)
        assert abs(tokens[source] - expected) <= 7 + 0.001 * expected
    assert {n for (s, _), n in uses.items() if s == "big"} == {1}
    per_block = Counter()
    for r in rows:
        if r.source == "big":
            per_block[r.block] += r.tokens
    assert max(per_block.values()) - min(per_block.values()) <= 14


def test_exponent_meets_an_entropy_target(spark):
    totals = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10)], "source string, tokens long")
    exponent = mixing_exponent(totals, max_repetition=1e9, max_entropy=0.8)
    weights = [t**exponent for t in (900, 90, 10)]
    entropy = -sum(w / sum(weights) * math.log(w / sum(weights)) for w in weights)
    assert entropy == pytest.approx(0.8, abs=1e-4)
    assert mixing_exponent(totals, max_repetition=1.0) == 1.0
    assert mixing_exponent(totals, max_repetition=1e9) == 0.0


def test_budget_cuts_sources_and_rows_keep_their_columns(spark):
    table = documents(spark, {"a": 300, "b": 300})
    rows = mix_sources(table, budget=600, max_repetition=9.0).collect()
    assert abs(sum(len(r.text.split()) for r in rows) - 600) <= 14
    assert rows[0].__fields__ == ["doc_id", "text", "source", "repeat", "block", "slot"]


def test_empty_null_and_repeated_rows(spark):
    rows = [(None, None, None, None), (None, None, None, None), (1, "", "a", None), (1, "b c", "a", None)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert sorted((r.doc_id or 0, r.text or "") for r in mix_sources(table, max_repetition=1.0).collect()) == [
        (0, ""), (0, ""), (1, ""), (1, "b c")]
    assert mix_sources(table.limit(0)).count() == 0
