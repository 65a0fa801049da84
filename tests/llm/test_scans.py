"""Personal data, secrets, licenses and toxicity in small texts made up for these tests."""

from __future__ import annotations

import random
import re
import time
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.llm.licenses import GATES, find_licenses, license_statements, rules
from carelake.llm.private import estimate_labels, find_personal_data, passes_luhn, strict_spans
from carelake.llm.secrets import find_secrets, known_secrets, random_gain, train_models
from carelake.llm.spans import Cover
from carelake.llm.toxicity import clause_sums, clause_weights, drop_toxic, likeness, toxicity_scores

SCHEMA = "doc_id long, text string, spans string, score int"
LONG = "plain words " * 20_000


def table(spark, texts):
    return spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)


# Addresses, numbers and keys below are invented.
def test_strict_personal_spans():
    text = "é a.b@c.example.org, 10.0.0.255 or 10.0.0.256; 4111 1111-1111 1111, +1 (555) 010-9999 x@y"
    found = [(kind, text[a:b]) for a, kind, b in strict_spans(text)]
    assert found == [(0, "a.b@c.example.org"), (1, "10.0.0.255"), (2, "4111 1111-1111 1111"), (3, "+1 (555) 010-9999")]
    assert strict_spans("4111111111111112 +12 1.2.3") == []
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_addresses_match_the_plain_patterns_and_long_runs_are_read_once():
    pick = random.Random(8)
    for _ in range(3000):
        text = "".join(pick.choices(["a", "b.c", "@", ".", "_", "7", "é", " ", "-", "1.2", "300"], k=pick.randrange(25)))
        plain = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        plain += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                  if max(map(int, m[0].split("."))) <= 255]
        assert [s for s in strict_spans(text) if s[1] < 2] == sorted(plain), text
    run = "x" * 400_000 + " " + "7" * 400_000
    assert [s[1] for s in strict_spans(f"{run} a@b.example {'0' * 5000}1.2.3.4")] == [0, 1]


def test_known_names_are_added_and_plain_numbers_are_not(spark):
    texts = ["Contact Dr. Mary Example today", "version 20231231", None, "", LONG + "a@b.example"]
    texts += [f"name: Mr. James Sample{c}" for c in "abcdefgh"] + [f"item {n} 555 123 4567x" for n in range(8)]
    texts += [f"mail p{i}@q.example" for i in range(20)]
    found = {r.doc_id: r for r in find_personal_data(table(spark, texts)).collect()}
    assert len(found) == len(texts)
    assert [s.kind for s in found[0].spans] == [4]
    assert found[1].spans == found[2].spans == found[3].spans == []
    assert [(s.start, s.end) for s in found[4].known] == [(len(LONG), len(LONG) + 11)]
    assert find_personal_data(table(spark, texts).limit(0)).count() == 0


def test_expectation_maximisation_finds_the_reliable_labelers():
    pick = random.Random(3)
    truth = [pick.random() < 0.4 for _ in range(4000)]
    right = (0.95, 0.9, 0.85, 0.5)
    cast = np.array([[t if pick.random() < p else not t for p in right] for t in truth], dtype=int)
    personal, reliable = estimate_labels(cast, np.ones(len(cast)))
    assert np.mean((personal > 0.5) == truth) > 0.93
    assert reliable[1, 0, 1] > reliable[1, 3, 1] + 0.3


def test_known_secrets_match_the_plain_rules():
    patterns = (re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
                re.compile(r"AKIA[A-Z0-9]+"), re.compile(r"[0-9a-f]+"))
    pick = random.Random(6)
    parts = ["token = ", "API_KEY:'", "paſſword=", "AKIA", "abcdef0123456789", "0" * 15, "ABCDEFGH12345678", " ", "é", "x", "deadbeef"]
    for _ in range(400):
        text = "".join(pick.choices(parts, k=12))
        plain = [(m.start(), 0, m.end()) for m in patterns[0].finditer(text) if len(m[2]) >= 12]
        plain += [(m.start(), 1, m.end()) for m in patterns[1].finditer(text) if len(m[0]) >= 18]
        plain += [(m.start(), 2, m.end()) for m in patterns[2].finditer(text) if len(m[0]) >= 16]
        assert known_secrets(text) == sorted(plain)


def random_string(pick, n=24):
    return "".join(pick.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=n))


def identifier(pick):
    return "_".join(pick.choices("get set user name list table index count value read write file path total".split(), k=4))


def test_markov_models_tell_random_strings_from_identifiers(spark):
    pick = random.Random(7)
    rows = [(random_string(pick), True) for _ in range(600)] + [(identifier(pick), False) for _ in range(600)]
    samples = spark.createDataFrame([*rows, (None, True), ("x", None)], "token string, secret boolean")
    model = train_models(samples)
    assert np.mean(random_gain([random_string(pick) for _ in range(300)], model) > 0) > 0.98
    assert np.mean(random_gain([identifier(pick) for _ in range(300)], model) < 0) > 0.98
    hidden = random_string(pick, 32)
    texts = [f"see {hidden} here", f"call {identifier(pick)} now", None, "", LONG + hidden]
    found = {r.doc_id: r for r in find_secrets(table(spark, texts), samples).collect()}
    assert [(s.start, s.kind, s.end) for s in found[0].spans] == [(4, 3, 36)]
    assert [len(found[i].spans) for i in (1, 2, 3, 4)] == [0, 0, 0, 1]
    assert find_secrets(table(spark, texts).limit(0)).count() == 0


def test_license_rules(spark):
    assert len(rules()) > 300
    assert [x[2] for x in find_licenses("released under the gnu general public license, version 3.")] == ["gpl-3.0"]
    assert [x[2] for x in find_licenses("cc-by-sa 4.0; spdx-license-identifier: mit; submit license")] == ["cc-by-sa-4.0", "mit"]
    texts = ["All rights, RESERVED. cc by; cc-BY", None, "", "é the MIT License", LONG + "General Public\nLicense", "all rights"]
    found = {r.doc_id: r for r in license_statements(table(spark, texts)).collect()}
    assert (found[0].n_words, found[0].n_base, found[0].first_word, found[0].last_word) == (7, 3, 0, 5)
    assert found[0].base_labels == ["cc-by", "reserved"]
    assert (found[1].n_words, found[1].first_word, found[1].labels, found[1].score) == (0, None, [], 0.0)
    assert (found[3].labels, found[3].n_base) == (["mit"], 0)
    assert (found[4].base_labels, found[4].first_word, found[4].n_words) == (["gpl"], 40_000, 40_003)
    assert found[5].n_base == 0
    assert license_statements(table(spark, texts).limit(0)).count() == 0


def test_clauses_weigh_more_than_words():
    assert clause_weights(["insult"]) == [1.0]
    assert clause_weights(["target", "insult"]) == [1.5]
    assert clause_weights(["threat"]) == []
    assert clause_weights(["threat", "target"]) == [1.5]
    assert clause_weights(["target", "not", "insult"]) == [pytest.approx(0.45)]
    assert clause_weights(["not", "threat", "target"]) == [pytest.approx(0.45)]
    assert clause_weights(["said", "insult", "end", "insult"]) == [0.5, 1.0]


def test_held_out_toxicity(spark):
    pick = random.Random(11)
    words = "the a of house river walk blue paper lamp".split()
    rows, labels = [], []
    for i in range(600):
        text, toxic = pick.choices(words, k=30), i % 4 == 0
        if toxic:
            for _ in range(3):
                text.insert(pick.randrange(30), pick.choice(["idiot", "worthless", "scum"]))
        rows.append((i, " ".join(text), None, 1))
        labels.append((i, int(toxic)))
    rows += [(1000, None, None, 1), (1001, "", None, 1), (None, "you idiot", None, 1), (5, "plain", None, 1)]
    documents, known = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int")
    found = toxicity_scores(documents, known).collect()
    assert len(found) == len(rows)
    unseen = [r for r in found if r.held_out and r.doc_id < 600]
    assert len(unseen) > 150 and all((r.score >= 0.7) == (r.doc_id % 4 == 0) for r in unseen)
    assert all(0 <= r.score < 0.3 for r in found if r.doc_id in (1000, 1001))
    assert {r.doc_id for r in drop_toxic(documents, known).collect()} == {i for i in range(600) if i % 4} | {1000, 1001, 5}
    assert toxicity_scores(documents.limit(0), known.limit(0)).count() == 0
    assert all(r.held_out == (r.doc_id is not None and crc32(str(r.doc_id).encode()) % 3 == 1) for r in found)


def test_only_copies_count_as_alike():
    pick = np.random.default_rng(3)
    shared = pick.integers(2**64, size=40, dtype=np.uint64)
    texts = [np.append(shared, pick.integers(2**64, size=60, dtype=np.uint64)) for _ in range(300)]
    assert len({likeness(t) for t in texts}) == 300
    assert likeness(texts[0]) == likeness(texts[0][::-1])


def test_english_contractions_negate(spark):
    texts = ["you are stupid", "you aren't stupid", "You aren’t stupid", "you aren t stupid", "don't", None]
    found = {r.doc_id: r.weight for r in clause_sums(table(spark, texts)).collect()}
    assert [round(found[i], 2) for i in range(6)] == [1.5, 0.45, 0.45, 1.5, 0, 0]


def test_ranges_are_compared_with_all_spans():
    pick = random.Random(5)
    for _ in range(300):
        spans = [(a, 0, a + pick.randrange(1, 9)) for a in pick.choices(range(40), k=pick.randrange(6))]
        start = pick.randrange(40)
        end = start + pick.randrange(1, 9)
        cover = Cover(spans)
        assert cover.overlaps(start, end) == any(a < end and start < b for a, _, b in spans)
        assert cover.contains(start, end) == any(a <= start and end <= b for a, _, b in spans)


def test_texts_full_of_finds_take_time_in_proportion(spark):
    """Ten megabytes of invented hex strings, addresses and license lines."""
    text = "0123456789abcdef0123 joe@example.com Mr Smith (555) 123-4567 abcdefghijklmnop under the MIT License. "
    docs = table(spark, [text * (10_000_000 // len(text))])
    began = time.monotonic()
    assert find_secrets(docs).select(F.size("known")).first()[0] > 90_000
    assert find_personal_data(docs).select(F.size("known")).first()[0] > 90_000
    assert license_statements(docs).select(F.size("spans")).first()[0] > 90_000
    assert time.monotonic() - began < 240


def test_models_learn_the_value_and_not_its_name(spark):
    """Invented assignments: their names must not look random to the models, nor must words like them."""
    pick = random.Random(6)
    texts = [f"password={random_string(pick)} and then {identifier(pick)} {identifier(pick)}" for _ in range(3000)]
    found = find_secrets(table(spark, [*texts, "password_secret_token_reset", f"see {random_string(pick, 32)}"])).collect()
    assert [len(r.spans) - len(r.known) for r in sorted(found, key=lambda r: r.doc_id)[-2:]] == [0, 1]


def test_license_texts_without_their_names():
    """Openings of well-known licenses, wrapped and commented as in source files."""
    grant = "permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software and associated documentation files"
    bsd = ('redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following '
           'conditions are met:\n# 1. redistributions of source code must retain the notice.\n# 2. redistributions in binary form must reproduce it.\n')
    texts = {
        grant + ' (the "software"), to deal in it; the above notice shall be included.': ["mit"],
        grant + ', to whom the software is furnished to do so.\n\nthe software is provided "as is"': ["mit-0"],
        bsd: ["bsd-2-clause"],
        bsd + "3. neither the name of the holder nor": ["bsd-3-clause"],
        bsd + "3. all advertising materials mentioning features or use\n4. neither the name of": ["bsd-4-clause"],
        "permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that": ["isc"],
        "you can redistribute it and/or modify it under the terms of the gnu general public license as published by\nthe free software "
        "foundation, either version 3 of the license": ["gpl-3.0"],
        "this is free and unencumbered software released into the public domain.": ["unlicense"],
        "permission is hereby granted to enter the garden; redistribution of seeds is welcome": [],
    }
    assert [sorted({label for _, _, label, _ in find_licenses(t)}) for t in texts] == list(texts.values())


def test_every_license_text_passes_the_gates():
    for rule in rules():
        assert any(gate in rule.keyword.encode() or gate in rule.pattern.pattern.encode() for gate in GATES), rule
