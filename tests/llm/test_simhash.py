"""SimHash near-duplicates against a plain pairwise comparison."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from carelake.llm.components import connected_components
from carelake.llm.simhash import GrayTree, drop_near_duplicates, gray_rank, linked_fingerprints
from carelake.llm.simhash import near_duplicate_components

SCHEMA = "doc_id long, text string, fp string, row int"


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", lowered) if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(codes, limit=2):
    root = list(range(len(codes)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(codes)):
        for j in range(i):
            if (codes[i] ^ codes[j]).bit_count() <= limit:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(codes))]


def test_components_match_pairwise_comparison(spark):
    pick = random.Random(4)
    words = [f"w{i}é" for i in range(40)]
    texts = [" ".join(pick.choices(words, k=60)) for _ in range(25)]
    for text in texts[:12]:
        for _ in range(3):
            changed = text.split()
            changed[pick.randrange(60)] = pick.choice(words)
            texts.append("\t".join(changed).upper() if pick.random() < 0.3 else " ".join(changed))
    texts += ["", None, " \n ", "one", "One", "two words", texts[0], texts[0], "x " * 5000]
    rows = [(i * 3, t, "other", 1) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in near_duplicate_components(spark.createDataFrame(rows, SCHEMA)).collect()}
    codes = [plain_fingerprint(t) for t in texts]
    assert [int(found[i * 3].fingerprint, 16) for i in range(len(texts))] == codes
    assert [found[i * 3].component_id for i in range(len(texts))] == [3 * c for c in plain_components(codes)]


def test_links_across_groups_are_kept(spark):
    pick = random.Random(9)
    codes = {pick.getrandbits(64) for _ in range(60)}
    codes |= {c ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64)) for c in list(codes) for _ in range(3)}
    codes = sorted(codes)
    table = spark.createDataFrame([(c - (1 << 64) if c >> 63 else c,) for c in codes], "fp long")
    edges = linked_fingerprints(table, group_size=16)
    roots = {r.node % 2**64: r.root % 2**64 for r in connected_components(edges).collect()}
    groups = {}
    for code in codes:
        groups.setdefault(roots.get(code, code), set()).add(code)
    expected = {}
    for code, root in zip(codes, plain_components(codes), strict=True):
        expected.setdefault(root, set()).add(code)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def test_tree_search_finds_exactly_the_close_codes():
    codes = np.random.default_rng(3).integers(0, 2**63, 300, dtype=np.uint64)
    codes = np.concatenate([codes, codes[:100] ^ np.uint64(5)])
    codes = codes[np.argsort(gray_rank(codes))]
    code, leaf = GrayTree(codes, ~codes).search(codes, 2)
    differ = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 2
    assert sorted(zip(code, leaf, strict=True)) == sorted(zip(*np.nonzero(differ), strict=True))


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(5, "a b c d", "x", 1), (5, "a b c d", "x", 1), (None, "a b c d", "y", 2), (None, "other words here", None, None)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = near_duplicate_components(table).orderBy(F.col("doc_id").desc()).collect()
    assert [(r.doc_id, r.component_id) for r in found] == [(5, 5), (5, 5), (None, 5), (None, None)] or \
        [(r.doc_id, r.component_id) for r in found] == [(5, 5), (5, 5), (None, None), (None, 5)]
    kept = drop_near_duplicates(table).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "other words here"), (5, "a b c d")]
    assert kept[0].__fields__ == ["doc_id", "text", "fp", "row"]
    assert near_duplicate_components(table.limit(0)).count() == 0


def test_chain_of_links_has_one_root(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(7, 7), (3, 2), (100, 101)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    assert roots == {i: 0 for i in range(1, 41)} | {101: 100}
