"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint has 64 bits, each set when more than half of the hashes of the text's
word shingles have it set.  Sorted by their rank in Gray order, fingerprints that are
neighbours share most bits.  The index cuts that order into groups; a node above a
group keeps the bits that all its members share.  A search compares a fingerprint with
the shared bits first, adds up the differences on the way down, and drops a whole group
as soon as they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.components import connected_components, local_components
from carelake.llm.storage import identified, stored
from carelake.llm.words import text_blocks

SHINGLE_WORDS = 3
MAX_BITS = 2
GROUP_SIZE = 65_536
MAX_GROUPS = 65_536
HASH_SEED = 42
FAN_OUT = 8


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text; words end at ASCII white space, A-Z count as a-z; no words: zero."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for low in range(0, len(hashes), 1 << 16):
        part = np.unpackbits(hashes[low : low + (1 << 16)].view(np.uint8), bitorder="little")
        ones += part.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_key, fp) for every row of ``documents``; a null text has no words."""
    rows = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros(batch.num_rows, dtype=np.uint64)
            for block in text_blocks(batch["text"]):
                data = block.data.tobytes()
                for i, (low, high) in enumerate(zip(block.bounds[:-1], block.bounds[1:], strict=True)):
                    found[block.first_row + i] = fingerprint(data[low:high], shingle_words)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(found.view(np.int64))],
                                             ["doc_id", "text_key", "fp"])

    return rows.mapInArrow(scan, "doc_id long, text_key long, fp long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each 64-bit code in Gray order."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


class GrayTree:
    """Nodes over fingerprints (or groups of them) in Gray order.

    ``ones`` and ``zeros`` are the bits that are set, or clear, in everything below
    a node; a single fingerprint has all 64 bits in one or the other.
    """

    def __init__(self, ones: np.ndarray, zeros: np.ndarray) -> None:
        self.levels = [(ones, zeros)]
        while len(ones) > FAN_OUT:
            cuts = np.arange(0, len(ones), FAN_OUT)
            ones, zeros = np.bitwise_and.reduceat(ones, cuts), np.bitwise_and.reduceat(zeros, cuts)
            self.levels.append((ones, zeros))

    def search(self, codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (index of code, index of leaf) that differ in at most ``max_bits`` of the leaf's known bits."""
        code = np.repeat(np.arange(len(codes)), len(self.levels[-1][0]))
        node = np.tile(np.arange(len(self.levels[-1][0])), len(codes))
        for depth in range(len(self.levels) - 1, -1, -1):
            ones, zeros = self.levels[depth]
            value = codes[code]
            differ = np.bitwise_count((~value & ones[node]) | (value & zeros[node]))
            code, node = code[differ <= max_bits], node[differ <= max_bits]
            if depth:
                below = len(self.levels[depth - 1][0])
                code = np.repeat(code, FAN_OUT)
                node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                code, node = code[node < below], node[node < below]
        return code, node


def _links_in_group(members: np.ndarray, visitors: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between members, and from visitors to members, as stars: (code, smallest code reached)."""
    members = members[np.argsort(gray_rank(members))]
    codes = np.concatenate([members, visitors])
    tree = GrayTree(members, ~members)
    found = [tree.search(codes[low : low + 512], max_bits) for low in range(0, len(codes), 512)]
    a = np.concatenate([code + 512 * i for i, (code, _) in enumerate(found)])
    b = np.concatenate([node for _, node in found])
    root = local_components(len(codes), a[a != b], b[a != b])
    own = np.flatnonzero(root != np.arange(len(codes)))
    return codes[own], codes[root[own]]


def linked_fingerprints(codes: DataFrame, max_bits: int = MAX_BITS, group_size: int = GROUP_SIZE) -> DataFrame:
    """Edges (a, b) that connect all of the distinct ``codes`` (fp: long) within ``max_bits`` of each other.

    Groups are consecutive runs in Gray order of about ``group_size`` codes (more only
    beyond MAX_GROUPS groups).  A code is looked up in its own group and in the later groups
    whose shared bits it can match.  Since codes are distinct, a code has at most 2,080
    partners within two bits, however many documents are alike.
    """
    rank = F.col("fp")
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
    ranked = codes.select("fp", rank.bitwiseXOR(F.lit(-(2**63))).alias("rank"))
    groups = min(MAX_GROUPS, -(-codes.count() // group_size))
    cuts = [] if groups < 2 else ranked.agg(F.percentile_approx(
        "rank", [i / groups for i in range(1, groups)], 20 * groups)).first()[0]
    cuts = np.unique(np.array(cuts, dtype=np.int64))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = np.searchsorted(cuts, batch["rank"].to_numpy(), side="left")
            yield pa.RecordBatch.from_arrays([pa.array(group.astype(np.int64)), batch["fp"]], ["own", "fp"])

    placed = ranked.mapInArrow(place, "own long, fp long")
    nodes = sorted(placed.groupBy("own").agg(F.bit_and("fp"), F.bit_and(F.bitwise_not("fp"))).collect())
    owner = np.array([x[0] for x in nodes], dtype=np.int64)
    ones, zeros = (np.array([x[i] for x in nodes], dtype=np.int64).view(np.uint64) for i in (1, 2))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = GrayTree(ones, zeros)
        for batch in batches:
            for low in range(0, batch.num_rows, 1024):
                part = batch.slice(low, 1024)
                fp, own = part["fp"].to_numpy(), part["own"].to_numpy()
                code, node = top.search(fp.view(np.uint64), max_bits)
                code, group = code[owner[node] >= own[code]], owner[node][owner[node] >= own[code]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group), pa.array(fp[code]), pa.array(group == own[code])], ["group", "fp", "member"])

    def link(table: pa.Table) -> pa.Table:
        fp, member = table["fp"].to_numpy().view(np.uint64), table["member"].to_numpy()
        a, b = _links_in_group(fp[member], fp[~member], max_bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (placed.mapInArrow(route, "group long, fp long, member boolean")
            .groupBy("group").applyInArrow(link, "a long, b long"))


def near_duplicate_components(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                              max_bits: int = MAX_BITS) -> DataFrame:
    """One row for each row of ``documents`` (doc_id, text; other columns are ignored).

    Returns doc_id, text_key (hash of the text), fingerprint (16 hex digits), component_id (the
    smallest doc_id among all documents that a chain of links reaches) and component_text
    (text_key of a document of the component with that id).  Texts without words have
    fingerprint zero and are linked like any other.  A null id counts as the
    largest; an empty table gives an empty result.
    """
    prints = stored(fingerprints(documents, shingle_words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_key")).alias("first")
    codes = stored(prints.groupBy("fp").agg(first), "codes")
    roots = connected_components(linked_fingerprints(codes.select("fp"), max_bits))
    rooted = codes.join(roots, codes["fp"] == roots["node"], "left").select(
        "fp", F.coalesce("root", "fp").alias("root"), "first")
    lowest = rooted.groupBy("root").agg(F.min("first").alias("lowest"))
    known = stored(rooted.join(lowest, "root").select("fp", "lowest"), "components")
    return prints.join(known, "fp").select(
        "doc_id", "text_key", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("lowest.doc_id").alias("component_id"), F.col("lowest.text_key").alias("component_text"))


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` with one document of each component, the one with the smallest id; all columns stay.

    Rows that repeat both id and text are copies too: one of them stays.
    """
    found = near_duplicate_components(documents, shingle_words, max_bits)
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_key") == F.col("component_text")))
    unknown = F.lit(2**63 - 1)
    kept = kept.select(F.coalesce("doc_id", unknown).alias("__doc"), F.col("text_key").alias("__text"))
    return (identified(documents).join(kept, ["__doc", "__text"], "left_semi")
            .dropDuplicates(["__doc", "__text"]).select(documents.columns))
