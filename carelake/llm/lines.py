"""Removal of text blocks that an earlier document already has, by aligning documents in pairs.

A line ends at a newline, at a sentence end followed by white space, or at a full-width
sentence end.  In scripts written without spaces, characters are counted instead of words.  Single short
lines are common everywhere; what finds documents with shared text is the hash of
consecutive lines that together reach ``min_words`` words, which is rare unless text
was copied.  Each such hash pairs a document with the first one that has it, so a
passage on a million documents gives a million pairs and not their square.

Every pair is aligned by patience: matching runs of lines are dealt into as few sequences as
possible that rise in both documents.  The first is what a single diff would find; the others are blocks that moved or
repeat, which a diff of what is left would find.  The later document loses the lines of all of them.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.llm.storage import stored
from carelake.llm.words import BASE, Block, find_words, range_keys, signed, text_blocks

MIN_WORDS = 20
#: A run that makes up this part of all runs, or more, is joined by broadcast; there cannot be more than COMMON_RUNS of them.
COMMON_RUNS = 10_000
STOPS = np.isin(np.arange(256), list(b".!?"))
SPACES = np.isin(np.arange(256), list(b" \t\n\r"))
#: So many characters of a script written without spaces count as a word.
CHARS_PER_WORD = 2
#: First two UTF-8 bytes of the characters of these scripts: Thai and Lao, Burmese, Khmer, kana and Chinese.
UNSPACED = np.zeros(1 << 16, dtype=bool)
for _low, _high in ((0xE0B8, 0xE0BB), (0xE180, 0xE181), (0xE19E, 0xE19F), (0xE381, 0xE9BF), (0xF0A0, 0xF0AF)):
    UNSPACED[_low : _high + 1] = True
#: Documents without id are numbered from here on.
UNNAMED = 2**62
WIDE_STOPS = [int.from_bytes(c.encode()) for c in "。！？"]


class Lines(NamedTuple):
    """Per line with words: its text in the block, byte range and number of words."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    words: np.ndarray


class Runs(NamedTuple):
    """Per run of consecutive lines of one text: its first and last line, and a hash of its words."""

    first: np.ndarray
    last: np.ndarray
    key: np.ndarray


def find_lines(block: Block, min_words: int) -> tuple[Lines, Runs]:
    """Lines of a block, and the shortest runs of at least ``min_words`` words that start or end at each of them.

    Every line of a passage that is long enough is in such a run inside the passage: where too few words follow
    the line for a run that starts there, one that ends there or goes past it has room.
    """
    wide = np.flatnonzero(block.data[:-2] >= 0xE0)
    pairs = block.data[wide].astype(np.int64) << 8 | block.data[wide + 1]
    stops = wide[np.isin(pairs << 8 | block.data[wide + 2], WIDE_STOPS)]
    if len(stops):
        data = block.data.copy()
        data[stops] = data[stops + 1] = 32
        data[stops + 2] = 10
        block = block._replace(data=data)
    words = find_words(block)
    ends = block.data == 10
    ends[:-1] |= STOPS[block.data[:-1]] & SPACES[block.data[1:]]
    breaks = np.flatnonzero(ends)
    before = np.searchsorted(breaks, words.start)
    new = np.ones(len(before), dtype=bool)
    new[1:] = (before[1:] != before[:-1]) | (words.text[1:] != words.text[:-1])
    first = np.flatnonzero(new)
    text = words.text[first]
    start = np.where(before[first] > 0, breaks[before[first] - 1] + 1 if len(breaks) else 0, 0)
    start = np.where(np.append(True, text[1:] != text[:-1])[: len(text)], block.bounds[text], start)
    same = np.append(text[1:] == text[:-1], False)[: len(text)]
    end = np.where(same, np.append(start[1:], 0)[: len(start)], block.bounds[text + 1])
    past = np.append(first[1:], len(before))[: len(first)]
    chars = wide[UNSPACED[pairs]]
    size = past - first + (np.searchsorted(chars, end) - np.searchsorted(chars, start)) // CHARS_PER_WORD
    upto = np.cumsum(size)
    line = np.arange(len(first))
    last = np.searchsorted(upto, upto - size + min_words)
    onward = last < len(first)
    onward[onward] = text[last[onward]] == text[onward]
    back = np.searchsorted(upto - size, upto - min_words, side="right") - 1
    others = back >= 0
    others[others] = (text[back[others]] == text[others]) & (last[back[others]] != line[others])
    low, high = np.append(line[onward], back[others]), np.append(last[onward], line[others])
    return Lines(text, start, end, past - first), Runs(low, high, range_keys(words.key, first[low], past[high]))


def alignments(there: np.ndarray) -> np.ndarray:
    """Deal matches, given by their places in another document, into as few rising sequences as possible.

    Returns the number of each match's sequence.  A match follows the nearest earlier end of a sequence, as in patience sorting.
    """
    found = np.zeros(len(there), dtype=np.int64)
    if (there[1:] > there[:-1]).all():
        return found
    ends: list[int] = []  # the last place of each sequence, negated: they fall from one sequence to the next
    for i, place in enumerate(there.tolist()):
        found[i] = pile = bisect_right(ends, -place)
        ends[pile : pile + 1] = [-place]
    return found


class Cut(NamedTuple):
    """What is left of a text, the number of words removed, and the earlier document with the longest alignment."""

    text: bytes
    removed: int
    source: int


def _without_shared(text: bytes, shared: pa.StructArray, min_words: int) -> Cut:
    """``text`` without the blocks that align with earlier documents; ``shared`` has key, doc and place of their runs."""
    lines, runs = find_lines(Block(0, np.frombuffer(text, dtype=np.uint8), np.array([0, len(text)])), min_words)
    keys, docs, places = (shared.field(name).to_numpy() for name in ("key", "first", "place"))
    by_key = np.argsort(keys)
    at = np.minimum(np.searchsorted(keys, signed(runs.key), sorter=by_key), len(keys) - 1)
    matched = np.flatnonzero(keys[by_key[at]] == signed(runs.key))
    if not len(matched):
        return Cut(text, 0, 0)
    partner = by_key[at[matched]]
    order = np.lexsort((-places[partner], runs.first[matched], docs[partner]))
    matched, partner = matched[order], partner[order]
    depth = np.zeros(len(lines.start) + 1, dtype=np.int64)
    longest, source = 0, 0
    for pair in np.split(np.arange(len(matched)), np.flatnonzero(np.diff(docs[partner])) + 1):
        number = alignments(places[partner[pair]])
        np.add.at(depth, runs.first[matched[pair]], 1)
        np.add.at(depth, runs.last[matched[pair]] + 1, -1)
        length = int(np.bincount(number).max())
        if length > longest:
            longest, source = length, int(docs[partner[pair[0]]])
    gone = np.cumsum(depth)[:-1] > 0
    kept = [text[low:high] for low, high in zip(lines.start[~gone].tolist(), lines.end[~gone].tolist(), strict=True)]
    return Cut(b"".join(kept), int(lines.words[gone].sum()), source)


def remove_shared_blocks(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` (doc_id, text, any other columns) with text blocks removed that an earlier document has.

    The earlier document is the one with the smaller doc_id.  Rows with equal ids are
    parts of one document, which keeps what it repeats itself; documents without id come last, those
    with equal text counting as one.  Blocks are whole lines of together at least ``min_words``
    words (or CHARS_PER_WORD times as many characters without spaces), compared by their words only.  Every row stays: a copy of earlier text ends up
    empty, null and short texts stay as they are.  Columns removed_words (long) and copied_from (long) are
    added, or replaced: the number of words removed, and the id of the earlier document with the longest alignment.
    """
    unnamed = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(UNNAMED)
    doc = F.coalesce(F.col("doc_id").cast("long"), unnamed)
    texts = documents.select(doc.alias("doc"), "text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                lines, found = find_lines(block, min_words)
                text = lines.text[found.first]
                _, once = np.unique(found.key + text.astype(np.uint64) * np.uint64(BASE), return_index=True)
                place = found.first[once] - np.searchsorted(lines.text, text[once])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed(found.key[once])), batch["doc"].take(pa.array(block.first_row + text[once])),
                     pa.array(place.astype(np.int32))], ["key", "doc", "place"])

    runs = stored(texts.mapInArrow(scan, "key long, doc long, place int"), "line-runs")
    holders = runs.groupBy("key").agg(F.min("doc").alias("first"), F.min_by("place", "doc").alias("place"),
                                      F.max("doc").alias("last"), F.count("*").alias("uses"))
    holders = stored(holders.where("first < last").drop("last"), "line-holders")
    runs = runs.drop("place")
    is_common = F.col("uses") * COMMON_RUNS >= runs.count()
    common = F.broadcast(holders.where(is_common))
    others = runs.join(common, "key", "left_anti").join(holders.where(~is_common), "key")
    shared = (runs.join(common, "key").union(others).where("doc <> first")
              .groupBy("doc").agg(F.collect_list(F.struct("key", "first", "place")).alias("__shared")))
    shared = stored(shared.withColumnRenamed("doc", "__doc"), "shared-lines")
    added = [T.StructField("removed_words", T.LongType()), T.StructField("copied_from", T.LongType())]
    names = [c for c in documents.columns if c not in ("removed_words", "copied_from")]
    fields = [documents.schema[c] for c in names]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, removed, sources = batch["text"], np.zeros(batch.num_rows, dtype=np.int64), [None] * batch.num_rows
            touched = pc.and_(batch["__shared"].is_valid(), text.is_valid())
            if touched.true_count:
                old, new = text.filter(touched).to_pylist(), []
                for i, value, shared in zip(np.flatnonzero(touched), old, batch["__shared"].filter(touched), strict=True):
                    cut = _without_shared(value.encode(), shared.values, min_words)
                    removed[i] = cut.removed
                    new.append(cut.text.decode() if cut.removed else value)
                    if cut.removed and cut.source < UNNAMED:
                        sources[i] = cut.source
                text = pc.replace_with_mask(text, touched, pa.array(new, text.type))
            yield pa.RecordBatch.from_arrays(
                [*(text if c == "text" else batch[c] for c in names), pa.array(removed), pa.array(sources, pa.int64())],
                [*names, "removed_words", "copied_from"])

    joined = documents.withColumn("__doc", doc).join(shared, "__doc", "left").select(*names, "__shared")
    return joined.mapInArrow(remove, T.StructType([*fields, *added]))
