"""Benchmark passages in training documents, found with a positional inverted index.

The index is a stored table of postings: for each shard of documents and each word, the
places where the word stands.  A benchmark item is looked for as its windows of
consecutive words.  Only shards that have the window's rarest word are searched at all;
there the lists of places, each moved back by its word's offset in the window, are
intersected from the shortest on.  A place left in all lists is an exact phrase; with
lists matched within ``slop`` places it is a proximity match.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.storage import identified, stored
from carelake.llm.words import find_words, range_keys, signed, text_blocks

WINDOW_WORDS = 10
SLOP = 2
SHARD_BYTES = 1 << 22
#: Up to so many different words (8 bytes each) the benchmark's vocabulary goes to every executor; beyond, it is joined.
BROADCAST_WORDS = 1_000_000
#: Up to so many words and item ids in windows (8 bytes and a short text each) all windows go to every executor once; beyond,
#: each goes to the shards that have its rarest word.
BROADCAST_WINDOW_PARTS = 4_000_000
#: Places left free between two documents of a shard, so that no window reaches across.
GAP = 64
LAST_PLACE = 2**62


class Index(NamedTuple):
    """``postings``: shard, word (hash), places (int32, little-endian). ``texts``: shard, docs, text_keys, firsts, counts."""

    postings: DataFrame
    texts: DataFrame


def _by_key(keys: np.ndarray) -> np.ndarray:
    """Places 0 .. n - 1 with equal keys together and in order.

    Sorting the top bits of each key with its place below them is much faster than an argsort.  Two
    keys with equal top bits may alternate, so a key can show up in several runs.
    """
    low = np.uint64(max(1, len(keys)).bit_length())
    packed = keys >> low << low | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & (np.uint64(1) << low) - np.uint64(1)).astype(np.int64)


def build_index(documents: DataFrame, shard_bytes: int = SHARD_BYTES) -> Index:
    """Index every word of every text and store it in the shared folder."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            for block in text_blocks(batch["text"], shard_bytes):
                words = find_words(block)
                counts = np.bincount(words.text, minlength=len(block.bounds) - 1)
                places = (np.arange(len(words.key)) + GAP * words.text).astype("<i4")
                order = _by_key(words.key)
                key = signed(words.key)[order]
                new = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
                offsets = np.append(new, len(key)).astype(np.int32) * 4
                lists = pa.Array.from_buffers(pa.binary(), len(new), [
                    None, pa.py_buffer(offsets), pa.py_buffer(places[order])])
                empty = pa.nulls(len(new), pa.list_(pa.int64()))
                names = ["shard", "word", "places", "docs", "text_keys", "firsts", "counts"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(new), shard)), pa.array(key[new]), lists, *[empty] * 4], names)
                firsts = np.cumsum(counts) - counts + GAP * np.arange(len(counts))
                docs, keys = (batch[c].slice(block.first_row, len(counts)).to_pylist() for c in ("doc_id", "text_key"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard]), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()),
                     *(pa.array([x], pa.list_(pa.int64())) for x in (docs, keys, firsts, counts))], names)
                shard += 1

    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    index = stored(texts.mapInArrow(scan, "shard long, word long, places binary, docs array<long>, "
                                          "text_keys array<long>, firsts array<long>, counts array<long>"), "index")
    return Index(index.where("word is not null").select("shard", "word", "places"),
                 index.where("word is null").select("shard", "docs", "text_keys", "firsts", "counts"))


def item_windows(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, window, words) for each run of ``window_words`` words of each item; a shorter item is one window."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                words = find_words(block)
                counts = np.bincount(words.text, minlength=len(block.bounds) - 1)
                past = np.cumsum(counts)[words.text]
                first = past - counts[words.text]
                at = np.arange(len(past))
                start = np.flatnonzero((at + window_words <= past) | (at == first))
                end = np.minimum(start + window_words, past[start])
                ids = batch["item_id"].take(pa.array(block.first_row + words.text[start]))
                lists = [signed(words.key[a:b]).tolist() for a, b in zip(start, end, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(signed(range_keys(words.key, start, end))), pa.array(lists, pa.list_(pa.int64()))],
                    ["item_id", "window", "words"])

    named = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    return named.mapInArrow(scan, "item_id string, window long, words array<long>").distinct()


def window_places(words: list[int], postings: dict[int, np.ndarray], slop: int = 0) -> np.ndarray:
    """Places where a window starts: every word stands at its offset, give or take ``slop`` places.

    Each list of ``postings`` is in order and ends with LAST_PLACE.
    """
    if not all(word in postings for word in words):
        return np.zeros(0, dtype=np.int64)
    rarest, *others = sorted(range(len(words)), key=lambda i: len(postings[words[i]]))
    found = postings[words[rarest]][:-1] - rarest
    for offset in others:
        places, wanted = postings[words[offset]], found + (offset - slop)
        found = found[places[places.searchsorted(wanted)] <= wanted + 2 * slop]
        if not len(found):
            break
    return found


def _search_shard(texts: pa.Table, entries: pa.Table, slop: int, shared: pa.Table | None = None) -> pa.Table:
    """Hits in each document of one shard; ``entries`` has its postings and the windows to look for.

    ``shared`` has the windows of all shards with their rarest words; those whose rarest word is here are looked for.
    """
    firsts, counts = (np.array(texts[c][0].as_py(), dtype=np.int64) for c in ("firsts", "counts"))
    listed = entries.filter(entries["item_ids"].is_null())
    postings: dict[int, np.ndarray] = {}
    for word, places in zip(listed["word"].to_pylist(), listed["places"].to_pylist(), strict=True):
        places = np.append(np.frombuffer(places, dtype="<i4").astype(np.int64), LAST_PLACE)
        postings[word] = np.sort(np.append(postings[word][:-1], places)) if word in postings else places
    change = np.zeros(int(firsts[-1] + counts[-1]) + 2, dtype=np.int64)
    exact: dict[int, set[str]] = {}
    close: dict[int, set[str]] = {}
    if shared is None:
        wanted = entries.filter(entries["item_ids"].is_valid())
    else:
        wanted = shared.filter(pc.is_in(shared["word"], value_set=listed["word"].combine_chunks()))
    for words, items in zip(wanted["words"].to_pylist(), wanted["item_ids"].to_pylist(), strict=True):
        near = window_places(words, postings, slop)
        if not len(near):
            continue
        for text in np.unique(np.searchsorted(firsts, np.maximum(near, 0), side="right") - 1).tolist():
            close.setdefault(text, set()).update(items)
        found = window_places(words, postings)
        np.add.at(change, found, 1)
        np.add.at(change, found + len(words), -1)
        for text in np.unique(np.searchsorted(firsts, found, side="right") - 1).tolist():
            exact.setdefault(text, set()).update(items)
    covered = np.append(0, np.cumsum(np.cumsum(change) > 0))
    names = pa.list_(pa.string())
    return pa.table({
        "doc_id": texts["docs"][0].values, "text_key": texts["text_keys"][0].values, "n_words": counts, "n_hit": covered[firsts + counts] - covered[firsts],
        "items": pa.array([sorted(exact.get(i, ())) for i in range(len(counts))], names),
        "near_items": pa.array([sorted(close.get(i, ())) for i in range(len(counts))], names)})


def find_benchmark_text(documents: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS,
                        slop: int = SLOP, broadcast_parts: int = BROADCAST_WINDOW_PARTS) -> DataFrame:
    """Benchmark text in each row of ``documents`` (doc_id, text), one result row each.

    Returns doc_id, text_key (hash of the text), n_words, n_hit (words inside an exact window of an item), items
    (ids of the items with exact windows), near_items (items with windows found exactly or
    with words displaced by up to ``slop`` places).  ``items`` has item_id and text.  A null
    or empty text has no words; an item without words matches nothing; a null item_id shows
    as an empty string; repeated rows are each reported.  ``broadcast_parts`` decides how windows travel, not what is found.
    """
    if window_words + 2 * slop > GAP:
        raise ValueError(f"window_words + 2 * slop must be at most {GAP}")
    index = build_index(documents)
    windows = stored(item_windows(items, window_words).groupBy("window").agg(
        F.first("words").alias("words"), F.collect_set("item_id").alias("item_ids")), "windows")
    terms = windows.select("window", F.explode("words").alias("word")).distinct()
    vocabulary = stored(terms.select("word").distinct(), "vocabulary")
    if vocabulary.count() <= BROADCAST_WORDS:
        vocabulary = F.broadcast(vocabulary)
    postings = stored(index.postings.join(vocabulary, "word", "left_semi"), "postings")
    uses = postings.groupBy("word").agg(F.sum(F.length("places")).alias("uses"))
    rarest = (terms.join(uses, "word", "left").groupBy("window")
              .agg(F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "word")).alias("rarest"))
              .where("rarest.uses > 0").select("window", F.col("rarest.word").alias("word")))
    sought = rarest.join(windows, "window").select("word", "words", "item_ids")
    entries = postings.select("shard", "word", "places", F.lit(None).cast("array<long>").alias("words"),
                              F.lit(None).cast("array<string>").alias("item_ids"))
    parts = windows.agg(F.coalesce(F.sum(F.size("words") + F.size("item_ids")), F.lit(0))).first()[0]
    shared = None
    if parts <= broadcast_parts:
        shared = documents.sparkSession.sparkContext.broadcast(sought.toArrow())
    else:
        entries = entries.union(sought.join(postings.select("shard", "word").distinct(), "word").select(
            "shard", "word", F.lit(None).cast("binary"), "words", "item_ids"))

    def search(texts: pa.Table, entries: pa.Table) -> pa.Table:
        return _search_shard(texts, entries, slop, shared.value if shared else None)

    texts = index.texts.withColumn("shard", F.col("shard") + 0)  # a column of its own beside that of the postings
    return texts.groupBy("shard").cogroup(entries.groupBy("shard")).applyInArrow(
        search, "doc_id long, text_key long, n_words long, n_hit long, items array<string>, near_items array<string>")


def drop_contaminated(documents: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` without those that have an exact window of a benchmark item; all columns stay."""
    hit = find_benchmark_text(documents, items, window_words).where("n_hit > 0").select(
        F.coalesce("doc_id", F.lit(2**63 - 1)).alias("__doc"), F.col("text_key").alias("__text"))
    return identified(documents).join(hit, ["__doc", "__text"], "left_anti").select(documents.columns)
