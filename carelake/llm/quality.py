"""Text quality by a generalised additive model with interactions between pairs of features.

A text is measured as a whole: lengths, kinds of characters, repeated words and so on.  Every feature has a table
of weights by value range, and so do the pairs of features that explain most of what the single ones
leave over.  The tables are learned from labelled documents by boosting: shallow trees correct one feature after
the other, round after round, so that none takes over what another explains.  A score is the sum of the looked-up weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.storage import stored
from carelake.llm.words import BASE, find_words, text_blocks

FEATURES = ("words", "letters per word", "longest word", "capitals", "digits", "white space", "line ends", "sentence ends",
            "commas and quotes", "other symbols", "non-ASCII", "repeated symbols", "symbols standing alone",
            "repeated words", "distinct words")
#: At most so many labelled documents teach the model.
TEACHING_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, RATE, DEPTH, PRIOR = 150, 50, 0.1, 2, 1.0

LOWER, CAPITAL, DIGIT, SPACE, NEWLINE, STOP, COMMA, SYMBOL, OTHER = range(9)
KINDS = np.full(256, SYMBOL, dtype=np.int64)
for _kind, _bytes in ((LOWER, range(97, 123)), (CAPITAL, range(65, 91)), (DIGIT, range(48, 58)), (SPACE, b" \t\r"),
                      (NEWLINE, b"\n"), (STOP, b".!?"), (COMMA, b",;:'\"-()"), (OTHER, range(128, 256))):
    KINDS[list(_bytes)] = _kind


def text_features(column: pa.Array) -> np.ndarray:
    """FEATURES of every text, one row each; null and empty texts have zeros."""
    rows = [np.zeros((0, len(FEATURES)))]
    for block in text_blocks(column):
        n = len(block.bounds) - 1
        size = np.diff(block.bounds)
        text = np.repeat(np.arange(n), size)
        kind = KINDS[block.data]
        kinds = np.bincount(text * 9 + kind, minlength=n * 9).reshape(n, 9)
        mark = (kind == STOP) | (kind == COMMA) | (kind == SYMBOL)
        same = text[1:] == text[:-1]
        doubled = mark[1:] & same & (block.data[1:] == block.data[:-1])
        space = (kind == SPACE) | (kind == NEWLINE)
        alone = mark.copy()
        alone[1:] &= space[:-1] | ~same
        alone[:-1] &= space[1:] | ~same
        words = find_words(block)
        count = np.bincount(words.text, minlength=n)
        length = words.end - words.start
        longest = np.zeros(n)
        np.maximum.at(longest, words.text, length)
        again = (words.key[1:] == words.key[:-1]) & (words.text[1:] == words.text[:-1])
        _, first = np.unique(words.key + words.text.astype(np.uint64) * np.uint64(BASE), return_index=True)
        distinct = np.bincount(words.text[first], minlength=n)
        chars, many = np.maximum(size, 1), np.maximum(count, 1)
        letters = np.maximum(kinds[:, LOWER] + kinds[:, CAPITAL], 1)
        rows.append(np.column_stack([
            np.log1p(count), np.bincount(words.text, length, minlength=n) / many, np.log1p(longest),
            kinds[:, CAPITAL] / letters, kinds[:, DIGIT] / chars, (kinds[:, SPACE] + kinds[:, NEWLINE]) / chars,
            kinds[:, NEWLINE] / many, kinds[:, STOP] / many, kinds[:, COMMA] / many, kinds[:, SYMBOL] / many,
            kinds[:, OTHER] / chars, np.bincount(text[1:][doubled], minlength=n) / many,
            np.bincount(text[alone], minlength=n) / many,
            np.bincount(words.text[1:][again], minlength=n) / many, distinct / many]))
    return np.concatenate(rows)


class Model(NamedTuple):
    """Log-odds of a good text: a base, a table for each feature, and one for each pair of them."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def ranges(self, features: np.ndarray) -> np.ndarray:
        """The value range that every feature falls into."""
        return np.column_stack([np.searchsorted(edge, x, side="right") for edge, x in zip(self.edges, features.T, strict=True)])

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability that each text is good."""
        place = self.ranges(features)
        total = np.full(len(features), self.base)
        for table, at in zip(self.tables, place.T, strict=True):
            total += table[at]
        for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[_coarse(place[:, a]), _coarse(place[:, b])]
        return 1 / (1 + np.exp(-total))


def _coarse(place: np.ndarray) -> np.ndarray:
    return place * PAIR_BINS // BINS


def _worth(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """How much a leaf with these sums lowers the loss."""
    return slope**2 / (weight + PRIOR)


def grow(slope: np.ndarray, weight: np.ndarray, depth: int = DEPTH) -> np.ndarray:
    """A tree over the ranges of one feature, as a table: split where it helps most, then each side again."""
    left, total = np.cumsum(slope)[:-1], slope.sum()
    left_weight, total_weight = np.cumsum(weight)[:-1], weight.sum()
    if depth and len(left):
        gain = _worth(left, left_weight) + _worth(total - left, total_weight - left_weight)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > _worth(total, total_weight) + 1e-9:
            return np.concatenate([grow(slope[:cut], weight[:cut], depth - 1), grow(slope[cut:], weight[cut:], depth - 1)])
    return np.full(len(slope), total / (total_weight + PRIOR))


def grow_pair(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree that splits on the first feature and each side on the second: its gain and its table."""
    best, sides = -1.0, None
    for cut in range(1, len(slope)):
        parts = [(slope[:cut].sum(axis=0), weight[:cut].sum(axis=0)), (slope[cut:].sum(axis=0), weight[cut:].sum(axis=0))]
        rows = [grow(s, w, 1) for s, w in parts]
        gain = sum(float((2 * s * r - (w + PRIOR / len(r)) * r**2).sum()) for (s, w), r in zip(parts, rows, strict=True))
        if gain > best:
            best, sides = gain, np.repeat(rows, [cut, len(slope) - cut], axis=0)
    return best, sides


def fit(features: np.ndarray, good: np.ndarray) -> Model:
    """Learn a model from the features and labels (0 or 1) of some texts; without labels every score is 0.5."""
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.quantile(x, quantiles) if len(x) else np.zeros(BINS - 1) for x in features.T]
    base = float(np.log((good.sum() + 1) / (len(good) - good.sum() + 1)))
    model = Model(base, edges, [np.zeros(BINS) for _ in edges], [], [])
    place = model.ranges(features)
    total = np.full(len(good), base)

    def sums(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(at, good - p, minlength=size), np.bincount(at, p * (1 - p), minlength=size)

    for _ in range(ROUNDS if len(good) else 0):
        for table, at in zip(model.tables, place.T, strict=True):
            step = RATE * grow(*sums(at, BINS))
            table += step
            total += step[at]

    cells = {(a, b): _coarse(place[:, a]) * PAIR_BINS + _coarse(place[:, b]) for a, b in combinations(range(len(edges)), 2)}

    def tree(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        return grow_pair(*(x.reshape(PAIR_BINS, PAIR_BINS) for x in sums(cells[pair], PAIR_BINS**2)))

    if len(good):
        model.pairs.extend(sorted(cells, key=lambda pair: -tree(pair)[0])[:PAIRS])
        model.pair_tables.extend(np.zeros((PAIR_BINS, PAIR_BINS)) for _ in model.pairs)
    for _ in range(PAIR_ROUNDS):
        for pair, table in zip(model.pairs, model.pair_tables, strict=True):
            step = RATE * tree(pair)[1]
            table += step
            total += step.ravel()[cells[pair]]
    return model


def quality_scores(documents: DataFrame, labels: DataFrame, teaching_rows: int = TEACHING_ROWS) -> DataFrame:
    """A quality score for every row of ``documents`` (doc_id, text), learned from ``labels`` (doc_id, quality 0 or 1).

    Returns doc_id and score (0 to 1, higher for better texts).  Up to ``teaching_rows`` labels, picked by
    a hash of their ids, teach the model; null ids and labels teach nothing.  Null and empty texts are
    scored like any others, as texts without words; repeated rows are each scored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = pa.array(text_features(batch["text"]).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.FixedSizeListArray.from_arrays(features, len(FEATURES)).cast(pa.list_(pa.float64()))],
                ["doc_id", "features"])

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    measured = stored(texts.mapInArrow(scan, "doc_id long, features array<double>"), "text-features")
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    taught = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(teaching_rows))
    rows = (measured.join(taught, "doc_id").orderBy(F.xxhash64("doc_id"), "features", "quality").limit(teaching_rows)
            .select("features", "quality").toArrow())
    features = rows["features"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    model = fit(features, rows["quality"].to_numpy().astype(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch["features"].flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(features))], ["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double")
