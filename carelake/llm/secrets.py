"""Secrets in documents: known forms, and random strings told apart by character Markov models.

Two models hold how often each character follows another, one for random strings and one for
ordinary words and identifiers.  They are trained from labelled samples.  A token is reported
when its log-likelihood under the first exceeds that under the second by a margin.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.spans import SPAN, Cover
from carelake.llm.storage import stored

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
HEX_HERE = re.compile(r"[0-9a-f]{16}")
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{12,}={0,2}")
ASSIGN_WORDS = re.compile(rb"password|passwd|secret|token|api_?key")

#: A token shorter than this says too little; the margin is in nats over the whole token.
MIN_CHARS = 16
MARGIN = 12.0

#: Code of each character in the models; the last one is everything else, and the start.
CODES = np.full(256, 66, dtype=np.int64)
CODES[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")] = np.minimum(np.arange(67), 66)
SIZE = 67


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of assignments with a value of 12 characters, access keys of 18 and hex runs of 16 or more."""
    found = []
    if ASSIGN_WORDS.search(text.encode().lower()):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    at = 0
    while match := HEX_HERE.search(text, at):  # the first place where 16 stand together is the start of its run
        at = HEX.match(text, match.start()).end()
        found.append((match.start(), 2, at))
    return sorted(found)


def secret_value(text: str, start: int, kind: int, end: int) -> str:
    """What is secret in a known form: of an assignment only the value."""
    return ASSIGN.match(text, start)[2] if kind == 0 else text[start:end]


def pair_codes(tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all pairs of neighbouring characters (a start before the first), and the token of each."""
    data = np.frombuffer("\n".join(["", *tokens]).encode("ascii", "replace"), dtype=np.uint8)
    codes = CODES[data]
    pairs = codes[:-1] * SIZE + codes[1:]
    token = np.cumsum(data == 10)[1:] - 1
    inside = data[1:] != 10
    return pairs[inside], token[inside]


def train_models(samples: DataFrame) -> np.ndarray:
    """Gain of each character pair: log P(next | last) for random strings minus that for ordinary ones.

    ``samples`` has token (string) and secret (boolean).  All samples count; what reaches the driver
    is one number for each pair of characters and label.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            secret = batch["secret"].to_numpy(zero_copy_only=False).astype(np.int64)
            pairs, token = pair_codes(batch["token"].to_pylist())
            counts = np.bincount(pairs + SIZE * SIZE * secret[token], minlength=2 * SIZE * SIZE)
            cells = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], ["cell", "n"])

    counts = np.ones((2, SIZE, SIZE))
    sums = samples.where("token is not null and secret is not null").select("token", "secret").mapInArrow(
        scan, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    for row in sums.collect():
        counts.flat[row["cell"]] += row["n"]
    logs = np.log(counts / counts.sum(axis=2, keepdims=True))
    return (logs[1] - logs[0]).ravel()


def random_gain(tokens: list[str], model: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each token: above zero, it looks more like a random string."""
    pairs, token = pair_codes(tokens)
    return np.bincount(token, weights=model[pairs], minlength=len(tokens))


def find_secrets(documents: DataFrame, samples: DataFrame | None = None, margin: float = MARGIN) -> DataFrame:
    """Secrets in every row's whole text (doc_id, text); one result row each.

    Returns doc_id, known and spans: arrays of (start, kind, end), kind by KINDS; spans has the known
    forms and the random strings outside them.  Without ``samples`` (token, secret) the models
    learn from the values in known forms and from the documents' other tokens.
    Null and empty texts have none; repeated rows are each reported.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, tokens = [], []
            for value in batch["text"]:
                text = value.as_py() or ""
                spans = known_secrets(text)
                known.append([{"start": a, "kind": k, "end": b} for a, k, b in spans])
                cover = Cover(spans)
                tokens.append([{"start": a, "token": secret_value(text, a, k, b), "secret": True} for a, k, b in spans]
                              + [{"start": m.start(), "token": m[0], "secret": False} for m in TOKEN.finditer(text)
                                 if not cover.overlaps(m.start(), m.end())])
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"],
                pa.array(known, pa.list_(pa.struct([(name, pa.int32()) for name in ("start", "kind", "end")]))),
                pa.array(tokens, pa.list_(pa.struct([("start", pa.int32()), ("token", pa.string()), ("secret", pa.bool_())]))),
            ], ["doc_id", "known", "tokens"])

    found = stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, f"doc_id long, known array<{SPAN}>, tokens array<struct<start:int,token:string,secret:boolean>>"), "tokens")
    if samples is None:
        samples = found.select(F.explode("tokens").alias("t")).select("t.token", "t.secret")
    model = train_models(samples)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch["known"].to_pylist()
            long = [(i, t["start"], t["token"]) for i, ts in enumerate(batch["tokens"].to_pylist()) for t in ts
                    if not t["secret"] and len(t["token"]) >= MIN_CHARS]
            for (i, start, token), gain in zip(long, random_gain([t for _, _, t in long], model), strict=True):
                if gain > margin:
                    spans[i].append({"start": start, "kind": 3, "end": start + len(token)})
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["known"], pa.array(spans, batch["known"].type)],
                                             ["doc_id", "known", "spans"])

    return found.mapInArrow(judge, f"doc_id long, known array<{SPAN}>, spans array<{SPAN}>")
