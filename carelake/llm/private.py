"""Personal data in documents, by weak supervision.

Strict patterns always count.  Beyond them, wider patterns propose candidate spans, and
labelers vote for or against each: by its form, by lists of known names and domains, by the words
before it, and by what it touches.  No labeler is trusted beforehand: expectation-maximisation
estimates how reliable each is from where they agree.  The labels that result train a
classifier on the votes and the form of a span, and its verdict decides.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.spans import SPAN, Cover
from carelake.llm.storage import stored

KINDS = ("email", "ip", "card", "phone", "name", "number")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Señor|Señora"
FIRST_NAMES = frozenset("""James Mary John Patricia Robert Jennifer Michael Linda William Elizabeth David Barbara Richard
    Susan Joseph Jessica Thomas Sarah Karen Peter Anna Hans Klaus Ursula Wolfgang Pierre Marie Jean Sophie José
    María Carlos Carmen Juan Isabel""".split())
#: Spans that are no strict match but may be personal: a titled or known name, and grouped or long numbers.
NAME = re.compile(rf"\b(?:(?:{TITLES})\.?\x20|(?:{'|'.join(sorted(FIRST_NAMES))})\x20)[A-ZÀ-Ý][a-zà-ÿ]+(?:\x20[A-ZÀ-Ý][a-zà-ÿ]+)?")
NAME_HERE = re.compile(rf"(?:{TITLES}|{'|'.join(sorted(FIRST_NAMES))})")
NUMBER = re.compile(r"\(?[0-9]{2,}(?:\)?[\x20.-]?\(?[0-9]{2,})+")
PERSONAL_WORDS = re.compile(r"(?i)\b(?:phone|tel|call|fax|mobile|contact|ssn|social security|passport|account|iban|name|"
                            r"born|telefon|handy|konto|téléphone|compte|teléfono|cuenta)\b")
OTHER_WORDS = re.compile(r"(?i)\b(?:version|isbn|figure|page|table|section|chapter|total|order|item|invoice|year|price|id)\b")
PHONE_FORM = re.compile(r"\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}")
CONTEXT = 32
LABELERS = 4
#: Probability from which the classifier's verdict counts as personal data.
ACCEPT = 0.9


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each match of EMAIL, found from the @ signs: long runs of letters are read once."""
    at = 0
    while (sign := text.find("@", at)) >= 0:
        start = at + len(text[at:sign].rstrip(LOCAL_PART))
        match = EMAIL.match(text, start)
        if match:
            yield start, match.end()
        at = match.end() if match else sign + 1


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of e-mail addresses, IPv4 addresses, card numbers and international phone numbers."""
    found = [(start, 0, end) for start, end in emails(text)]
    if DIGIT.search(text):
        if "." in text:
            found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
                      if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return sorted(found)


def votes(text: str, start: int, kind: int, end: int) -> tuple[int, ...]:
    """Each labeler's vote on a span: 1 for personal, 0 against, 2 for no opinion."""
    span, before = text[start:end], text[max(0, start - CONTEXT) : start]
    form = 2 if kind < 4 else int(bool(PHONE_FORM.fullmatch(span))) if kind == 5 else 2
    listed = 2
    if kind == 4:
        listed = 1 if not FIRST_NAMES.isdisjoint(span.split()) else 2
    elif kind == 5:
        listed = 0 if re.fullmatch(r"(?:19|20)[0-9]{2}[\x20.-]?(?:19|20)?[0-9]{2}.*", span) else 2
    context = 1 if PERSONAL_WORDS.search(before) else 0 if OTHER_WORDS.search(before) else 2
    touched = 0 if re.search(r"[\w/=#]$", before) or re.match(r"[\w/=%]", text[end : end + 1]) else 2
    return (1 if kind < 4 else form, listed, context, touched)


def _pattern(text: str, start: int, kind: int, end: int) -> int:
    """Votes, kind and digit count of a span as one number; there are a few thousand such patterns at most."""
    digits = min(len(DIGIT.findall(text[start:end])) // 3, 6)
    code = kind * 7 + digits
    for vote in votes(text, start, kind, end):
        code = code * 3 + vote
    return code


def _unpack(patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Votes (columns) and form (kind and digit count) of each pattern."""
    cast = np.stack([patterns // 3**i % 3 for i in reversed(range(LABELERS))], axis=1)
    return cast, patterns // 3**LABELERS


def estimate_labels(cast: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over votes: P(personal) of each row, and how reliable each labeler is.

    Reliability [label, labeler, vote] is P(vote | label).  The start trusts every labeler a little, and
    smoothing keeps what is never seen possible.
    """
    reliable = np.tile(np.array([[0.6, 0.2, 0.2], [0.2, 0.6, 0.2]])[:, None, :], (1, cast.shape[1], 1))
    prior, column = np.array([0.5, 0.5]), np.arange(cast.shape[1])
    for _ in range(rounds):
        logs = np.log(prior)[:, None] + np.log(reliable[:, column, cast]).sum(axis=2)
        personal = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))
        for label, share in enumerate((1 - personal, personal)):
            weight = counts * share
            for vote in range(3):
                own = 2.0 if vote == label else 0.5
                reliable[label, :, vote] = own + (weight[:, None] * (cast == vote)).sum(axis=0)
            reliable[label] /= reliable[label].sum(axis=1, keepdims=True)
            prior[label] = weight.sum() + 1
        prior /= prior.sum()
    return personal, reliable


def train_classifier(patterns: np.ndarray, counts: np.ndarray, personal: np.ndarray) -> np.ndarray:
    """P(personal) of each pattern by a logistic classifier on votes and form, trained on the estimated labels."""
    cast, form = _unpack(patterns)
    columns = [np.ones(len(patterns)), *(cast[:, i] == v for i in range(LABELERS) for v in (0, 1)),
               *(form // 7 == k for k in range(len(KINDS))), form % 7 / 6]
    x = np.stack([np.asarray(c, dtype=float) for c in columns], axis=1)
    weights = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (personal - p)) - 0.1 * weights
        step = np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights)), slope)
        weights += step * min(1.0, 2.0 / max(1e-9, float(np.abs(step).max())))
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def find_personal_data(documents: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """Personal data in every row's whole text (doc_id, text); one result row each.

    Returns doc_id, known and spans: arrays of (start, kind, end), kind by KINDS; known has the strict
    matches, spans also what the classifier accepts outside them.  Votes are counted over all
    documents; the driver sees one count for each pattern of votes.  Null and empty texts
    have none; repeated rows are each reported.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, more = [], []
            for value in batch["text"]:
                text = value.as_py() or ""
                spans = strict_spans(text)
                wider = [(m.start(), 4, m.end()) for m in NAME.finditer(text)] if NAME_HERE.search(text) else []
                if DIGIT.search(text):
                    wider += [(m.start(), 5, m.end()) for m in NUMBER.finditer(text)
                              if 7 <= len(DIGIT.findall(m[0])) <= 19]
                cover = Cover(spans)
                wider = [s for s in wider if not cover.overlaps(s[0], s[2])]
                known.append([{"start": a, "kind": k, "end": b} for a, k, b in spans])
                more.append([{"start": a, "kind": k, "end": b, "pattern": _pattern(text, a, k, b)}
                             for a, k, b in [*spans, *wider]])
            fields = [("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(known, pa.list_(pa.struct(fields))),
                 pa.array(more, pa.list_(pa.struct([*fields, ("pattern", pa.int32())])))], ["doc_id", "known", "voted"])

    found = stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, f"doc_id long, known array<{SPAN}>, voted array<struct<start:int,kind:int,end:int,pattern:int>>"), "votes")
    rows = found.select(F.explode("voted.pattern").alias("pattern")).groupBy("pattern").count().collect()
    accepted: list[int] = []
    if rows:
        patterns, counts = np.array([[r["pattern"], r["count"]] for r in rows]).T
        personal, _ = estimate_labels(_unpack(patterns)[0], counts)
        accepted = patterns[train_classifier(patterns, counts, personal) >= accept].tolist()
    wanted = F.array(*map(F.lit, accepted)).cast("array<int>")
    added = F.transform(F.filter("voted", lambda s: (s["kind"] >= 4) & F.array_contains(wanted, s["pattern"])),
                        lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return found.select("doc_id", "known", F.concat("known", added).alias("spans"))
