"""The additive quality model on held-out documents, and its features by hand."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from carelake.llm import jobs
from carelake.llm.quality import FEATURES, fit, quality_scores, text_features


def test_features_of_a_short_text():
    found = text_features(pa.array(["The the cat. A | B!! 42\n", None, ""]))
    f = dict(zip(FEATURES, found[0].tolist(), strict=True))
    assert f["words"] == pytest.approx(np.log1p(6)) and f["letters per word"] == pytest.approx(13 / 6)
    assert f["capitals"] == pytest.approx(3 / 11) and f["digits"] == pytest.approx(2 / 24)
    assert f["repeated words"] == pytest.approx(1 / 6) and f["distinct words"] == pytest.approx(5 / 6)
    assert f["symbols standing alone"] == pytest.approx(1 / 6) and f["repeated symbols"] == pytest.approx(1 / 6)
    assert not found[1:].any()


def test_features_do_not_depend_on_the_other_texts():
    pick = random.Random(1)
    texts = ["".join(pick.choices("ab cd.E!é\n", k=pick.randrange(200))) for _ in range(60)]
    alone = np.concatenate([text_features(pa.array([t])) for t in texts])
    assert np.allclose(text_features(pa.array(texts)), alone)


def test_interactions_learn_what_single_features_cannot():
    rng = np.random.default_rng(2)
    features = rng.random((4000, 4))
    good = ((features[:, 1] > 0.5) == (features[:, 3] > 0.5)).astype(float)  # neither feature tells anything alone
    model = fit(features[:3000], good[:3000])
    assert (1, 3) in model.pairs
    assert ((model.score(features[3000:]) > 0.5) == good[3000:]).mean() > 0.9


def made_up_documents(n):
    """Invented texts: sentences of random syllables, and the same shouted, repeated or in table cells."""
    pick = random.Random(3)
    rows = []
    for i in range(n):
        words = ["".join(pick.choices(["ba", "lo", "ti", "ren", "u"], k=pick.randrange(1, 5))) for _ in range(pick.randrange(20, 200))]
        kind = pick.choice(["good", "good", "good", "shout", "repeat", "table"])
        text = {"good": " ".join(words).capitalize() + ".", "shout": "!! ".join(words).upper(),
                "repeat": " ".join(words[:2] * 40), "table": " | ".join(words)}[kind]
        rows.append((i, text, int(kind == "good")))
    return rows


def test_held_out_documents_and_columns_of_the_job(spark, scratch):
    rows = made_up_documents(800)
    spark.createDataFrame([(i, t) for i, t, _ in rows] + [(800, None), (801, "")], "doc_id long, text string").write.parquet(
        f"{scratch}/documents.parquet")
    held_out = {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in range(802)}
    # Labels of held-out documents are all wrong here, so that learning from them would show.
    spark.createDataFrame([(i, 1 - q if held_out[i] else q) for i, _, q in rows], "doc_id long, quality int").write.parquet(
        f"{scratch}/labels.parquet")
    found = {r.doc_id: r for r in jobs.text_quality(spark, scratch).collect()}
    assert len(found) == 802 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found.values())
    assert {i: r.held_out for i, r in found.items()} == held_out
    tested = [found[i].predicted == q for i, _, q in rows if held_out[i]]
    assert sum(tested) / len(tested) > 0.97


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (2, None)], "doc_id long, text string").selectExpr(
        "*", "1 AS score", "'x' AS features")
    none = spark.createDataFrame([(None, 1), (7, None)], "doc_id long, quality int")
    assert [r.score for r in quality_scores(docs, none).collect()] == [0.5] * 4
    some = spark.createDataFrame([(1, 0), (1, 0), (2, 1)], "doc_id long, quality int")
    assert quality_scores(docs, some).columns == ["doc_id", "score"]
    assert quality_scores(docs, some).count() == 4 and quality_scores(docs.limit(0), some).count() == 0
