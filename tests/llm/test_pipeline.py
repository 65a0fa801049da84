"""The corpus pipeline on small tables made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write(spark, folder, documents, items):
    spark.createDataFrame(documents, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_each_stage_takes_out_what_it_should_and_leaves_the_rest(spark, scratch):
    pick = random.Random(5)
    vocabulary = [f"word{i}" for i in range(3000)]

    def prose(n=60):
        return " ".join(pick.choices(vocabulary, k=n)).capitalize() + "."

    item, copied, short = prose(15), prose(), prose(12)  # too short for a block of lines
    texts = [prose() for _ in range(20)]
    texts += [f"{prose(20)} You are a worthless idiot. {prose(20)}", copied, copied, f"{prose(30)} {item} {prose(30)}", None, "",
              short, short.upper()]
    rows = [(i, t, "en", "a" if i % 4 else None, len(t) if t else None) for i, t in enumerate(texts)]
    write(spark, scratch, [*rows, rows[0]], [(1, item)])
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(range(20)) <= set(kept)
    assert all(kept[i].text == texts[i] for i in range(20))
    assert 20 not in kept and 21 in kept and 22 not in kept and 23 not in kept and 26 in kept and 27 not in kept
    assert len({24, 25} & set(kept)) == 1


def test_empty_tables(spark, scratch):
    write(spark, scratch, [], [])
    out = corpus_pipeline.run(spark, scratch)
    assert out.count() == 0 and set(SCHEMA.replace("long", "").replace("string", "").replace(",", "").split()) <= set(out.columns)
