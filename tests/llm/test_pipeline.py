"""The corpus pipeline on made-up documents: every stage acts, clean documents stay."""

from __future__ import annotations

import random

import corpus_pipeline
from shoplake.llm.near_duplicates import keep_one_of_each_group

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages(spark, scratch_dir):
    rng = random.Random(6)
    make = lambda n: " ".join(f"w{rng.randrange(4000)}" for _ in range(n))
    texts = {i: make(60) for i in range(300)}
    for i in range(0, 100, 2):
        texts[i] += " scum"
    passage = make(30)
    texts |= {500: texts[101] + " more", 501: make(20) + " " + passage, 502: make(40) + " a@b.example", 503: None, 504: ""}
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()], SCHEMA)
    labels = [(i, 1, int("scum" in texts[i])) for i in range(200)]
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept = set(texts)
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    got = {r.doc_id: r for r in docs.collect()}
    gone = {i for i, t in texts.items() if t and " scum" in t} | {500, 501}
    assert kept - gone == set(got)
    assert got[502].text.endswith(" <email>") and got[502].n_chars == len(got[502].text)
    assert corpus_pipeline.run(spark, scratch_dir).columns == docs.columns


def test_one_row_of_each_group_stays(spark):
    rows = [(1, "a b c"), (1, "a b c"), (2, "A b c"), (3, ""), (3, ""), (None, "a b c"), (4, "other")]
    got = keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, "a b c"), (1, "a b c"), (3, ""), (3, ""), (4, "other")]
