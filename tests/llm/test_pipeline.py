"""All stages of the corpus pipeline on made-up texts with copies, shared passages and odd rows."""

from __future__ import annotations

import random

import pyarrow as pa

import corpus_pipeline
from ledgerline.llm import language_id

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"


def prose(rng: random.Random, n: int, lines: int = 1) -> str:
    word = lambda: "".join(rng.choice(["ta", "ne", "ri", "so", "lu", "mi", "ka"]) for _ in range(rng.randint(1, 4)))
    return "\n".join(" ".join(word() for _ in range(n)) for _ in range(lines))


def corpus() -> list[tuple]:
    rng = random.Random(6)
    texts = [prose(rng, 30, 5) for _ in range(60)]
    shared = prose(rng, 80)
    texts += [texts[0], texts[1] + " more", f"{prose(rng, 60)} {shared}", f"{prose(rng, 60)} {shared} {prose(rng, 5)}", None, "", " \n ", "123 456", "\n".join(texts[2].split("\n")[:4])]
    return [(i, t, "xx", "host", len(t or "")) for i, t in enumerate(texts)] + [(5, texts[5], "xx", "host", 1), (None, None, None, None, None)]


def test_every_stage_works_on_what_the_one_before_kept(spark, tmp_path):
    spark.createDataFrame(corpus(), SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert sorted(docs.columns) == sorted(["doc_id", "text", "lang", "source", "n_chars"])
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
        assert all(text and text.strip() for text in kept[name].values()), name
    assert set(range(60)) <= set(kept["language"]) and not {64, 65, 66, 67, None} & set(kept["language"])
    assert {60, 68} & set(kept["lines"]) == set() and set(range(60)) <= set(kept["passages"])
    shared = kept["passages"][62].split()[-80:]
    assert " ".join(shared) not in kept["passages"][63]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(kept["passages"]) and min(r.length for r in packed) > 1


def test_an_empty_table_gives_no_pieces(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    empty.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    model = language_id.learn(empty.select("doc_id", "text", "lang"))
    rows = language_id.predict(spark.createDataFrame([(1, "some text"), (2, None)], "doc_id LONG, text STRING"), model).collect()
    assert [(r.lang_pred, r.score, r.accepted) for r in rows] == [("und", 0.0, False)] * 2


def test_long_texts_reach_python_in_small_batches(spark):
    rows = [(i, "long text " * 5000, "xx", "host", 50000) for i in range(200)]
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    for name, stage in corpus_pipeline.STAGES:
        spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
        stage(spark, docs, "")
        sizes = docs.mapInArrow(lambda batches: (pa.record_batch([[b.nbytes]], ["size"]) for b in batches), "size LONG").collect()
        assert len(sizes) > 1 and max(r.size for r in sizes) < 5_000_000, name
