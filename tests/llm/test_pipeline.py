"""All stages in a row over small made-up documents, odd ones included."""

import os
import random

import pytest

import corpus_pipeline

BENCHMARK = "Which of these seven rivers flows through the old harbour town before it reaches the sea"


@pytest.mark.parametrize("labelled", [True, False])
def test_stages_keep_clean_documents(spark, tmp_path, labelled):
    draw = random.Random(2)
    words = "the river runs past an old mill and under seven stone bridges before winter comes to town with snow".split()
    rows = [(i, " ".join(draw.choices(words, k=120)), "en" if labelled else None, "a") for i in range(60)]
    rows += [(100, rows[0][1], None, "a"), (101, None, None, None), (102, "", "en", "a"), (103, "12 34 --", None, "b"), (104, f"So: {BENCHMARK}? {rows[1][1]}", None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, BENCHMARK)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
    assert sorted(r["doc_id"] for r in docs.collect()) == list(range(60))
    assert os.environ["TOKENIZER_DIR"] and {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()} == set(range(60))


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
