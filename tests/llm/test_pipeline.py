"""The whole corpus pipeline on small folders of tables, odd and empty ones included."""

import os

import corpus_pipeline

# Made-up prose.
STORY = "the river runs under the green hill and the old mill stands beside it all year\n"


def run(spark, folder, docs, labels=()):
    docs.coalesce(2).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    return corpus_pipeline.run(spark, str(folder))


def test_each_stage_takes_effect(spark, tmp_path):
    texts = {i: STORY + " ".join(f"w{i * 37 + k}" for k in range(60)) for i in range(6)}
    texts |= {10: texts[3], 11: texts[3] + " more", 12: "\n".join([STORY.strip()] * 2)}
    pieces = run(spark, tmp_path, spark.createDataFrame(list(texts.items()), "doc_id long, text string")).toPandas()
    # The common line stays in the first document only; of the copies one is left, and what lost all its lines is one short text.
    assert set(range(6)) - set(pieces["doc_id"]) == set() and not {10, 11} <= set(pieces["doc_id"])
    assert pieces.groupby("doc_id")["length"].sum().to_dict() == pieces.groupby("doc_id")["doc_tokens"].first().to_dict()
    assert pieces.loc[pieces["doc_id"] == 0, "doc_tokens"].sum() > pieces.loc[pieces["doc_id"] == 1, "doc_tokens"].sum()


def test_odd_and_empty_tables_go_through(spark, odd_docs, no_docs, tmp_path):
    labels = [(0, 1, 0), (3, None, 1), (None, 0, 0)]
    odd = run(spark, tmp_path / "odd", odd_docs, labels)
    assert 0 < odd.select("doc_id").distinct().count() <= odd_docs.count()
    assert run(spark, tmp_path / "empty", no_docs).count() == 0
