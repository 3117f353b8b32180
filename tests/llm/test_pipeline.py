"""The whole corpus pipeline, from raw documents to packed sequences."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm import jobs, line_quality, near_duplicates, rule_ledger


def test_every_stage_takes_effect(spark, data_root):
    folder = f"{data_root}/sf0.001"
    documents, labels = jobs.table(spark, folder, "documents"), jobs.table(spark, folder, "labels")
    packed = corpus_pipeline.run(spark, folder).toPandas()
    by_rules = rule_ledger.keep_documents(documents)
    good = line_quality.keep_good_documents(by_rules, documents, labels)
    groups = near_duplicates.near_duplicate_components(good, corpus_pipeline.NEAR_DUPLICATE_PERCENT)
    assert set(packed.doc_id) == {r.component_id for r in groups.collect()}
    assert good.count() < documents.count() and len(set(packed.doc_id)) < good.count()
    assert packed.groupby("doc_id").piece.max().add(1).eq(packed.groupby("doc_id").size()).all()
    for _, pieces in packed.groupby("sequence_id"):
        pieces = pieces.sort_values("offset")
        assert pieces.offset.tolist() == [0, *pieces.length.cumsum()[:-1]] and pieces.length.sum() <= 2048


def test_stages_keep_the_columns_of_odd_documents(spark, data_root, tmp_path):
    """Null, empty and repeated texts, and columns named like results; the made-up labels teach nothing."""
    prose = " ".join(f"word{n * n % 997}" for n in range(200))
    rows = [(1, prose, "a"), (1, prose, "a"), (2, prose + " end", "b"), (3, None, "c"), (4, "", "d"), (None, prose[::-1], "e"), (5, "!" * 5000, None)]
    spark.createDataFrame(rows, "doc_id long, text string, score string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    documents = jobs.table(spark, str(tmp_path), "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents = stage(spark, documents, str(tmp_path))
        assert documents.columns == ["doc_id", "text", "score"]
    assert {r.doc_id for r in documents.collect()} == {1, None}
    assert corpus_pipeline.run(spark, str(tmp_path)).where(F.col("piece") == 0).count() == 2
