"""The pipeline's stages on documents whose ids repeat or are missing."""

from __future__ import annotations

import os
from collections import Counter

import corpus_pipeline
import pytest
from llm.conftest import DOCS, invented_texts
from pyspark.sql import functions as F

from tuneflow.llm import mixing, quality_rules, simhash


@pytest.fixture(scope="module")
def odd_documents(spark):
    # Made-up documents: every third has no id, and the others share a few ids.
    texts = invented_texts(9, 60, 60)
    rows = [(None if i % 3 == 0 else i % 5, t, "en", f"s{i % 2}" if i % 7 else None, len(t))
            for i, t in enumerate(texts)] + [(2, None, None, "s0", None)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_rows_apart(spark, odd_documents, name, stage):
    out = stage(spark, odd_documents, "")
    assert out.columns == odd_documents.columns
    before = Counter((r.doc_id, r.source) for r in odd_documents.collect())
    after = Counter((r.doc_id, r.source) for r in out.collect())
    most = 3 if name == "source mix" else 1
    assert after and all(n <= most * before[row] for row, n in after.items())
    assert stage(spark, odd_documents.limit(0), "").count() == 0


def test_mix_takes_each_row_by_itself(spark):
    # Made-up rows with one id: all belong to one source, so each is taken exactly once.
    docs = spark.createDataFrame([(7, f"text number {i}", "en", "s", 1) for i in range(10)], DOCS)
    out = corpus_pipeline.mix_to_weights(spark, docs, "").collect()
    assert sorted(r.text for r in out) == sorted(f"text number {i}" for i in range(10))


def test_clashing_columns_are_replaced(spark, odd_documents):
    clash = odd_documents.withColumns({"component_id": F.lit("x"), "target": F.lit("y"),
                                       "rejected_by": F.lit(1), "size": F.lit(3)})
    assert simhash.near_duplicate_groups(clash, 4, 4).select("component_id").count() == clash.count()
    mixed = mixing.mix_sources(clash.drop("text"), F.col("doc_id"), (5, 2, 1))
    assert dict(mixed.dtypes)["target"] == "double"
    assert dict(quality_rules.judge(clash).dtypes)["rejected_by"] == "string"


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_whole_pipeline_runs(spark, odd_documents, tmp_path):
    odd_documents.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() > 0 and packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n")).where("n > 4096").count() == 0
