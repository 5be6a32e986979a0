"""The corpus pipeline on a small table, and each stage on odd and empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_keeps_clean_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, f"{data_root}/sf0.01").checkpoint()
        assert kept.columns == docs.columns
        assert kept.count() > 0.8 * docs.count(), name
        docs = kept
    packed = corpus_pipeline.run(spark, f"{data_root}/sf0.01")
    assert packed.select("doc_id").distinct().count() > 0.8 * docs.count()


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_rows(spark, data_root, stage):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    extra = docs.limit(5).select(*[F.lit(None).cast(t).alias(c) for c, t in docs.dtypes])
    docs = docs.unionByName(extra).withColumns({c: F.lit("x") for c in ("doc", "host", "lines", "copies", "size", "rep")})
    done = stage(spark, docs, f"{data_root}/odd")
    assert done.count() > 0
    assert stage(spark, docs.where(F.lit(False)), f"{data_root}/odd").count() == 0
