"""The corpus pipeline on documents with repeated and missing ids, and the order that it gives them."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from nimbus.llm import mixing


def test_repeated_and_missing_ids_pass_all_stages(spark, sf0001, scratch):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(60).checkpoint()
    spark.read.parquet(f"{sf0001}/labels.parquet").write.parquet(f"{scratch}/labels.parquet")
    expected = {}
    for name in ("plain", "odd"):
        if name == "odd":
            # Made for the test: some rows are there three times, and others have lost their id.
            repeated = docs.where("doc_id % 3 = 0")
            docs = docs.withColumn("doc_id", F.when(F.col("doc_id") % 3 != 1, F.col("doc_id"))).union(repeated).union(repeated)
        stage_rows = docs
        for stage, function in corpus_pipeline.STAGES:
            if stage == "quality":
                # All documents stay here, so that the rest doesn't depend on what was learned.
                stage_rows = corpus_pipeline.with_own_ids(stage_rows)
                assert function(spark, docs, scratch).groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty()
            else:
                stage_rows = function(spark, stage_rows, scratch).checkpoint()
        rows = stage_rows.select("doc_id", F.hash("token_ids").alias("ids")).collect()
        assert len({r["doc_id"] for r in rows} - {None}) == len(rows) > 0
        expected[name] = len(rows)
    assert expected["odd"] == expected["plain"]


def test_encoded_documents_keep_the_order_of_the_mix(spark, sf001, scratch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").drop("n_chars")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        corpus_pipeline.mix_to_weights(spark, docs, sf001).write.parquet(f"{scratch}/mix")
    finally:
        spark.conf.unset(coalesce)
    mixed = spark.read.parquet(f"{scratch}/mix")
    assert len(mixed.inputFiles()) >= 4 and mixed.columns == docs.columns
    # The largest files are read first, so the encoded ones come in another order.
    corpus_pipeline.encode(spark, mixed, sf001).drop("token_ids").write.parquet(f"{scratch}/encoded")
    found = [r["doc_id"] for r in spark.read.parquet(f"{scratch}/encoded").orderBy("position").select("doc_id").collect()]
    mix = mixing.mix_sources(docs, "source", "doc_id").orderBy("position").select("doc_id").collect()
    assert found == [r["doc_id"] for r in mix]
