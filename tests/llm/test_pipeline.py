"""Documents followed through the whole preparation of a corpus.  The planted ones are made up."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.sources.tables import read_table

STORED = "documents", "labels"


def test_planted_documents(spark, small_dir, tmp_path):
    tables = {name: read_table(spark, small_dir, name) for name in STORED}
    good = (tables["documents"].where("lang = 'en' AND n_chars BETWEEN 1500 AND 3000")
            .join(tables["labels"].where("quality = 1"), "doc_id").orderBy("doc_id").limit(2).collect())
    changed = good[0].text.split(" ")
    changed[len(changed) // 2] = "changed"
    junk = " ".join(f"{w.upper()}!!" for w in good[1].text.split())
    fresh = " ".join(np.random.default_rng(1).permutation(good[1].text.split()))
    planted = {1_000_001: good[0].text, 1_000_002: good[0].text, 1_000_003: " ".join(changed), 1_000_004: junk,
               1_000_005: fresh, 1_000_006: None, 1_000_007: fresh}
    rows = spark.createDataFrame([(i, t, "en", "planted", len(t or "")) for i, t in planted.items()],
                                 tables["documents"].schema)
    tables["documents"].unionByName(rows).write.parquet(f"{tmp_path}/documents.parquet")
    tables["labels"].write.parquet(f"{tmp_path}/labels.parquet")

    windows = corpus_pipeline.run(spark, str(tmp_path))
    left = {r.doc_id for r in windows.select("doc_id").distinct().collect()}
    assert len(left & {good[0].doc_id, 1_000_001, 1_000_002, 1_000_003}) == 1
    assert len(left & {1_000_005, 1_000_007}) == 1
    assert 1_000_004 not in left
    full = windows.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert full.where("n != end OR n > 2048").count() == 0
    whole = windows.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("tokens"))
    assert whole.where("n != tokens").count() == 0


def test_stages_keep_the_columns_of_documents(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(50), small_dir).columns == docs.columns
