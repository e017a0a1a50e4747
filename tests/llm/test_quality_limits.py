"""Compression limits that follow documents labelled good, on held-out made-up documents."""

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from connlens.llm import quality
from connlens.llm.session import prepare_text_session


def text(seed, n, stuffed):
    """Random words; the stuffed ones repeat a few marks, as pages written for search engines do."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) + ("!!***" if stuffed else "") for _ in range(n))


def test_limits_refuse_what_compresses_more_than_good_text(spark):
    prepare_text_session(spark)
    rng = random.Random(1)
    # Stuffed words are twice as long, so half as many give texts of the same lengths.
    rows = [(k, text(k, rng.randrange(60, 600) // (1 if k % 4 else 2), k % 4 == 0), "r") for k in range(1200)]
    docs = spark.createDataFrame(rows + [(None, None, "r"), (5000, "", "r")], "doc_id long, text string, ratio string")
    good = docs.where("doc_id % 4 != 0 AND doc_id < 900").select("doc_id")
    kept = {r.doc_id for r in quality.keep_good(docs, good=good).collect()}
    clean, stuffed = [k for k in range(900, 1200) if k % 4], range(900, 1200, 4)
    assert len(kept & set(clean)) >= 0.97 * len(clean) and len(kept & set(stuffed)) <= 0.1 * len(stuffed)
    assert not kept & {None, 5000}
    # Without labels, or with too few for any length, only the fixed bands decide.
    few = quality.keep_good(docs, good=good.limit(5)).count()
    assert few == quality.keep_good(docs).count() > len(kept)


def test_limits_come_from_every_good_document(spark):
    prepare_text_session(spark)
    word = F.substring(F.sha2(F.concat_ws("-", "doc_id", "k"), 256), 1, 2 + F.pmod("doc_id", F.lit(5)))
    docs = (spark.range(25_000).withColumnRenamed("id", "doc_id").repartition(8)
            .withColumn("k", F.explode(F.sequence(F.lit(1), 25 + F.pmod("doc_id", F.lit(30)))))
            .groupBy("doc_id").agg(F.concat_ws(" ", F.collect_list(word)).alias("text"))).cache()
    limits = quality.learn_limits(docs, docs.select("doc_id").union(docs.select("doc_id").limit(9)))
    rows = quality.quality_report(docs).join(docs, "doc_id").where("kept").select(F.octet_length("text"), "ratio").collect()
    size, ratio = np.array(rows, dtype=float).T
    step = np.floor(2 * np.log2(size))
    steps = [k for k in np.unique(step) if (step == k).sum() >= quality.LEAST_TEXTS]
    assert len(rows) > 20_000 and len(steps) > 2
    assert np.allclose(limits.places, [np.log2(size[step == k]).mean() for k in steps], rtol=1e-12)
    assert np.allclose(limits.ratios, [np.quantile(ratio[step == k], 0.995) * quality.ROOM for k in steps], rtol=1e-12)


def test_pipeline_learns_from_every_good_document(spark, tmp_path):
    """Just enough of 25,000 good documents are long to say how much long ones compress."""
    short = spark.range(25_000 - quality.LEAST_TEXTS).select(
        (F.col("id") + 1000).alias("doc_id"),
        F.concat_ws(" ", *[F.substring(F.sha2(F.concat_ws("-", "id", F.lit(k)), 256), 1, 5) for k in range(30)]).alias("text"))
    long = spark.createDataFrame([(k, text(k, 200, False)) for k in range(quality.LEAST_TEXTS)], "doc_id long, text string")
    short.union(long).selectExpr("doc_id", "1 AS quality").write.parquet(str(tmp_path / "labels.parquet"))
    stuffed = spark.createDataFrame([(k, text(k, 100, True)) for k in range(900, 920)], "doc_id long, text string")
    kept = corpus_pipeline.apply_quality_rules(spark, short.union(long).union(stuffed), str(tmp_path))
    assert kept.where("doc_id >= 900 AND doc_id < 1000").count() == 0
    assert quality.keep_good(stuffed).count() == stuffed.count() and kept.where("doc_id < 900").count() >= 38
