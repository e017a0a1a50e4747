"""A training corpus from raw documents, in five stages.

Each stage takes all that the stage before it kept.  ``run`` writes every stage as
Parquet to the session's shared work folder and reads it again, so a lost executor
never sends the work back beyond one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from connlens.llm import contamination, mixing, quality, sharding, similar
from connlens.llm.session import prepare_text_session
from connlens.session import stored
from connlens.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and the compression limits, which follow those labelled good."""
    prepare_text_session(spark)
    return quality.keep_good(docs, good=quality.known_good(read_table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    prepare_text_session(spark)
    return similar.keep_one_per_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    prepare_text_session(spark)
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned out until the domains have their target shares."""
    prepare_text_session(spark)
    labels = read_table(spark, sf_dir, "labels").select("doc_id", mixing.domain_of().alias("domain"))
    return mixing.mix(docs, labels)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the shard of nearly equal size that each belongs to."""
    prepare_text_session(spark)
    return sharding.with_shard(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("domain mixing", mix_domains),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
