"""The corpus pipeline: raw documents to packed training sequences.

Each stage takes the documents that the one before it left and is written to
the shared checkpoint folder before the next one reads it, so a lost executor
costs at most the stage at work.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from triplake.llm import queries
from triplake.llm.corpus import import_on_workers, read
from triplake.session import materialize_alone


def drop_bad_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Quality network: documents that it scores below its bar go."""
    import_on_workers(spark)
    return queries.keep_good(spark, docs, sf_dir)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Factorization machine: documents that it finds toxic go."""
    import_on_workers(spark)
    return queries.keep_civil(spark, docs, sf_dir)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SimHash: one document of each group of near-duplicates stays."""
    import_on_workers(spark)
    return queries.keep_distinct(spark, docs, sf_dir)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Dependent rounding: sources are thinned or repeated to their weights."""
    import_on_workers(spark)
    return queries.mix(spark, docs, sf_dir)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sum-of-squares packing: tokens of all documents in sequences of 1024."""
    import_on_workers(spark)
    return queries.pack(spark, docs, sf_dir)


STAGES = [
    ("quality", drop_bad_text),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`; only the last one's result stays."""
    *first, (last_name, last) = STAGES

    def packed() -> DataFrame:
        docs = read(spark, sf_dir, "documents")
        for name, stage in first:
            docs = materialize_alone(spark, partial(stage, spark, docs, sf_dir), name)
        return last(spark, docs, sf_dir)

    return materialize_alone(spark, packed, last_name)
