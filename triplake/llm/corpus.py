"""Readers for the corpus tables and the set-up that Python tasks need."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.tables import read_table_file

_PACKAGE_PARENT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

# Python texts are handled in slices of about this many characters, so that
# a task's memory does not follow the number of rows in an Arrow batch.
SLICE_CHARS = 2_000_000


def import_on_workers(spark: SparkSession) -> None:
    """Let Python tasks import this package from where the driver has it.

    A cluster that installs the package on its workers is not affected.
    """
    environment = spark.sparkContext.environment
    known = environment.get("PYTHONPATH", "")
    if _PACKAGE_PARENT not in known.split(os.pathsep):
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [known, _PACKAGE_PARENT]))


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One corpus table, as stored in `<root>/<table>.parquet`."""
    import_on_workers(spark)
    return read_table_file(spark, root, table)


def id_remainder(key: Column, divisor: int) -> Column:
    """crc32 of the key's decimal text modulo `divisor`: a fixed split of the rows."""
    return F.crc32(key.cast("string").cast("binary")) % F.lit(divisor)


def training_texts(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, rows: int) -> DataFrame:
    """(label, draw, text) of at most `rows` labelled documents, half of them from each label if there are enough.

    Keys are drawn by their hash before any text is read, so that only drawn
    texts are moved; no text is too long for it. Rows without text and labels
    other than 0 and 1 are left out, and a key with both labels counts as 1.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(F.col(key).alias("drawn_key")).agg(F.max(label).alias("label"))
    known = known.withColumn("draw", F.xxhash64("drawn_key"))
    drawn = [known.where(F.col("label") == value).orderBy("draw", "drawn_key").limit(rows // 2) for value in (0, 1)]
    drawn = F.broadcast(drawn[0].unionAll(drawn[1]))
    texts = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("text_key"), F.col(text).alias("text"))
    return texts.join(drawn, F.col("text_key") == F.col("drawn_key")).select("label", "draw", "text")


def slices(texts: list[str], limit: int = SLICE_CHARS):
    """(start, end) ranges over `texts` of about `limit` characters, one text at least."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)
