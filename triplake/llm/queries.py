"""The corpus jobs over a folder of tables, each `(spark, root) -> DataFrame`.

`root` holds documents, labels, pages and embeddings as `<table>.parquet`.
Each job applies one operator of this subpackage to a whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm import mixing, nearest, packing, page_text, quality, secrets, shards, simhash, token_files, toxicity, vector_duplicates, whitening
from triplake.llm.corpus import id_remainder, read
from triplake.llm.token_ids import default_tokenizer

SHARDS = 24
GOOD = 0.7  # quality from which on a document counts as good
TOXIC = 0.5


def _labels(spark: SparkSession, root: str, divisor: int, held_out: int) -> DataFrame:
    """All labels but those of the rows held out for measuring."""
    return read(spark, root, "labels").where(id_remainder(F.col("doc_id"), divisor) != held_out)


def quality_model(spark: SparkSession, root: str) -> quality.ByteNetwork:
    return quality.fit_on_sample(read(spark, root, "documents"), _labels(spark, root, 4, 2), "doc_id", "text", "quality")


def toxicity_model(spark: SparkSession, root: str) -> toxicity.TermMachine:
    return toxicity.fit_on_sample(read(spark, root, "documents"), _labels(spark, root, 5, 0), "doc_id", "text", "toxic")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, and whether it was held out of training."""
    scored = read(spark, root, "documents").select(
        "doc_id", (id_remainder(F.col("doc_id"), 4) == 2).alias("held_out"), quality.quality_score(quality_model(spark, root), F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score, and whether it was held out of training."""
    scored = read(spark, root, "documents").select(
        "doc_id", (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"), toxicity.toxicity_score(toxicity_model(spark, root), F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard out of 24, its slot there, and its shard out of 25."""
    docs = read(spark, root, "documents")
    key, text = F.col("doc_id"), F.coalesce(F.col("text"), F.lit(""))
    columns = {
        "doc_id": key, "size": (F.octet_length(text) + 8).cast("long"), "text_crc32": F.crc32(text.cast("binary")),
        "grown_shard": shards.shard_of(key, [1] * (SHARDS + 1)),
    }
    placed = shards.assign_shards(docs, shards.shard_of(key, [1] * SHARDS), columns)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate embeddings: links and component of every vector."""
    found = vector_duplicates.vector_duplicates(read(spark, root, "embeddings"), "vec_id", "embedding", threshold=0.95)
    return found.select(F.col("key").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents to bit-packed files and report what the files hold."""
    files = token_files.write_token_files(read(spark, root, "documents"), "doc_id", "text", default_tokenizer())
    return token_files.read_token_files(files).withColumnRenamed("key", "doc_id")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place all documents in sequences of at most 1024 tokens."""
    return _packed(read(spark, root, "documents"))


def _packed(docs: DataFrame, keep_ids: bool = False) -> DataFrame:
    found = packing.pack_documents(docs, "doc_id", "text", default_tokenizer(), 1024, keep_ids)
    return found.withColumnRenamed("key", "doc_id")


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(read(spark, root, "documents"), "doc_id", "text", shingle=3, max_bits=3)
    return found.select(F.col("key").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    found = page_text.extract_text(read(spark, root, "pages"), "html", "url", ["page_id", "url"])
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    found = nearest.nearest_neighbours(read(spark, root, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 100 == 0, k=10)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("key").alias("vec_id"), "score")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    docs = read(spark, root, "documents")
    found = mixing.mix_sources(docs, mixing.word_count(F.col("text")), F.col("source"), F.col("doc_id"), {"doc_id": F.col("doc_id")})
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds credentials, and how many are its source's own.

    Documents name no repository, so each counts as one; its source is the owner.
    """
    found = secrets.scan_secrets(read(spark, root, "documents"), "doc_id", "text", F.col("doc_id"), F.col("source"))
    spans = F.col("spans")

    def count(keep) -> Column:
        return F.size(F.filter(spans, keep)).cast("long")

    def of_kind(kind: str) -> Column:
        return count(lambda s: s["kind"] == kind)

    return found.select(
        F.col("key").alias("doc_id"), of_kind(secrets.ASSIGN).alias("n_assign"), of_kind(secrets.ACCESS).alias("n_access"), of_kind(secrets.HEX).alias("n_hex"),
        F.sha2(secrets.span_list(F.filter(spans, lambda s: s["kind"] != secrets.OPAQUE)), 256).alias("base_sha256"),
        secrets.span_list(spans).alias("spans"), count(lambda s: s["own"]).alias("n_own"), count(lambda s: ~s["own"]).alias("n_common"),
    )


FIXED_POINT, OFFSET = 1024, 100_000  # whole positive numbers, whose sums are exact in any order


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the eight directions in which embeddings vary most."""
    rows = read(spark, root, "embeddings").where(whitening.finite(F.col("embedding")))
    fixed = F.transform("embedding", lambda c: F.floor(c.cast("double") * FIXED_POINT) + OFFSET)
    return whitening.whiten(rows.select("vec_id", fixed.alias("x")), "vec_id", "x", 8).withColumnRenamed("key", "vec_id")


# The stages of the corpus pipeline: documents in, documents out.


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality network accepts."""
    return docs.where(quality.quality_score(quality_model(spark, root), F.col("text")) >= GOOD)


def keep_civil(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity machine does not reject."""
    return docs.where(toxicity.toxicity_score(toxicity_model(spark, root), F.col("text")) < TOXIC)


def keep_distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, that of the smallest id, of each near-duplicate group.

    Rows without an id cannot be told apart; all of them stay.
    """
    found = simhash.near_duplicates(docs, "doc_id", "text", shingle=3, max_bits=3)
    first = found.where(F.col("key") == F.col("component")).select(F.col("key").alias("doc_id"))
    return docs.join(first.distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionAll(docs.where(F.col("doc_id").isNull()))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents as often as the mix of sources takes them.

    Rows that share an id are taken equally often, as is the one taken most.
    """
    found = mixing.mix_sources(docs, mixing.word_count(F.col("text")), F.col("source"), F.col("doc_id"), {"key": F.col("doc_id")})
    times = found.groupBy("key").agg(F.max("copies").alias("copies")).where("copies > 0")
    taken = docs.select(F.struct(*docs.columns).alias("doc")).join(times, F.col("doc.doc_id").eqNullSafe(F.col("key")))
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' tokens placed in training sequences, with their ids."""
    return _packed(docs, keep_ids=True)
