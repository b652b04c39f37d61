"""The corpus jobs over the smallest tables: their columns, whole results and, for the pipeline, ids to train on."""

import os
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from triplake.llm import packing, queries
from triplake.llm.corpus import read
from triplake.llm.token_ids import default_tokenizer, encoder
from triplake.session import checkpoint_root, materialize

# Job, its table, the columns that it promises first, and rows for each row of the table (None: not fixed).
JOBS = [
    (queries.document_quality, "documents", "doc_id held_out score predicted", 1),
    (queries.document_toxicity, "documents", "doc_id held_out score predicted", 1),
    (queries.document_shards, "documents", "doc_id size text_crc32 law shard slot grown_shard", 1),
    (queries.document_token_files, "documents", "doc_id start n_tokens ids_crc32", 1),
    (queries.packed_documents, "documents", "doc_id piece start length ids_crc32 sequence_id offset", None),
    (queries.fingerprint_groups, "documents", "doc_id fingerprint component_id", 1),
    (queries.mixed_documents, "documents", "doc_id size source_size target taken", 1),
    (queries.document_secrets, "documents", "doc_id n_assign n_access n_hex base_sha256 spans", 1),
    (queries.page_main_text, "pages", "page_id url text n_chars", 1),
    (queries.embedding_duplicates, "embeddings", "vec_id n_links component_id kept", 1),
    (queries.embedding_neighbours, "embeddings", "query_id rank vec_id score", None),
    (queries.whitened_embeddings, "embeddings", "vec_id component n deviation whitened explained identity_error", 8),
]


@pytest.mark.parametrize("job, table, columns, each", JOBS, ids=lambda x: getattr(x, "__name__", None))
def test_job_gives_its_columns_for_every_row(spark, sf0001, job, table, columns, each):
    found = job(spark, sf0001)
    promised = columns.split()
    assert set(promised) <= set(found.columns)
    rows, whole = found.toPandas(), read(spark, sf0001, table).count()
    if each:
        assert len(rows) == each * whole and rows[promised[0]].nunique() == whole
    if "score" in promised and "predicted" in promised:
        assert rows["score"].between(0, 1).all() and rows["held_out"].nunique() == 2


def test_pipeline_stages_keep_rows_as_they_are_and_end_in_token_ids(spark, sf0001):
    docs = read(spark, sf0001, "documents")
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = materialize(stage(spark, before, sf0001), name)
        assert after.columns == docs.columns and after.count() > 0
        assert after.join(before, "doc_id", "left_anti").count() == 0, f"{name} made up documents"
        assert stage(spark, before.limit(0), sf0001).count() == 0
        before = after
    packed = corpus_pipeline.STAGES[-1][1](spark, before, sf0001).toPandas()
    tokens = encoder(default_tokenizer())
    whole = {r.doc_id: np.frombuffer(tokens.encode([r.text])[0], "<u4") for r in before.select("doc_id", "text").distinct().collect()}
    for r in packed.itertuples():
        ids = packing.piece_ids(r.ids, r.length, tokens.vocabulary)
        assert (ids == whole[r.doc_id][r.start : r.start + r.length]).all() and crc32(ids.astype("<u4").tobytes()) == r.ids_crc32
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 1024


def test_stages_bear_odd_rows(spark, sf0001):
    docs = read(spark, sf0001, "documents").limit(30)
    odd = docs.limit(2).withColumn("text", F.lit(None).cast("string")).unionByName(docs.limit(2).withColumn("doc_id", F.lit(None).cast("long")))
    rows = docs.unionByName(odd).unionByName(docs.limit(3))
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, rows, sf0001).count() >= 0, name


def test_whole_pipeline_leaves_only_its_result(spark, sf0001):
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    packed = corpus_pipeline.run(spark, sf0001)
    left = set(os.listdir(root)) - before
    assert [name.rpartition("-")[0] for name in left] == [corpus_pipeline.STAGES[-1][0]]
    assert packed.count() > 0 and {"doc_id", "ids"} <= set(packed.columns)
