"""The pipeline's stages on whole tables, strange rows and no rows."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mapledger.llm import language_id


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_pieces_come_from_documents_that_stay(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = {r["doc_id"] for r in pieces}
    assert kept and kept < set(docs)
    assert len({docs[d] for d in kept}) == len(kept) and all(len(docs[d].split()) >= 10 for d in kept)
    ends = defaultdict(int)
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 4096


def test_stages_keep_columns_of_any_name(spark, strange):
    names = {"n_words": "_id", "shard": "_key", "kept": "n_tokens"}
    docs = strange.withColumnsRenamed(names).where("doc_id is not null").withColumn("epoch", F.lit(99)).withColumn(
        "text", F.concat_ws(" ", "text", F.lit("one two three four five six seven eight nine ten"), "doc_id"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        done = stage(spark, docs, "")
        assert done.columns == docs.columns, name
        assert {(r["epoch"], r["_id"], r["_key"], r["n_tokens"]) for r in done.collect()} == {(99, -1, "x", False)}, name


def test_stages_take_empty_tables(spark, nothing):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, "").count() == 0


def test_number_signs_are_no_letters():
    assert not len(language_id.cells_of("½ ² ① 12 ٣ _".encode())) and len(language_id.cells_of("½a".encode()))
