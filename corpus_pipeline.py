"""From raw documents to packed training sequences, one stage after the other.

Each stage takes documents and returns those that stay, with all their columns,
whatever these are called. Null texts count as empty, null ids as one id, and
rows that repeat an id with another text as documents of their own. An empty
table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapledger import config
from mapledger.llm import exact_dedup, jaccard_join, mixing, packing, quality_rules, queries
from mapledger.llm.tables import staged


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, as does their host.

    Null and empty texts have too few words and go.
    """
    config.ship_package(spark)
    return quality_rules.keep_good_documents(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, that with the largest id."""
    return exact_dedup.drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id.

    Texts without a word are nobody's copy and stay.
    """
    config.ship_package(spark)
    return jaccard_join.drop_near_copies(docs)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the target mixture; one comes again for each further epoch.

    A missing language or source is a part of the mixture of its own.
    """
    # The mixture adds columns of its own; documents may have some of the same name.
    own = {c: f"_own_{c}" for c in ("epoch", "n_tokens") if c in docs.columns}
    mixed = mixing.mix_documents(docs.withColumnsRenamed(own), queries.source_levels(), queries.MIX_WEIGHTS)
    return mixed.select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents, packed into training sequences.

    An empty text is a piece with nothing but its end mark.
    """
    config.ship_package(spark)
    return packing.pack_documents(docs, queries.tokenizer_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality),
    ("exact dedup", exact_copies),
    ("near-copy join", near_copies),
    ("source mixture", mixture),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written first."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
