"""The operators of this package applied to the tables of one folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mapledger import config
from mapledger.llm import (chat_format, clustering, exact_dedup, jaccard_join, language_id, language_model, mixing, packing,
                           quality_rules, secret_scan, sharding, token_alignment, toxicity)
from mapledger.llm.tables import staged

#: Where the mixture's tokens come from: a crawl, and sources that were chosen.
CRAWL = ("src0",)
MIX_WEIGHTS = {"domain": {"crawl": 0.3, "chosen": 0.7}, "lang": mixing.Shares(en=0.5, de=0.2, fr=0.2, es=0.1)}
TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    config.ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from its id's text; a missing id is in that of ''."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdicts, with each document's host in mind."""
    return quality_rules.judge_documents(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host", "host_rate", "host_failed", "rule_failed")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file())


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages predicted from profiles of four fifths of the labelled documents."""
    docs = _table(spark, folder, "documents")
    held_out = _fold(5) == 0
    profiles = language_id.learn_profiles(docs.where(~held_out))
    return language_id.identify(docs, profiles, {"held_out": held_out}).select("doc_id", "held_out", "lang_pred", "score")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Conversations formatted as training text, and digests of what is read back."""
    done = chat_format.format_conversations(turns)
    read = chat_format.read_turns(F.col("formatted"))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: chat_format.unescape(s["text"]))
    return (done.withColumn("_turns", read).withColumn("_learned", F.array_join(learned, ""))
            .select("conv_id", F.size("_turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
                    F.length("_learned").cast("long").alias("loss_chars"), F.sha2("_learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "first_bad_turn"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id that is kept of its exact copies."""
    docs = _table(spark, folder, "documents").withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    return exact_dedup.exact_copies(docs, ("text_sha256",)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.near_copies(_table(spark, folder, "documents"), size=3, percent=90).select("doc_id", "n_shingles", "component_id")


def source_levels() -> dict[str, Column]:
    """The mixture's tree: domain, language, source."""
    domain = F.when(F.col("source").isin(*CRAWL), "crawl").otherwise("chosen")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents, epoch by epoch, of a mixture with target weights."""
    mixed = mixing.mix_documents(_table(spark, folder, "documents"), source_levels(), MIX_WEIGHTS)
    return mixed.select("doc_id", source_levels()["domain"].alias("domain"), "lang", "source", "epoch", "n_tokens")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document, as counts and spans."""
    def joined(spans: Column) -> Column:
        kinds = F.array(*[F.lit(k) for k in secret_scan.KINDS])
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] < len(secret_scan.PATTERNS))
    names = [f"n_{kind}" for kind, *_ in secret_scan.PATTERNS]
    return secret_scan.find_secrets(_table(spark, folder, "documents")).select(
        "doc_id", *[count(i).alias(n) for i, n in enumerate(names)],
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Every document's shard and its place there."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(rows, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents; a seventh of them is not learned from."""
    fold = _fold(7)
    use = F.when(fold == 2, language_model.TEST).when(fold == 3, language_model.WEIGH).otherwise(language_model.LEARN)
    scored = language_model.score_documents(_table(spark, folder, "documents"), use)
    return scored.select("doc_id", (F.col("use") == language_model.TEST).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer overlap in every document."""
    ranks, pieces = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    aligned = token_alignment.align_documents(_table(spark, folder, "documents"), ranks, pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = staged(aligned.withColumn("groups_sha256", digest).drop("groups"), "tokens-aligned")
    return token_alignment.weigh_links(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each embedding, with its spread and a digest of its centroid."""
    rows, centroids = clustering.cluster_vectors(_table(spark, folder, "embeddings"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    spread = {r["cluster"]: r["spread"] for r in rows.groupBy("cluster").agg(F.sum("distance").alias("spread")).collect()}
    clusters = spark.createDataFrame([(i, spread.get(i, 0), sum(spread.values()), d) for i, d in enumerate(digests)],
                                     "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labelled ones."""
    docs, held_out = _table(spark, folder, "documents"), _fold(5) == 0
    model = toxicity.learn(docs.where(~held_out), _table(spark, folder, "labels").where(~held_out))
    return toxicity.score_documents(docs, model, {"held_out": held_out}).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
