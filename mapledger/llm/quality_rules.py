"""Quality rules with verdicts on whole hosts.

Every document is measured against a few rules. Failures are counted by host,
and each host's failure rate is shrunk towards the rates of all hosts with a
beta prior that is fitted to them, so a host with three documents isn't judged
by those three alone. Documents of a host whose shrunk rate is over the limit
go, whatever they look like themselves.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapledger.llm import text as tx
from mapledger.llm.tables import staged, text_key, without

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\v\f"
WINDOW = 5

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_lines long, n_repeat_words long"


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside a run of ``window`` words that occurs twice or more."""
    runs = list(zip(*(words[i:] for i in range(window)), strict=False))
    if len(set(runs)) == len(runs):
        return 0
    counts = Counter(runs)
    covered = end = 0
    for i, run in enumerate(runs):
        if counts[run] > 1:
            covered += i + window - max(i, end)
            end = i + window
    return covered


def measures(text: bytes) -> tuple[int, ...]:
    """The columns of ``MEASURES`` for one text."""
    words = tx.words(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    visible = text.translate(None, SPACES)
    return (len(words), len(visible.decode("utf-8", "replace")), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), len(lines), repeated_words(words))


def measure_documents(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, host and the measures of every document.

    A null text has no words. Documents without a source form one host. Other
    columns are ignored.
    """
    names = [c.split()[0] for c in MEASURES.split(", ")]

    def convert(batch: pa.RecordBatch) -> dict:
        found = list(zip(*map(measures, tx.texts(batch)), strict=True))
        return {c: batch.column(c) for c in ("doc_id", "text_key", "host")} | {
            n: pa.array(v, pa.int64()) for n, v in zip(names, found, strict=True)}

    rows = docs.select("doc_id", text_key().alias("text_key"), F.coalesce("source", F.lit("")).alias("host"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return tx.map_batches(rows, convert, f"doc_id {kind}, text_key long, host string, {MEASURES}")


def host_rates(hosts: DataFrame) -> DataFrame:
    """Add ``host_rate``: (failures + a) / (documents + a + b).

    ``hosts`` has host, n_docs and n_failed. The prior's mean is the share of
    failures over all documents; its strength a + b follows from how far the
    hosts' rates spread beyond chance (method of moments). If they don't, the
    prior weighs as much as all documents together.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    total = hosts.agg(F.sum("n_failed").alias("failed"), F.sum("n_docs").alias("docs"), F.count("*").alias("n")).first()
    if not total["docs"]:
        return hosts.withColumn("host_rate", F.lit(0.0))
    mean = total["failed"] / total["docs"]
    spread = hosts.agg(F.avg((rate - mean) ** 2).alias("all"), F.avg(mean * (1 - mean) / F.col("n_docs")).alias("chance")).first()
    between = spread["all"] - spread["chance"]
    strength = max(1.0, mean * (1 - mean) / between - 1) if between > 0 else float(total["docs"])
    strength = min(strength, float(total["docs"]))
    return hosts.withColumn("host_rate", (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength))


def judge_documents(docs: DataFrame, min_words: int = 10, max_repeat: int = 20, max_symbols: int = 10,
                    max_dup_lines: int = 30, max_host_rate: float = 0.5) -> DataFrame:
    """One row per document with its measures, its host's rate and a verdict.

    ``base_failed``: too few words, or too large a share of repeated ones.
    ``rule_failed``: also too many symbols per word or repeated lines. These
    limits are in percent.
    ``kept``: passes all rules and comes from a host whose shrunk rate of
    failures is at most ``max_host_rate``. Repeated rows are judged alike.
    """
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat * F.col("n_words"))
    more = (100 * F.col("n_symbols") > max_symbols * F.col("n_words")) | (
        100 * F.col("n_dup_lines") > max_dup_lines * F.col("n_lines"))
    measured = staged(measure_documents(docs).withColumn("base_failed", base).withColumn("rule_failed", base | more),
                      "quality-measures")
    hosts = host_rates(staged(measured.groupBy("host").agg(
        F.count("*").alias("n_docs"), F.sum(F.col("rule_failed").cast("long")).alias("n_failed")), "quality-hosts"))
    return (measured.join(hosts.select("host", "host_rate"), "host")
            .withColumn("host_failed", F.col("host_rate") > max_host_rate)
            .withColumn("kept", ~F.col("rule_failed") & ~F.col("host_failed")))


def keep_good_documents(docs: DataFrame, **limits: float) -> DataFrame:
    """The documents that ``judge_documents`` keeps, with all their columns."""
    judged = judge_documents(docs, **limits)
    return without(docs, staged(judged.where(~F.col("kept")).select("doc_id", "text_key"), "quality-dropped"))
