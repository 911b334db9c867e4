"""Scores of texts under a word bigram model with deleted interpolation.

The probability of a word mixes its frequency after the previous word, its
frequency anywhere and a uniform floor. The weights of the mixture depend on
how often the previous word was seen, and are learned by expectation
maximisation on documents whose counts are left out (Jelinek and Mercer,
"Interpolated estimation of Markov source parameters", 1980).

All n-grams are counted, whatever their number. Texts are written once in
packets of a bounded size; each packet sends its distinct n-grams, as packed
arrays of hashes, to the partitions that add them up, and gets the totals back
in the same order. So neither a task nor the driver holds the whole model, and
a frequent n-gram moves once per packet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapledger.llm import text as tx
from mapledger.llm.tables import staged

#: What a document's counts are used for.
LEARN, WEIGH, TEST = 0, 1, 2
PACKET_BYTES = 6 << 20
#: Compressed text for each partition that adds up n-grams.
PART_BYTES = 4 << 20
#: Words whose hashes a worker remembers.
WORDS = 250_000
BUCKETS = 16
LEVELS = 64


def _hash(word: bytes) -> bytes:
    return xxhash.xxh3_64_intdigest(word).to_bytes(8, "little")


#: Ends each text and comes before its first word; no word has a space.
END = _hash(b" ")


def planes(values: np.ndarray, skip: int = 0) -> bytes:
    """Numbers byte by byte, all first bytes first, compressed: sorted or small ones take little room."""
    parts = values.view(np.uint8).reshape(len(values), values.itemsize)[:, skip:].T.tobytes()
    return zstandard.ZstdCompressor(1).compress(parts)


def unplanes(packed: bytes, kind: type, skip: int = 0) -> np.ndarray:
    size = np.dtype(kind).itemsize
    parts = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(size - skip, -1)
    out = np.zeros((parts.shape[1], size), np.uint8)
    out[:, skip:] = parts.T
    return out.reshape(-1).view(kind)


def packets(docs: DataFrame, use: Column) -> DataFrame:
    """(packet, use, texts): documents in compressed packets of about 6 MB.

    Those that the weights are learned on have packets of their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            uses = batch.column("use").to_numpy()
            sizes = np.array([len(t) for t in tx.texts(batch)])
            for wanted in (True, False):
                rows = np.flatnonzero((uses == WEIGH) == wanted)
                groups = np.cumsum(sizes[rows]) // PACKET_BYTES
                for group in np.unique(groups):
                    part = batch.take(pa.array(rows[groups == group]))
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                        out.write_batch(part)
                    yield pa.RecordBatch.from_pydict({"packet": pa.array([number], pa.int64()), "weigh": pa.array([wanted]),
                                                      "texts": pa.array([sink.getvalue().to_pybytes()], pa.binary())})
                    number += 1

    return docs.select("doc_id", use.cast("int").alias("use"), "text").mapInArrow(run, "packet long, weigh boolean, texts binary")


class Grams:
    """The n-grams of one packet: distinct keys in order, and each token's place in them."""

    def __init__(self, packed: bytes, words: tx.PackedWords):
        self.docs = pa.ipc.open_stream(packed).read_all().combine_chunks()
        batch = self.docs.to_batches()[0]
        hashed = [words.join(tx.words(t.lower())) + END for t in tx.texts(batch)]
        self.lengths = np.array([len(h) // 8 for h in hashed])
        tokens = np.frombuffer(b"".join(hashed), "<u8")
        before = np.concatenate([np.frombuffer(END, "<u8"), tokens[:-1]])
        self.use = np.repeat(batch.column("use").to_numpy(), self.lengths)
        pairs = (before * np.uint64(0x9E3779B97F4A7C15) + tokens) * np.uint64(0xBF58476D1CE4E5B9)
        # The two lowest bytes of a pair's hash are left out when it is sent.
        pairs = (pairs ^ (pairs >> np.uint64(31))) & ~np.uint64(0xFFFF)
        found = []
        for keys in (tokens, pairs):
            distinct, at = np.unique(keys, return_inverse=True)
            found.append((distinct, at.astype(np.int32)))
        self.keys, self.at = zip(*found, strict=True)
        self.context = self.at[0][np.concatenate([[len(tokens) - 1], np.arange(len(tokens) - 1)])]

    def counts(self, order: int, use: int) -> np.ndarray:
        return np.bincount(self.at[order][self.use == use], minlength=len(self.keys[order])).astype("<u4")


def send_counts(texts: DataFrame, parts: int) -> DataFrame:
    """(part, packet, keys, learn, weigh): each packet's counts, by range of keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tx.PackedWords(_hash, WORDS)
        edges = (np.arange(1, parts) * (2.0 ** 64 / parts)).astype(np.uint64)
        for batch in batches:
            for packet, packed in zip(batch.column("packet").to_pylist(), batch.column("texts"), strict=True):
                grams = Grams(packed.as_py(), words)
                for order, keys in enumerate(grams.keys):
                    counts = [grams.counts(order, use) for use in (LEARN, WEIGH)]
                    cuts = [0, *np.searchsorted(keys, edges), len(keys)]
                    rows = [(order * parts + p, packet, planes(keys[a:b], 2 * order), planes(counts[0][a:b]), planes(counts[1][a:b]))
                            for p, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["part", "packet", "keys", "learn", "weigh"])

    return texts.select("packet", "texts").mapInArrow(run, "part long, packet long, keys binary, learn binary, weigh binary")


def add_up(parts: int, table: pa.Table) -> pa.Table:
    """Totals over all packets for the keys of each, and what they sum up to."""
    skip = 2 * (table.column("part")[0].as_py() // parts)
    keys = [unplanes(k, np.uint64, skip) for k in table.column("keys").to_pylist()]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    totals = [np.bincount(at, np.concatenate([unplanes(c, np.uint32) for c in table.column(n).to_pylist()]), len(distinct)).astype("<u8")
              for n in ("learn", "weigh")]
    ends = np.cumsum([0, *map(len, keys)])
    first = np.arange(len(keys)) == 0
    seen = [totals[0], totals[0] + totals[1]]
    return pa.table({
        "part": table.column("part"), "packet": table.column("packet"),
        **{n: pa.array([planes(t[at[a:b]]) for a, b in zip(ends, ends[1:], strict=False)], pa.binary())
           for n, t in zip(("learn", "weigh"), totals, strict=True)},
        **{f"{n}_{what}": pa.array(np.where(first, int(value), 0)) for n, t in zip(("some", "all"), seen, strict=True)
           for what, value in (("tokens", t.sum()), ("words", np.count_nonzero(t)))}})


def chances(grams: Grams, totals: pa.Table, uses: tuple[str, ...], tokens: int) -> tuple[np.ndarray, ...]:
    """Each token's count, its context's count, and both relative frequencies."""
    order = np.argsort(totals.column("part").to_numpy())
    counts = sum(np.concatenate([unplanes(column[i], np.uint64) for i in order])
                 for column in (totals.column(u).to_pylist() for u in uses))
    word, pair = counts[:len(grams.keys[0])], counts[len(grams.keys[0]):]
    own, context, both = word[grams.at[0]], word[grams.context], pair[grams.at[1]]
    return own, context, both / np.maximum(context, 1), own / max(tokens, 1)


def bucket(context: np.ndarray) -> np.ndarray:
    """0 for contexts never seen, then one bucket for each doubling of the count."""
    return np.minimum(np.ceil(np.log2(context + 1.0)), BUCKETS - 1).astype(np.int64)


def level(chance: np.ndarray) -> np.ndarray:
    """0 for impossible, else the half power of two that a frequency is near."""
    return np.where(chance > 0, np.clip(LEVELS - 1 + np.round(2 * np.log2(np.maximum(chance, 1e-30))), 1, LEVELS - 1), 0).astype(np.int64)


def learn_weights(cells: np.ndarray, uniform: float, rounds: int = 100) -> np.ndarray:
    """Weights (bigram, unigram, uniform) of each bucket, by expectation maximisation.

    ``cells`` has rows (bucket, bigram level, unigram level, tokens). One token
    per part of the mixture is added to each bucket, so no weight is ever 0.
    """
    chance = np.where(np.arange(LEVELS) > 0, 2.0 ** ((np.arange(LEVELS) - LEVELS + 1) / 2), 0)
    weights = np.full((BUCKETS, 3), 1 / 3)
    if len(cells):
        where, pair, word, n = cells.T
        parts = np.stack([chance[pair], chance[word], np.full(len(n), uniform)], axis=1)
        for _ in range(rounds):
            mixed = weights[where] * parts
            share = mixed / mixed.sum(axis=1, keepdims=True) * n[:, None]
            totals = np.ones((BUCKETS, 3))
            np.add.at(totals, where, share)
            weights = totals / totals.sum(axis=1, keepdims=True)
    return weights


def score_documents(docs: DataFrame, use: Column) -> DataFrame:
    """doc_id, use, n_tokens, n_known, train_tokens, base_score and score of every row.

    ``use`` says what each document serves for: ``LEARN`` counts, ``WEIGH``
    weights first and counts then, or ``TEST`` neither. Tokens are words with
    A-Z lower-cased and one end per text, so a null or blank text has one.
    ``base_score`` adds one to every count of a unigram model; scores are log10.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = staged(packets(docs, use), "model-texts")
    size = texts.agg(F.sum(F.length("texts"))).first()[0] or 0
    parts = max(1, -(-size // PART_BYTES))

    def add(table: pa.Table) -> pa.Table:
        return add_up(parts, table)

    total = staged(send_counts(texts, parts).groupBy("part").applyInArrow(
        add, "part long, packet long, learn binary, weigh binary, "
        "some_tokens long, some_words long, all_tokens long, all_words long"), "model-counts")
    sums = total.where(F.col("part") < parts).agg(*[F.sum(c).alias(c) for c in total.columns[4:]]).first()
    some_tokens, some_words, all_tokens, all_words = (x or 0 for x in sums)
    words: list[tx.PackedWords] = []

    def grams_of(left: pa.Table) -> Grams:
        if not words:
            words.append(tx.PackedWords(_hash, WORDS))
        return Grams(left.column("texts")[0].as_py(), words[0])

    def count_cells(left: pa.Table, right: pa.Table) -> pa.Table:
        _, context, pair, word = chances(grams_of(left), right, ("learn",), some_tokens)
        cells, n = np.unique((bucket(context) * LEVELS + level(pair)) * LEVELS + level(word), return_counts=True)
        return pa.table({"cell": cells, "n": n})

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        grams = grams_of(left)
        own, context, pair, word = chances(grams, right, ("learn", "weigh"), all_tokens)
        mix = weights[bucket(context)]
        log = np.log10(mix[:, 0] * pair + mix[:, 1] * word + mix[:, 2] / (all_words + 1))
        starts = np.cumsum([0, *grams.lengths[:-1]])
        return pa.table({
            "doc_id": grams.docs.column("doc_id"), "use": grams.docs.column("use"), "n_tokens": grams.lengths.astype(np.int64),
            "n_known": np.add.reduceat((own > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(np.log10((own + 1.0) / (all_tokens + all_words + 1)), starts),
            "score": np.add.reduceat(log, starts)})

    held = (texts.where("weigh").groupBy("packet").cogroup(total.join(texts.where("weigh").select("packet"), "packet", "left_semi").groupBy("packet"))
            .applyInArrow(count_cells, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")))
    # At most BUCKETS * LEVELS * LEVELS rows.
    cells = np.array([(r["cell"] // LEVELS // LEVELS, r["cell"] // LEVELS % LEVELS, r["cell"] % LEVELS, r["n"]) for r in held.collect()], np.int64)
    weights = learn_weights(cells, 1 / (some_words + 1))
    return (texts.groupBy("packet").cogroup(total.groupBy("packet"))
            .applyInArrow(score, f"doc_id {kind}, use int, n_tokens long, n_known long, base_score double, score double")
            .withColumn("train_tokens", F.lit(all_tokens).cast("long")))
