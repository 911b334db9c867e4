"""Alignment of two tokenizers' tokens over the same texts.

Both token sequences cover the same bytes. They are merged in lockstep: vectors
of pointers, one place for each document, stand at one token of A and one of B.
Each step links the two tokens under the pointers and moves on from the one that
ends first; where both end, the texts are cut. Documents that are through leave
the vectors. Long documents take several places, cut where both tokenizers end
a token, so that a step always has many to serve.

A is a byte-level tokenizer given as a rank file, B a SentencePiece model that
puts a space before each text. A therefore reads the text with a space as well.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapledger.llm import text as tx
from mapledger.llm.tables import BROADCAST_BYTES, staged

#: How the rank file's tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Stand for a word whose tokens depend on its neighbours, and for one that B alters.
OPEN, ALTERED = 2 ** 32 - 1, 2 ** 32 - 2
#: Tokens of A in one place of the vectors.
PLACE_TOKENS = 128
#: Bytes of text merged at a time, which takes many times as much memory, and rows read at a time.
MERGED_BYTES, READ_ROWS = 500_000, 1000


class Tokens:
    """Token ids and their lengths in bytes for texts, by both tokenizers.

    Both start a new token at a single space, so a text's tokens are those of
    its words in turn, and each word is tokenised when it is first met. Texts
    with other white space before a space are tokenised whole.
    """

    def __init__(self, ranks: str, pieces: str, limit: int = 100_000):
        import sentencepiece
        import tiktoken

        with open(ranks, "rb") as lines:
            table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._a = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self._a_bytes = {rank: token for token, rank in table.items()}
        self._b_bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode()
                         for i, p in enumerate(self._b.id_to_piece(list(range(self._b.get_piece_size()))))]
        self._a_lengths = np.array([len(self._a_bytes.get(i, b"")) for i in range(max(self._a_bytes) + 1)], np.uint32)
        self._b_lengths = np.array([len(t) for t in self._b_bytes], np.uint32)
        self._known_a: dict[bytes, bytes] = {}
        self._known_b: dict[bytes, bytes] = {}
        self._limit = limit

    def forget(self) -> None:
        self._known_a.clear()
        self._known_b.clear()

    def _encode_a(self, text: str) -> np.ndarray:
        ids = np.array(self._a.encode_ordinary(text), np.uint32)
        return np.stack([ids, self._a_lengths[ids]], axis=1)

    def _encode_b(self, text: str) -> np.ndarray | None:
        """Null if the tokens don't spell a space and the text."""
        ids = self._b.encode(text)
        if b"".join(map(self._b_bytes.__getitem__, ids)) != b" " + text.encode():
            return None
        found = np.array(ids, np.uint32)
        return np.stack([found, self._b_lengths[found]], axis=1)

    def learn(self, words: set[bytes], chunk: int = 2000) -> None:
        """Tokenise the words that aren't known yet, many at a time."""
        if len(self._known_a) > self._limit:
            self.forget()
        new = []
        for word in words - self._known_a.keys():
            if not word or word[-1:].isspace() or word[-1] > 127 and word.decode()[-1].isspace():
                self._known_a[word] = self._known_b[word] = np.array([OPEN, 0], "<u4").tobytes()
            else:
                new.append(word)
        for at in range(0, len(new), chunk):
            part = new[at:at + chunk]
            text = b" ".join(part).decode()
            ends = np.cumsum([len(w) + 1 for w in part])
            self._keep(self._known_a, part, ends, self._encode_a(" " + text))
            tokens = self._encode_b(text)
            if tokens is not None:
                self._keep(self._known_b, part, ends, tokens)
                continue
            for word in part:
                one = self._encode_b(word.decode())
                self._known_b[word] = (np.array([ALTERED, 0], "<u4") if one is None else one).tobytes()

    @staticmethod
    def _keep(known: dict[bytes, bytes], words: list[bytes], ends: np.ndarray, tokens: np.ndarray) -> None:
        cuts = 8 * (np.searchsorted(np.cumsum(tokens[:, 1]), ends) + 1)
        packed = tokens.astype("<u4").tobytes()
        for word, start, end in zip(words, [0, *cuts[:-1]], cuts, strict=True):
            known[word] = packed[start:end]

    def of(self, texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """(A, B) for each text, each with the columns id and length; both empty
        if there is no text or B alters it."""
        none = np.zeros((0, 2), np.uint32)
        split = [t.split(b" ") for t in texts]
        self.learn(set().union(*split))
        found = []
        for text, words in zip(texts, split, strict=True):
            a, b = (np.frombuffer(b"".join(map(known.__getitem__, words)), "<u4").reshape(-1, 2)
                    for known in (self._known_a, self._known_b))
            if (a[:, 0] == OPEN).any() and text:
                whole = text.decode()
                a, b = self._encode_a(" " + whole), self._encode_b(whole)
            found.append((none, none) if not text or b is None or (b[:, 0] == ALTERED).any() else (a, b))
        return found


@cache
def tokens_of(ranks: str, pieces: str) -> Tokens:
    """Loaded once by each worker."""
    return Tokens(ranks, pieces)


def merge(a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray, place: int = PLACE_TOKENS) -> tuple[np.ndarray, ...]:
    """Links (indices in A, indices in B) and flags of A's and B's tokens that end a group.

    ``a_ends`` and ``b_ends`` are the tokens' ends in all texts' joined bytes;
    ``starts`` has the index in A of each text's first token.
    """
    edges = np.unique(np.concatenate([starts, np.arange(0, len(a_ends), place), [len(a_ends)]]))[1:] - 1
    while True:  # Move edges inside a text on to where both end a token.
        apart = b_ends[np.searchsorted(b_ends, a_ends[edges])] != a_ends[edges]
        if not apart.any():
            break
        edges = np.unique(edges + apart)
    last = np.searchsorted(b_ends, a_ends[edges])
    a, b, end = np.concatenate([[0], edges[:-1] + 1]), np.concatenate([[0], last[:-1] + 1]), edges
    a_cut, b_cut = np.zeros(len(a_ends), bool), np.zeros(len(b_ends), bool)
    linked_a, linked_b = [], []
    while len(a):
        linked_a.append(a)
        linked_b.append(b)
        a_end, b_end = a_ends[a], b_ends[b]
        both = a_end == b_end
        a_cut[a[both]] = b_cut[b[both]] = True
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        under_way = a <= end
        if not under_way.all():
            a, b, end = a[under_way], b[under_way], end[under_way]
    return np.concatenate(linked_a), np.concatenate(linked_b), a_cut, b_cut


@cache
def _numerals(n: int) -> np.ndarray:
    """The bytes of each number below ``n``, with zeros and room for one more byte after them."""
    width = len(str(n)) + 1
    return np.array([str(i) for i in range(n)], f"S{width}").view(np.uint8).reshape(n, width)


def spell_groups(a_ids: np.ndarray, b_ids: np.ndarray, a_cut: np.ndarray, b_cut: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All groups as ``a,a|b,b;`` in a row, and where each group ends there."""
    a_last, b_last = np.flatnonzero(a_cut), np.flatnonzero(b_cut)
    a_group, b_group = np.cumsum(a_cut) - a_cut, np.cumsum(b_cut) - b_cut
    places = np.concatenate([np.arange(len(a_ids)) + np.concatenate([[0], b_last + 1])[a_group],
                             np.arange(len(b_ids)) + a_last[b_group] + 1])
    ids, marks = np.empty(len(places), np.int64), np.empty(len(places), np.uint8)
    ids[places] = np.concatenate([a_ids, b_ids])
    marks[places] = np.concatenate([np.where(a_cut, ord("|"), ord(",")), np.where(b_cut, ord(";"), ord(","))])
    spelled = _numerals(1 << int(ids.max()).bit_length())[ids]
    lengths = (spelled != 0).sum(axis=1)
    spelled[np.arange(len(ids)), lengths] = marks
    return spelled[spelled != 0].tobytes(), np.cumsum(lengths + 1)[places[len(a_ids):][b_cut]]


def _aligned(tokens: Tokens, texts: list[bytes]) -> dict[str, list]:
    found = tokens.of(texts)
    rows = {"n_a": [len(a) for a, _ in found], "n_b": [len(b) for _, b in found]}
    a, b = (np.concatenate(part) for part in zip(*found, strict=True))
    a_edges, b_edges = np.cumsum([0, *rows["n_a"]]), np.cumsum([0, *rows["n_b"]])
    if not len(a):
        return rows | {"n_groups": [0] * len(texts), "groups": [""] * len(texts), "links": [b""] * len(texts)}
    with_tokens = np.flatnonzero(np.diff(a_edges))
    linked_a, linked_b, a_cut, b_cut = merge(np.cumsum(a[:, 1], dtype=np.int64), np.cumsum(b[:, 1], dtype=np.int64), a_edges[with_tokens])
    groups = np.concatenate([[0], np.cumsum(a_cut)])
    # Both pointers move at a cut and one of them elsewhere, which gives each link its place.
    links = np.empty(len(linked_a), "<u8")
    links[linked_a + linked_b - groups[linked_a]] = a[linked_a, 0].astype(np.uint64) << np.uint64(32) | b[linked_b, 0]
    link_edges = a_edges + b_edges - groups[a_edges]
    text, ends = spell_groups(a[:, 0], b[:, 0], a_cut, b_cut)
    ends = np.concatenate([[0], ends])[groups[a_edges]]
    return rows | {"n_groups": np.diff(groups[a_edges]).tolist(),
                   "groups": [text[s:max(s, e - 1)].decode() for s, e in zip(ends, ends[1:], strict=False)],
                   "links": [links[s:e].tobytes() for s, e in zip(link_edges, link_edges[1:], strict=False)]}


def small_parts(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """The ids and texts of a batch, in parts of ``MERGED_BYTES`` at most; a longer text is a part of its own."""
    for at in range(0, batch.num_rows, READ_ROWS):
        rows = batch[at:at + READ_ROWS]
        texts, start = tx.texts(rows), 0
        while start < len(texts):
            end, size = start, 0
            while end < len(texts) and (end == start or size + len(texts[end]) <= MERGED_BYTES):
                size += len(texts[end])
                end += 1
            yield rows.column("doc_id")[start:end], texts[start:end]
            start = end


def align_documents(docs: DataFrame, ranks: str, pieces: str) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, groups and links for every row of ``docs``.

    ``groups`` spells the ids between two cuts as ``a1,a2|b1;a3|b2,b3``.
    ``links`` holds each pair of overlapping tokens, in order, as an unsigned
    64-bit number: A's id in the upper half, B's in the lower. Null and empty
    texts, and texts that B alters (unusual spaces or letters that it replaces),
    have no tokens: zeros and empty values. Other columns are ignored; repeated
    rows each get a result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tokens_of(ranks, pieces)
        for batch in batches:
            for ids, texts in small_parts(batch):
                yield pa.RecordBatch.from_pydict({"doc_id": ids} | _aligned(tokens, texts))
        tokens.forget()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_a long, n_b long, n_groups long, groups string, links binary")


def _links(rows: pa.Array) -> Iterator[np.ndarray]:
    """The links of each row, without copying them."""
    return (np.frombuffer(row.as_buffer(), "<u8") for row in rows)


def count_links(aligned: DataFrame) -> DataFrame:
    """(a, b, n, best) over all ``links``: n counts a pair of ids, and best tells
    if no other pair with the same b has more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                more, n = np.unique(np.concatenate([*_links(batch.column("links")[at:at + 2000])]), return_counts=True)
                pairs, place = np.unique(np.concatenate([pairs, more]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([counts, n]), len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"a": (pairs >> np.uint64(32)).astype(np.int64),
                                          "b": (pairs & np.uint64(OPEN)).astype(np.int64), "n": counts})

    # Rows of a few kilobytes keep the batches small, however long the texts are.
    part = 4096
    starts = F.sequence(F.lit(0), F.octet_length("links"), F.lit(part))
    short = aligned.select(F.explode(F.transform(starts, lambda s: F.substring("links", s + 1, F.lit(part)))).alias("links"))
    pairs = staged(short.mapInArrow(run, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n")), "link-counts")
    most = pairs.groupBy("b").agg(F.max("n").alias("_most"))
    return pairs.join(most, "b").select("a", "b", "n", (F.col("n") == F.col("_most")).alias("best"))


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Add n_links, n_best and count_sum, which say how usual a text's links are.

    ``n_best`` counts the links whose pair of ids is the most frequent one of
    its B id in all texts, ties included; ``count_sum`` adds up the pairs'
    counts. ``aligned`` should be staged. The table of counts has a row for each
    pair of ids that occurs; it goes to all tasks if it fits 64 MB, and is
    joined to each text's different pairs otherwise.
    """
    counts = staged(count_links(aligned), "link-weights")
    rows = aligned.withColumn("n_links", (F.octet_length("links") / 8).cast("long"))
    if counts.count() * 16 > BROADCAST_BYTES:
        return _weigh_by_join(rows, counts)
    table = counts.toArrow()
    pairs = np.array(table["a"], np.uint64) << np.uint64(32) | np.array(table["b"], np.uint64)
    order = np.argsort(pairs)
    shared = aligned.sparkSession.sparkContext.broadcast(
        (pairs[order], np.array(table["n"], np.int64)[order], np.array(table["best"], bool)[order]))

    def convert(batch: pa.RecordBatch) -> dict:
        known, counts, best = shared.value
        n_best, count_sum = [], []
        for links in _links(batch.column("links")):
            at = np.searchsorted(known, links)
            n_best.append(int(best[at].sum()))
            count_sum.append(int(counts[at].sum()))
        return {c: batch.column(c) for c in kept} | {"n_best": n_best, "count_sum": count_sum}

    kept = [c for c in rows.columns if c != "links"]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "links")
    return tx.map_batches(rows, convert, f"{fields}, n_best long, count_sum long")


def _weigh_by_join(rows: DataFrame, counts: DataFrame) -> DataFrame:
    def convert(batch: pa.RecordBatch) -> dict:
        found = [np.unique(links, return_counts=True) for links in _links(batch.column("links"))]
        pairs = np.concatenate([p for p, _ in found])
        return {"_row": np.repeat(np.array(batch.column("_row")), [len(p) for p, _ in found]),
                "a": (pairs >> np.uint64(32)).astype(np.int64), "b": (pairs & np.uint64(OPEN)).astype(np.int64),
                "_times": np.concatenate([n for _, n in found]).astype(np.int64)}

    numbered = staged(rows.withColumn("_row", F.monotonically_increasing_id()), "link-rows")
    sums = (tx.map_batches(numbered.select("_row", "links"), convert, "_row long, a long, b long, _times long")
            .join(counts, ["a", "b"]).groupBy("_row")
            .agg(F.sum(F.when(F.col("best"), F.col("_times")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("_times") * F.col("n")).alias("count_sum")))
    none = F.lit(0).cast("long")
    return numbered.join(sums, "_row", "left").select(
        *[c for c in rows.columns if c != "links"], F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"))
