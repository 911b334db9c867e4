"""Packing of tokenised documents into sequences of a fixed length.

Pieces of documents are counted by length. A linear program over this histogram
chooses how often to use each configuration (a multiset of lengths that fits
into one sequence) so that all long pieces are covered by the fewest sequences.
It is solved by multiplicative weights: lengths that are covered too little gain
weight, and a knapsack dynamic program finds the configuration of most weight.
The solution is rounded to whole sequences. What remains and the short pieces go
by best fit, the longest first, into the gaps and into new sequences. The
histogram has at most one row per length, so it is small whatever the number of
documents.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapledger.llm import text as tx
from mapledger.llm.tables import running_total, staged

#: Lengths over these shares of a sequence go to the linear program, the first
#: share that leaves no needless room being used. With the last, best fit is alone.
SHARES = (1 / 3, 1 / 8, 1 / 16, 1)
END = 1
#: A word that stands between words, to tell their ids apart again: a control
#: character has an id of its own.
MARK = "\x01"
#: Letters that are lower-cased one by one and have no other normal form.
PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")


class WordTokens(tx.PackedWords):
    """Token ids, packed as little-endian unsigned 32-bit numbers, by word.

    White space always separates this tokenizer's tokens and none of them holds
    any, so a text's ids are those of its words in turn.
    """

    def __init__(self, path: str, limit: int = 700_000):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        super().__init__(self._one, limit)
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._mark = int(self._ids([MARK])[0][0])
        self._ends = {"": b""} | {end: self._ids([end])[0].tobytes() for end in ".,"}
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._spelling = {code: spell(chr(code))[0][0] for code in range(0xDF, 0x100)}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _one(self, word: bytes) -> bytes:
        return self._ids([word.decode("utf-8", "replace")])[0].tobytes()

    def learn(self, words: set[bytes], chunk: int = 2000) -> None:
        """Tokenise the words that aren't known yet, many at a time.

        The tokenizer takes a run of letters as one piece, and a stop or comma
        after it as another. Such words go straight to its model, in lower case
        and in its spelling of bytes; all others go through all its steps.
        """
        if len(self) > self._limit:
            used = {w: self[w] for w in words if w in self}
            self.clear()
            self.update(used)
        others = []
        for word in words - self.keys():
            text = word.decode("utf-8", "replace")
            if plain := PLAIN.fullmatch(text):
                letters = plain[1].lower()
                key = letters.encode()
                if key not in self:
                    found = self._model.tokenize(letters.translate(self._spelling))
                    self[key] = np.array([t.id for t in found], "<u4").tobytes()
                self[word] = self[key] + self._ends[plain[2]]
            elif MARK not in text:
                others.append((word, text))
        parts = [others[i:i + chunk] for i in range(0, len(others), chunk)]
        joined = self._ids([f" {MARK} ".join(text for _, text in part) for part in parts])
        for part, ids in zip(parts, joined, strict=True):
            packed, ends = ids.tobytes(), 4 * np.flatnonzero(ids == self._mark)
            for (word, _), start, end in zip(part, [0, *(ends + 4)], [*ends, len(packed)], strict=True):
                self[word] = packed[start:end]


@cache
def word_tokens(path: str) -> WordTokens:
    """Kept by each worker over all its tasks, with the words it has met."""
    return WordTokens(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of each document's pieces.

    A document is its text's ids and one end token; null counts as empty. It is
    cut only if it is longer than ``capacity``.
    """
    def convert(batch: pa.RecordBatch) -> dict:
        known = word_tokens(tokenizer)
        ids, texts, rows = batch.column("doc_id").to_pylist(), tx.texts(batch), []
        for first in range(0, len(texts), 1000):
            split = [tx.words(t) for t in texts[first:first + 1000]]
            known.learn(set().union(*split))
            for doc_id, words in zip(ids[first:], split, strict=False):
                packed = b"".join(map(known.__getitem__, words)) + END.to_bytes(4, "little")
                rows += [(doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part))
                         for piece, at in enumerate(range(0, len(packed), 4 * capacity))
                         for part in (packed[at:at + 4 * capacity],)]
        names = ("doc_id", "piece", "start", "length", "ids_crc32")
        kinds = (batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64())
        return {n: pa.array(v, k) for n, k, v in zip(names, kinds, zip(*rows, strict=True), strict=True)}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return tx.map_batches(docs.select("doc_id", "text"), convert,
                          f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_configuration(sizes: np.ndarray, values: np.ndarray, capacity: int) -> Counter:
    """The multiset of sizes of most value that fits, by dynamic programming."""
    best, chosen = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if n := fitting[room]:
            totals = best[room - sizes[:n]] + values[:n]
            top = int(totals.argmax())
            if totals[top] > best[room]:
                best[room], chosen[room] = totals[top], top
    found, room = Counter(), capacity
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            found[int(sizes[chosen[room]])] += 1
            room -= int(sizes[chosen[room]])
    return found


def fractional_plan(counts: dict[int, int], capacity: int, step: float = 0.25, steepness: float = 2.0,
                    rounds: int = 2000) -> list[tuple[Counter, float]]:
    """Configurations and how often to use each, as a fraction, to cover all counts.

    A size's weight falls exponentially with the share of its pieces that is
    covered. Ends when every size is covered, or after ``rounds`` steps. What is
    covered more than once is then taken back from all configurations alike.
    """
    sizes = np.array(sorted(counts))
    need = np.array([counts[s] for s in sizes], float)
    row = {int(s): i for i, s in enumerate(sizes)}
    covered, used = np.zeros(len(sizes)), defaultdict(float)
    for _ in range(rounds):
        if covered.min() >= 1:
            break
        # Weights sum up to more for larger pieces, which are harder to place.
        weights = np.exp(-steepness * covered) * sizes
        found = best_configuration(sizes, weights, capacity)
        at = np.array([row[s] for s in found])
        each = np.array(list(found.values()), float)
        times = float(np.min(need[at] / each)) * step
        used[tuple(sorted(found.items()))] += times
        covered[at] += each * times / need[at]
    share = float(sizes @ need) / float(sizes @ (covered * need))
    return [(Counter(dict(c)), times * share) for c, times in used.items()]


def best_fit(counts: dict[int, int], capacity: int, gaps: Iterable[tuple[int, int, int]] = (),
             sequences: int = 0) -> list[tuple[int, int, int, int]]:
    """(size, first sequence, sequences, pieces in each), the largest pieces first.

    Each piece goes where it leaves the least room. ``gaps`` has (room, first
    sequence, sequences) of what is open; new sequences count from ``sequences``.
    Sequences with the same room are filled together.
    """
    plan, rooms, spans = [], [], defaultdict(list)

    def leave(room: int, first: int, count: int) -> None:
        if room and count:
            if not spans[room]:
                insort(rooms, room)
            spans[room].append((first, count))

    for gap in gaps:
        leave(*gap)
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            at = bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms[at]
                first, count = spans[room].pop()
                if not spans[room]:
                    del rooms[at]
            else:
                room, first, count = capacity, sequences, -(-left // (capacity // size))
                sequences += count
            each = min(room // size, left)
            used = min(count, left // each)
            plan.append((size, first, used, each))
            left -= used * each
            leave(room - size * each, first, used)
            leave(room, first + used, count - used)
    return plan


def group_lengths(counts: dict[int, int], groups: int) -> dict[int, list[tuple[int, int]]]:
    """(length, pieces) by group, the longest first; a group is named by its longest.

    Groups hold about as many pieces each.
    """
    most, found, held = sum(counts.values()) / groups, {}, math.inf
    for length in sorted(counts, reverse=True):
        if held >= most:
            name, held = length, 0
            found[name] = []
        found[name].append((length, counts[length]))
        held += counts[length]
    return found


def take(lengths: list[tuple[int, int]], pieces: int) -> list[tuple[int, int]]:
    """Remove so many pieces, the longest first, from a list of (length, pieces)."""
    taken = []
    while pieces:
        length, count = lengths.pop(0)
        used = min(count, pieces)
        taken.append((length, used))
        pieces -= used
        if used < count:
            lengths.insert(0, (length, count - used))
    return taken


def plan_from(counts: dict[int, int], capacity: int, share: float, groups: int = 48) -> list[tuple[int, int, int, int]]:
    """(length, first sequence, sequences, pieces in each) to hold ``counts`` pieces.

    The linear program places lengths of ``share`` of the capacity or more. It
    takes them in groups, each as its longest, and leaves as much room in every
    sequence as the shorter pieces need on average. Its fractions are rounded so
    that their sum is kept, and each configuration is used as long as there are
    pieces for it. Best fit places what is left, by exact lengths.
    """
    left = Counter(counts)
    full = left.pop(capacity, 0)
    plan, gaps, sequences = [(capacity, 0, full, 1)] if full else [], [], full
    long = {n: c for n, c in left.items() if n >= share * capacity}
    room = capacity * sum(n * c for n, c in long.items()) // max(1, sum(n * c for n, c in left.items()))
    large = group_lengths({n: c for n, c in long.items() if n <= room}, groups)
    wanted = fractional_plan({name: sum(c for _, c in part) for name, part in large.items()}, room) if large else []
    total = 0.0
    for configuration, times in sorted(wanted, key=lambda c: (-c[1], sorted(c[0].items()))):
        repeat = min([int(total + times) - int(total), *(sum(c for _, c in large[g]) // n for g, n in configuration.items())])
        total += times
        if not repeat:
            continue
        places = [take(large[g], repeat) for g, n in configuration.items() for _ in range(n)]
        while places[0]:
            # The next sequences whose pieces have the same lengths.
            alike = min(p[0][1] for p in places)
            own = Counter(p[0][0] for p in places)
            plan += [(length, sequences, alike, n) for length, n in own.items()]
            left.subtract({length: n * alike for length, n in own.items()})
            gaps.append((capacity - sum(length * n for length, n in own.items()), sequences, alike))
            sequences += alike
            for p in places:
                take(p, alike)
    return plan + best_fit(+left, capacity, gaps, sequences)


def plan_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """The plan, as of ``plan_from``, that needs the fewest sequences.

    No plan needs fewer than the pieces' tokens fill, so the first that needs no
    more is taken.
    """
    def needed(plan: list[tuple[int, int, int, int]]) -> int:
        return max((first + sequences for _, first, sequences, _ in plan), default=0)

    least, best = -(-sum(n * c for n, c in counts.items()) // capacity), None
    for share in SHARES:
        plan = plan_from(counts, capacity, share)
        if best is None or needed(plan) < needed(best):
            best = plan
        if needed(best) <= least:
            break
    return best


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """Each piece of every document with its place in a sequence.

    Adds sequence_id and offset to the columns of ``token_pieces``; the pieces
    of a sequence follow each other from offset 0 without gaps. Rows that
    repeat a doc_id are packed as documents of their own.
    """
    pieces = staged(token_pieces(docs, tokenizer, capacity)
                    .withColumn("_hash", F.xxhash64("doc_id", "piece", "ids_crc32")), "packing-pieces")
    uses = plan_lengths({r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}, capacity)
    plan = defaultdict(list)
    for length, first, sequences, each in uses:
        plan[length].append((first, sequences, each))
    starts, firsts, eachs = [], [], []
    for length, uses in sorted(plan.items()):
        rank = length << 48
        for first, sequences, each in uses:
            starts.append(rank)
            firsts.append(first)
            eachs.append(each)
            rank += sequences * each
    table = [np.array(x, np.int64) for x in (starts, firsts, eachs)]
    numbered = running_total(pieces.withColumn("_size", F.col("length").cast("int")), ["_size"], "_hash", ["doc_id", "piece", "start", "length", "ids_crc32"], F.lit(1), "_rank")

    def place(batch: pa.RecordBatch) -> dict:
        start, first, each = table
        rank = (batch.column("_size").to_numpy().astype(np.int64) << 48) + batch.column("_rank").to_numpy()
        use = np.searchsorted(start, rank, side="right") - 1
        within = rank - start[use]
        return {c: batch.column(c) for c in kept} | {"sequence_id": first[use] + within // each[use], "_rank": batch.column("_rank")}

    kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
    fields = ", ".join(f"{c} {pieces.schema[c].dataType.simpleString()}" for c in kept)
    order = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "_rank", "doc_id", "piece")
             .rowsBetween(Window.unboundedPreceding, -1))
    return (tx.map_batches(numbered.select(*kept, "_size", "_rank"), place, f"{fields}, sequence_id long, _rank long")
            .withColumn("offset", F.coalesce(F.sum("length").over(order), F.lit(0))).drop("_rank"))
