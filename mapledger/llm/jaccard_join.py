"""Near copies: texts whose word n-grams have a Jaccard similarity over a limit.

Candidates come from PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient
Exact Set-Similarity Joins", 2006). Sets are taken in bands of nearly equal
size. For a band, the similarity bounds in how many elements two sets differ;
the domain of hashed n-grams is cut into partitions, and subsets of them are
enumerated so that two sets within that bound agree on one subset at least. No
similar pair is missed. Short parity sketches then rule out most candidates that
aren't similar, and the rest are compared element by element.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapledger.llm import text as tx
from mapledger.llm.tables import leave_one, small_side, staged, staged_briefly, text_key
from mapledger.operators.graph import connected_components

#: Each first-level partition is cut in ``PARTS``; signatures leave out ``SKIPPED`` of them.
PARTS, SKIPPED = 2, 1
#: Sets that are compared with each other at a time, by their sketches and by their texts.
SKETCHES, TEXTS = 1024, 256
#: About so many sets of a large group are compared with all its others at once.
PIVOTS = 16


def _mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hash(word: bytes) -> bytes:
    return xxhash.xxh3_64_intdigest(word).to_bytes(8, "little")


@cache
def word_hashes() -> tx.PackedWords:
    """Kept by each worker over all its tasks."""
    return tx.PackedWords(word_hash, limit=300_000)


def shingles(words: list[bytes], size: int, packed: tx.PackedWords) -> np.ndarray:
    """Sorted hashes of the distinct ``size``-word shingles.

    Fewer words make one shingle of them all; no words make none.
    """
    hashes = np.frombuffer(packed.join(words), "<u8")
    n = len(hashes) - size + 1
    if n < 1:
        hashes, n, size = hashes, min(1, len(hashes)), len(hashes)
    total = np.full(n, size, np.uint64)
    for i in range(size if n else 0):
        total = _mix(total * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n])
    return np.unique(total)


def bands(largest: int, percent: int) -> list[int]:
    """The largest size of each band, band 0 being empty, up to a band over ``largest``."""
    tops = [0]
    while tops[-1] <= largest:
        tops.append((tops[-1] + 1) * 100 // percent)
    return [*tops, (tops[-1] + 1) * 100 // percent]


def signatures(elements: np.ndarray, band: int, top: int, percent: int) -> np.ndarray:
    """The PartEnum signatures of a set in one band of sizes up to ``top``.

    Two sets of similarity ``percent`` differ in at most ``apart`` elements.
    With (SKIPPED + 1) * groups > apart, some group has at most SKIPPED parts
    that differ, so the sets agree on the rest of that group. With ``spare``
    more groups they agree in spare + 1 groups at least; a set with empty
    signatures in no more than ``spare`` groups leaves these out, as many
    unlike sets share them, and still agrees on one that isn't empty.
    """
    apart = 2 * top * (100 - percent) // (100 + percent)
    groups = apart // (SKIPPED + 1) + 1
    spare = groups * (100 - percent) // 80
    groups += spare
    # Sorted hashes make each part a stretch of the set; its sum stands for it.
    edges = (np.arange(1, groups * PARTS) * (2.0 ** 64 / (groups * PARTS))).astype(np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mix(elements), dtype=np.uint64)])
    cuts = np.concatenate([[0], np.searchsorted(elements, edges), [len(elements)]])
    parts, counts = np.diff(sums[cuts]).reshape(groups, PARTS), np.diff(cuts).reshape(groups, PARTS)
    found, filled = [], []
    for chosen in combinations(range(PARTS), PARTS - SKIPPED):
        name = np.arange(groups, dtype=np.uint64) * np.uint64(1 << PARTS) + np.uint64(sum(1 << c for c in chosen))
        total = _mix(name + np.uint64(band << 40))
        for c in chosen:
            total = _mix(total + parts[:, c])
        found.append(total)
        filled.append(counts[:, chosen].sum(axis=1) > 0)
    if (~np.array(filled)).any(axis=0).sum() <= spare:
        return np.concatenate(found)[np.concatenate(filled)]
    return np.concatenate(found)


def parity_sketch(elements: np.ndarray) -> bytes:
    """Two to four bits per element; each tells if an odd number of elements falls on it.

    Two sketches differ in no more bits than their sets differ in elements.
    """
    n_bits = max(64, 1 << (2 * len(elements)).bit_length())
    places = (elements & np.uint64(n_bits - 1)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=n_bits) & 1, bitorder="little").tobytes()


def sign_documents(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """doc_id, text_key, n_shingles, set_id, sketch and signatures of every document.

    Equal sets have equal set_id; it is null for empty ones.
    """
    def convert(batch: pa.RecordBatch) -> dict:
        packed = word_hashes()
        sets = [shingles(tx.words(t.lower()), size, packed) for t in tx.texts(batch)]
        tops = bands(max(map(len, sets)), percent)
        signed, ids = [], []
        for elements in sets:
            n = len(elements)
            if not n:
                signed.append(np.zeros(0, np.int64))
                ids.append(None)
                continue
            band = int(np.searchsorted(tops, n))
            signed.append(np.concatenate([signatures(elements, b, tops[b], percent) for b in (band, band + 1)]).view(np.int64))
            total = _mix(np.add.reduce(_mix(elements + np.uint64(n)), dtype=np.uint64)[None])
            ids.append(int(total.view(np.int64)[0]))
        ends = np.cumsum([0, *map(len, signed)])
        return {"doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"),
                "n_shingles": pa.array(map(len, sets), pa.int64()), "set_id": pa.array(ids, pa.int64()),
                "sketch": pa.array(map(parity_sketch, sets), pa.binary()),
                "signatures": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(signed)))}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return tx.map_batches(docs.select("doc_id", text_key().alias("text_key"), "text"), convert,
                          f"doc_id {kind}, text_key long, n_shingles long, set_id long, sketch binary, signatures array<long>")


def first_linked(linked: np.ndarray) -> np.ndarray:
    """For each row of a link matrix the first one it reaches, over any number of links."""
    first = np.arange(len(linked))
    while True:
        lower = np.minimum(first, np.where(linked, first[None, :], len(linked)).min(axis=1))
        if (lower == first).all():
            return first
        first = lower


def maybe_similar_rows(sketches: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Like ``similar_rows``, but with links between all sets whose sketches allow it."""
    words = [np.frombuffer(s, np.uint64) for s in sketches]
    least = min(map(len, words))
    # A longer sketch, folded, is the shorter one of the same set.
    folded = np.array([np.bitwise_xor.reduce(w.reshape(-1, least), axis=0) for w in words])
    apart = np.array([np.bitwise_count(folded ^ row).sum(axis=1, dtype=np.int32) for row in folded])
    return first_linked((100 + percent) * apart <= (100 - percent) * (sizes[:, None] + sizes[None, :]))


def similar_rows(sets: list[np.ndarray], percent: int, columns: int = 1 << 15) -> np.ndarray:
    """For each set the first one that it is linked with, over any number of links."""
    n = len(sets)
    elements, counts = np.unique(np.concatenate(sets), return_counts=True)
    shared = elements[counts > 1]
    common = np.zeros((n, n), np.float32)
    for at in range(0, len(shared), columns):
        part = shared[at:at + columns]
        there = np.zeros((n, len(part)), np.float32)
        for row, own in enumerate(sets):
            place = np.searchsorted(part, own)
            place[place == len(part)] = 0
            there[row, place[part[place] == own]] = 1
        common += there @ there.T
    sizes = np.array([len(s) for s in sets])
    return first_linked(100 * common >= percent * (sizes[:, None] + sizes[None, :] - common))


def pairs_of_blocks(candidates: DataFrame) -> DataFrame:
    """Deal the sets of each hub so that any two meet in one group of (hub, low, high).

    Such a group holds two blocks of about ``SKETCHES`` sets, however many share the hub.
    """
    blocks = (candidates.groupBy("hub").count().where("count > 1")
              .select("hub", F.ceil(F.col("count") / SKETCHES).cast("int").alias("n_blocks")))
    own = F.pmod(F.xxhash64("set_id"), F.col("n_blocks")).cast("int")
    return (candidates.join(blocks, "hub").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
            .select("hub", "set_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))


def split_large_hubs(candidates: DataFrame, met: DataFrame) -> DataFrame:
    """Candidates whose hubs with many sets are parted by signature.

    Sets with one hub share a signature with it, but few do so with each other.
    In a large group only those that share one are to meet. ``met`` has
    (signature, hub, set_id) of all signatures that several sets share.
    """
    large = staged(candidates.groupBy("hub").count().where(F.col("count") > SKETCHES).select("hub"), "near-large")
    if large.isEmpty():
        return candidates
    parted = met.join(small_side(large), "hub").select(F.xxhash64("hub", "signature").alias("hub"), "set_id")
    return staged(candidates.join(small_side(large), "hub", "left_anti").union(parted), "near-parted")


def narrow_candidates(candidates: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """(hub, set_id) of the candidates that may be similar by their sketches.

    Sets that may be similar share a hub again: the first one of those they are
    connected with. ``sketches`` has one row (set_id, n_shingles, sketch) per set.
    """
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("set_id")
        ids = np.array(table.column("set_id"))
        first = maybe_similar_rows(table.column("sketch").to_pylist(), np.array(table.column("n_shingles")), percent)
        met = np.bincount(first, minlength=len(first))[first] > 1
        return pa.table({"hub": ids[first[met]], "set_id": ids[met]})

    return (pairs_of_blocks(candidates).join(sketches, "set_id").groupBy("hub", "low", "high")
            .applyInArrow(compare, "hub long, set_id long").distinct())


def compare_groups(dealt: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(src, dst) links that connect the similar sets within each (hub, block) of ``dealt``."""
    def compare(table: pa.Table) -> pa.Table:
        packed = word_hashes()
        ids = np.array(table.column("set_id"))
        order = np.argsort(ids)
        words = table.column("text").cast(pa.binary()).to_pylist()
        first = similar_rows([shingles(tx.words(words[i].lower()), size, packed) for i in order], percent)
        linked = first != np.arange(len(first))
        return pa.table({"src": ids[order][linked], "dst": ids[order][first[linked]]})

    return dealt.join(texts, "set_id").groupBy("hub", "block").applyInArrow(compare, "src long, dst long")


def components(links: DataFrame) -> DataFrame:
    """(set_id, component) of the sets that have links."""
    ends = links.select(F.col("src").alias("vertex")).union(links.select("dst"))
    return staged(connected_components(ends, links).withColumnRenamed("vertex", "set_id"), "near-components")


def compare_candidates(candidates: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(src, dst) links that connect the similar sets among the candidates.

    ``candidates`` has (hub, set_id): a set that may be similar to others is in a
    row with one of them. Sets that such rows connect form a group. A group of
    more than ``TEXTS`` sets is dealt to blocks, each of which also gets a few
    sets of the others, the pivots. Most near copies are connected through these.
    Sets that aren't connected with most of their group by then are compared
    with every block. No pair is written, and no text is copied for pairs that
    are connected anyway.
    """
    blocks = F.ceil(F.col("n") / TEXTS).cast("int")
    grouped = components(candidates.select(F.col("hub").alias("src"), F.col("set_id").alias("dst"))).withColumnRenamed("component", "hub")
    groups = grouped.groupBy("hub").agg(F.count("*").alias("n")).where("n > 1").withColumn("blocks", blocks)
    dealt = staged(grouped.join(groups, "hub").withColumn("own", F.pmod(F.xxhash64("set_id"), "blocks").cast("int")), "near-dealt")

    def meet(rows: DataFrame, everywhere: Column) -> DataFrame:
        """Each set goes to its own block, and to all blocks where ``everywhere`` holds."""
        places = F.when(everywhere, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("own"))
        return rows.select("hub", "set_id", F.explode(places).alias("block"))

    pivot = F.pmod(F.xxhash64("set_id", F.lit("pivot")), F.ceil(F.col("n") / PIVOTS)) == 0
    links = staged(compare_groups(meet(dealt, pivot), texts, size, percent), "near-links")
    large = dealt.where("blocks > 1")
    if large.isEmpty():
        return links
    known = large.join(small_side(components(links), 32), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    parts = known.groupBy("hub", "component").agg(F.count("*").alias("size"))
    main = parts.groupBy("hub").agg(F.max_by("component", F.struct("size", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    apart = meet(known.join(main, "hub"), F.col("component") != F.col("main"))
    return staged(links.union(compare_groups(apart, texts, size, percent)), "near-further-links")


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, text_key, n_shingles, component_id, group_size and kept for every row.

    Texts are lower-cased (A-Z) and linked if the Jaccard similarity of their
    ``size``-word shingles is at least ``percent`` in a hundred. component_id is
    the smallest doc_id that links reach; its row is the one that is kept. Null
    and blank texts have no shingles and stand alone; repeated rows are linked
    with each other.
    """
    with staged_briefly(sign_documents(docs, size, percent), "near-signatures") as sets:
        signed = staged(sets.drop("signatures", "sketch"), "near-sets")
        one = sets.where("set_id is not null").select("set_id", F.explode("signatures").alias("signature"))
        # Both sides of the join read one shuffle of the signatures.
        dealt = one.repartition("signature")
        shared = dealt.groupBy("signature").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last")).where("hub < last")
        met = staged(dealt.join(shared.drop("last"), "signature").select("signature", "hub", "set_id").distinct(), "near-buckets")
        candidates = split_large_hubs(staged(met.select("hub", "set_id").distinct(), "near-candidates"), met)
        sketches = sets.join(candidates.select("set_id").distinct(), "set_id", "left_semi").dropDuplicates(["set_id"])
        candidates = staged(narrow_candidates(
            candidates, staged(sketches.select("set_id", "n_shingles", "sketch"), "near-sketches"), percent), "near-narrowed")
    member = signed.join(small_side(candidates.select("set_id").distinct(), 32), "set_id", "left_semi")
    chosen = staged(member.groupBy("set_id").agg(F.min(F.struct("doc_id", "text_key")).alias("one"))
                    .select("set_id", F.col("one.doc_id").alias("_id"), F.col("one.text_key").alias("_key")), "near-chosen")
    texts = (docs.select("doc_id", "text").join(small_side(chosen), F.col("doc_id").eqNullSafe(F.col("_id")) & (text_key() == F.col("_key")))
             .select("set_id", "text").dropDuplicates(["set_id"]))
    groups = components(compare_candidates(candidates, staged(texts, "near-texts"), size, percent))
    alone = signed.where("set_id is null").select(
        "doc_id", "text_key", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    labelled = (signed.where("set_id is not null").join(small_side(groups, 32), "set_id", "left")
                .withColumn("_group", F.coalesce("component", "set_id")))
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    least = staged(labelled.groupBy("_group").agg(F.min("doc_id").alias("_least"), F.min(first).alias("_one"), F.count("*").alias("_n"))
                   .where("_n > 1"), "near-least")
    return labelled.join(small_side(least), "_group", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("_least", "doc_id").alias("component_id"),
        F.coalesce("_n", F.lit(1)).cast("long").alias("group_size"),
        (F.col("_n").isNull() | first.eqNullSafe(F.col("_one"))).alias("kept")).unionByName(alone)


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near copies, with all its columns.

    The smallest doc_id of a group stays.
    """
    grouped = staged(near_copies(docs, size, percent).where("group_size > 1"), "near-groups")
    repeated = grouped.where("kept").groupBy("doc_id", "text_key").count().where("count > 1")
    return leave_one(docs, grouped.where("not kept"), staged(repeated, "near-repeated"))
