"""Language identification with rank-order n-gram profiles.

A language's profile is the ranking of its most frequent character n-grams. A
document gets the language whose profile its own ranking is least out of place
with (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994). N-grams
are counted in a fixed table of hash cells, which bounds memory for any script.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapledger.llm import text as tx
from mapledger.llm.tables import text_key

CELLS = 1 << 16
RANKS = 300
#: Whether each code point is a letter; number signs such as ½ are none.
IS_LETTER = np.fromiter((c.isalpha() for c in map(chr, range(sys.maxunicode + 1))), bool, sys.maxunicode + 1)
MARK = np.uint32(ord("_"))
UNKNOWN = "und"


def _mix(values: np.ndarray) -> np.ndarray:
    values = values * np.uint32(0x9E3779B1)
    return values ^ (values >> np.uint32(15))


def cells_of(text: bytes) -> np.ndarray:
    """Hash cells of the 1- to 3-grams of all runs of letters, their ends marked with ``_``."""
    chars = np.frombuffer(f"_{text.decode('utf-8', 'replace').lower()}_".encode("utf-32-le"), np.uint32)
    letter = IS_LETTER[chars]
    # Of whatever stands between two runs of letters, one mark stays.
    stays = letter.copy()
    stays[1:] |= letter[:-1]
    stays[0] = True
    letter = letter[stays]
    chars = np.where(letter, chars[stays], MARK)
    one = _mix(chars)
    two = _mix(one[:-1] + chars[1:])
    three = _mix(two[:-1] + chars[2:])
    # Runs share the mark between them; no n-gram may reach across it.
    return (np.concatenate([one[letter], two, three[letter[1:-1]]]) % np.uint32(CELLS)).astype(np.uint16)


def ranking(counts: np.ndarray, ranks: int = RANKS) -> np.ndarray:
    """The most frequent cells, most frequent first; the smaller cell wins ties."""
    there = np.flatnonzero(counts != 0)
    order = counts[there].astype(np.int64) * CELLS + (CELLS - 1 - there)
    if len(order) > ranks:
        top = np.argpartition(-order, ranks)[:ranks]
        there, order = there[top], order[top]
    return there[np.argsort(-order)]


def count_cells(labelled: DataFrame) -> DataFrame:
    """(lang, cell, n) over all rows of (text, lang)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {}
        for batch in batches:
            for text, lang in zip(tx.texts(batch), batch.column("lang").to_pylist(), strict=True):
                if lang not in counts:
                    counts[lang] = np.zeros(CELLS, np.int64)
                counts[lang] += np.bincount(cells_of(text), minlength=CELLS)
        for lang, n in counts.items():
            there = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(there), pa.string()), "cell": pa.array(there, pa.int32()), "n": n[there]})

    return labelled.select("text", "lang").mapInArrow(run, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))


def learn_profiles(labelled: DataFrame, ranks: int = RANKS) -> dict[str, list[int]]:
    """The ranking of each language in (text, lang); rows without lang are left out.

    The result has ``ranks`` numbers for each language, whatever the input's size.
    """
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "cell")
    top = (count_cells(labelled.where(F.col("lang").isNotNull())).withColumn("rank", F.row_number().over(best))
           .where(F.col("rank") <= ranks).orderBy("lang", "rank").collect())
    profiles: dict[str, list[int]] = {}
    for row in top:
        profiles.setdefault(row["lang"], []).append(row["cell"])
    return profiles


def identify(docs: DataFrame, profiles: dict[str, list[int]], carry: dict[str, Column] | None = None) -> DataFrame:
    """doc_id, text_key, ``carry``, lang_pred and score for every document.

    ``score`` is 1 for a ranking equal to the profile and 0 for one that shares
    nothing with it. Texts without a letter, and all texts if there are no
    profiles, get ``und`` and 0. Equal distances go to the first name.
    """
    names = sorted(profiles)
    places = np.full((len(names), CELLS), RANKS, np.int32)
    for row, name in enumerate(names):
        places[row, profiles[name]] = np.arange(len(profiles[name]))

    def predict(text: bytes) -> tuple[str, float]:
        cells = cells_of(text)
        if not len(cells) or not names:
            return UNKNOWN, 0.0
        top = ranking(np.bincount(cells, minlength=CELLS))
        found = places[:, top]
        apart = np.where(found < RANKS, np.abs(found - np.arange(len(top))), RANKS).sum(axis=1)
        best = int(apart.argmin())
        return names[best], 1.0 - float(apart[best]) / (RANKS * len(top))

    def convert(batch: pa.RecordBatch) -> dict:
        found = [predict(t) for t in tx.texts(batch)]
        return {c: batch.column(c) for c in batch.schema.names if c != "text"} | {
            "lang_pred": pa.array([f[0] for f in found], pa.string()), "score": pa.array([f[1] for f in found], pa.float64())}

    rows = docs.select("doc_id", text_key().alias("text_key"), *[c.alias(n) for n, c in (carry or {}).items()], "text")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return tx.map_batches(rows, convert, f"{fields}, lang_pred string, score double")
