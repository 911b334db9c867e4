"""Secrets in texts: known patterns, and strings that look random.

Long strings of letters and digits are put to a battery of randomness tests
over the alphabet of their inferred encoding: a chi-squared test of uniform
symbols, a runs test and a test of serial correlation. A key passes as random;
a name, a path or a word with digits doesn't. The false-discovery rate of
calling a string "not random" is controlled by length band, as the tests see
less in short strings.

Strings of letters alone are tested if capitals and small letters mix as they
don't in joined words. Out of reach remain, unless a known pattern matches:
random keys of digits alone, of letters of one case alone, and of letters that
happen to mix like words (about one in seven of 20 letters, one in fifty of 32);
and keys of fewer than 20 characters.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapledger.llm.tables import staged, text_key
from mapledger.llm.text import map_batches

#: Kind, pattern, group that holds the secret, and its least length.
PATTERNS = (
    ("assign", re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
)
RANDOM = "random"
KINDS = (*(kind for kind, *_ in PATTERNS), RANDOM)
#: Strings that may be encoded random bytes. "=" only pads their end: in
#: "name=value" each side is a string of its own.
ENCODED = re.compile(r"[A-Za-z0-9+/_-]{18,}(?:={1,6}(?![A-Za-z0-9+/_=-]))?")
#: Their least length with padding; shorter ones tell the tests too little.
ENCODED_LEAST = 20
ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
)
#: What joined words rarely have: a small letter between capitals, and capitals in a row.
LONE_SMALL, CAPITALS = re.compile("[A-Z][a-z](?=[A-Z])"), re.compile("[A-Z]{2,}")
#: Steps of -ln(p) in which p-values are counted, and the last step.
STEP, STEPS = 0.05, 1000
SPAN = "array<struct<start:int,end:int,kind:int,band:int,step:int>>"


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of each pattern's matches that are long enough."""
    spans = []
    for kind, (_, pattern, group, least) in enumerate(PATTERNS):
        spans += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return spans


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def mixes_cases(string: str) -> bool:
    """Whether capitals and small letters alternate unlike those of joined words."""
    lone = len(LONE_SMALL.findall(string))
    return lone > 0 and lone + len(CAPITALS.findall(string)) >= 3


def randomness(string: str) -> float | None:
    """p-value of "drawn at random from its encoding's alphabet".

    None if the string has no letter, or no digit and the capitals of words: it
    is a number or a name.
    """
    body = string.rstrip("=")
    symbols = set(body)
    if not any(c.isalpha() for c in symbols) or not (any(c.isdigit() for c in symbols) or mixes_cases(body)):
        return None
    alphabet = next((a for a in ALPHABETS if symbols <= set(a)), "".join(sorted(set(ALPHABETS[-1] + ALPHABETS[-2]))))
    n, size = len(body), len(alphabet)
    values = [alphabet.index(c) for c in body]
    expected = n / size
    chi = sum((values.count(v) - expected) ** 2 / expected for v in set(values)) + (size - len(symbols)) * expected
    free = size - 1
    # Wilson and Hilferty's normal form of the chi-squared distribution, upper tail.
    uniform = 0.5 * math.erfc(((chi / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free)) / math.sqrt(2))
    high = [v >= size / 2 for v in values]
    up = sum(high)
    if 0 < up < n:
        runs = 1 + sum(a != b for a, b in zip(high, high[1:], strict=False))
        mean = 1 + 2 * up * (n - up) / n
        spread = (mean - 1) * (mean - 2) / (n - 1)
        runs_p = _two_sided((runs - mean) / math.sqrt(spread)) if spread > 0 else 1.0
    else:
        runs_p = 2.0 ** (1 - n)
    centre = sum(values) / n
    variance = sum((v - centre) ** 2 for v in values)
    serial = sum((a - centre) * (b - centre) for a, b in zip(values, values[1:], strict=False)) / variance if variance else 1.0
    serial_p = _two_sided(serial * math.sqrt(n))
    # Fisher's combination of three tests: chi-squared with six degrees of freedom.
    half = -sum(math.log(max(p, 1e-300)) for p in (uniform, runs_p, serial_p))
    return math.exp(-half) * (1 + half + half * half / 2)


def spans_of(text: str) -> list[dict]:
    """Known secrets of a text, and its other encoded strings with their step."""
    known = known_secrets(text)
    spans = [{"start": s, "end": e, "kind": k, "band": None, "step": None} for s, e, k in known]
    for m in ENCODED.finditer(text):
        start, end = m.span()
        if end - start < ENCODED_LEAST:
            continue
        if not any(s < end and start < e for s, e, _ in known) and (p := randomness(m[0])) is not None:
            step = min(STEPS, int(-math.log(max(p, 1e-300)) / STEP))
            spans.append({"start": start, "end": end, "kind": len(PATTERNS), "band": (end - start).bit_length(), "step": step})
    return sorted(spans, key=lambda s: (s["start"], s["kind"]))


def dismissal_steps(counts: dict[int, dict[int, int]], rate: float) -> Iterator[tuple[int, int]]:
    """For each length band, the first step from which strings aren't random.

    Benjamini and Hochberg's procedure over the counted p-values of a band.
    """
    for band, steps in sorted(counts.items()):
        total, seen, first = sum(steps.values()), 0, STEPS + 1
        for step in sorted(steps, reverse=True):
            seen += steps[step]
            if math.exp(-step * STEP) <= rate * seen / total:
                first = step
        yield band, first


def find_secrets(docs: DataFrame, rate: float = 0.05) -> DataFrame:
    """doc_id, text_key and ``spans`` (start, end, kind) of every document.

    Positions are code points, the end exclusive; ``kind`` indexes ``KINDS``.
    A null or empty text has no spans. At most a share ``rate`` of the strings
    dismissed as not random are expected to be random after all.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def convert(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"), "spans": pa.array(
            [spans_of(t) if t else [] for t in batch.column("text").to_pylist()],
            pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "end", "kind", "band", "step")])))}

    found = staged(map_batches(docs.select("doc_id", text_key().alias("text_key"), "text"), convert,
                               f"doc_id {kind}, text_key long, spans {SPAN}"), "secrets")
    counts: dict[int, dict[int, int]] = {}
    # One row per length band and step: at most 32 * STEPS rows.
    for row in (found.select(F.explode("spans").alias("s")).where("s.band is not null")
                .groupBy("s.band", "s.step").count().collect()):
        counts.setdefault(row["band"], {})[row["step"]] = row["count"]
    keep = F.expr("filter(spans, s -> s.band is null)")
    if counts:
        firsts = ", ".join(f"{band}, {first}" for band, first in dismissal_steps(counts, rate))
        keep = F.expr(f"filter(spans, s -> s.band is null or s.step < map({firsts})[s.band])")
    return found.withColumn("spans", F.transform(keep, lambda s: F.struct(s["start"], s["end"], s["kind"])))
