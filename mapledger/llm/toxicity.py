"""Toxicity of texts by a weighted grammar over clauses.

Words become a few classes: insults, harmful deeds, intentions, persons spoken
to, negations, words that report speech. Small finite-state transducers read a
clause's classes from left to right, each for one question: is somebody insulted
or threatened, is a person meant, is all of it negated, is it someone else's
speech? Composed, they are one machine that answers all questions in one pass.
A text's matched clauses, not its single words, then make its score.

Insults are learned from labelled texts as word beginnings, so that unseen
endings match too, and so are the weights of the machine's answers.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapledger.llm import text as tx
from mapledger.llm.tables import staged, text_key

OTHER, INSULT, HARM, INTENT, PERSON, NEGATION, REPORT = range(7)
#: Words of each class in English, German, French and Spanish.
CLASSES = {
    HARM: "kill hurt destroy punish töten umbringen verletzen tuer blesser frapper matar herir golpear",
    INTENT: "will shall gonna werde werden vais allons voy vamos",
    PERSON: "you your yourself u du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted ustedes vosotros",
    NEGATION: "not no never isn aren don nicht kein keine keiner nie niemals ne pas jamais nunca jamás",
    REPORT: "said says wrote claimed called sagte sagt schrieb nannte dit écrit appelé dijo dice escribió llamó \" “ „ «",
}
CLAUSE = re.compile(r"[.!?;:,\n]+")
WORD = re.compile(r"\w+|[\"“„«]")
#: Lengths of learned word beginnings.
SHORTEST, LONGEST = 3, 10


class Transducer(NamedTuple):
    """Moves by (state, class), others staying put, and the answer of each state."""
    moves: dict[tuple[int, int], int]
    answers: Sequence[int]


#: How often the clause insults, up to twice.
INSULTS = Transducer({(0, INSULT): 1, (1, INSULT): 2}, (0, 1, 2))
#: An intention, then harm.
THREAT = Transducer({(0, INTENT): 1, (1, HARM): 2}, (0, 0, 1))
#: A person is spoken to.
TARGET = Transducer({(0, PERSON): 1}, (0, 1))
#: Every insult or deed has a negation among the three words before it.
NEGATED = Transducer(
    {(s, NEGATION): 1 for s in range(4)} | {(1, c): 2 for c in (OTHER, INTENT, PERSON, REPORT)}
    | {(2, c): 3 for c in (OTHER, INTENT, PERSON, REPORT)} | {(3, c): 0 for c in (OTHER, INTENT, PERSON, REPORT)}
    | {(s, c): 4 for s in (1, 2, 3) for c in (INSULT, HARM)} | {(0, c): 5 for c in (INSULT, HARM)}
    | {(4, NEGATION): 1} | {(4, c): 5 for c in (INSULT, HARM)}, (0, 0, 0, 0, 1, 0))
#: Reported speech comes before what is said.
REPORTED = Transducer({(0, REPORT): 1, (0, INSULT): 2, (0, HARM): 2}, (0, 1, 0))


def compose(*machines: Transducer) -> tuple[list[list[int]], list[tuple[int, ...]]]:
    """One machine that runs all of them at once: its moves by state and class, and
    the answers of all machines for each state. State 0 is the start."""
    states, moves = [(0,) * len(machines)], []
    for state in states:  # grows while it is read
        moves.append([])
        for kind in range(len(CLASSES) + 2):
            after = tuple(m.moves.get((s, kind), s) for m, s in zip(machines, state, strict=True))
            if after not in states:
                states.append(after)
            moves[-1].append(states.index(after))
    return moves, [tuple(m.answers[s] for m, s in zip(machines, state, strict=True)) for state in states]


MOVES, ANSWERS = compose(INSULTS, THREAT, TARGET, NEGATED, REPORTED)
#: What is counted over a text's clauses, besides the weights of their insults and the share of clauses that match.
FEATURES = len(ANSWERS[0]) + 3


class Grammar:
    """Reads texts with a lexicon: weights of insults by the beginning of the word."""

    def __init__(self, lexicon: dict[str, float]):
        self._lexicon = lexicon
        self._classes = {word: kind for kind, words in CLASSES.items() for word in words.split()}
        hot = [re.escape(s) for s in sorted(lexicon, key=len, reverse=True)] + [rf"{w}\b" for w in CLASSES[HARM].split()]
        self._hot = re.compile(rf"\b(?:{'|'.join(hot)})")

    def _read(self, clause: str) -> tuple[tuple[int, ...], float]:
        state, weight = 0, 0.0
        for word in WORD.findall(clause):
            kind = self._classes.get(word)
            if kind is None:
                found = next((w for n in range(min(len(word), LONGEST), SHORTEST - 1, -1) if (w := self._lexicon.get(word[:n]))), None)
                kind, weight = (OTHER, weight) if found is None else (INSULT, weight + found)
            state = MOVES[state][kind]
        return ANSWERS[state], weight

    def features(self, text: str) -> list[float]:
        """Logarithms of how many clauses match and get each answer, and of their weights."""
        low = text.lower()
        if not self._hot.search(low):
            return [0.0] * FEATURES
        clauses, sums, total = CLAUSE.split(low), [0] * (len(ANSWERS[0]) + 1), 0.0
        for clause in clauses:
            if self._hot.search(clause):
                answers, weight = self._read(clause)
                if answers[0] or answers[1]:
                    sums = [a + b for a, b in zip(sums, (1, *answers), strict=True)]
                    total += weight
        return [math.log1p(n) for n in (*sums, total)] + [sums[0] / len(clauses)]


class Model(NamedTuple):
    """What is learned: the lexicon, and the weights of an intercept and the features."""
    lexicon: dict[str, float]
    weights: list[float]


def _beginnings(text: str) -> set[str]:
    return {w[:n] for w in set(WORD.findall(text.lower())) for n in range(SHORTEST, min(len(w), LONGEST) + 1)}


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [t.decode("utf-8", "replace") for t in tx.texts(batch)]


def _count_beginnings(texts: DataFrame, among: frozenset[str] | None = None) -> DataFrame:
    """(stem, n): how many texts have a word that begins so; only stems ``among`` these, if given."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in _texts(batch):
                counts.update(_beginnings(text) if among is None else _beginnings(text) & among)
        yield pa.RecordBatch.from_pydict({"stem": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    return texts.select("text").mapInArrow(run, "stem string, n long").groupBy("stem").agg(F.sum("n").alias("n"))


def _count_contexts(texts: DataFrame, stems: list[str]) -> dict[str, int]:
    """How many different words follow each stem's words."""
    pattern = re.compile(r"(?=\b(\w+)(?:\W+(\w+))?)")
    known = frozenset(stems)

    def convert(batch: pa.RecordBatch) -> dict:
        found = {(word[:n], after) for text in _texts(batch) for word, after in pattern.findall(text.lower())
                 for n in range(SHORTEST, min(len(word), LONGEST) + 1) if word[:n] in known}
        return {"stem": pa.array([s for s, _ in found], pa.string()), "after": pa.array([a for _, a in found], pa.string())}

    pairs = tx.map_batches(texts.select("text"), convert, "stem string, after string").distinct()
    return {r["stem"]: r["count"] for r in pairs.groupBy("stem").count().collect()}


def learn_lexicon(sample: DataFrame, least_share: float = 0.004, least_odds: float = 1.5) -> dict[str, float]:
    """Word beginnings that mark the toxic ones of (text, toxic), with their log odds ratio.

    The ratio is taken at its lower bound, which chance undercuts in one case of
    twenty. A beginning counts if ``least_share`` of the toxic texts have it, if
    its ratio is at least ``least_odds``, and if it stands in ever new company:
    words of one passage that many texts repeat don't. Of nested beginnings that
    cover the same texts the longest is taken, and a longer one only joins a
    shorter one if it tells clearly more.
    """
    toxic, clean = sample.where("toxic = 1"), sample.where("toxic = 0")
    n_toxic, n_clean = toxic.count(), clean.count()
    least = max(3, math.ceil(least_share * n_toxic))
    often = {r["stem"]: r["n"] for r in _count_beginnings(toxic).where(F.col("n") >= least).collect()}
    rare = {r["stem"]: r["n"] for r in _count_beginnings(clean, frozenset(often)).collect()}

    def log_odds(stem: str) -> float:
        a, b = often[stem] + 0.5, rare.get(stem, 0) + 0.5
        c, d = n_toxic + 1 - a, n_clean + 1 - b
        return math.log(a * d / (b * c)) - 1.64 * math.sqrt(1 / a + 1 / b + 1 / c + 1 / d)

    odds = {s: log_odds(s) for s in often}
    marked = {s for s, w in odds.items() if w >= least_odds}
    contexts = _count_contexts(toxic, sorted(marked))
    marked = {s for s in marked if contexts.get(s, 0) >= 0.5 * often[s]}
    same = {s[:-1] for s in marked if s[:-1] in marked and often[s] >= 0.95 * often[s[:-1]]}
    lexicon: dict[str, float] = {}
    for stem in sorted(marked - same, key=lambda s: (len(s), s)):
        if all(odds[stem] > lexicon[stem[:n]] + 1 for n in range(SHORTEST, len(stem)) if stem[:n] in lexicon):
            lexicon[stem] = odds[stem]
    return lexicon


def fit_weights(features: np.ndarray, toxic: np.ndarray, ridge: float = 0.1, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method; the first weight is the intercept."""
    x = np.hstack([np.ones((len(features), 1)), features])
    weights = np.zeros(x.shape[1])
    held = ridge * np.eye(x.shape[1])
    held[0, 0] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + held, x.T @ (toxic - p) - held @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def learn(docs: DataFrame, labels: DataFrame, most_rows: int = 6000) -> Model:
    """Learn from the texts of ``docs`` with the labels (doc_id, toxic).

    About ``most_rows`` documents of each label are taken, by a hash of their id;
    equal texts count once. Only these ids go to all tasks, and only their texts
    are moved. Null labels and ids are left out, and an id with both labels is
    toxic. Without a toxic and a clean document the lexicon is empty, and every
    text gets nearly 0, or nearly 1 if all are toxic.
    """
    marks = (labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
             .withColumn("_place", F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)))
    counts = {r["toxic"]: r["count"] for r in marks.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, most_rows / max(1, counts.get(1, 0))).otherwise(most_rows / max(1, counts.get(0, 0)))
    chosen = marks.where(F.col("_place") < share).select("doc_id", "toxic")
    sample = staged(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
                    .select("text", "toxic").dropDuplicates(), "toxicity-sample")
    found = {r["toxic"] for r in sample.select("toxic").distinct().collect()}
    if len(found) < 2:
        return Model({}, [20.0 if found == {1} else -20.0] + [0.0] * FEATURES)
    lexicon = learn_lexicon(sample)

    def convert(batch: pa.RecordBatch) -> dict:
        grammar = Grammar(lexicon)
        return {"toxic": batch.column("toxic"), "features": pa.array(map(grammar.features, _texts(batch)), pa.list_(pa.float64()))}

    rows = tx.map_batches(sample, convert, "toxic int, features array<double>").toArrow()
    toxic = np.array(rows["toxic"])
    weights = fit_weights(np.array(rows["features"].to_pylist()), toxic)
    # The sample holds more toxic texts than there are.
    taken = {label: (toxic == label).sum() / counts[label] for label in (0, 1)}
    weights[0] -= math.log(max(taken[1], 1e-9) / max(taken[0], 1e-9))
    return Model(lexicon, weights.tolist())


def score_documents(docs: DataFrame, model: Model, carry: dict[str, Column] | None = None) -> DataFrame:
    """doc_id, text_key, ``carry`` and score, the probability of being toxic, for every row.

    Null and empty texts have no clause that matches and get the score of such texts.
    """
    weights = np.array(model.weights)

    def convert(batch: pa.RecordBatch) -> dict:
        grammar = Grammar(model.lexicon)
        totals = weights[0] + np.array([grammar.features(t) for t in _texts(batch)]) @ weights[1:]
        return {c: batch.column(c) for c in batch.schema.names if c != "text"} | {"score": 1 / (1 + np.exp(-np.clip(totals, -30, 30)))}

    rows = docs.select("doc_id", text_key().alias("text_key"), *[c.alias(n) for n, c in (carry or {}).items()], "text")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return tx.map_batches(rows, convert, f"{fields}, score double")
