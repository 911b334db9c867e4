"""The clause grammar, and what it learns from made-up labelled texts."""

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from mapledger.llm import queries, toxicity


def answers(clause):
    return toxicity.Grammar({"idiot": 5.0, "lowei": 4.0})._read(clause.lower())


def test_clauses_are_read_as_a_whole():
    # (insults, threat, person, negated, reported) of made-up clauses.
    for clause, want in (("you are an idiot", (1, 0, 1, 0, 0)), ("idiots and loweischaft", (2, 0, 0, 0, 0)), ("you are not an idiot", (1, 0, 1, 1, 0)),
                         ("no idiot but an idiot", (2, 0, 0, 0, 0)), ("he is not here today with that idiot", (1, 0, 0, 0, 0)),
                         ("she said idiot", (1, 0, 0, 0, 1)), ("idiot she said", (1, 0, 0, 0, 0)), ("I will hurt you", (0, 1, 1, 0, 0)),
                         ("knives hurt", (0, 0, 0, 0, 0)), ("plain words only", (0, 0, 0, 0, 0)), ("", (0, 0, 0, 0, 0))):
        assert answers(clause)[0] == want, clause


def test_composed_machine_answers_like_its_parts():
    rng = random.Random(7)
    parts = (toxicity.INSULTS, toxicity.THREAT, toxicity.TARGET, toxicity.NEGATED, toxicity.REPORTED)
    for _ in range(500):
        kinds, state = rng.choices(range(7), k=rng.randint(0, 12)), 0
        own = [0] * len(parts)
        for kind in kinds:
            state = toxicity.MOVES[state][kind]
            own = [m.moves.get((s, kind), s) for m, s in zip(parts, own)]
        assert toxicity.ANSWERS[state] == tuple(m.answers[s] for m, s in zip(parts, own))


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: toxic ones hold words with one of two beginnings; one clean and
    one toxic passage come again and again."""
    rng = random.Random(3)

    def words(n):
        return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n)]

    rows = []
    for i in range(900):
        toxic = i % 3 == 0
        text = words(40) + [rng.choice(("zork", "quib")) + w for w in words(3)] * toxic
        rng.shuffle(text)
        rows.append((i, " ".join(text) + (" over and over the same ending" if i % 30 == 0 else ""), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_beginnings_are_learned_and_told_apart(labelled):
    model = toxicity.learn(labelled.where("doc_id % 5 != 0"), labelled)
    assert set(model.lexicon) == {"zork", "quib"}
    scored = toxicity.score_documents(labelled, model, {"toxic": F.col("toxic")}).where("doc_id % 5 = 0").collect()
    assert all((r["score"] >= 0.5) == (r["toxic"] == 1) for r in scored)


def test_strange_rows(labelled, strange, nothing):
    for model in (toxicity.learn(labelled, labelled.limit(0)), toxicity.learn(nothing, labelled), toxicity.learn(strange, labelled),
                  toxicity.learn(labelled, labelled.where("toxic = 0")), toxicity.learn(labelled, labelled)):
        rows = toxicity.score_documents(strange, model).collect()
        assert len(rows) == strange.count() and all(0 <= r["score"] < 0.5 for r in rows)
        assert toxicity.score_documents(nothing, model).count() == 0


def test_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = dict(duckdb.sql(f"select doc_id, toxic from '{folder}/labels.parquet'").fetchall())
    rows = queries.toxicity_scores(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    held = [(r["predicted"], labels[r["doc_id"]]) for r in rows if r["held_out"] and r["doc_id"] in labels]
    toxic = [p for p, t in held if t]
    assert sum(toxic) / len(toxic) > 0.85 and sum(p for p, t in held if not t) < 0.01 * len(held)
