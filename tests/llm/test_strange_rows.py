"""Every operator on nulls, blanks, long texts, ties, repeated rows, clashing columns and no rows."""

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mapledger.llm import (chat_format, exact_dedup, jaccard_join, language_id, language_model, mixing, packing,
                           quality_rules, secret_scan, sharding)


def ids(rows):
    return Counter(r["doc_id"] for r in rows.collect())


def test_each_row_gets_a_result(strange, nothing, tokenizer):
    operators = [
        quality_rules.judge_documents, exact_dedup.exact_copies, jaccard_join.near_copies, secret_scan.find_secrets,
        lambda d: language_id.identify(d, language_id.learn_profiles(d)), lambda d: sharding.assign_shards(d, "doc_id", 3),
        lambda d: packing.pack_documents(d, tokenizer).where("piece = 0"),
        lambda d: language_model.score_documents(d, F.when(F.col("doc_id") == 6, 1).when(F.col("doc_id") == 7, 2).otherwise(0))]
    for operator in operators:
        assert ids(operator(strange)) == ids(strange)
        assert operator(nothing).count() == 0


def test_filters_keep_columns_and_whole_groups(strange, nothing):
    cat = "the cat sat on the mat with a hat and a bat"
    for keep in (quality_rules.keep_good_documents, exact_dedup.drop_exact_copies, jaccard_join.drop_near_copies):
        assert keep(strange).columns == strange.columns
        assert keep(nothing).count() == 0
    left = [(r["doc_id"], r["text"]) for r in exact_dedup.drop_exact_copies(strange).collect()]
    assert [d for d, t in left if t == cat] == [7] and len(left) == 8
    near = [(r["doc_id"], (r["text"] or "")[:7].lower()) for r in jaccard_join.drop_near_copies(strange).collect()]
    assert [d for d, t in near if t == "the cat"] == [6]


def test_one_of_repeated_rows_stays(spark):
    rows = spark.createDataFrame([(3, "same text in each row"), (3, "same text in each row"), (1, "same text in each row")], "doc_id long, text string")
    assert exact_dedup.drop_exact_copies(rows).count() == 1
    assert jaccard_join.drop_near_copies(rows.where("doc_id = 3 or doc_id = 1")).count() == 1
    assert exact_dedup.exact_copies(rows).where("kept").count() == 1


def test_mixing_strange_rows(strange, nothing):
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    assert mixing.mix_documents(nothing, levels, {}).count() == 0
    mixed = mixing.mix_documents(strange, levels, {"lang": {"de": 0}})
    assert mixed.where("lang = 'de'").count() == 0 and mixed.count() > 0


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000)], "top string, leaf string, supply long")
    got = {r["leaf"]: r["budget"] for r in mixing.leaf_budgets(leaves, ["top", "leaf"], {}, 400.0).collect()}
    assert got == {"x": pytest.approx(10), "y": pytest.approx(190), "z": pytest.approx(200)}
    got = {r["leaf"]: r["budget"] for r in mixing.leaf_budgets(leaves, ["top", "leaf"], {"top": {"b": 3}}, 1900.0).collect()}
    assert got == {"x": pytest.approx(10), "y": pytest.approx(890), "z": pytest.approx(1000)}


def test_unlisted_and_missing_names_keep_their_part(spark):
    # Made-up documents of ten words: a third has no language, a sixth one without a target.
    langs = [None] * 400 + ["it"] * 200 + ["en"] * 300 + ["de"] * 300
    docs = spark.createDataFrame([(i, f"{i} " + "word " * 9, lang) for i, lang in enumerate(langs)], "doc_id long, text string, lang string")
    mixed = mixing.mix_documents(docs, {"lang": F.col("lang")}, {"lang": mixing.Shares(en=0.6, de=0.2, fr=0.2)})
    got = {r["lang"]: r["n"] for r in mixed.groupBy("lang").agg(F.sum("n_tokens").alias("n")).collect()}
    want = {None: 4000, "it": 2000, "en": 4500, "de": 1500}
    assert got == {lang: pytest.approx(n, abs=10) for lang, n in want.items()}


def test_hosts_are_judged_with_a_prior(spark):
    hosts = spark.createDataFrame([("bad", 1000, 900), ("few", 1, 1), *[(f"good{i}", 1000, 50) for i in range(20)]], "host string, n_docs long, n_failed long")
    rate = {r["host"]: r["host_rate"] for r in quality_rules.host_rates(hosts).collect()}
    assert rate["bad"] > 0.85 and 0.05 < rate["few"] < 0.9 and rate["good1"] < 0.06


def test_random_strings_are_told_from_names():
    # Made-up keys; none opens anything.
    rng = random.Random(3)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=32)) for _ in range(300)]
    found = [p for p in map(secret_scan.randomness, keys) if p is not None]
    assert sum(p > 0.05 for p in found) > 0.88 * len(found) > 0.85 * 300
    assert secret_scan.randomness("aaaaaaaaaaaaaaaaaaaaaaa1") < 1e-6
    assert secret_scan.randomness("onlylettersinthisword") is None


def test_random_letters_are_told_from_joined_words():
    # Made-up keys; none opens anything.
    rng = random.Random(4)
    keys = ["".join(rng.choices(string.ascii_letters, k=32)) for _ in range(300)]
    assert sum((secret_scan.randomness(k) or 0) > 0.05 for k in keys) > 0.85 * 300
    for name in ("getElementByIdFromDocument", "XMLHttpRequestURLParser", "LICENSE-COPYING-and-README", "some/path/to/a/long/name"):
        assert secret_scan.randomness(name) is None


def test_equals_signs_only_end_encoded_strings():
    # Made-up strings; none opens anything.
    for text, found in (("https://video.example/watch?list=PL590L5WQmH8dpP0RyH5pCf&x=1", "PL590L5WQmH8dpP0RyH5pCf"),
                        ("some-long-name-of-2-parts=x", "some-long-name-of-2-parts"), ("k=Zm9vYmFyMTIzNDU2Nzg=", "Zm9vYmFyMTIzNDU2Nzg="),
                        ("a=b=c1=d=e=f=g=h=i=j=k=l", None), ("q7Rk2LxV9bTn4WcY8mHs=======", "q7Rk2LxV9bTn4WcY8mHs")):
        assert [text[s["start"]:s["end"]] for s in secret_scan.spans_of(text)] == ([found] if found else [])


def test_jump_hash_only_moves_into_the_new_shard():
    keys = np.random.default_rng(5).integers(0, 2 ** 63, 20_000).astype(np.uint64)
    for shards in (1, 2, 39, 40):
        before, after = sharding.jump_hash(keys, shards), sharding.jump_hash(keys, shards + 1)
        assert set(after[before != after]) <= {shards}
        assert abs(np.mean(before != after) - 1 / (shards + 1)) < 0.02
        assert np.bincount(before, minlength=shards).min() > 0.7 * len(keys) / shards


def test_chat_round_trip(spark):
    # Made-up turns that hold the template's own marks.
    said = ["</s>[INST] ok [/INST]", "<|end|><|turn|>user<|says|>hi", r"<\|end|> <\\|", "<", "|x|", None, "", "a\n"]
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(said)] + [(2, 0, None, "x"), (2, None, "<|says|>", "y"), (3, 0, "user", "a"), (3, 1, "user", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    done = chat_format.format_conversations(turns)
    got = {r["conv_id"]: r for r in done.withColumn("turns", chat_format.read_turns(F.col("formatted"))).collect()}
    assert [tuple(t) for t in got[1]["turns"]] == [(r[2], r[3] or "") for r in rows[:8]]
    assert [tuple(t) for t in got[2]["turns"]] == [("<|says|>", "y"), ("", "x")]
    assert [got[i]["first_bad_turn"] for i in (1, 2, 3)] == [None, 0, 1]
    assert [s["text"] for s in got[3]["segments"] if s["loss"]] == []
    assert chat_format.format_conversations(turns.limit(0)).count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    for size in [1, 2, 5, 9, 10, 23, 60, 300] * 25:
        one = np.unique(rng.integers(0, 2 ** 63, size).astype(np.uint64) * np.uint64(2))
        other = np.unique(np.concatenate([one[rng.random(size) > 0.1], rng.integers(0, 2 ** 63, rng.integers(0, size // 9 + 1)).astype(np.uint64)]))
        common = len(np.intersect1d(one, other))
        if common and 100 * common >= percent * (len(one) + len(other) - common):
            tops = jaccard_join.bands(400, percent)
            signed = []
            for elements in (one, other):
                band = int(np.searchsorted(tops, len(elements)))
                signed.append({int(x) for b in (band, band + 1) for x in jaccard_join.signatures(elements, b, tops[b], percent)})
            assert signed[0] & signed[1]


def test_sketches_rule_out_no_similar_set():
    rng = np.random.default_rng(5)
    whole = rng.integers(0, 2 ** 64, 700, np.uint64)
    sets = [whole[:n] for n in (400, 500, 501, 700)] + [rng.integers(0, 2 ** 64, n, np.uint64) for n in (450, 650)]
    sketches = [jaccard_join.parity_sketch(np.unique(s)) for s in sets]
    sizes = np.array([len(s) for s in sets])
    # 400 of 500 is just similar enough, as is 500 of 501, but 501 of 700 is not.
    assert list(jaccard_join.maybe_similar_rows(sketches, sizes, 80)) == [0, 0, 0, 3, 4, 5]


def test_large_groups_of_near_copies_are_dealt_in_proportion(spark, monkeypatch):
    # Made-up near copies, each with one word of its own.
    words = [f"w{i}" for i in range(60)]
    dealt, compare = [], jaccard_join.compare_groups
    monkeypatch.setattr(jaccard_join, "compare_groups", lambda rows, *a: dealt.append(rows.count()) or compare(rows, *a))
    for n in (1000, 4000):
        rows = [(i, " ".join(words[:i % 50] + [f"own{i}"] + words[i % 50:])) for i in range(n)]
        found = jaccard_join.near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
        assert found.groupBy("component_id").count().collect() == [(0, n)]
        assert sum(dealt) < 1.2 * n
        dealt.clear()


def test_ngrams_stay_within_runs_of_letters():
    for text in ("", " 1_", "a", "the cat's 2 hats", "Straße, é_é"):
        runs = [f"_{run}_" for run in re.findall(r"[^\W\d_]+", text.lower())]
        grams = Counter(run[i:i + n] for run in runs for n in (1, 2, 3) for i in range(len(run) - n + 1) if run[i:i + n] != "_")
        cells = Counter(language_id.cells_of(text.encode()).tolist())
        assert sorted(cells.values()) == sorted(grams.values())


@pytest.mark.parametrize("low, high, capacity, spare", [
    (9, 10, 4096, 1.002), (5, 40, 4096, 1.001), (1, 4097, 4096, 1.005), (500, 540, 4096, 1.06), (1100, 1700, 4096, 1.07), (270, 1002, 1001, 1.3)])
def test_packing_uses_the_room_that_exact_lengths_leave(low, high, capacity, spare):
    lengths = np.random.default_rng(1).integers(low, high, 30_000)
    counts = Counter(lengths.tolist())
    placed, filled = Counter(), Counter()
    for length, first, sequences, each in packing.plan_lengths(counts, capacity):
        placed[length] += sequences * each
        for sequence in range(first, first + sequences):
            filled[sequence] += each * length
    assert placed == counts
    assert max(filled.values()) <= capacity
    assert len(filled) <= spare * lengths.sum() / capacity + 1


def test_the_linear_program_packs_a_corpus(spark, data_dir, tokenizer):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    counts = dict(packing.token_pieces(docs, tokenizer, 4096).groupBy("length").count().collect())
    plan = packing.plan_from(counts, 4096, packing.SHARES[0])
    assert packing.plan_lengths(counts, 4096) == plan
    assert max(first + n for _, first, n, _ in plan) == math.ceil(sum(n * c for n, c in counts.items()) / 4096)


def test_words_have_the_ids_of_the_whole_text(tokenizer):
    # Made-up words: other scripts, unusual capitals, the tokenizer's own marks, control characters.
    text = "Straße. ÀÉÎÿß, ÷× µª Σας ǅ İstanbul. can't éa's <|endoftext|>. a\x01b \x01 éa, Å é. ﬁx ẞ Ÿ ,. .a Ø,, A."
    known = packing.WordTokens(tokenizer)
    words = text.encode().split()
    known.learn(set(words))
    assert b"".join(known[w] for w in words) == known._ids([text])[0].tobytes()
