"""The queries of the package against plain Python on whole tables."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from mapledger.llm import jaccard_join, queries, secret_scan

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def docs(folder):
    return duckdb.sql(f"select doc_id, text, lang, source from '{folder}/documents.parquet'").fetchall()


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_quality_verdicts(spark, folder, docs):
    got = {r["doc_id"]: r for r in queries.quality_verdicts(spark, folder).collect()}
    assert len(got) == len(docs)
    for doc_id, text, *_ in docs:
        words, row = WORD.findall(text or ""), got[doc_id]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        counts = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert row["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_packed_sequences(spark, folder, docs, tokenizer):
    rows = queries.packed_sequences(spark, folder).collect()
    tokens = Tokenizer.from_file(tokenizer)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(pieces) == {d[0] for d in docs}
    for doc_id, text, *_ in docs:
        ids = np.array([*tokens.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted(pieces[doc_id], key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(-(-len(ids) // 4096)))
        for r in own:
            part = ids[r["start"]:r["start"] + r["length"]]
            assert (r["start"], len(part), zlib.crc32(part.tobytes())) == (4096 * r["piece"], r["length"], r["ids_crc32"])
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(sequences) <= 1.02 * sum(r["length"] for r in rows) / 4096 + 1


def test_document_languages(spark, folder, docs):
    got = {r["doc_id"]: r for r in queries.document_languages(spark, folder).collect()}
    assert len(got) == len(docs)
    held = right = 0
    for doc_id, text, lang, _ in docs:
        row = got[doc_id]
        assert row["held_out"] == (fold(doc_id, 5) == 0) and 0 <= row["score"] <= 1
        assert (row["lang_pred"] == "und") == (not any(map(str.isalpha, text or "")))
        if row["held_out"] and lang and len(text or "") > 100:
            held, right = held + 1, right + (row["lang_pred"] == lang)
    assert held and right / held > 0.95


def test_exact_copies(spark, folder, docs):
    groups = defaultdict(list)
    for doc_id, text, *_ in docs:
        groups[text or ""].append(doc_id)
    want = {(d, max(ids), len(ids), d == max(ids), sha(t)) for t, ids in groups.items() for d in ids}
    rows = queries.exact_copies(spark, folder).collect()
    assert len(rows) == len(docs) and set(map(tuple, rows)) == want


@pytest.mark.parametrize("block", [None, 3])
def test_near_copies(spark, folder, docs, block, monkeypatch):
    if block:  # Treats every group of some sets as a large one.
        for name in ("SKETCHES", "TEXTS", "PIVOTS"):
            monkeypatch.setattr(jaccard_join, name, block)
    sets = {}
    for doc_id, text, *_ in docs:
        words = WORD.findall(lower(text))
        sets[doc_id] = {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    smallest = {d: d for d in sets}

    def root(d):
        while smallest[d] != d:
            d = smallest[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if small and 100 * small >= 90 * large and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                smallest[high] = low
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in queries.near_copies(spark, folder).collect()}
    assert got == {d: (len(s), root(d)) for d, s in sets.items()}


def test_secret_spans(spark, folder, docs):
    got = {r["doc_id"]: r for r in queries.secret_spans(spark, folder).collect()}
    assert len(got) == len(docs)
    for doc_id, text, *_ in docs:
        found = []
        for kind, pattern, group, least in (
                ("assign", r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
                ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)):
            found += [(m.start(), len(found) and kind != "assign", kind, m.end()) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        order = [k for k, *_ in secret_scan.PATTERNS]
        found.sort(key=lambda f: (f[0], order.index(f[2])))
        row, spans = got[doc_id], [f"{kind}:{start}:{end}" for start, _, kind, end in found]
        assert row["base_sha256"] == sha(",".join(spans))
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == tuple(sum(f[2] == k for f in found) for k in order)
        assert set(spans) <= set(filter(None, row["spans"].split(",")))


def test_document_shards(spark, folder, docs):
    rows = queries.document_shards(spark, folder).collect()
    texts = {d: (t or "").encode() for d, t, *_ in docs}
    slots = defaultdict(list)
    for r in rows:
        assert (r["size"], r["text_crc32"]) == (len(texts[r["doc_id"]]) + 16, zlib.crc32(texts[r["doc_id"]]))
        assert r["grown_shard"] in (r["shard"], 40) and 0 <= r["shard"] < 40
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == len(docs) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_document_scores(spark, folder, docs):
    tokens = {d: [*WORD.findall(lower(t)), " "] for d, t, *_ in docs}
    counts = Counter(w for d, ws in tokens.items() if fold(d, 7) != 2 for w in ws)
    total = counts.total()
    got = {r["doc_id"]: r for r in queries.document_scores(spark, folder).collect()}
    assert len(got) == len(docs)
    for doc_id, words in tokens.items():
        row = got[doc_id]
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            fold(doc_id, 7) == 2, len(words), sum(counts[w] > 0 for w in words), total)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        assert row["score"] < 0
    held = [r for r in got.values() if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_source_mixture(spark, folder, docs):
    rows = queries.source_mixture(spark, folder).collect()
    words = {d: len(WORD.findall(t or "")) for d, t, *_ in docs}
    taken, supply = Counter(), Counter()
    for r in rows:
        assert r["n_tokens"] == words[r["doc_id"]] and 1 <= r["epoch"] <= 4
        taken[r["domain"]] += r["n_tokens"]
    for _, text, _, source in docs:
        supply["crawl" if source == "src0" else "chosen"] += len(WORD.findall(text or ""))
    want = {"crawl": min(0.3 * supply.total(), 4 * supply["crawl"]), "chosen": 0.7 * supply.total()}
    longest = max(words.values())
    # Each leaf goes over its budget by less than one document.
    leaves = len({(la, s) for _, _, la, s in docs})
    assert all(want[d] * 0.999 <= taken[d] <= want[d] + leaves * longest for d in want)
