"""Token alignment against a plain merge of two lists of tokens."""

import hashlib
import os
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mapledger.llm import queries, token_alignment


@pytest.fixture(scope="module")
def encode():
    """Ids and bytes of a text's tokens by both tokenizers, each from its own library."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    # Byte-level tokenizers spell each byte as a letter: printable ones as themselves, others from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelled = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}

    def tokens(text):
        a = [(i, bytes(spelled[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
             for i in second.encode(text) for p in [second.id_to_piece(i)]]
        whole = (" " + text).encode()
        same = text and b"".join(t for _, t in a) == whole == b"".join(t for _, t in b)
        return (a, b) if same else ([], [])

    return tokens


def merged(a, b):
    """Links and groups, token by token."""
    links, groups, i, j, a_end, b_end = [], [], 0, 0, 0, 0
    group = ([], [])
    while i < len(a):
        links.append((a[i][0], b[j][0]))
        a_next, b_next = a_end + len(a[i][1]), b_end + len(b[j][1])
        if a_next <= b_next:
            group[0].append(str(a[i][0]))
            i, a_end = i + 1, a_next
        if b_next <= a_next:
            group[1].append(str(b[j][0]))
            j, b_end = j + 1, b_next
        if a_next == b_next:
            groups.append("|".join(map(",".join, group)))
            group = ([], [])
    return links, groups


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_links_of_whole_tables(spark, data_dir, encode, name):
    folder = f"{data_dir}/{name}"
    texts = dict(duckdb.sql(f"select doc_id, text from '{folder}/documents.parquet'").fetchall())
    tokens = {d: encode(t or "") for d, t in texts.items()}
    found = {d: merged(*ab) for d, ab in tokens.items()}
    counts = Counter(link for links, _ in found.values() for link in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    want = {(d, *map(len, tokens[d]), len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for d, (links, groups) in found.items()}
    rows = queries.token_links(spark, folder).collect()
    assert len(rows) == len(texts) and set(map(tuple, rows)) == want


def test_strange_texts(spark, encode, monkeypatch):
    # Made-up texts: unusual spaces, the tokenizers' own marks, other scripts, one long word.
    texts = [None, "", " ", "a", "  two  spaces ", "a\n b\n\n  c", "tab\t x", "<|endoftext|> </s> <0x0A>", "under▁score", "ﬁne é é",
             "no break 　wide", "漢字 かな 🎉🎉", "x" * 5000, "can't  won't'll 12345 6", "end\n", "\u0085 x", "a " * 3000]
    docs = spark.createDataFrame([(i, t, "kept out") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    folder = os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align_documents(docs, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model").checkpoint()
    for row in aligned.collect():
        a, b = encode(texts[row["doc_id"]] or "")
        links, groups = merged(a, b)
        assert (row["n_a"], row["n_b"], row["n_groups"], row["groups"]) == (len(a), len(b), len(groups), ";".join(groups)), texts[row["doc_id"]]
        assert len(row["links"]) == 8 * len(links)
    assert token_alignment.weigh_links(aligned.limit(0)).count() == 0
    by_table = token_alignment.weigh_links(aligned).drop("groups").collect()
    monkeypatch.setattr(token_alignment, "BROADCAST_BYTES", -1)
    by_join = token_alignment.weigh_links(aligned).drop("groups").where(F.lit(True)).collect()
    assert sorted(by_table) == sorted(by_join)


def test_few_texts_are_merged_at_a_time():
    # Made-up texts: many short ones, a long one and a null.
    texts = [*["word " * 200] * 2500, "x" * 700_000, None]
    parts = list(token_alignment.small_parts(pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})))
    assert [i for ids, _ in parts for i in ids.to_pylist()] == list(range(len(texts)))
    assert [t for _, part in parts for t in part] == [(t or "").encode() for t in texts]
    assert all(len(part) == 1 or sum(map(len, part)) <= 500_000 for _, part in parts)
