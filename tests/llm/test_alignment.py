"""Alignment against a plain version that looks at one text at a time."""

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cardwatch.llm import alignment


@pytest.fixture(scope="module")
def pieces():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sides(text, byte_level, model):
    """(id, end) of both tokenizers' tokens, or nothing where they don't give the text back."""
    byte_level.encode_special_tokens = True
    found = byte_level.encode(f" {text}", add_special_tokens=False)
    a, end = [], 0
    for k in found.ids:
        end += len(byte_level.id_to_token(k))  # one character stands for one byte
        a.append((k, end))
    b, written = [], b""
    for k in model.encode(text):
        piece = model.id_to_piece(k)
        written += bytes([int(piece[3:-1], 16)]) if model.is_byte(k) else piece.replace("▁", " ").encode()
        b.append((k, len(written)))
    return (a, b) if text and written == f" {text}".encode() else ([], [])


def expected(texts, byte_level, model):
    documents, holders = [], Counter()
    for text in texts:
        a, b = sides(text or "", byte_level, model)
        groups, start = [], 0
        for cut in sorted({e for _, e in a} & {e for _, e in b}):
            groups.append(([k for k, e in a if start < e <= cut], [k for k, e in b if start < e <= cut]))
            start = cut
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        documents.append((len(a), len(b), groups, links))
        holders.update(set(links))
    most = Counter()
    for (x, _), n in holders.items():
        most[x] = max(most[x], n)
    rows = []
    for k, (n_a, n_b, groups, links) in enumerate(documents):
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        rows.append((k, n_a, n_b, len(groups), len(links), sum(holders[p] == most[p[0]] for p in links),
                     sum(holders[p] for p in links), sha256(written.encode()).hexdigest() if n_a else ""))
    return rows, holders


def test_agrees_with_single_texts(spark, make_docs, tokenizer, pieces, odd_texts):
    texts = [*odd_texts, *odd_texts[5:9], "<s> </s> <unk> <0x41> ▁ x", "▁", "<s>a<|endoftext|>", "aaaaaaaaab" * 40,
             *(f"the word {k} an{k % 7}other, überall {k * k}" for k in range(150)), "9f" * 2000, "一龥㐀" * 90]
    rows, holders = expected(texts, Tokenizer.from_file(tokenizer), SentencePieceProcessor(model_file=pieces))
    found, pairs = alignment.align_documents(make_docs(enumerate(texts)).repartition(3), tokenizer, pieces)
    assert sorted(map(tuple, found.collect())) == rows
    assert {(r.a, r.b): r.documents for r in pairs.collect()} == holders


def test_a_very_long_text_and_a_group_without_common_cuts(tokenizer, pieces):
    sides_ = alignment.ByteLevel(tokenizer), alignment.Pieces(pieces)
    block = alignment._align(["some words of a long text " * 40_000, None], *sides_)
    assert block["n_groups"][0] > 200_000 and block["n_groups"][1] == 0
    # Tokens that overlap in a chain all belong to the one that ends it.
    a, b = np.array([3, 6, 9, 12, 13]), np.array([2, 5, 8, 11, 12, 13])
    assert alignment.group_ends(a, b).tolist() == [3, 3, 3, 3, 4, 3, 3, 3, 3, 3, 4]


def test_no_documents(spark, make_docs, tokenizer, pieces):
    found, pairs = alignment.align_documents(make_docs([]), tokenizer, pieces)
    assert found.collect() == [] and pairs.collect() == []
