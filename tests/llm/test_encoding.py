import random
import zlib
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardwatch.llm import chunked_bpe, token_files
from cardwatch.llm.encoding import Encoder


def long_texts():
    """Made-up texts that share long passages, with white space of all kinds."""
    rng = random.Random(3)
    words = ["the", "of", "thingtion", "ouée", "don't", "x1", "--", "12", "漢字", "A", "...", "<|endoftext|>"]
    gaps = [" "] * 12 + ["  ", "\n", "\n\n ", "\t", " \t ", " ", "", "\x1c"]
    passage = lambda n: "".join(rng.choice(words) + rng.choice(gaps) for _ in range(n))
    shared = [passage(1500) for _ in range(3)]
    return [passage(rng.randrange(300)) + rng.choice(shared) + passage(40) for _ in range(12)]


@pytest.fixture(scope="module")
def plain(tokenizer):
    return Tokenizer.from_file(tokenizer)


def ids_of(plain, text):
    return plain.encode(text or "", add_special_tokens=False).ids


def test_words_and_chunks_give_the_ids_of_whole_texts(plain, tokenizer, odd_texts):
    words, chunks = Encoder(tokenizer), chunked_bpe.ChunkEncoder(tokenizer)
    for text in [*odd_texts, *long_texts(), " " * 1_200_000 + "x"]:
        expected = ids_of(plain, text)
        assert np.frombuffer(words.encode(text), words.dtype).tolist() == expected
        assert np.frombuffer(chunks.encode(text), chunks.dtype).tolist() == expected
    assert chunks.reused > 5


def test_round_trip_digests(spark, make_docs, plain, tokenizer, odd_texts):
    texts = odd_texts + long_texts()
    rows = chunked_bpe.round_trips(make_docs(enumerate(texts)), tokenizer).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = ids_of(plain, texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == sha256(plain.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_decoding_gives_the_texts_back(spark, make_docs, tokenizer, odd_texts):
    encoded = chunked_bpe.encode_documents(make_docs(enumerate(odd_texts)), tokenizer)
    decoded = {r.doc_id: r.text for r in chunked_bpe.decode_documents(encoded, tokenizer).collect()}
    assert decoded == {k: t or "" for k, t in enumerate(odd_texts)}


def test_token_files_hold_every_document_in_order(spark, make_docs, plain, tokenizer, odd_texts, tmp_dir):
    texts = odd_texts + long_texts()
    docs = make_docs([(1000 - k, t) for k, t in enumerate(texts)] + [(None, "no id"), (990, texts[10])])
    token_files.write_token_files(docs.repartition(3), f"{tmp_dir}/files", tokenizer, length=64)
    rows = sorted(token_files.read_token_files(spark, f"{tmp_dir}/files").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *sorted([1000 - k for k in range(len(texts))] + [990])]
    place = 0
    for r in rows:
        ids = ids_of(plain, "no id" if r.doc_id is None else texts[1000 - r.doc_id]) + [token_files.END_ID]
        packed = np.array(ids, dtype="<u4").tobytes()
        assert (r.start, r.n_tokens, r.ids_crc32) == (place, len(ids), zlib.crc32(packed))
        place += len(ids)


def test_one_sequence_by_its_number(spark, make_docs, plain, tokenizer, tmp_dir):
    text = "some words of a text " * 9000
    token_files.write_token_files(make_docs([(1, text)]), f"{tmp_dir}/files", tokenizer, length=64)
    ids = ids_of(plain, text) + [token_files.END_ID]
    (part,) = spark.read.parquet(f"{tmp_dir}/files/manifest").where("tokens > 0").collect()
    path = part.path.removeprefix("file:")
    for k in (0, 300, (len(ids) - 1) // 64):
        found, mask = token_files.read_sequence(path, k)
        assert found[mask].tolist() == ids[64 * k:64 * (k + 1)]


def test_no_documents(spark, make_docs, tokenizer, tmp_dir):
    empty = make_docs([])
    assert chunked_bpe.round_trips(empty, tokenizer).count() == 0
    assert chunked_bpe.encode_documents(empty, tokenizer).count() == 0
    token_files.write_token_files(empty, f"{tmp_dir}/none", tokenizer)
    assert token_files.read_token_files(spark, f"{tmp_dir}/none").count() == 0
