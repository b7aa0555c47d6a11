import hashlib
import os

import numpy as np
import pytest

from strata.llm import bpe

TEXTS = [
    "", " ", "a", "\n\n\n a  b\t\tc ", "don't we'll   stop here 123456", "<|endoftext|> in <|endoftext|>text", "é" * 900, "東京" * 700, "x" * 5000,
    "word " * 3000, "line one.\nline two!\r\n\r\n  indented\n" * 200, "😀 emoji 👩‍👩‍👧 joined " * 90,
]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_ids_of_joined_chunks_equal_those_of_whole_texts(library, prose):
    encoder = bpe.ChunkEncoder(bpe.read_ranks())
    shared = prose(9, 900)
    for text in [*TEXTS, shared, "An intro. " + shared, shared + "\nand an end"]:
        raw = text.encode()
        chunks = bpe.split(raw, bpe.cuts(np.frombuffer(raw, np.uint8)))
        assert b"".join(chunks) == raw
        assert encoder.encode_chunks(chunks).tolist() == library.encode(text, add_special_tokens=False).ids, text[:40]


@pytest.mark.parametrize("text", [" " * 3_000_000, "a" + " " * 1_000_000 + "b c", "x.\u3000" + "\n \x85" * 20_000 + "!" + "\t" * 30_000, "\x1f" * 20_000 + " " * 10_000 + "\x1f"])
def test_long_white_space_is_encoded_as_the_library_does(library, text):
    encoder, raw = bpe.ChunkEncoder(bpe.read_ranks()), text.encode()
    ids = encoder.encode_chunks(bpe.split(raw, bpe.cuts(np.frombuffer(raw, np.uint8))))
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_any_cut_is_repaired(library):
    encoder = bpe.ChunkEncoder(bpe.read_ranks())
    text = "The quick brown fox's tail, 12345 and more... of it\n\n  def f(x): return x"
    ids = library.encode(text, add_special_tokens=False).ids
    for at in range(1, len(text)):
        assert encoder.encode_chunks([text[:at].encode(), text[at:].encode()]).tolist() == ids


def test_shared_passages_are_cut_alike_and_old_chunks_give_way(prose):
    shared = prose(3, 2000).encode()
    pieces = [set(bpe.split(t, bpe.cuts(np.frombuffer(t, np.uint8)))) for t in (b"begin " + shared, b"another start " + shared)]
    assert len(pieces[0] & pieces[1]) > 0.7 * len(pieces[0])
    encoder = bpe.ChunkEncoder(bpe.read_ranks(), kept_bytes=2000)
    encoder.encode_chunks(bpe.split(shared, bpe.cuts(np.frombuffer(shared, np.uint8))))
    assert sum(map(len, encoder.kept)) <= 2000 or len(encoder.kept) == 1


def test_round_trip_of_odd_rows(spark, documents, odd_rows, library):
    rows = odd_rows + [(100 + i, t, "web") for i, t in enumerate(TEXTS)]
    found = sorted(map(tuple, bpe.round_trip(documents(rows), bpe.read_ranks()).collect()), key=str)
    expected = []
    for key, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        back = library.decode(ids, skip_special_tokens=False)
        expected.append((key, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(back.encode()).hexdigest()))
    assert found == sorted(expected, key=str)


def test_decode_returns_the_texts(spark, documents, odd_rows):
    ranks = bpe.read_ranks()
    texts = bpe.decode(bpe.encode(documents(odd_rows), ranks), ranks)
    assert sorted(map(tuple, texts.collect()), key=str) == sorted(((i, t or "") for i, t, _ in odd_rows), key=str)
    assert bpe.encode(documents([]), ranks).count() == 0
