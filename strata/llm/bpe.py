"""Byte-level BPE encoding and decoding that encodes passages shared by documents once.

Texts are cut where a rolling hash of the last 32 bytes meets a condition, so equal passages are
cut alike wherever they stand. Each distinct chunk is encoded once and its ids are reused. Ids
next to a cut can differ from those of the whole text; they are repaired by encoding the text
around the cut again, outwards to places where tokens end in the whole text as well as in the
chunk: a line feed or space after a visible ASCII character.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.utf8 import blocks, text_bytes

#: How the vocabulary's tokenizer splits text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: A chunk has 1 KiB on average and this many bytes at least. A worker keeps the ids of so many bytes of chunks.
CHUNK_BITS, LEAST_CHUNK = 10, 256
KEPT_BYTES = 12 << 20
#: White space as the split pattern knows it. Longer runs than the pattern's engine can take are split off before.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

_GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)
_FIRST_STOP = re.compile(rb"[!-~](?=[ \n])")
_LAST_STOP = re.compile(rb"(?s:.*)[!-~](?=[ \n])")


class Chunk(NamedTuple):
    """Ids of a chunk; head and tail are the bytes outside its first and last safe place.

    `start` and `stop` are the ids between these places; start is -1 if there is no such place.
    """

    ids: np.ndarray
    start: int
    stop: int
    head: bytes
    tail: bytes


class ChunkEncoder:
    """Encodes and decodes texts with the vocabulary of a rank file, keeping the ids of chunks."""

    def __init__(self, ranks: bytes, kept_bytes: int = KEPT_BYTES):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})
        tokens = [*sorted(table, key=table.get), END_OF_TEXT.encode()]
        self.lengths = np.array([len(t) for t in tokens])
        decimals = [f"{i},".encode() for i in range(len(tokens))]
        self.decimals = np.array(decimals, "S").view(np.uint8).reshape(len(tokens), -1)
        self.kept: dict[bytes, Chunk] = {}
        self.kept_bytes, self.room = kept_bytes, kept_bytes

    def encode(self, text: bytes) -> np.ndarray:
        plain, start, parts = text.decode(), 0, []
        for run in LONG_SPACE.finditer(plain) if len(text) >= 10_000 else ():
            # The pattern takes a run as one piece, but leaves the last character to what follows.
            stop = run.end() - (run.end() < len(plain))
            parts.append(self.encoding.encode_to_numpy(plain[start : run.start()], allowed_special="all"))
            parts.append(np.array(self.encoding._encode_single_piece(plain[run.start() : stop]), np.uint32))
            start = stop
        rest = self.encoding.encode_to_numpy(plain[start:], allowed_special="all")
        return np.concatenate([*parts, rest]) if parts else rest

    def decode(self, ids: np.ndarray) -> str:
        return self.encoding.decode_bytes(ids.tolist()).decode("utf-8", "replace")

    def ids_text(self, ids: np.ndarray) -> bytes:
        """Decimal ids joined by commas."""
        digits = self.decimals[ids].reshape(-1)
        return digits[digits != 0][:-1].tobytes()

    def _chunk(self, text: bytes) -> Chunk:
        found = self.kept.get(text)
        if found is None:
            found = self._encode_chunk(text)
            while self.room < len(text) and self.kept:
                self.room += len(oldest := next(iter(self.kept)))
                del self.kept[oldest]
            self.kept[text] = found
            self.room -= len(text)
        return found

    def _encode_chunk(self, text: bytes) -> Chunk:
        ids = self.encode(text)
        first, last = _FIRST_STOP.search(text), _LAST_STOP.match(text)
        if first:
            ends = np.cumsum(self.lengths[ids])
            start, stop = np.searchsorted(ends, (first.end(), last.end()))
            if ends[start] == first.end() and ends[stop] == last.end():
                return Chunk(ids, int(start) + 1, int(stop) + 1, text[: first.end()], text[last.end() :])
        return Chunk(ids, -1, -1, text, b"")

    def encode_chunks(self, chunks: list[bytes]) -> np.ndarray:
        """The ids of the text that the chunks make up, equal to those of encoding it whole."""
        if len(chunks) == 1:
            return self._chunk(chunks[0]).ids
        done, pending = [], []
        for text in chunks:
            chunk = self._chunk(text)
            if chunk.start < 0:
                pending.append(text)
                continue
            done += [self.encode(b"".join([*pending, chunk.head])), chunk.ids[chunk.start : chunk.stop]]
            pending = [chunk.tail]
        return np.concatenate([*done, self.encode(b"".join(pending))]) if chunks else np.zeros(0, np.uint32)


def cuts(data: np.ndarray, bits: int = CHUNK_BITS) -> np.ndarray:
    """Positions where a chunk may end: chosen by the 32 bytes before them, never inside a character."""
    h = _GEAR[data]
    for k in (1, 2, 4, 8, 16):
        h[k:] += h[:-k] << np.uint32(k)  # the right side is computed before the sum is stored
    at = np.flatnonzero(h >> np.uint32(32 - bits) == 0) + 1
    at = at[at < len(data)]
    return at[(data[at] & 0xC0) != 0x80]


def split(text: bytes, at: np.ndarray) -> list[bytes]:
    """The chunks of a text between positions of `cuts`, passing over those that make a chunk too short."""
    out, start = [], 0
    for stop in at.tolist():
        if stop - start >= LEAST_CHUNK:
            out.append(text[start:stop])
            start = stop
    return [*out, text[start:]]


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> ChunkEncoder:
    return ChunkEncoder(ranks)


def _texts(encoder: ChunkEncoder, column: pa.Array) -> Iterator[np.ndarray]:
    data, offsets = text_bytes(column)
    raw, at = data.tobytes(), cuts(data)
    bounds = np.searchsorted(at, offsets)
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        own = at[bounds[i] : bounds[i + 1]]
        yield encoder.encode_chunks(split(raw[a:b], own[own > a] - a))


def _encode(ranks: bytes) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        for block in blocks(batches):
            ids = pa.array(list(_texts(encoder, block.column("text"))), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in block.schema.names if c != "text"), ids], [*(c for c in block.schema.names if c != "text"), "ids"])

    return run


def _round_trip(ranks: bytes) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        for block in blocks(batches):
            counts, ids_hash, text_hash = [], [], []
            for ids in _texts(encoder, block.column("text")):
                counts.append(len(ids))
                ids_hash.append(hashlib.sha256(encoder.ids_text(ids)).hexdigest())
                text_hash.append(hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(counts, pa.int64()), pa.array(ids_hash, pa.string()), pa.array(text_hash, pa.string())], ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return run


def _decode(ranks: bytes) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        for batch in batches:
            texts = [None if ids is None else encoder.decode(np.array(ids, np.int64)) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(texts, pa.string())], ["key", "text"])

    return run


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The rank file of a vocabulary: base64 token and rank on each line. The folder defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode(documents: DataFrame, ranks: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ids): the token ids of every text. NULL and empty texts have none; repeated rows stay."""
    kind = documents.schema[id_column].dataType.simpleString()
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(_encode(ranks), f"id {kind}, ids array<int>").withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, ranks: bytes, id_column: str = "doc_id") -> DataFrame:
    """(id, text): the texts of token ids, special tokens included; NULL ids give a NULL text."""
    kind = encoded.schema[id_column].dataType.simpleString()
    source = encoded.select(F.col(id_column).alias("key"), "ids")
    return source.mapInArrow(_decode(ranks), f"key {kind}, text string").withColumnRenamed("key", id_column)


def round_trip(documents: DataFrame, ranks: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode and decode every text: its number of tokens, and SHA-256 of the ids and of the decoded text.

    Ids are hashed as decimals joined by commas. NULL counts as the empty text.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return source.mapInArrow(_round_trip(ranks), schema).withColumnRenamed("id", id_column)
