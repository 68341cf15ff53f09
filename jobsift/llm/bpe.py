"""Byte-level BPE encoding and decoding through a sentencepiece model made from the ranks.

A rank file lists byte strings in the order in which they were merged. Written out as a
sentencepiece BPE model, with each byte shown as one printable character, each piece
scored by its negative rank and no normalisation, the same merges happen in the same
order. Texts are cut into pre-tokens by the split pattern first, and each distinct
pre-token is encoded once. Decoding looks the pieces' bytes up again.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.tables import shared
from jobsift.llm.warc import open_for

#: The published split pattern of this family of vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: One visible character for each byte: itself if Latin-1 can print it, else the next free one from U+0100.
PRINTABLE = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
AS_CHAR = {b: chr(b) for b in PRINTABLE} | {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(PRINTABLE)))}
AS_CHARS = {b: AS_CHAR[b] for b in range(256)}


def visible(data: bytes) -> str:
    return data.decode("latin-1").translate(AS_CHARS)


def read_ranks(lines: str | bytes) -> list[bytes]:
    """The byte strings of a rank file (base64 and rank on each line), in order of rank."""
    ranked = sorted((int(rank), base64.b64decode(piece)) for piece, rank in (line.split() for line in lines.splitlines() if line.strip()))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("the ranks do not run from 0 without gaps")
    return [piece for _, piece in ranked]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes(out + bytes([n]))


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protobuf field: a whole number, a 32-bit float or bytes."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + np.float32(value).tobytes()
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def sentencepiece_model(pieces: list[bytes]) -> bytes:
    """The serialised model, whose piece ids equal the ranks; the unknown piece comes last."""
    unknown, bpe = 2, 2
    body = [_field(1, _field(1, visible(p).encode()) + _field(2, -float(rank))) for rank, p in enumerate(pieces)]
    body.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    trainer = _field(3, bpe) + _field(4, len(pieces) + 1) + _field(40, len(pieces))
    #: No dummy prefix, no removal or escaping of white space.
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(body) + _field(2, trainer) + _field(3, normalizer)


class Encoder:
    """Encodes texts to little-endian 32-bit ids.

    The ids of pre-tokens are remembered, in about ``most_bytes`` of memory. Those of
    a text that are new go to sentencepiece in one call, with a blank after each. No piece
    holds a blank, so nothing merges across one, and blanks come back as unknown.
    """

    def __init__(self, pieces: list[bytes], most_bytes: int = 30_000_000):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(pieces))
        self.split = regex.compile(PATTERN).findall
        self.unknown = len(pieces)
        self.most_bytes, self.bytes = most_bytes, 0
        self.known: dict[str, bytes] = {}

    def learn(self, new: list[str]) -> None:
        # The byte 255 occurs in no text in UTF-8.
        ids = np.array(self.model.encode(visible(b"\xff".join(map(str.encode, new)) + b"\xff").replace(AS_CHAR[255], " ")), "<u4")
        ends = (4 * np.flatnonzero(ids == self.unknown)).tolist()
        packed = ids.tobytes()
        self.known.update(zip(new, (packed[a:b] for a, b in zip([0, *(end + 4 for end in ends)], ends)), strict=True))
        self.bytes += 250 * len(new) + 2 * sum(map(len, new))  # both objects and their place in the dictionary

    def encode(self, text: str | None) -> bytes:
        if self.bytes > self.most_bytes:
            self.known, self.bytes = {}, 0
        pre_tokens = self.split(text) if text else []
        if new := set(pre_tokens).difference(self.known):
            self.learn(list(new))
        return b"".join(map(self.known.__getitem__, pre_tokens))


def load_ranks(path: str) -> list[bytes]:
    """Read a rank file on the driver, from a plain path or any URI that Arrow can open."""
    with open_for(path, "r") as stream:
        return read_ranks(stream.readall())


def _each(lists: pa.Array) -> Iterator[np.ndarray]:
    """The numbers of each list, none for a null."""
    values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
    return (values[a:b] for a, b in zip(ends[:-1], ends[1:]))


def encode(text: Column | str, pieces: list[bytes], spark: SparkSession) -> Column:
    """The token ids of each text (array<int>), without special tokens; null and empty texts have none."""
    encoder = shared(spark, pieces, Encoder)

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        encode_one = encoder().encode
        ids = [encode_one(t) for t in texts.to_pylist()]
        ends = np.cumsum([0] + [len(i) // 4 for i in ids], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))

    # Else Spark would encode again for each expression that uses the ids.
    return encoded.asNondeterministic()(text)


def decode(ids: Column | str, pieces: list[bytes], spark: SparkSession) -> Column:
    """The bytes (binary) that each list of token ids stands for; null gives none."""
    known = shared(spark, pieces)

    @F.arrow_udf("binary")
    def decoded(lists: pa.Array) -> pa.Array:
        piece = known().__getitem__
        return pa.array([b"".join(map(piece, ids.tolist())) for ids in _each(lists)], pa.binary())

    return decoded(ids)


def round_trip(text: Column | str, pieces: list[bytes], spark: SparkSession) -> Column:
    """Each text encoded and decoded in one pass through Python: a struct of ``ids`` (array<int>), the
    same ``packed`` as little-endian 32-bit integers, and the bytes ``decoded`` from them."""
    encoder = shared(spark, pieces, Encoder)
    known = shared(spark, pieces)

    @F.arrow_udf("ids array<int>, packed binary, decoded binary")
    def both(texts: pa.Array) -> pa.Array:
        encode_one, piece = encoder().encode, known().__getitem__
        packed = [encode_one(t.as_py()) for t in texts]
        ids = np.frombuffer(b"".join(packed), "<i4")
        ends = np.cumsum([0] + [len(p) // 4 for p in packed], dtype=np.int32)
        decoded = pa.array((b"".join(map(piece, ids[a:b].tolist())) for a, b in zip(ends[:-1], ends[1:])), pa.binary())
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)), pa.array(packed, pa.binary()), decoded], ["ids", "packed", "decoded"])

    return both.asNondeterministic()(text)


def ids_digest(ids: Column | str) -> Column:
    """SHA-256 of each list of ids as little-endian unsigned 32-bit integers, in lower-case hex."""

    @F.arrow_udf("binary")
    def packed(lists: pa.Array) -> pa.Array:
        return pa.array([ids.astype("<u4").tobytes() for ids in _each(lists)], pa.binary())

    return F.sha2(packed(ids), 256)
