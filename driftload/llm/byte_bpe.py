"""Byte-level BPE encoding and decoding with a sentencepiece processor built from a rank file.

The vocabulary's byte strings become sentencepiece pieces, one character for
each byte, scored by negative rank, so that the processor merges in rank
order.  It normalises nothing.  Texts are first split into pre-tokens by the
vocabulary's pattern; each pre-token is encoded by itself.  Decoding maps every
id back to its bytes.
"""

from __future__ import annotations

import base64
import re
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text_arrays import Memo

#: How the vocabulary's authors split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts whose new pre-tokens are encoded together.
LEARN_TEXTS = 500

#: One printable character for each byte: the 256 characters from U+2800 on.
_CHARACTERS = {byte: chr(0x2800 + byte) for byte in range(256)}
#: White space other than one space between two words; without it a text falls apart at its spaces.
_IRREGULAR = re.compile(r" \s|[^\S ] |\A\s|\s\Z")


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One field of a protocol buffer message."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}i", *ids)


def _as_characters(data: bytes) -> str:
    return data.decode("latin-1").translate(_CHARACTERS)


def sentencepiece_model(vocabulary: list[bytes]) -> bytes:
    """A serialised BPE model whose piece i is ``vocabulary[i]``; one more piece stands for the unknown, which never occurs."""
    pieces = [_field(1, _as_characters(token).encode()) + _field(2, -float(rank)) for rank, token in enumerate(vocabulary)]
    pieces.append(_field(1, b"<unk>") + _field(3, 2))
    bpe = _field(3, 2)
    as_it_is = _field(1, b"identity") + b"".join(_field(n, 0) for n in (3, 4, 5))
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, bpe) + _field(3, as_it_is)


class Codec:
    """Encodes texts to ids and decodes ids to bytes.  ``rank_file``: lines of a base64 token and its rank."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines() if rank_file else [])}
        self.vocabulary = sorted(ranks, key=ranks.get)
        if [ranks[token] for token in self.vocabulary] != list(range(len(ranks))):
            raise ValueError("the ranks must run from 0 without gaps")
        self._encode = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(self.vocabulary)).encode
        self._pretokens = regex.compile(pattern).findall
        # Most words come from their own memo, so the pre-tokens behind them need little memory.  A worker keeps both
        # for as long as it lives, beside whatever runs after the encoding, and an executor has a worker for each core.
        self._of_pretoken = Memo(lambda token: _packed(self._encode(_as_characters(token.encode()))), memory=8 << 20)
        self._of_word = Memo(lambda word: self._of_text(" " + word), memory=48 << 20)

    def learn(self, texts: list[str]) -> None:
        """Encode the pre-tokens that these texts have for the first time in one call, which is faster than one by one."""
        words = {word for text in texts for word in text.split(" ")} - self._of_word.keys() - self._of_word.older.keys()
        new = list(set(self._pretokens(" " + " ".join(words))) - self._of_pretoken.keys() - self._of_pretoken.older.keys())
        ids = self._encode([_as_characters(token.encode()) for token in new], num_threads=1)
        self._of_pretoken.add(zip(new, map(_packed, ids)))

    def _of_text(self, text: str) -> bytes:
        return b"".join(map(self._of_pretoken.__getitem__, self._pretokens(text)))

    def encode(self, text: str) -> bytes:
        """The ids as little-endian 32-bit integers."""
        if _IRREGULAR.search(text):
            return self._of_text(text)
        first, *words = text.split(" ")
        return self._of_text(first) + b"".join(map(self._of_word.__getitem__, words))

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.vocabulary.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _codec(rank_file: bytes) -> Codec:
    """The Python worker's codec, which remembers what earlier tasks have encoded."""
    return Codec(rank_file)


def read_rank_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _encoded(codec: Codec, texts: pa.Array) -> list[bytes]:
    ids = []
    for start in range(0, len(texts), LEARN_TEXTS):
        some = [text or "" for text in texts.slice(start, LEARN_TEXTS).to_pylist()]
        codec.learn(some)
        ids += map(codec.encode, some)
    return ids


def _id_lists(ids: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def encode_text(text: Column, rank_file: bytes) -> Column:
    """The ids of each whole text as an array of integers; none for a null or empty text."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _id_lists(_encoded(_codec(rank_file), texts))

    return encode(text)


def decode_ids(ids: Column, rank_file: bytes) -> Column:
    """The bytes that an array of ids stands for; none for a null or empty array."""

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        codec = _codec(rank_file)
        return pa.array([codec.decode(x.values.to_numpy()) if x.is_valid and len(x) else b"" for x in lists], pa.binary())

    return decode(ids)


def encode_documents(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id and the array ``ids`` of its text."""
    return docs.select(F.col(id_col), encode_text(F.col(text_col), rank_file).alias("ids"))


def round_trip(text: Column, rank_file: bytes) -> Column:
    """A struct of each whole text's ``ids`` and the bytes they are ``decoded`` to.

    Both come from one pass; decoding a column of ids that is itself computed
    would make Spark encode every text twice.  Spark never copies a function
    that is not deterministic to several places of a plan, so it counts as one.
    """

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def there_and_back(texts: pa.Array) -> pa.Array:
        codec = _codec(rank_file)
        ids = _encoded(codec, texts)
        decoded = pa.array([codec.decode(np.frombuffer(x, "<i4")) for x in ids], pa.binary())
        return pa.StructArray.from_arrays([_id_lists(ids), decoded], ["ids", "decoded"])

    return there_and_back.asNondeterministic()(text)


def round_trip_digests(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number and SHA-256 of each document's ids, and SHA-256 of the bytes they decode to."""
    passed = docs.select(F.col(id_col), round_trip(F.col(text_col), rank_file).alias("passed"))
    ids = F.col("passed.ids")
    return passed.select(
        id_col,
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("passed.decoded", 256).alias("decoded_sha256"),
    )
