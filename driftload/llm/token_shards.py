"""Token ids in binary shards with constant-time access by document key.

Documents are range-partitioned by key, so shards hold them in ascending order.
A shard is two files:

* ``<name>.ids``: every document's ids one after another, as unsigned
  little-endian integers of 2 bytes (4 where the vocabulary needs them).
* ``<name>.index``: numpy arrays (``.npz``).  A minimal perfect hash function
  maps each key to a slot of its own; the slot stores a fingerprint of the key,
  which tells absent keys apart, and the key's entries in ``offsets``.

Files are written under a name of their own by each task attempt and count only
once the attempt has reported them, so a repeated task leaves no half-written shard.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .text_arrays import Memo
from .work import filesystem

MANIFEST = "first_key long, last_key long, path string, width int, n_documents long, n_tokens long"
_MARKS = ".,;:!?#*$%&|"
_MAX_LEVELS = 200

#: The characters that byte-level vocabularies write bytes with: printable Latin-1 as it is, the others from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHARACTERS = {byte: 0x100 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each key; another for each seed."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps each of n different integers to its own number below n.

    Each level is a bit array; a key sets the bit it hashes to unless another
    key of the level hashes there too, and then goes on to the next level.  A
    key's number is the count of bits set before its own.
    """

    def __init__(self, sizes: np.ndarray, words: np.ndarray):
        self.sizes, self.words = sizes, words
        self.starts = np.concatenate([[0], np.cumsum((sizes + 63) // 64)])
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @classmethod
    def of(cls, keys: np.ndarray, spread: float = 2.0) -> PerfectHash:
        sizes, words = [], []
        while len(keys):
            if len(sizes) == _MAX_LEVELS:
                raise ValueError("keys must differ")
            size = max(64, int(len(keys) * spread))
            at = (_mixed(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            bits = np.zeros((size + 63) // 64 * 64, np.uint8)
            bits[:size] = alone
            sizes.append(size)
            words.append(np.packbits(bits, bitorder="little").view("<u8"))
            keys = keys[~alone[at]]
        return cls(np.array(sizes, np.int64), np.concatenate(words) if words else np.zeros(0, np.uint64))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; -1 for most absent keys, any number for the others."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            at = (_mixed(keys[left], level) % np.uint64(size)).astype(np.int64)
            word, bit = self.starts[level] + at // 64, (at % 64).astype(np.uint64)
            below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            hit = (self.words[word] >> bit) & np.uint64(1) == 1
            found[left[hit]] = (self.before[word] + np.bitwise_count(below))[hit]
            left = left[~hit]
        return found


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mixed(keys, 999) >> np.uint64(32)).astype(np.uint32)


class ShardIndex:
    """Finds a key's entries.  Keys are sorted; entries of equal keys stand together, those without a key first."""

    def __init__(self, arrays):
        self.keys, self.offsets, self.n_null = arrays["keys"], arrays["offsets"], int(arrays["n_null"])
        self.slots = PerfectHash(arrays["sizes"], arrays["words"])
        self.prints, self.first, self.end = arrays["prints"], arrays["first"], arrays["end"]

    @staticmethod
    def arrays(keys: np.ndarray, lengths: np.ndarray, n_null: int) -> dict[str, np.ndarray]:
        different, first, copies = np.unique(keys, return_index=True, return_counts=True)
        table = PerfectHash.of(different)
        slot = table(different)
        prints, begin, end = np.empty(len(slot), np.uint32), np.empty(len(slot), np.int64), np.empty(len(slot), np.int64)
        prints[slot], begin[slot], end[slot] = _fingerprints(different), first + n_null, first + copies + n_null
        return {
            "keys": keys, "offsets": np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]), "n_null": np.int64(n_null),
            "sizes": table.sizes, "words": table.words, "prints": prints, "first": begin, "end": end,
        }

    def entries(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First entry and end of the entries of each key; equal where the shard lacks the key."""
        slot = self.slots(keys)
        there = slot >= 0
        there[there] = self.prints[slot[there]] == _fingerprints(keys[there])
        first, end = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        first[there], end[there] = self.first[slot[there]], self.end[slot[there]]
        return first, end


def _is_plain(part: str) -> bool:
    """Only letters below U+0130, whose lower case is one letter at any place."""
    return part.isalpha() and (part.isascii() or max(part) < "\u0130")


class WordEncoder:
    """Encodes whole texts with a tokenizer that drops white space and never joins words across it.

    Each run of other characters is encoded by the tokenizers library once and
    then remembered; letters and the punctuation behind them are remembered apart.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = self._tokenizer.model
        size = self._tokenizer.get_vocab_size()
        self.width = 2 if size <= 1 << 16 else 4
        self._id_bytes = [i.to_bytes(self.width, "little") for i in range(size)]
        self._of_letters = Memo(self._encode_plain, memory=96 << 20)
        self._of_marks = Memo(self._encode, memory=16 << 20)
        self._of_word = Memo(self._by_parts, memory=96 << 20)

    def _encode(self, part: str) -> bytes:
        return b"".join([self._id_bytes[i] for i in self._tokenizer.encode(part, add_special_tokens=False).ids])

    def _encode_plain(self, lowered: str) -> bytes:
        """Nothing is left to normalise or split, so the model alone gives the same ids at less cost."""
        if not lowered.isascii():
            lowered = lowered.encode().decode("latin-1").translate(_CHARACTERS)
        return b"".join([self._id_bytes[token.id] for token in self._model.tokenize(lowered)])

    def _by_parts(self, word: bytes) -> bytes:
        word = word.decode()
        letters = word.rstrip(_MARKS)
        # Lower case may end in a mark that belongs with the punctuation behind it, so only plain letters are cut off.
        if not letters.isalpha() or not _is_plain(letters):
            return self._encode(word)
        ids = self._of_letters[letters.lower()]
        return ids + self._of_marks[word[len(letters) :]] if len(letters) < len(word) else ids

    def __call__(self, text: str) -> bytes:
        return b"".join(map(self._of_word.__getitem__, text.encode().split()))


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """The Python worker's encoder, which remembers what earlier tasks have encoded."""
    return WordEncoder(tokenizer_json)


def _writer(folder: str, tokenizer_json: str, end_id: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, files, name = _encoder(tokenizer_json), None, f"{folder}/{uuid.uuid4().hex}"
        keys, lengths, n_null = [], [], 0
        end = np.array([end_id], f"<u{encode.width}").tobytes()
        for batch in batches:
            if not batch.num_rows:
                continue
            if files is None:
                files, path = filesystem(name)
                files.create_dir(path.rpartition("/")[0], recursive=True)
                payload = files.open_output_stream(f"{path}.ids")
            for text in batch.column(1):
                payload.write(ids := encode(text.as_py() or "") + end)
                lengths.append(len(ids) // encode.width)
            n_null += batch.column(0).null_count
            keys.append(batch.column(0).drop_null().to_numpy())
        if files is None:
            return
        payload.close()
        keys = np.concatenate(keys).astype(np.int64)
        np.savez(buffer := io.BytesIO(), **ShardIndex.arrays(keys, np.array(lengths), n_null))
        with files.open_output_stream(f"{path}.index") as index:
            index.write(buffer.getvalue())
        first, last = (int(keys[0]), int(keys[-1])) if len(keys) else (None, None)
        row = [first if not n_null else None, last, name, encode.width, len(lengths), int(sum(lengths))]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x], t) for x, t in zip(row, (pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))],
            [field.split()[0] for field in MANIFEST.split(", ")],
        )

    return write


def write_shards(
    docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> list[dict]:
    """Write the ids of every document, each followed by ``end_id``, in ascending order of an integer key.

    Returns the manifest: one entry for each shard, in order, with the number of
    ids before it as ``start``.  Null keys come first; rows that repeat a key
    are all written.  An empty table gives an empty manifest.
    """
    ordered = docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange("key").sortWithinPartitions("key")
    shards = [row.asDict() for row in ordered.mapInArrow(_writer(folder, tokenizer_json, end_id), MANIFEST).collect()]
    shards.sort(key=lambda s: (s["first_key"] is not None, s["first_key"] or 0, s["last_key"] or 0))
    start = 0
    for shard in shards:
        shard["start"] = start
        start += shard["n_tokens"]
    return shards


def _reader(read: Callable) -> Callable:
    """Calls ``read(index, payload file, shard)`` for each shard of the manifest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                files, path = filesystem(shard["path"])
                with files.open_input_file(f"{path}.index") as file:
                    index = ShardIndex(np.load(io.BytesIO(file.read())))
                with files.open_input_file(f"{path}.ids") as payload:
                    yield from read(index, payload, shard)

    return run


def _ids(index: ShardIndex, payload, width: int, entry: int) -> np.ndarray:
    start, end = index.offsets[entry : entry + 2].tolist()
    return np.frombuffer(payload.read_at((end - start) * width, start * width), f"<u{width}")


def _shard_rows(spark: SparkSession, shards: list[dict]) -> DataFrame:
    rows = spark.createDataFrame(shards, f"{MANIFEST}, start long")
    return rows.repartition(max(1, len(shards)))


def shard_digests(spark: SparkSession, shards: list[dict]) -> DataFrame:
    """Each document's key, place among all ids, number of ids and CRC-32 of its ids as 32-bit integers, from the files.

    Every key is looked up in its shard's index and its ids are read from there.
    """

    def digests(index: ShardIndex, payload, shard: dict) -> Iterator[pa.RecordBatch]:
        different = np.unique(index.keys)
        first, end = index.entries(different)
        keys = np.repeat(different, end - first).tolist()
        entries = np.concatenate([np.arange(index.n_null), *map(np.arange, first, end)]).astype(np.int64)
        crcs = [zlib.crc32(_ids(index, payload, shard["width"], e).astype("<u4")) for e in entries.tolist()]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([None] * index.n_null + keys, pa.int64()),
                pa.array(shard["start"] + index.offsets[entries], pa.int64()),
                pa.array(index.offsets[entries + 1] - index.offsets[entries], pa.int64()),
                pa.array(crcs, pa.int64()),
            ],
            ["key", "start", "n_tokens", "ids_crc32"],
        )

    schema = "key long, start long, n_tokens long, ids_crc32 long"
    return _shard_rows(spark, shards).mapInArrow(_reader(digests), schema)


def read_documents(spark: SparkSession, shards: list[dict], keys: list[int]) -> DataFrame:
    """The ids of the documents with these keys.  Only shards whose range holds one of them are opened; absent keys give no row."""
    wanted = np.unique(np.array(keys, np.int64))
    near = [
        s for s in shards
        if s["last_key"] is not None
        and np.any((wanted <= s["last_key"]) & (wanted >= (s["first_key"] if s["first_key"] is not None else wanted[0])))
    ]

    def documents(index: ShardIndex, payload, shard: dict) -> Iterator[pa.RecordBatch]:
        first, end = index.entries(wanted)
        found = [(key, _ids(index, payload, shard["width"], e)) for key, a, b in zip(wanted.tolist(), first, end) for e in range(a, b)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in found], pa.int64()), pa.array([i.astype(np.int64) for _, i in found], pa.list_(pa.int64()))],
            ["key", "ids"],
        )

    return _shard_rows(spark, near).mapInArrow(_reader(documents), "key long, ids array<long>")
