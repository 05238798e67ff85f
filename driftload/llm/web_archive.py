"""WARC archives of web pages with a two-level capture index.

Pages are sorted by a URL key with the host reversed (``org,example,www)/a``),
so the pages of a domain lie together.  Each task writes one shard:

* ``<name>.warc.gz``: one gzip member for each record;
* ``<name>.cdx``: the captures in key order, in compressed blocks;
* ``<name>.dir``: the sparse directory: each block's first key and place.

A lookup finds the shard by its first key, binary-searches the directory and
then the block, and reads only the record's range of the archive.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .work import filesystem

#: Captures in one compressed block of the index.
BLOCK_CAPTURES = 500
#: Shorter payloads are always stored in full.
MIN_REVISIT_BYTES = 1000
SHARD = "first_url string, first_id long, path string"
CAPTURE = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
_NO_ID = -(2**63)


def url_key(url: Column) -> Column:
    """The URL without its scheme and with the labels of its host in reverse; empty for null."""
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[^:/?#]*://", "")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    labels = F.array_join(F.reverse(F.split(F.lower(host), r"\.")), ",")
    return F.concat(labels, F.lit(")"), F.substring(rest, F.length(host) + 1, F.length(rest)))


def with_originals(pages: DataFrame) -> DataFrame:
    """Adds the page whose record holds the payload: of long equal payloads the one with the largest id, else the page itself.

    Equal payloads are counted where they lie before they meet, and only their
    digests are joined back, so a payload that a third of all pages have is no burden.
    """
    shared = (
        pages.where(F.col("size") >= MIN_REVISIT_BYTES)
        .groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1").select("digest", "original")
    )
    return pages.join(shared, "digest", "left")


def _record(row: dict, date: str) -> bytes:
    """One WARC record as a gzip member.  A revisit has the response's headers but no payload."""
    revisit = row["original"] is not None and row["original"] != row["page_id"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n".encode()
    block = http if revisit else http + zlib.decompress(row["payload"])
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if row['page_id'] is None else row['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": (row["url"] or "").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = f"<urn:page:{row['original']}>"
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def _parsed(member: bytes) -> dict:
    """The capture a record stands for; size and digest of a stored payload are taken from the payload itself."""
    head, _, block = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(text) if (text := fields[name][len("<urn:page:") : -1]) else None
    capture = {"page_id": page("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": None}
    if capture["record_type"] == "revisit":
        size = int(http.decode().rpartition("Content-Length: ")[2])
        return capture | {"refers_to": page("WARC-Refers-To"), "payload_bytes": size, "payload_digest": fields["WARC-Payload-Digest"][5:]}
    return capture | {"payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest()}


def write_archive(
    pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html"
) -> list[dict]:
    """Write one record for each row of ``pages`` and return the shards, ordered by their first key.

    A null payload is stored as an empty one, a null URL under the empty key.
    Rows that repeat an id have a record each.  An empty table has no shards.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"key": url_key(F.col("url")), "size": F.octet_length("payload"), "digest": F.sha1("payload")})
    # Payloads move twice, to their copies and to their shard, so they travel compressed.
    compressed = F.arrow_udf(lambda payloads: pa.array([zlib.compress(p.as_py()) for p in payloads], pa.binary()), "binary")
    rows = with_originals(rows.withColumn("payload", compressed("payload"))).withColumn(
        "payload", F.when(F.col("original").isNull() | F.col("page_id").eqNullSafe(F.col("original")), F.col("payload"))
    )
    rows = rows.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, name = None, f"{folder}/{uuid.uuid4().hex}"
        at, index_at, block, directory = 0, 0, [], []

        def close_block() -> None:
            nonlocal index_at, block
            index.write(data := zlib.compress(json.dumps(block).encode()))
            directory.append([*block[0][:2], index_at, len(data)])
            index_at, block = index_at + len(data), []

        for batch in batches:
            for row in batch.to_pylist():
                if files is None:
                    files, path = filesystem(name)
                    files.create_dir(path.rpartition("/")[0], recursive=True)
                    archive, index = (files.open_output_stream(path + end, compression=None) for end in (".warc.gz", ".cdx"))
                archive.write(record := _record(row, date))
                block.append([row["key"], _NO_ID if row["page_id"] is None else row["page_id"], at, len(record)])
                at += len(record)
                if len(block) == BLOCK_CAPTURES:
                    close_block()
        if files is None:
            return
        if block:
            close_block()
        archive.close()
        index.close()
        with files.open_output_stream(f"{path}.dir") as file:
            file.write(json.dumps(directory).encode())
        yield pa.RecordBatch.from_pydict({"first_url": [directory[0][0]], "first_id": [directory[0][1]], "path": [name]})

    shards = [row.asDict() for row in rows.mapInArrow(write, SHARD).collect()]
    return sorted(shards, key=lambda s: (s["first_url"], s["first_id"]))


class ShardReader:
    """Looks captures up in one shard.  The last block stays open, so sorted requests open each block once."""

    def __init__(self, name: str):
        files, path = filesystem(name)
        with files.open_input_file(f"{path}.dir") as file:
            self.directory = json.loads(file.read())
        self.archive, self.index = files.open_input_file(f"{path}.warc.gz"), files.open_input_file(f"{path}.cdx")
        self.block = lru_cache(maxsize=2)(self._block)

    def _block(self, number: int) -> list:
        _, _, at, length = self.directory[number]
        return json.loads(zlib.decompress(self.index.read_at(length, at)))

    def find(self, key: str, page_id: int) -> Iterator[dict]:
        """Every capture under this key and id."""
        wanted = [key, page_id]
        number = max(0, bisect.bisect_left(self.directory, wanted) - 1)
        while number < len(self.directory) and self.directory[number][:2] <= wanted:
            block = self.block(number)
            for capture in block[bisect.bisect_left(block, wanted) :]:
                if capture[:2] != wanted:
                    return
                yield _parsed(self.archive.read_at(capture[3], capture[2]))
            number += 1


def read_captures(shards: list[dict], requests: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The captures of the requested pages, one row for each record found; repeated requests count once.

    The list of shards has one entry for each file, so it is small enough for
    every task.  Requests go to the task that reads their shard.
    """
    firsts = [(s["first_url"], s["first_id"]) for s in shards]

    @F.arrow_udf("int")
    def shard_of(keys: pa.Array, ids: pa.Array) -> pa.Array:
        pairs = zip(keys.to_pylist(), ids.to_pylist())
        return pa.array([max(0, bisect.bisect_right(firsts, pair) - 1) for pair in pairs], pa.int32())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, reader = None, None
        names = [field.split()[0] for field in CAPTURE.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["shard"] != current:
                    current, reader = row["shard"], ShardReader(shards[row["shard"]]["path"])
                found += reader.find(row["key"], row["page_id"])
            yield pa.RecordBatch.from_arrays([pa.array([x[n] for x in found], k) for n, k in zip(names, kinds)], names)

    wanted = requests.select(
        url_key(F.col(url_col)).alias("key"), F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("page_id")
    ).distinct()
    if not shards:
        return wanted.sparkSession.createDataFrame([], CAPTURE)
    wanted = wanted.withColumn("shard", shard_of("key", "page_id"))
    # Requests are small and captures are not, so the number of tasks follows the shards.
    wanted = wanted.repartitionByRange(len(shards), "shard", "key", "page_id").sortWithinPartitions("shard", "key", "page_id")
    return wanted.mapInArrow(read, CAPTURE)
