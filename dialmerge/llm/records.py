"""Token sequences as length-delimited binary records with a separate offset index.

A record file is a run of records, each framed as

    length of data (8 bytes) | its masked CRC-32C (4) | data | its masked CRC-32C (4)

in little-endian order, the framing that common record readers expect.  data
is the sequence of token ids, two bytes each where the vocabulary fits, else
four.  The index, a Parquet table, says where each document's record lies, so
a reader can fetch records in any order.

Files are named for the task attempt that wrote them and only the index makes
them count: a repeated or speculative attempt leaves at most a file that
nothing points to.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dialmerge.llm.common import cut_lineage
from dialmerge.llm.crc32c import crc32c, masked
from dialmerge.llm.tokens import encoder, load_spec, portions

HEAD, TAIL = 12, 4
_FRAMED = 1 << 18  # ids framed at a time, or one longer sequence


def _frame(ids: np.ndarray, counts: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The records of consecutive sequences as one run of bytes, and each record's whole length."""
    data, sizes = ids.view(np.uint8), counts * ids.itemsize
    heads = np.ascontiguousarray(sizes.astype("<u8")).view(np.uint8)
    lengths = sizes + HEAD + TAIL
    ends = np.cumsum(lengths)
    out = np.empty(int(lengths.sum()), np.uint8)
    at = ends - lengths
    out[at[:, None] + np.arange(8)] = heads.reshape(-1, 8)
    out[at[:, None] + np.arange(8, 12)] = masked(crc32c(heads, np.full(len(sizes), 8))).astype("<u4").view(np.uint8).reshape(-1, 4)
    out[np.arange(len(data)) + np.repeat(at + HEAD - np.cumsum(sizes) + sizes, sizes)] = data
    out[(ends - TAIL)[:, None] + np.arange(4)] = masked(crc32c(data, sizes)).astype("<u4").view(np.uint8).reshape(-1, 4)
    return out.tobytes(), lengths


def _frames(ids: np.ndarray, counts: np.ndarray):
    """_frame for a limited number of ids at a time, as it needs several times their memory."""
    ends = np.cumsum(counts)
    starts = np.flatnonzero(np.diff(ends // _FRAMED, prepend=-1))
    for first, last in zip(starts, [*starts[1:], len(counts)]):
        yield _frame(ids[ends[first] - counts[first]:ends[last - 1]], counts[first:last])


def write_records(docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text",
                  end_id: int = 0) -> DataFrame:
    """Encode every text, write record files in ascending key order, and return the saved index.

    Each text's ids are followed by end_id; NULL counts as the empty text,
    whose record holds end_id alone.  Repeated keys keep a record each,
    ordered by a hash of their text; NULL keys come first.  Without rows
    there is no file and the index is empty.  folder must be new and on
    storage that every worker sees (local, HDFS, S3 or GCS).

    The index has key, file, offset, length (bytes of the whole record),
    start (ids of all records before it), n_tokens and id_bytes.
    """
    spec = load_spec(tokenizer)
    kind = docs.schema[key].dataType.simpleString()
    folder = folder.rstrip("/")

    def write(batches):
        context, sink, offset, count = TaskContext.get(), None, 0, 0
        shard, name = context.partitionId(), ""
        encode = encoder(spec)
        try:
            for batch in batches:
                for part in portions(batch):
                    if sink is None:
                        name = f"{folder}/tokens-{shard:06d}-{uuid.uuid4().hex[:12]}.records"
                        store, path = fs.FileSystem.from_uri(name)
                        store.create_dir(path.rpartition("/")[0])
                        sink = store.open_output_stream(path)
                    ids, counts = encode.encode(part["text"])
                    ids = np.insert(ids, np.cumsum(counts), end_id)
                    counts = counts + 1
                    lengths = []
                    for framed, sizes in _frames(ids, counts):
                        sink.write(framed)
                        lengths.append(sizes)
                    lengths = np.concatenate(lengths)
                    yield pa.RecordBatch.from_pydict({
                        "key": part["key"], "shard": pa.array(np.full(len(counts), shard, np.int32)),
                        "file": [name] * len(counts), "length": lengths, "n_tokens": counts,
                        "offset": offset + np.cumsum(lengths) - lengths, "before": count + np.cumsum(counts) - counts,
                        "id_bytes": pa.array(np.full(len(counts), ids.itemsize, np.int32))})
                    offset, count = offset + int(lengths.sum()), count + int(counts.sum())
        finally:
            if sink is not None:
                sink.close()

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    order = ["key", F.xxhash64("text")]
    written = cut_lineage(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        write, f"key {kind}, shard int, file string, length long, n_tokens long, offset long, before long, id_bytes int"))
    # one row per file: a running sum over them is small
    shards = written.groupBy("shard").agg(F.sum("n_tokens").alias("ids")).withColumn(
        "ahead", F.sum("ids").over(Window.orderBy("shard")) - F.col("ids"))
    index = written.join(F.broadcast(shards.select("shard", "ahead")), "shard").select(
        F.col("key").alias(key), "file", "offset", "length", (F.col("ahead") + F.col("before")).alias("start"),
        "n_tokens", "id_bytes")
    index.write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_records(index: DataFrame) -> DataFrame:
    """The index's rows, in whatever order they come, with ids: little-endian unsigned 32-bit token ids.

    Lengths and both checksums of every record are verified.
    """
    def read(batches):
        name, source = None, None
        for batch in batches:
            for start in range(0, len(batch), 256):
                part, raw = batch.iloc[start:start + 256], []
                for file, offset, length in zip(part["file"], part["offset"], part["length"]):
                    if file != name:
                        store, path = fs.FileSystem.from_uri(file)
                        name, source = file, store.open_input_file(path)
                    raw.append(source.read_at(length, offset))
                yield part.assign(ids=_unframe(raw, part["id_bytes"].iloc[0]))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema if f.name != "ids")
    return index.drop("ids").mapInPandas(read, f"{fields}, ids binary")


def _unframe(raw: list[bytes], id_bytes: int) -> list[bytes]:
    """The ids of whole records; raises where a length or a checksum is wrong."""
    sizes = np.array([len(r) - HEAD - TAIL for r in raw])
    heads = np.frombuffer(b"".join(r[:HEAD] for r in raw), np.uint8).reshape(-1, HEAD)
    data = np.frombuffer(b"".join(r[HEAD:-TAIL] for r in raw), np.uint8)
    tails = np.frombuffer(b"".join(r[-TAIL:] for r in raw), "<u4")
    lengths = np.ascontiguousarray(heads[:, :8])
    if (lengths.view("<u8")[:, 0] != sizes).any() \
            or (masked(crc32c(lengths.ravel(), np.full(len(raw), 8))) != np.ascontiguousarray(heads[:, 8:]).view("<u4")[:, 0]).any() \
            or (masked(crc32c(data, sizes)) != tails).any():
        raise ValueError("a record's length or checksum doesn't match its content")
    return [np.frombuffer(r, f"<u{id_bytes}", offset=HEAD, count=n // id_bytes).astype("<u4").tobytes()
            for r, n in zip(raw, sizes)]
