"""Pack token sequences of many lengths into as few training sequences as possible.

How pieces pack depends on their lengths alone, and there are only as many
lengths as a sequence has tokens.  So the pieces of each length are counted,
the counts are packed, and each piece then looks up its place by its length and
its number among the pieces of that length.  The work on the counts is the same
however many pieces there are.

Packing goes in two steps.  First, small sets of pieces that are at least as
good as any other set with the same longest piece are fixed for good, such as
two pieces that fill a sequence exactly (Martello and Toth's dominance).  What
is left goes, longest first, where it leaves the least room.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dialmerge.llm.common import cut_lineage
from dialmerge.llm.tokens import encoder, load_spec, portions

CAPACITY = 4096
_RANK_BITS = 48  # a length and a number among its pieces share one long


class _Plan:
    """Packs counted lengths; steps says which pieces go where.

    A step is (length, number of its first piece, first sequence, pieces in
    each sequence, offset): the pieces from that number on, up to the next
    step of the same length, go into the sequences from the first one on.
    """

    def __init__(self, counts: np.ndarray, capacity: int):
        self.left, self.capacity = counts.astype(np.int64), capacity
        self.next = np.zeros(capacity + 1, np.int64)
        self.steps, self.sequences = [], 0

    def put(self, length: int, pieces: int, sequence: int, each: int, offset: int) -> None:
        self.steps.append((length, int(self.next[length]), sequence, each, offset))
        self.next[length] += pieces
        self.left[length] -= pieces

    def _smallest(self, n: int, beside: int) -> list[int]:
        """The n shortest pieces left besides one of the given length."""
        out = []
        for length in np.flatnonzero(self.left[:self.capacity + 1])[:n + 1].tolist():
            out += [length] * int(min(n, self.left[length] - (length == beside)))
        return out[:n]

    def _largest(self, most: int, *used: int) -> int:
        """The longest piece left of at most the given length, besides those used, or 0."""
        for length in np.flatnonzero(self.left[:max(most, 0) + 1])[::-1].tolist():
            if self.left[length] > used.count(length):
                return length
        return 0

    def _dominant(self, length: int) -> tuple[int, ...] | None:
        """What to put beside a piece so that no other filling can be better, if that is certain."""
        room = self.capacity - length
        first = self._largest(room, length)
        if not first or first == room:
            return (first,) if first else ()
        small = self._smallest(3, length)
        if sum(small[:2]) > room or len(small) < 2:
            return (first,)  # only one more fits: the longest that does
        if sum(small) > room or len(small) < 3:
            # at most two more fit, of which the shorter takes half the room at most
            second = self._largest(room - first, length, first)
            if second and second >= self._largest(room // 2, length):
                return first, second
        return None

    def reduce(self) -> None:
        """Fix dominant sets, from the longest pieces down."""
        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                beside = self._dominant(length)
                if beside is None:
                    break
                group = (length, *beside)
                # it stays dominant while pieces of all its lengths are left, as the rest only gets fewer
                times = min(int(self.left[x]) // group.count(x) for x in group)
                offset = 0
                for part in group:
                    self.put(part, times, self.sequences, 1, offset)
                    offset += part
                self.sequences += times

    def best_fit(self) -> None:
        """Put every piece left, longest first, into the sequence with the least room that takes it."""
        # sequences with equal room, as (first, how many); all of them are treated alike
        alike: list[list[tuple[int, int]]] = [[] for _ in range(self.capacity + 1)]
        some = np.zeros(self.capacity + 1, bool)
        for length in range(self.capacity, 0, -1):
            while pieces := int(self.left[length]):
                fitting = np.flatnonzero(some[length:])
                if len(fitting):
                    room = length + int(fitting[0])
                    first, many = alike[room].pop()
                    some[room] = bool(alike[room])
                else:
                    room, first = self.capacity, self.sequences
                    many = -(-pieces // (room // length))
                    self.sequences += many
                # a sequence just filled has the least room of all, so it takes as many as fit before the next one does
                each = room // length
                full = min(many, pieces // each)
                rest = min(pieces - full * each, each) if full < many else 0
                self.put(length, full * each + rest, first, each, self.capacity - room)
                for start, n, now in ((first, full, room - each * length), (first + full, int(rest > 0), room - rest * length),
                                      (first + full + int(rest > 0), many - full - int(rest > 0), room)):
                    if n and now:
                        alike[now].append((start, n))
                        some[now] = True


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, int]:
    """Pack counts[n] pieces of each length n; returns the plan's steps, sorted, and the number of sequences."""
    plan = _Plan(counts, capacity)
    plan.reduce()
    plan.best_fit()
    return np.array(sorted(plan.steps), np.int64).reshape(-1, 5), plan.sequences


def pack(pieces: DataFrame, capacity: int = CAPACITY, length: str = "length") -> DataFrame:
    """Add sequence_id and offset to every piece: pieces of one sequence lie side by side from offset 0.

    Columns of those names are replaced.  A piece whose length is NULL, below
    1 or above capacity gets no sequence.  Repeated rows are pieces of their own.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    fits = F.col(length).between(1, capacity)
    # saved rows keep their partition and their place in it
    rows = cut_lineage(pieces.select(*kept)).withColumn("_id", F.monotonically_increasing_id())
    rows = rows.withColumns({"_part": F.shiftright("_id", 33), "_length": F.when(fits, F.col(length)).otherwise(0).cast("int")})
    counts = cut_lineage(rows.groupBy("_part", "_length").agg(F.count(F.lit(1)).alias("_n")))
    totals = np.zeros(capacity + 1, np.int64)
    for r in counts.where("_length > 0").groupBy("_length").agg(F.sum("_n").alias("n")).collect():  # one row a length
        totals[r["_length"]] = r["n"]
    steps, _ = plan_sequences(totals, capacity)
    keys = steps[:, 0] << _RANK_BITS | steps[:, 1]

    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        size, rank = lengths.to_numpy().astype(np.int64), ranks.to_numpy()
        if not len(steps):
            return pa.nulls(len(size), pa.struct([("sequence_id", pa.int64()), ("offset", pa.int64())]))
        step = steps[np.maximum(np.searchsorted(keys, size << _RANK_BITS | rank, "right") - 1, 0)]
        turn = rank - step[:, 1]
        sequence, offset = step[:, 2] + turn // step[:, 3], step[:, 4] + turn % step[:, 3] * size
        return pa.StructArray.from_arrays([pa.array(sequence, mask=size == 0), pa.array(offset, mask=size == 0)],
                                          ["sequence_id", "offset"])

    earlier = Window.partitionBy("_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("_part", "_length", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    number = F.row_number().over(Window.partitionBy("_part", "_length").orderBy("_id")) - 1
    ranked = rows.withColumn("_rank", number).join(bases, ["_part", "_length"])
    placed = F.arrow_udf(place, "struct<sequence_id: bigint, offset: bigint>")("_length", F.col("_base") + F.col("_rank"))
    return ranked.select(*kept, placed.alias("_placed")).select(*kept, "_placed.sequence_id", "_placed.offset")


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Token ids of whole texts, each followed by end_id, in pieces of at most capacity tokens.

    Gives key, piece (from 0), start (the text's ids before the piece), length
    and ids (little-endian unsigned 32-bit).  Only longer texts are cut; NULL
    counts as the empty text, which holds end_id alone.
    """
    spec = load_spec(tokenizer)

    def cut(batches):
        encode = encoder(spec)
        for batch in batches:
            for part in portions(batch):
                ids, counts = encode.encode(part["text"])
                data = np.insert(ids.astype("<u4"), np.cumsum(counts), end_id)
                counts = counts + 1
                pieces = -(-counts // capacity)
                doc = np.repeat(np.arange(len(counts)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(counts[doc] - piece * capacity, capacity)
                ends = np.concatenate([[0], np.cumsum(length) * 4]).astype(np.int32)
                binary = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays(
                    [part["key"].take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(piece * capacity), pa.array(length), binary],
                    ["key", "piece", "start", "length", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(cut, f"key {kind}, piece int, start long, length long, ids binary").withColumnRenamed("key", key)


def join_sequences(packed: DataFrame) -> DataFrame:
    """The training sequences of packed pieces: sequence_id and ids, the pieces' ids one after another."""
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    found = packed.where("sequence_id IS NOT NULL").groupBy("sequence_id").agg(parts.alias("parts"))
    return found.select("sequence_id", F.unhex(F.array_join(F.transform("parts", lambda p: p["ids"]), "")).alias("ids"))
