import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dialmerge.llm.packing import cut_documents, join_sequences, pack, plan_sequences


def sequences_of(lengths, capacity):
    """The contents of every planned sequence, laid out piece by piece; fails where pieces overlap or leave a gap."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    steps, n = plan_sequences(counts, capacity)
    out = {i: [] for i in range(n)}
    for length in set(lengths):
        own = [s for s in steps.tolist() if s[0] == length]
        for rank in range(counts[length]):
            _, first, sequence, each, offset = [s for s in own if s[1] <= rank][-1]
            out[sequence + (rank - first) // each].append((offset + (rank - first) % each * length, length))
    for parts in out.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert 0 < at <= capacity
    return out


def fewest(lengths, capacity):
    """The fewest sequences possible, by trying every place for every piece."""
    best = len(lengths)

    def put(rest, rooms):
        nonlocal best
        if len(rooms) + math.ceil(max(0, sum(rest) - sum(rooms)) / capacity) >= best:
            return
        if not rest:
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= rest[0]}:
            i = rooms.index(room)
            put(rest[1:], [*rooms[:i], room - rest[0], *rooms[i + 1:]])
        put(rest[1:], [*rooms, capacity - rest[0]])

    put(sorted(lengths, reverse=True), [])
    return best


def test_small_plans_are_nearly_the_best_possible():
    rng, more = random.Random(2), 0
    for _ in range(400):
        capacity = rng.choice([7, 12, 20])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 11))]
        found, best = len(sequences_of(lengths, capacity)), fewest(lengths, capacity)
        assert best <= found <= best + 1
        more += found > best
    assert more <= 8


def test_large_plans_waste_little():
    rng = random.Random(3)
    lengths = [min(4096, int(rng.lognormvariate(6, 1.2)) + 1) for _ in range(20000)] + [1] * 9000 + [4096] * 50
    assert len(sequences_of(lengths, 4096)) <= math.ceil(sum(lengths) / 4096) * 1.002 + 1
    counts = np.bincount(lengths, minlength=4097)
    steps, n = plan_sequences(counts * 10**7, 4096)
    assert len(steps) < 40000 and n <= math.ceil(sum(lengths) * 10**7 / 4096) * 1.002 + 1


def test_documents_are_packed_whole(spark):
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), random.Random(5)
    texts = {i: " ".join(rng.choices(["the", "House", "río,", "x"], k=rng.randint(0, 40))) for i in range(150)}
    texts |= {150: None, 151: "", 152: "long " * 333, 153: texts[0]}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("length", F.lit(-1)).repartition(5)
    packed = pack(cut_documents(docs, path, 1, capacity=64), capacity=64)
    rows = packed.collect()
    plain, ids = Tokenizer.from_file(path), {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in join_sequences(packed).collect()}
    assert sum(map(len, ids.values())) == sum(r.length for r in rows) and max(map(len, ids.values())) <= 64
    for i, text in texts.items():
        whole = plain.encode(text or "", add_special_tokens=False).ids + [1]
        parts = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length) for r in parts] == [(k, k * 64, min(64, len(whole) - k * 64)) for k in range(math.ceil(len(whole) / 64))]
        assert [x for r in parts for x in ids[r.sequence_id][r.offset:r.offset + r.length]] == whole
    assert len(ids) <= math.ceil(sum(r.length for r in rows) / 64) + 1


@pytest.mark.parametrize("lengths", [[], [None, 0, -3, 9], [8] * 40 + [3, None]])
def test_pieces_without_a_fitting_length_get_no_sequence(spark, lengths):
    frame = spark.createDataFrame([(n, "mine") for n in lengths], "length int, offset string")
    found = pack(frame, capacity=8).collect()
    assert len(found) == len(lengths)
    assert all((r.sequence_id is None) == (r.offset is None) == (r.length is None or not 1 <= r.length <= 8) for r in found)
    assert len({r.sequence_id for r in found} - {None}) == sum(n == 8 for n in lengths) + (3 in lengths)
