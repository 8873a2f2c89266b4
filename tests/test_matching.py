import datetime as dt
import glob
import random

from dialmerge.operators import matching as M

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
SCHEMA = "id int, Date timestamp, Phone string, LeadID string, ListID string, Disposition string"


def call(i, secs, phone="1", lead=None, list_id="7", disp="A"):
    return (i, None if secs is None else T0 + dt.timedelta(seconds=secs), phone, lead, list_id, disp)


def ids(df):
    return sorted(r.id for r in df.collect())


def test_band_edges(spark):
    staged = spark.createDataFrame([call(1, 0), call(2, 1000), call(3, None)], SCHEMA)
    hist = spark.createDataFrame([call(10, 60.9), call(11, 1061)], SCHEMA)
    out = M.exclude_history(staged, hist, 60, strict=True)
    assert ids(out) == [2, 3]


def test_null_phone_leak(spark):
    # a staged call with no phone matching two history rows without phone comes out twice
    staged = spark.createDataFrame([call(1, 0, phone=None), call(2, 0, phone="")], SCHEMA)
    hist = spark.createDataFrame([call(10, 5, phone=None), call(11, -5, phone=None), call(12, 0, phone="")],
                                 SCHEMA)
    assert ids(M.exclude_history(staged, hist, 60)) == [1, 1, 2, 2]
    assert ids(M.exclude_history(staged, hist, 60, strict=True)) == []


def test_negative_tolerance_matches_nothing(spark):
    staged = spark.createDataFrame([call(1, 0)], SCHEMA)
    assert ids(M.merge_new_calls(staged, staged, -1)) == [1]


def brute_counts(probe, target, tol):
    out = {}
    for p in probe:
        out[p[0]] = sum(1 for t in target if p[1] and t[1] and p[2:] == t[2:]
                        and abs(int((t[1] - p[1]).total_seconds())) <= tol)
    return out


def test_band_counts_against_brute_force(spark):
    rnd = random.Random(7)
    rows = [call(i, rnd.randint(0, 20000) + rnd.random(), rnd.choice(["1", "2", None]),
                 rnd.choice([None, "L1"])) for i in range(300)]
    tgt = [call(1000 + i, rnd.randint(0, 20000) + rnd.random(), rnd.choice(["1", "2", None]),
                rnd.choice([None, "L1"])) for i in range(300)]
    probe, target = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(tgt, SCHEMA)
    got = M.band_counts(probe, {"t": (target, {"n": M.F.lit(True)})}, [60], tile_seconds=600)
    got = {r.id: r.n for r in got.collect()}
    assert got == brute_counts(rows, tgt, 60)
    pairs = M.band_pairs(probe, target, 60, left_cols=["id"], right_cols=["id"]).count()
    assert pairs == sum(brute_counts(rows, tgt, 60).values())


def test_chosen_rows_come_as_often_as_asked(spark):
    keys = [0, 1, 62, 63, 64, 127, 1 << 33, (1 << 62) + 5]
    rows = spark.createDataFrame([(k, f"row {k}") for k in keys], "call long, text string")
    chosen = {0: 1, 63: 5, 64: 2, 1 << 33: 1, (1 << 62) + 5: 3}
    found = M.take_copies(rows, spark.createDataFrame(list(chosen.items()), "call long, copies long"), "call")
    assert found.columns == rows.columns
    assert sorted(r.text for r in found.collect()) == sorted(f"row {k}" for k, n in chosen.items() for _ in range(n))
