import datetime as dt
import random

from dialmerge.operators.chains import call_chains, keep_spaced_calls

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
SCHEMA = ("Date timestamp, Phone string, LeadID string, ListID string, Disposition string, "
          "RowHash string, SourceFile string")


def made_up_calls(n, seed):
    rnd = random.Random(seed)
    rows = [(T0 + dt.timedelta(seconds=rnd.randint(0, 6000) + rnd.choice([0, 0.4, 0.9])),
             rnd.choice(["1", "2", None]), None, "7", "A", f"h{i % 50}", "f") for i in range(n)]
    rows += [(None, "1", None, "7", "A", "hn", "f")] * 2
    return rows


def naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_chains_against_brute_force(spark):
    rows = made_up_calls(500, 11)
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.k_phone, r.first_date, r.last_date, r.calls, r.distinct_hashes)
                 for r in call_chains(df, 60).collect())
    exp = []
    for ph in ["1", "2", None]:
        cs = sorted((r for r in rows if r[0] and r[1] == ph), key=lambda r: r[0])
        chain = []
        for r in cs + [None]:
            if chain and (r is None or int((r[0] - chain[-1][0]).total_seconds()) > 60):
                exp.append((ph or "", naive(chain[0][0]), naive(chain[-1][0]), len(chain),
                            len({c[5] for c in chain})))
                chain = []
            if r is not None:
                chain.append(r)
    assert got == sorted(exp)


def test_spaced_calls_against_brute_force(spark):
    rows = made_up_calls(500, 12)
    df = spark.createDataFrame(rows, SCHEMA)
    out = keep_spaced_calls(df, 60, tile_seconds=600).collect()
    got = sorted((r.k_phone, r.Date) for r in out if r.Date is not None)
    exp = []
    for ph in ["1", "2", None]:
        last = None
        for t in sorted({r[0] for r in rows if r[0] and r[1] == ph}):
            if last is None or int((t - last).total_seconds()) > 60:
                exp.append((ph or "", naive(t)))
                last = t
    assert got == sorted(exp)
    assert sum(1 for r in out if r.Date is None) == 2
    again = keep_spaced_calls(spark.createDataFrame([tuple(r[c] for c in
                              ["Date", "Phone", "LeadID", "ListID", "Disposition", "RowHash", "SourceFile"])
                              for r in out], SCHEMA), 60).count()
    assert again == len(out)
