"""Loads that run side by side, with the result of loading one upload after another.

Every upload gets a ticket, its place in the order of arrival.  Its load reads
and checks the file at once, against history and the clean calls committed so
far, and keeps what it would insert aside.  Then it waits for its turn: when all
earlier tickets are committed, it checks the kept calls against those committed
since it began, and commits by renaming one folder.  So the long part of many
loads runs together, and only the short last check runs in order.

Uploads that wait when a load can begin are loaded in one pass, so that many
small ones don't cost many Spark jobs each.  They stay loads of their own: each
has its ticket, its staged calls, its audit row and its commit, and a call waits
for those of the tickets before it.

A store is a folder with one table each for staging, clean and audit.  A load's
rows are the partition ``load=<ticket>`` of each table, and clean is parted by
the calls' UTC day below that, so a load reads only the days its calls touch.
The clean partition is renamed into place last and marks the load as committed.
A load that stopped can be run again at any point: what it had finished stays,
and a committed load does nothing.

The store must be on storage that renames folders atomically, such as HDFS.
Tickets are handed out by one process.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmerge.operators.matching import DEFAULT_TOL, call_day, merge_new_calls, merge_staging, touched_days, within_days
from dialmerge.operators.normalize import DEFAULT_ZONE, keep_good
from dialmerge.operators.ordered import insert_in_batch_order
from dialmerge.plans.ingest import audit_rows, read_calls
from dialmerge.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA, STAGING_COLUMNS
from dialmerge.session import save
from dialmerge.sources.exports import DEFAULT_PREFIX


@dataclass(frozen=True)
class Upload:
    """An object that arrived.  id tells it from an earlier upload of the same name."""
    id: int
    bucket: str
    object_name: str
    path: str


class LoadStore:
    """The tables that parallel loads share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._path("tickets").getFileSystem(self._conf)
        self._lock = Lock()
        self._given: dict[str, int] | None = None  # tickets by upload, read once, as one process hands them out

    def _path(self, name: str):
        return self._hadoop.Path(f"{self.root}/{name}")

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        return [s.getPath().getName() for s in self._files.listStatus(path)] if self._files.exists(path) else []

    def ticket(self, upload: Upload) -> int:
        """The upload's place in the order of arrival: a new one, or the one it got before."""
        key = hashlib.sha256(f"{upload.bucket}/{upload.object_name}#{upload.id}".encode()).hexdigest()
        with self._lock:
            if self._given is None:
                self._given = {k: int(n) for n, _, k in (name.partition("-") for name in self._names("tickets"))}
            if key not in self._given:
                place = len(self._given) + 1
                self._files.create(self._path(f"tickets/{place:012d}-{key}"), False).close()
                self._given[key] = place
            return self._given[key]

    def is_committed(self, ticket: int) -> bool:
        return ticket < 1 or self._files.exists(self._path(f"clean/load={ticket}"))

    def committed(self) -> int:
        """The last ticket up to which all loads are committed."""
        return max((int(n.removeprefix("load=")) for n in self._names("clean") if n.startswith("load=")), default=0)

    def put(self, table: str, ticket: int, rows: DataFrame) -> None:
        """Write rows as the ticket's part of a table, all or nothing; a part already there stays."""
        if not self._files.exists(self._path(f"{table}/load={ticket}")):
            self.put_loads(table, [ticket], rows.withColumn("load", F.lit(ticket).cast("long")))

    def put_loads(self, table: str, tickets: list[int], rows: DataFrame) -> None:
        """Write the parts of several tickets, told by the column load, one after another as put does."""
        parts = ["load"]
        if table == "clean":
            rows, parts = rows.withColumn("call_day", call_day(F.col("Date"))), ["load", "call_day"]
        aside = f"aside/{uuid.uuid4().hex}"
        rows.hint("rebalance", *map(F.col, parts)).write.partitionBy(*parts).parquet(f"{self.root}/{aside}")
        self._files.mkdirs(self._path(table))
        # unlike a file system's own rename, this one fails if the target has appeared meanwhile
        context = self._hadoop.FileContext.getFileContext(self._path(table).toUri(), self._conf)
        plain = self.spark.sparkContext._gateway.new_array(self._hadoop.Options.Rename, 0)
        for ticket in tickets:
            part, target = self._path(f"{aside}/load={ticket}"), self._path(f"{table}/load={ticket}")
            if not self._files.exists(target):
                self._files.mkdirs(part)  # a load without rows has a part too
                context.rename(part, target, plain)

    def clean(self, after: int = -1, upto: int | None = None, days: list[str] | None = None) -> DataFrame:
        """Clean calls of the loads after one ticket and up to another, of all or the given days."""
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CLEAN_SCHEMA) + ", load bigint, call_day string"
        self._files.mkdirs(self._path("clean"))
        found = self.spark.read.schema(schema).parquet(f"{self.root}/clean").where(F.col("load") > after)
        if upto is not None:
            found = found.where(F.col("load") <= upto)
        return found if days is None else within_days(found, days)


def commit_calls(store: LoadStore, ticket: int, calls: DataFrame, history: DataFrame, **options) -> None:
    """Insert into clean, as the load of a ticket, the calls that neither history nor earlier loads hold."""
    commit_loads(store, [ticket], calls.withColumn("load", F.lit(ticket).cast("long")), history, **options)


def commit_loads(store: LoadStore, tickets: list[int], calls: DataFrame, history: DataFrame, tol: int = DEFAULT_TOL,
                 strict: bool = False, patience: float = 3600) -> None:
    """Commit the loads of successive tickets, told by the column load of their calls.

    Raises TimeoutError if an earlier load isn't committed within patience
    seconds; running the loads again goes on from there.
    """
    before, keep = tickets[0] - 1, [*CLEAN_COLUMNS, "load"]
    began, days = store.committed(), touched_days(calls, tol)
    kept = save(merge_staging(calls, within_days(history, days), store.clean(upto=began, days=days), tol, strict, keep), "load-kept")
    deadline = time.monotonic() + patience
    while not store.is_committed(before):
        if time.monotonic() > deadline:
            raise TimeoutError(f"load {tickets[0]} has to wait for load {before}, which isn't committed")
        time.sleep(0.1)
    if began < before:
        kept = merge_new_calls(kept, store.clean(began, before, days), tol, keep)
    if len(tickets) > 1:
        kept = insert_in_batch_order(kept, "load", tol)
    store.put_loads("clean", tickets, kept)


def load_upload(store: LoadStore, upload: Upload, history: DataFrame, zone: str = DEFAULT_ZONE, **options) -> None:
    """Load one upload: stage its good records, write its audit row, and commit its new calls in its turn."""
    load_together(store, [upload], history, zone, **options)


def load_together(store: LoadStore, uploads: list[Upload], history: DataFrame, zone: str = DEFAULT_ZONE, **options) -> None:
    """Load several uploads in one pass, with the result of load_upload for one after another."""
    due = sorted({store.ticket(u): u for u in uploads}.items())
    due = [(ticket, u) for ticket, u in due if not store.is_committed(ticket)]
    while due:
        # other loads may hold the tickets between two of these; they have to come first
        run = [pair for n, pair in enumerate(due) if pair[0] == due[0][0] + n]
        due = due[len(run):]
        tickets = [ticket for ticket, _ in run]
        listing = store.spark.createDataFrame([(t, u.path, u.bucket, u.object_name, t) for t, u in run],
                                              "file_id long, path string, bucket string, object_name string, seq long")
        judged, counts = read_calls(store.spark, listing, zone, F.current_timestamp())
        calls = keep_good(judged).select(*STAGING_COLUMNS, F.col("file_id").alias("load"))
        store.put_loads("staging", tickets, calls)
        store.put_loads("audit", tickets, audit_rows(counts, F.col("seq").alias("load")))
        commit_loads(store, tickets, calls, history, **options)


def load_uploads(store: LoadStore, uploads: Iterable[Upload], history: DataFrame, prefix: str = DEFAULT_PREFIX,
                 at_once: int = 4, **options) -> None:
    """Load uploads as they arrive, several at a time; those outside the prefix do nothing.

    The order of uploads is the order of arrival.  At most at_once passes run
    together; each takes all uploads that wait when it begins.  After a stop the
    same uploads can be given again: those already committed are passed over.
    If a load fails, the later ones finish their checks and wait in vain, so
    every load's patience should be short enough to notice.
    """
    waiting: list[Upload] = []
    lock = Lock()

    def load_waiting() -> None:
        with lock:
            taken = waiting[:]
            waiting.clear()
        load_together(store, taken, history, **options)

    with ThreadPoolExecutor(at_once) as pool:
        running = []
        for upload in uploads:
            if upload.object_name.startswith(prefix):
                store.ticket(upload)
                with lock:
                    waiting.append(upload)
                running.append(pool.submit(load_waiting))
        for load in running:
            load.result()
