"""The stored ledger: an existing table, the runs that ingestion appends to it, and snapshots laid out by month.

Parquet has no ``MERGE`` or ``DELETE``, so nothing is changed in place. Below the ledger's folder lie

* ``ingest=<run>/month=<yyyy-MM>/``: the rows that one batch appended;
* ``ingest=merged-<level>-<id>/month=.../``: the rows of many such runs in few files;
* ``snapshot=<id>/month=.../``: the whole ledger, as it was or without rows that were removed;
* ``replaced/by=<folder>/``: which folders a merged run or a snapshot stands for. It is written last, so a
  job that fails before leaves the ledger as it was.

Replaced folders are no longer read. They stay on disk for whoever keeps the folder to remove.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timestamps import ledger_date
from .ledger import prune_stored_dates

#: Columns of an appended ledger row.
APPENDED_COLUMNS = ["user_id", "date", "amount", "transaction_type", "category", "merchant", "original_message"]
#: An appended run as stored; ``run`` names the run that a row of a merged one came with.
RUN_SCHEMA = """id bigint, user_id string, date timestamp, amount decimal(18,2), transaction_type string, category string, merchant string,
                original_message string, upload_id bigint, delivery_id bigint, arrived_at timestamp, created_at timestamp, run string, month string, ingest string"""
KEY = ["user_id", "original_message", "_second", "_cents"]
#: So many runs are merged into one; so many of these again, and so on.
MERGED_RUNS = 20
#: Stands for the existing table in ``replaced``.
BASE = "base"


def cents(amount):
    """An amount as decimal cents, halves up as printed."""
    return F.round(amount.cast("double"), 2).try_cast("decimal(18,2)")


def with_match_key(df: DataFrame, date: str = "date", amount: str = "amount") -> DataFrame:
    """Adds the columns that identify a stored transaction: the date to the second and the amount to the cent."""
    return df.withColumns({"_second": F.date_trunc("second", F.col(date)), "_cents": cents(F.col(amount))})


def stored_month(date: str = "date"):
    """The UTC month (``yyyy-MM``) of a stored date text; NULL if it is unreadable."""
    return F.date_format(ledger_date(F.col(date)), "yyyy-MM")


def folders_in(spark: SparkSession, root: str) -> list[str]:
    """The names below ``root``, sorted; none if it does not exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


class LedgerStore:
    """The ledger below ``root``. ``base`` is the table it starts from; a snapshot takes its place."""

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        self.spark, self.root, self.base = spark, root.rstrip("/"), base

    def _log(self, folders: list[str]) -> list:
        """Which folder (``part``) is replaced ``by`` which."""
        return self.spark.read.schema("part string, by string").parquet(f"{self.root}/replaced").collect() if "replaced" in folders else []

    def _live(self) -> list[str]:
        """The folders that make up the ledger now, and ``BASE`` as long as the existing table belongs to it."""
        folders = folders_in(self.spark, self.root)
        log = self._log(folders)
        replaced, done = {row["part"] for row in log}, {row["by"] for row in log}
        runs = [f for f in folders if f.startswith("ingest=") and not f.startswith("ingest=merged-")]
        parts = [BASE, *runs, *sorted(done)]
        return [p for p in parts if p not in replaced]

    def _replace(self, parts: list[str], by: str) -> None:
        log = self.spark.createDataFrame([(p,) for p in parts], "part string").coalesce(1)
        log.write.parquet(f"{self.root}/replaced/by={by.replace('=', '%3D')}")

    def _runs(self, parts: list[str]) -> DataFrame | None:
        """The rows of the appended runs among ``parts``."""
        paths = [f"{self.root}/{p}" for p in parts if p.startswith("ingest=")]
        if not paths:
            return None
        rows = self.spark.read.schema(RUN_SCHEMA).option("basePath", self.root).parquet(*paths)
        return rows.withColumn("run", F.coalesce("run", "ingest")).drop("ingest")

    def _table(self, parts: list[str]) -> DataFrame | None:
        """The latest snapshot, with its ``month`` and the ``run`` of each row, or the existing table."""
        for part in parts:
            if part.startswith("snapshot="):
                schema = self.spark.read.parquet(f"{self.root}/{part}").schema
                # As text, whatever the folder names look like.
                schema = T.StructType([f if f.name != "month" else T.StructField("month", T.StringType()) for f in schema])
                return self.spark.read.schema(schema).parquet(f"{self.root}/{part}")
        return self.base if BASE in parts else None

    def appended(self, run: str = "") -> DataFrame | None:
        """The rows appended by the runs whose id starts with ``run``, as they were appended."""
        return self._runs([f for f in folders_in(self.spark, self.root) if f.startswith(f"ingest={run}") and not f.startswith("ingest=merged-")])

    def origins(self) -> tuple[str, list[str]]:
        """What the ledger consists of: the latest snapshot (or ``BASE``), and each run appended since, also if it was merged."""
        merged = defaultdict(list)
        for row in self._log(folders_in(self.spark, self.root)):
            merged[row["by"]].append(row["part"])
        live = self._live()
        runs = [p for p in live if p.startswith("ingest=")]
        while any(p in merged for p in runs):
            runs = [q for p in runs for q in merged.get(p, [p])]
        return next((p for p in live if p.startswith("snapshot=")), BASE), runs

    def rows_of(self, parts: list[str]) -> DataFrame | None:
        """The rows in some of the ledger's folders (see ``origins``), in the columns of ``ledger``."""
        table, runs = self._table(parts), self._runs(parts)
        if runs is None:
            return table
        rows = runs.select("id", "user_id", F.date_format("date", "yyyy-MM-dd HH:mm:ss").alias("date"), F.col("amount").cast("double"),
                           "transaction_type", "category", "merchant", "original_message", F.col("created_at").cast("string"), "run", "month")
        if table is None:
            return rows
        return table.unionByName(rows.select(*[c for c in rows.columns if c in [*table.columns, "run"]]), allowMissingColumns=True)

    def ledger(self) -> DataFrame | None:
        """The whole ledger as of now, for the reports, in the columns of the existing table.

        Where there is a snapshot, ``month`` says which files a row lies in; ``run`` names the run that appended it."""
        return self.rows_of(self._live())

    def stored_keys(self, months: dict[str, tuple] | None = None, exclude_run: str | None = None) -> DataFrame | None:
        """Match keys of every stored row with a message, limited to ``months`` (see ``batch_months``) when given.

        Snapshots and runs are pruned by month folder, the existing table on its date text (row-group statistics).
        ``exclude_run`` leaves out one run, so a retried run is compared with what was stored before it, not
        with its own earlier attempt.
        """
        live = self._live()
        parts = []
        for rows in (self._table(live), self._runs(live)):
            if rows is None:
                continue
            if months is not None:
                rows = rows.filter(F.col("month").isin(list(months))) if "month" in rows.columns else prune_stored_dates(rows, list(months.values()))
            if exclude_run is not None and "run" in rows.columns:
                rows = rows.filter(~F.col("run").eqNullSafe(exclude_run))
            if isinstance(rows.schema["date"].dataType, T.StringType):
                rows = rows.withColumn("date", ledger_date(F.col("date")))
            parts.append(with_match_key(rows).select(*KEY))
        if not parts:
            return None
        keys = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return keys.filter(F.col("original_message").isNotNull() & F.col("_second").isNotNull())

    def append(self, rows: DataFrame, run_id: str | None = None, keep: list[str] | None = None) -> str:
        """Writes ``rows`` as a new run with ``id`` and ``created_at``; returns the run id.

        ``keep`` names provenance columns (such as the upload id) stored next to the ledger columns.
        """
        run_id = run_id or uuid.uuid4().hex
        out = rows.select(*APPENDED_COLUMNS, *(keep or [])).withColumns({
            "id": F.xxhash64(F.lit(run_id), F.monotonically_increasing_id()),
            "amount": F.col("amount").cast("decimal(18,2)"),
            "created_at": F.current_timestamp(),
            "month": F.date_format("date", "yyyy-MM"),
        })
        out.write.mode("overwrite").partitionBy("month").parquet(f"{self.root}/ingest={run_id}")
        return run_id

    def merge_runs(self, except_run: str | None = None) -> None:
        """Merges runs once there are ``MERGED_RUNS`` of one size, so that later batches open few folders.

        A row is rewritten once for each level, of which there are few however many runs were appended."""
        levels = defaultdict(list)
        for part in self._live():
            if part.startswith("ingest=") and part != f"ingest={except_run}":
                levels[int(part.split("-")[1]) if part.startswith("ingest=merged-") else 0].append(part)
        for level, parts in levels.items():
            if len(parts) >= MERGED_RUNS:
                merged = f"ingest=merged-{level + 1}-{uuid.uuid4().hex}"
                _by_month(self._runs(parts), f"{self.root}/{merged}")
                self._replace(parts, merged)

    def rewrite(self, change: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
        """Writes the whole ledger, after ``change``, as a new snapshot laid out by month; returns it as written.

        Rows keep all their columns as stored. What is appended meanwhile stays part of the ledger."""
        live = self._live()
        rows = change(self.rows_of(live)).withColumn("month", stored_month())
        if "run" not in rows.columns:
            rows = rows.withColumn("run", F.lit(None).cast("string"))
        snapshot = f"snapshot={uuid.uuid4().hex}"
        _by_month(rows, f"{self.root}/{snapshot}")
        self._replace([*live, BASE], snapshot)
        return self._table([snapshot])


def _by_month(rows: DataFrame, path: str) -> None:
    """Few files for each month, in the order of users and dates; a large user spreads over several."""
    (rows.repartitionByRange("month", "user_id", "date").sortWithinPartitions("month", "user_id", "date")
     .write.partitionBy("month").parquet(path))
