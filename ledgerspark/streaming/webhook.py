"""Pushed messages as a stream: book new transactions into the ledger and emit one receipt per delivery.

Deliveries land as Parquet files in a folder (``delivery_id, user_id, content_type, payload,
arrived_at``) and are read in file order. Both queries keep a checkpoint, so a stopped and
restarted query continues from the first unprocessed file: nothing is lost and nothing is
processed twice.

There is no watermark: a message booked days late is still new, and de-duplication is against the
stored ledger rather than against stream state, so it holds whatever the lateness.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import maintenance as TM
from ..operators import messages as M
from ..sources.payloads import normalize_payloads

DELIVERY_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()), T.StructField("user_id", T.StringType()),
    T.StructField("content_type", T.StringType()), T.StructField("payload", T.StringType()),
    T.StructField("arrived_at", T.TimestampType())])
RECEIPT_COLUMNS = ["delivery_id", "user_id", "message_id", "status", "amount", "transaction_type", "category",
                   "merchant", "date"]


def read_deliveries(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def parse_deliveries(deliveries: DataFrame) -> DataFrame:
    """Decoded payloads with the parse outcome (``path``) and the record fields; time is the payload's or the arrival."""
    decoded = normalize_payloads(deliveries)
    return M.classify_messages(decoded, "received_at")


def receipts(deliveries: DataFrame) -> DataFrame:
    """One outcome per delivery: ``missing_body``, ``no_transaction`` or ``accepted`` with the parsed record."""
    parsed = parse_deliveries(deliveries)
    blank = F.col("body").isNull() | (F.col("body") == "")
    accepted = ~blank & F.col("path").isNotNull()
    status = F.when(blank, "missing_body").when(accepted, "accepted").otherwise("no_transaction")
    fields = {c: F.when(accepted, F.col(c)) for c in ["amount", "transaction_type", "category", "merchant", "date"]}
    return parsed.select("delivery_id", "user_id", "message_id", status.alias("status"),
                         *[v.alias(k) for k, v in fields.items()])


def start_receipts(spark: SparkSession, landing: str, output: str, checkpoint: str,
                   files_per_batch: int | None = None, available_now: bool = True):
    """Appends receipts to ``output`` as deliveries arrive."""
    writer = (receipts(read_deliveries(spark, landing, files_per_batch)).writeStream
              .format("parquet").option("path", output).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _book_batch(store: TM.LedgerStore, booked: Callable[[str], None] | None):
    def book(batch: DataFrame, batch_id: int) -> None:
        run_id = f"stream-{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
        store.merge_runs(except_run=run_id)
        # A delivery without a body gives no record.
        records = (M.records_only(parse_deliveries(batch), dated=True)
                   .select("user_id", F.col("text").alias("original_message"), "date", "amount",
                           "transaction_type", "category", "merchant", "arrived_at", "delivery_id"))
        # The rules run once per delivery; the de-duplication, the day range and the append reuse the result.
        records = records.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            keyed = TM.with_match_key(records)
            first = Window.partitionBy(*TM.KEY).orderBy("arrived_at", "delivery_id")
            once = keyed.withColumn("_rn", F.row_number().over(first)).filter(F.col("_rn") == 1).drop("_rn")
            fresh = TM.new_transactions(once.drop("_second", "_cents"), store, exclude_run=run_id)
            store.append(fresh, run_id=run_id, keep=["delivery_id", "arrived_at"])
        finally:
            records.unpersist()
        if booked is not None:
            booked(run_id)
    return book


def start_ingest(spark: SparkSession, landing: str, store: TM.LedgerStore, checkpoint: str,
                 files_per_batch: int | None = None, available_now: bool = True, booked: Callable[[str], None] | None = None):
    """Books each micro-batch's new transactions into ``store``, then calls ``booked`` with the id of the run.

    Within a batch a key is kept once (its earliest delivery); across batches the store itself
    holds every key already appended. A batch is written as run ``stream-<query id>-<batch id>``; the query
    id lies in the checkpoint. A batch that is replayed after a failure is compared with the store as it was
    before that batch and rewrites the same run, so a restart repeats nothing, and streams with checkpoints
    of their own share a store. Runs are merged as they add up. ``booked`` is called again for a replayed batch.
    """
    writer = (read_deliveries(spark, landing, files_per_batch).writeStream
              .foreachBatch(_book_batch(store, booked)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def streamed_rows(store: TM.LedgerStore, query_id: str = "") -> DataFrame:
    """Every row that streams, or the one with this id, appended to the store."""
    runs = store.appended(f"stream-{query_id}")
    if runs is None:
        return store.spark.createDataFrame([], "user_id string, date timestamp, amount decimal(18,2), "
                                               "transaction_type string, category string, merchant string, "
                                               "original_message string")
    return runs.select(*TM.APPENDED_COLUMNS)
