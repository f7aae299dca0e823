"""The account back end on streams.

* :func:`start_service` answers each micro-batch of requests in ``seq`` order against the
  accounts table left by the previous batch, and writes the answers, the rejects and the
  next accounts table under the batch id. A batch repeated after a stop writes a new
  committed attempt that replaces nothing, so no request is answered twice.
* :func:`login_answers` is a stream-static join: each login request against the table.
* :func:`failed_login_windows` emits a name's ten-minute window of failed logins once the
  watermark on the receipt time has passed it, so the window can no longer change.
* :func:`start_guessed_logins` reports successful logins that follow a run of wrong passwords.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators import accounts as A
from rivulet.streaming.batches import previous_batch, write_batch
from rivulet.streaming.bucketed import BucketedTable


def start_service(spark: SparkSession, start_accounts: str, requests: DataFrame, out_path: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        prev = previous_batch(spark, f"{out_path}/accounts", batch_id)
        accounts = prev if prev is not None else spark.read.parquet(start_accounts)
        served = A.request_service(batch, accounts)
        write_batch(A.answer_envelopes(served.answers), f"{out_path}/answers", batch_id)
        write_batch(served.rejects, f"{out_path}/rejects", batch_id)
        write_batch(served.accounts, f"{out_path}/accounts", batch_id)

    writer = requests.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def login_answers(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Answers with envelopes for a stream of requests, joined with a static accounts table."""
    return A.logins(requests, accounts).answers


def failed_login_windows(requests: DataFrame, accounts: DataFrame, threshold: int = 5, window: str = "10 minutes",
                         delay: str = "0 seconds") -> DataFrame:
    """Streaming bursts of wrong passwords, final once the watermark passes the window."""
    answered = A.logins(requests.withWatermark("received", delay), accounts).answers
    failed = answered.filter(F.col("code") == A.PASSWORD_ERROR)
    agg = failed.groupBy(F.col("login_name").alias("username"), F.window("received", window).alias("w")).agg(
        F.count(F.lit(1)).alias("failures"))
    return agg.filter(F.col("failures") >= threshold).select("username", F.col("w.start").alias("window_start"),
                                                             "failures")


def start_guessed_logins(requests: DataFrame, accounts: DataFrame, failures: BucketedTable, out_path: str, checkpoint: str, threshold: int = 5,
                         trigger: dict | None = None) -> StreamingQuery:
    """Write the logins that succeed after ``threshold`` wrong passwords or more, batch by batch.

    ``failures`` (key ``name``) keeps the wrong passwords since each name's last success, so a run
    may extend over batches and restarts. A batch that runs again starts from what the batches
    before it left.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        columns = batch.sparkSession.createDataFrame([], A.OPEN_RUN).schema
        runs = A.login_runs(batch, accounts, failures.read(batch_id, columns=columns)).persist()
        try:
            write_batch(A.guessed(runs, threshold), out_path, batch_id)
            failures.merge(batch_id, A.open_runs(runs), lambda old, new: old.join(new, "name", "left_anti").unionByName(new.filter("failures > 0")), columns)
        finally:
            runs.unpersist()

    writer = requests.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
