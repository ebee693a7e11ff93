"""Sessions of the analytics feed's visitors, kept right as messages come in.

Every micro-batch appends its changes to a table: a row with ``change`` 1 for a
session that now exists, and one with -1 for a session that a later message has
lengthened or joined to another. So files once written stay, and adding up the
changes gives the sessions as they are now, whatever the order of arrival.

The table is also the query's memory. A micro-batch looks up only the sessions
near its own messages in time, and Parquet skips files that hold none.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from personflow.operators.codec import ANALYTICS_CODEC, decode_messages

GAP = dt.timedelta(minutes=30)
SESSION = ["id", "first", "last", "messages"]
CHANGE = "id bigint, first bigint, last bigint, messages bigint, change int"


def join_sessions(sessions: DataFrame, gap: int) -> DataFrame:
    """Sessions (id, first and last moment, number of messages) with those of
    one id joined that are less than ``gap`` apart. A single message is a
    session, too."""
    in_order = Window.partitionBy("id").orderBy("first", "last")
    end_before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("first") - end_before < gap, 0).otherwise(1)
    numbered = sessions.withColumn("opens", opens).withColumn("session", F.sum("opens").over(in_order))
    joined = numbered.groupBy("id", "session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("messages").alias("messages")
    )
    return joined.select(*SESSION)


def _changes(spark: SparkSession, out_folder: str) -> DataFrame:
    """All changes; of a micro-batch that ran again after a stop, the last attempt's."""
    changes = spark.read.schema(f"{CHANGE}, batch bigint, attempt bigint").parquet(out_folder)
    return changes.join(changes.groupBy("batch").agg(F.max("attempt").alias("attempt")), ["batch", "attempt"])


def _after_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*SESSION).agg(F.sum("change").alias("change")).where("change > 0").select(*SESSION)


def start_sessions(
    messages: DataFrame,
    out_folder: str,
    *,
    checkpoint: str,
    gap: dt.timedelta = GAP,
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Keep the sessions of all visitors in ``out_folder`` as a stream of
    analytics messages arrives; a restart with the same checkpoint and folder
    goes on where it stopped, with every message counted once.

    A session is a longest run of valid messages of one id, each less than
    ``gap`` after the one before. The id 0, shared by unidentified visitors, is
    left out. No message is too late."""
    micros = int(gap / dt.timedelta(microseconds=1))

    def write(changes: DataFrame, batch: int) -> None:
        changes.write.parquet(f"{out_folder}/batch={batch}/attempt={time.time_ns()}")

    def update(arrived: DataFrame, batch: int) -> None:
        moments = arrived.select("id", F.col("at").alias("first"), F.col("at").alias("last"), F.lit(1).cast("bigint").alias("messages"))
        new = join_sessions(moments, micros)
        if batch == 0:
            write(new.withColumn("change", F.lit(1)), batch)
            return
        new = new.persist()
        try:
            start, end = new.agg(F.min("first"), F.max("last")).first()
            if start is None:
                return write(new.withColumn("change", F.lit(1)), batch)
            stored = _changes(arrived.sparkSession, out_folder)
            near = stored.where((F.col("batch") < batch) & (F.col("last") > start - micros) & (F.col("first") < end + micros))
            touches = (
                (F.col("old.id") == F.col("new.id"))
                & (F.col("new.first") - F.col("old.last") < micros)
                & (F.col("old.first") - F.col("new.last") < micros)
            )
            gone = _after_changes(near).alias("old").join(new.alias("new"), touches, "left_semi")
            now = join_sessions(gone.unionByName(new), micros)
            write(gone.withColumn("change", F.lit(-1)).unionByName(now.withColumn("change", F.lit(1))), batch)
        finally:
            new.unpersist()

    # Lets the sessions be read before the first message has come.
    no_changes = messages.sparkSession.createDataFrame([], CHANGE)
    no_changes.write.mode("ignore").parquet(f"{out_folder}/batch=-1/attempt=0")
    known = decode_messages(messages, ANALYTICS_CODEC, on_error="drop").where("id != 0")
    writer = known.select("id", F.unix_micros("produced_at").alias("at")).writeStream.foreachBatch(update)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "1 minute"})).start()


def read_sessions(spark: SparkSession, out_folder: str) -> DataFrame:
    """The sessions as they are after all changes written so far."""
    return _after_changes(_changes(spark, out_folder)).select(
        "id",
        F.timestamp_micros("first").alias("session_start"),
        F.timestamp_micros("last").alias("session_end"),
        "messages",
    )
