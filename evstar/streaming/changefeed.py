"""The change feed as Structured Streaming jobs: ingest, live registrations, live counts.

Change files land in a folder; each job reads them as a stream in arrival
order and keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off.

* ``ingest_updates`` drops redelivered messages with ``dropDuplicates`` on
  ``update_id`` (the ids seen live in the state store) and writes to a
  Parquet file sink, whose commit log makes each micro-batch land once.
* ``keep_changes`` files every message as applicable or not.  The registrations
  are the snapshot with each vehicle's newest applicable message, so an old change
  arriving late never overwrites a newer one, and merging again changes nothing.
* ``count_updates_by_day`` counts valid messages per UTC day of effect and
  operation.  Counts only grow, so the largest one written for a day is the
  latest, whether its day is still open or not.
* ``RegistrationCounts`` moves each changed vehicle from its old group to its new
  one, so a batch costs no full count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from evstar.functions import assignment_int, zero_to_null
from evstar.plans.updates import rejection_reason, upsert_registrations, validate_updates
from evstar.schema import UPDATES_SCHEMA

FEED_PATTERN = "stagingev_updates*.parquet"
VERSION = ["changed_at", "received_at", "update_id"]


def read_feed(spark: SparkSession, folder: str, pattern: str = FEED_PATTERN,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """The change files of ``folder`` matching ``pattern`` as a stream, typed like the feed.

    What matches may be a file or a folder of files, as Spark writes a table.
    """
    reader = spark.readStream.schema(UPDATES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def _started(writer, available_now: bool, path: str | None = None) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(path)


# ingest ------------------------------------------------------------------------

def ingest_updates(feed: DataFrame, out_path: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Every message once, whenever its copies arrive, appended to a Parquet table."""
    writer = feed.dropDuplicates(["update_id"]).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return _started(writer, available_now, out_path)


# live registrations -------------------------------------------------------------

def keep_changes(feed: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every message to a Parquet table, filed by whether it can be applied."""
    kind = F.when(rejection_reason().isNull(), "applicable").otherwise("rejected")
    writer = (feed.withColumn("kind", kind).writeStream.format("parquet").partitionBy("kind")
             .option("checkpointLocation", checkpoint))
    return _started(writer, available_now, out_path)


def live_registrations(staging: DataFrame, changes: DataFrame) -> DataFrame:
    """The snapshot with the newest applicable change of every vehicle that ``keep_changes`` has filed."""
    return upsert_registrations(staging, changes.where("kind = 'applicable'").drop("kind"))


def rejected_changes(changes: DataFrame) -> DataFrame:
    """The filed messages that cannot be applied, each once with its reason."""
    return validate_updates(changes.where("kind = 'rejected'").drop("kind"))


# daily counts --------------------------------------------------------------------

def daily_counts(feed: DataFrame, late_hours: int = 48) -> DataFrame:
    """Valid messages per UTC day of changed_at and op, those over ``late_hours`` late left out.

    Changes can be dated far ahead of their arrival, so only arrival times tell how far the feed
    has come.  They bound the ids that are kept to drop redeliveries, which are identical rows;
    the counts themselves are one number per day and op.
    """
    delay = F.unix_micros("received_at") - F.unix_micros("changed_at")
    valid = (feed.where(rejection_reason().isNull())
             .where(delay <= late_hours * 3_600_000_000)
             .withWatermark("received_at", f"{late_hours} hours")
             .dropDuplicatesWithinWatermark(["update_id"]))
    counts = valid.groupBy(F.window("changed_at", "1 day"), "op").agg(F.count(F.lit(1)).alias("updates"))
    return counts.select(F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), "op", "updates")


def count_updates_by_day(feed: DataFrame, out_path: str, checkpoint: str, late_hours: int = 48,
                         available_now: bool = True) -> StreamingQuery:
    """Append the new count of every day that a batch changes to a Parquet table."""
    writer = (daily_counts(feed, late_hours).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, _: batch.write.mode("append").parquet(out_path)))
    return _started(writer, available_now)


def latest_counts(written: DataFrame) -> DataFrame:
    """The latest count of every day and op that ``count_updates_by_day`` has written, open days included."""
    return written.groupBy("window_start", "window_end", "op").agg(F.max("updates").alias("updates"))


# live counts -----------------------------------------------------------------------

class RegistrationCounts:
    """Registered vehicles and their ranges per county, make and model year, kept current from the feed.

    ``folder`` holds the newest change of each vehicle in each batch, the rejected messages,
    and one small table of counts per batch.  A batch that runs again after a failure finds
    its counts written, or writes them from the same earlier ones.
    """

    GROUP = ["county", "make", "modelyear"]
    SUMS = ["vehicles", "ranged_vehicles", "range_sum"]

    def __init__(self, spark: SparkSession, folder: str, staging: DataFrame):
        self.spark, self.folder = spark, folder.rstrip("/")
        kinds = {f.name: f.dataType for f in UPDATES_SCHEMA}
        self.snapshot = staging.select(
            "dolvehicleid",
            F.struct(*[F.lit(None).cast(kinds[c]).alias(c) for c in VERSION], *self._state("'U'")).alias("m"))

    def _state(self, op: str) -> list:
        """What a message or snapshot row says about its vehicle's group."""
        return [(F.expr(op) == "U").alias("registered"), *self.GROUP,
                zero_to_null(assignment_int("electricrange")).cast("long").alias("range")]

    def _written(self, name: str, before: int) -> DataFrame | None:
        """What batches before the given one have written, None if nothing."""
        try:
            return self.spark.read.parquet(f"{self.folder}/{name}").where(F.col("batch") < before)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _grouped(self, states: DataFrame, sign: int) -> DataFrame:
        ranged = F.col("m.range").isNotNull().cast("long")
        return states.where("m.registered").select(
            *[F.col(f"m.{c}").alias(c) for c in self.GROUP], F.lit(sign).cast("long").alias("vehicles"),
            (ranged * sign).alias("ranged_vehicles"), (F.coalesce("m.range", F.lit(0)) * sign).alias("range_sum"))

    def _totals(self, before: int) -> DataFrame | None:
        """The counts after the last batch before the given one."""
        counts = self._written("counts", before)
        last = None if counts is None else counts.agg(F.max("batch")).first()[0]
        return None if last is None else counts.where(F.col("batch") == last).drop("batch")

    def _write_totals(self, moves: DataFrame, batch: int) -> None:
        totals = moves.groupBy(*self.GROUP).agg(*[F.sum(c).alias(c) for c in self.SUMS]).where("vehicles > 0")
        # a single file appears whole or not at all
        totals.coalesce(1).write.mode("append").parquet(f"{self.folder}/counts/batch={batch}")

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one batch of messages; of each vehicle only the newest applicable one matters."""
        if self._totals(0) is None:
            self._write_totals(self._grouped(self._newest(self.snapshot), 1), -1)
        done = self._written("counts", batch_id + 1).where(F.col("batch") == batch_id)
        if not done.isEmpty():
            return
        judged = batch.withColumn("reason", rejection_reason())
        (judged.where("reason IS NOT NULL").select("update_id", "dolvehicleid", "op", "reason").distinct()
         .write.mode("append").parquet(f"{self.folder}/rejected"))
        changes = self._newest(judged.where("reason IS NULL").select(
            "dolvehicleid", F.struct(*VERSION, *self._state("op")).alias("m")))
        path = f"{self.folder}/changes/batch={batch_id}"
        changes.write.mode("append").parquet(path)
        changes = self._newest(self.spark.read.parquet(path))

        earlier = self._written("changes", batch_id)
        known = self.snapshot if earlier is None else self.snapshot.unionByName(earlier.drop("batch"))
        old = self._newest(known.join(changes.select("dolvehicleid"), "dolvehicleid", "left_semi"))
        new = self._newest(old.unionByName(changes))
        self._write_totals(self._totals(batch_id).unionByName(self._grouped(old, -1))
                           .unionByName(self._grouped(new, 1)), batch_id)

    @staticmethod
    def _newest(states: DataFrame) -> DataFrame:
        return states.groupBy("dolvehicleid").agg(F.max("m").alias("m"))

    def start(self, feed: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        return _started(feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.merge_batch),
                        available_now)

    def current(self) -> DataFrame:
        """(county, make, modelyear, vehicles, ranged_vehicles, avg_range) after the last batch."""
        return self._totals(1 << 62).select(
            *self.GROUP, "vehicles", "ranged_vehicles",
            F.when(F.col("ranged_vehicles") > 0, F.col("range_sum") / F.col("ranged_vehicles")).alias("avg_range"))

    def rejected(self) -> DataFrame:
        """The messages that cannot be applied, each once with its reason."""
        return self.spark.read.parquet(f"{self.folder}/rejected").distinct()
