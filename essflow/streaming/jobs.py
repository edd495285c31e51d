"""Streaming jobs over topic records.

Each ``start_*`` function takes a streaming DataFrame of topic records (from
:mod:`essflow.sources.topic`), output and checkpoint folders and a trigger, and
starts one checkpointed query. Stateless jobs write with the exactly-once file sink
or with ``foreachBatch`` into per-batch folders; stateful jobs keep Spark's state
store and merge their updated rows into keyed tables. A restart from the same
checkpoint resumes without losing or repeating records.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from essflow.functions import columns as C
from essflow.operators import alarms as A
from essflow.operators import channels as CH
from essflow.operators import feed as FD
from essflow.operators import messages as M
from essflow.operators import readings as R
from essflow.operators import routing
from essflow.operators import wide as W
from essflow.sinks import tables as sink

AVAILABLE_NOW = {"availableNow": True}

# Readings of device clocks further ahead of broker time than this are set aside by watermarked jobs.
MAX_CLOCK_LEAD_MS = 86_400_000

# Hash buckets of an hour of routed rows (a batch reaches them all anyway), and of the values that one batch brought.
ROUTED_BUCKETS = 1
DEDUP_BUCKETS = 16


def _start(df: DataFrame, checkpoint: str, trigger: dict, name: str | None, output_mode: str = "append"):
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode).trigger(**trigger)
    return writer.queryName(name) if name else writer


def start_console_job(df: DataFrame, checkpoint: str, trigger: dict = AVAILABLE_NOW, rows: int = 20,
                      name: str | None = None) -> StreamingQuery:
    """Print every micro-batch of a stream to the console."""
    return _start(df, checkpoint, trigger, name).format("console").option("numRows", str(rows)).option(
        "truncate", "false").start()


def start_reading_job(records: DataFrame, out: str, checkpoint: str, trigger: dict = AVAILABLE_NOW,
                      name: str | None = None) -> StreamingQuery:
    """Decode and flatten every record; write flat readings, alarm and detail outputs and rejects."""
    decoded = FD.decode_feed(records)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        flat = R.flatten_readings(FD.decoded_readings(batch))
        sink.write_batch_folder(FD.rejected_records(batch), f"{out}/rejects", batch_id)
        sink.write_batch_folder(flat, f"{out}/readings", batch_id)
        sink.write_batch_folder(R.alarms(flat), f"{out}/alarms", batch_id)
        sink.write_batch_folder(R.details(flat), f"{out}/details", batch_id)
        batch.unpersist()

    return _start(decoded, checkpoint, trigger, name).foreachBatch(handle).start()


def start_landing_job(records: DataFrame, out: str, checkpoint: str, trigger: dict = AVAILABLE_NOW,
                      name: str | None = None) -> StreamingQuery:
    """Land decoded readings in the stored readings layout; rejects go to their own table."""
    decoded = FD.decode_feed(records)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        sink.write_batch_folder(FD.as_stored_readings(FD.decoded_readings(batch)), f"{out}/readings", batch_id)
        sink.write_batch_folder(FD.rejected_records(batch), f"{out}/rejects", batch_id)
        batch.unpersist()

    return _start(decoded, checkpoint, trigger, name).foreachBatch(handle).start()


def start_message_job(records: DataFrame, rules: DataFrame, broadcast_rules: bool, out: str, checkpoint: str,
                      trigger: dict = AVAILABLE_NOW, name: str | None = None) -> StreamingQuery:
    """Decode raw messages and expand them by the (static) rules; rejects and readings per batch."""
    decoded = M.decode_feed(records)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        pairs = M.apply_rules(M.decoded_messages(batch), rules, broadcast_rules=broadcast_rules)
        pairs = pairs.persist(StorageLevel.MEMORY_AND_DISK)
        sink.write_batch_folder(M.expanded_readings(pairs), f"{out}/readings", batch_id)
        rejects = M.record_rejects(batch).unionByName(M.rule_rejects(pairs))
        sink.write_batch_folder(rejects, f"{out}/rejects", batch_id)
        pairs.unpersist()
        batch.unpersist()

    return _start(decoded, checkpoint, trigger, name).foreachBatch(handle).start()


def alarm_records_stream(records: DataFrame) -> DataFrame:
    """Graded alarm records of a topic stream; stateless, so nothing is dropped for lateness."""
    flat = R.flatten_readings(FD.decoded_readings(FD.decode_feed(records)))
    return A.alarm_records(flat)


def start_alarm_job(records: DataFrame, out: str, checkpoint: str, trigger: dict = AVAILABLE_NOW,
                    name: str | None = None) -> StreamingQuery:
    """Append graded alarm records to a Parquet table (exactly-once file sink)."""
    return _start(alarm_records_stream(records), checkpoint, trigger, name).format("parquet").start(out)


def start_latest_channel_job(spark: SparkSession, records: DataFrame, table: str, checkpoint: str,
                             trigger: dict = AVAILABLE_NOW, name: str | None = None) -> StreamingQuery:
    """Keep one connection row per station; the state store holds each station's current winner."""
    flat = R.flatten_readings(FD.decoded_readings(FD.decode_feed(records)))
    latest = CH.latest_channel(flat)
    merge = sink.latest_by(["station_id"], [F.col("ts"), -F.col("seq")])

    def handle(batch: DataFrame, batch_id: int) -> None:
        sink.upsert(spark, batch, table, ["station_id"], merge)

    return _start(latest, checkpoint, trigger, name, output_mode="update").foreachBatch(handle).start()


def hourly_alarm_counts(records: DataFrame) -> DataFrame:
    """Running alarm record counts per station, hour of device time, alarm name and level."""
    alarms = alarm_records_stream(records)
    window_start = F.try_subtract(F.col("ts"), F.pmod(F.col("ts"), F.lit(C.MS_PER_HOUR)))
    return alarms.groupBy("station_id", window_start.alias("window_start"), "alarm_name", "alarm_level").agg(
        F.count(F.lit(1)).alias("records")
    )


def start_alarm_counts_job(spark: SparkSession, records: DataFrame, table: str, checkpoint: str,
                           trigger: dict = AVAILABLE_NOW, name: str | None = None) -> StreamingQuery:
    """Counts updated in place: each trigger merges the groups whose counts changed.

    The table is split by UTC day of the hour, so a trigger rewrites only the days it touches.
    """
    key = ["station_id", "window_start", "alarm_name", "alarm_level"]
    day = C.utc_day(F.col("window_start"))
    merge = sink.latest_by(key, [F.col("records")])

    def handle(batch: DataFrame, batch_id: int) -> None:
        sink.upsert(spark, batch.withColumn("day", day), table, key, lambda df: merge(df).withColumn("day", day),
                    partition_by="day")

    counts = hourly_alarm_counts(records)
    return _start(counts, checkpoint, trigger, name, output_mode="update").foreachBatch(handle).start()


def start_dedup_job(spark: SparkSession, records: DataFrame, out: str, checkpoint: str,
                    trigger: dict = AVAILABLE_NOW, name: str | None = None) -> StreamingQuery:
    """Pass each distinct payload once: the record with the smallest (partition, offset) carrying it.

    The state store remembers every value seen, so a redelivery is dropped however late it
    arrives. The table at ``out`` holds one row per value at any time, in a slice for each batch that brought new ones.
    A batch adds a slice; it rewrites another only where a value turns up at an earlier position. Batches are told apart
    by their start times, so the clock must not be set back between them.
    """
    carrying = records.filter(F.col("value").isNotNull()).withColumn("now", F.unix_millis(F.current_timestamp()))
    first = carrying.groupBy("value").agg(F.min(F.struct("partition", "offset", "now")).alias("first"), F.min("now").alias("seen"))
    told = first.filter(F.col("first.now") == F.unix_millis(F.current_timestamp())).select("first.partition", "first.offset", "value", "seen")
    merge = sink.latest_by(["value"], [-F.col("partition"), -F.col("offset")])

    def handle(batch: DataFrame, batch_id: int) -> None:
        sink.upsert(spark, batch, out, ["value"], merge, buckets=DEDUP_BUCKETS, partition_by="seen")

    return _start(told, checkpoint, trigger, name, output_mode="update").foreachBatch(handle).start()


def _store_routed(spark: SparkSession, flat: DataFrame, ordered: DataFrame, path: str, batch_id: int) -> None:
    """Store what a batch of flat readings gives: alarms beside those of other batches, wide rows and connections merged.

    ``ordered`` are the same readings with a ``seq`` that tells which of two values of a property is the later one.
    """
    changing = routing.mergeable_layout(W.pivot_entries(W.wide_entries(ordered), with_versions=True), CH.latest_channel(flat))
    alarms = routing.alarm_layout(A.alarm_records(flat), f"alarms {batch_id}", beside=changing)
    sink.replace_slices(alarms.withColumn("_bucket", F.lit(0)), path, ["slice", "_bucket"])
    sink.upsert(spark, changing, path, ["row_key"], lambda rows: routing.merge_routed(rows).select(*changing.columns),
                buckets=ROUTED_BUCKETS, partition_by="slice")


def start_routed_job(spark: SparkSession, records: DataFrame, out: str, checkpoint: str,
                     trigger: dict = AVAILABLE_NOW, name: str | None = None) -> StreamingQuery:
    """The full reading job: alarms, wide rows and latest connections merged into one routed table.

    Every record is decoded once. A reading that arrives late is merged into the row it belongs to,
    however late it is and whatever its device's clock says, so nothing waits for a watermark; only the hours
    that a batch reaches are rewritten. Records that don't decode go to ``out/rejects``, all else to ``out/routed``.
    """
    decoded = FD.decode_feed(records)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        sink.write_batch_folder(FD.rejected_records(batch), f"{out}/rejects", batch_id)
        flat = R.flatten_readings(FD.decoded_readings(batch))
        _store_routed(spark, flat, flat, f"{out}/routed", batch_id)
        batch.unpersist()

    return _start(decoded, checkpoint, trigger, name).foreachBatch(handle).start()


def start_message_tables_job(spark: SparkSession, records: DataFrame, rules: DataFrame, broadcast_rules: bool, out: str, checkpoint: str,
                             trigger: dict = AVAILABLE_NOW, name: str | None = None) -> StreamingQuery:
    """Raw messages through to the routed table: expanded by the (static) rules, then stored as :func:`start_routed_job` stores readings.

    Readings of one message share its arrival position, so their property names decide which of them is the later one.
    Records that don't decode and rules that fail go to ``out/rejects``.
    """
    decoded = M.decode_feed(records)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        pairs = M.apply_rules(M.decoded_messages(batch), rules, broadcast_rules=broadcast_rules).persist(StorageLevel.MEMORY_AND_DISK)
        sink.write_batch_folder(M.record_rejects(batch).unionByName(M.rule_rejects(pairs)), f"{out}/rejects", batch_id)
        flat = M.flat_readings(M.expanded_readings(pairs))
        _store_routed(spark, flat, flat.withColumn("seq", F.struct("seq", "field_name")), f"{out}/routed", batch_id)
        pairs.unpersist()
        batch.unpersist()

    return _start(decoded, checkpoint, trigger, name).foreachBatch(handle).start()


def start_alarm_episodes_job(spark: SparkSession, records: DataFrame, out: str, checkpoint: str, trigger: dict = AVAILABLE_NOW,
                             name: str | None = None) -> StreamingQuery:
    """Keep the episodes of every alarm up to date; :func:`read_alarm_episodes` shows them.

    Alarm records are only ever added, under the hour of their device's clock. Of each hour that a batch reaches, the runs of
    active and inactive records are found anew, so a record that comes late extends, splits or joins them, and repeating
    a batch changes nothing.
    """
    decoded = FD.decode_feed(records)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        sink.write_batch_folder(batch.agg(F.max("arrived").alias("arrived")), f"{out}/arrivals", batch_id)
        new = A.hourly(A.alarm_records(R.flatten_readings(FD.decoded_readings(batch)))).withColumn("batch", F.lit(batch_id))
        sink.replace_slices(new, f"{out}/records", ["hour", "batch"])
        stored = sink.read_slices(spark, f"{out}/records", new, "hour")
        if stored is not None:
            sink.replace_slices(A.hourly_runs(stored), f"{out}/runs", ["hour"])
        batch.unpersist()

    return _start(decoded, checkpoint, trigger, name).foreachBatch(handle).start()


def read_alarm_episodes(spark: SparkSession, out: str, delay_ms: int = 7_200_000) -> DataFrame:
    """The episodes kept by :func:`start_alarm_episodes_job`. Those that ended over ``delay_ms`` before the last arrival are closed."""
    last = spark.read.parquet(f"{out}/arrivals/batch=*").agg(F.max(F.unix_millis("arrived"))).first()[0]
    runs = spark.read.schema(A.RUNS).parquet(f"{out}/runs") if sink.exists(spark, f"{out}/runs") else spark.createDataFrame([], A.RUNS)
    return A.episodes_of_runs(runs).withColumn("closed", F.col("end_ts") < F.lit((last or 0) - delay_ms))


def _clock_is_sane(max_clock_lead_ms: int) -> Column:
    """Device time at most so far ahead of the broker's, and not before the year 1."""
    clock = F.coalesce(F.col("timestamp"), F.lit(0))
    return (clock <= F.unix_millis(F.col("arrived")) + F.lit(max_clock_lead_ms)) & (clock >= C.FIRST_DAY * C.MS_PER_DAY)


def start_clock_rejects_job(records: DataFrame, out: str, checkpoint: str, trigger: dict = AVAILABLE_NOW,
                            max_clock_lead_ms: int = MAX_CLOCK_LEAD_MS, name: str | None = None) -> StreamingQuery:
    """Append the readings that :func:`wide_rows_stream` sets aside for their clocks to a table of their own."""
    decoded = FD.decoded_readings(FD.decode_feed(records))
    return _start(decoded.filter(~_clock_is_sane(max_clock_lead_ms)), checkpoint, trigger, name).format("parquet").start(out)


def wide_rows_stream(records: DataFrame, delay: str = "10 minutes",
                     max_clock_lead_ms: int = MAX_CLOCK_LEAD_MS) -> DataFrame:
    """Wide rows of a topic stream, each emitted once the watermark passes its timestamp.

    The watermark follows device time, so readings whose clock runs more than
    ``max_clock_lead_ms`` ahead of their broker arrival are kept out: one such device
    would otherwise close every other device's rows early. :func:`start_clock_rejects_job`
    writes those readings to their own table. They, and rows behind the watermark, are
    rebuilt by the batch repair job.
    """
    decoded = FD.decoded_readings(FD.decode_feed(records))
    entries = W.wide_entries(R.flatten_readings(decoded.filter(_clock_is_sane(max_clock_lead_ms)))).withColumn("event_time", F.timestamp_millis(F.col("ts")))
    grouped = (
        entries.withWatermark("event_time", delay)
        .groupBy(*W.ENTRY_HEADER, "event_time")
        .agg(F.sort_array(F.collect_list(F.struct("name", "seq", "value"))).alias("e"))
    )
    # Sorted by (name, seq): an entry is its name's latest when the next entry has another name.
    last_per_name = F.filter(
        F.col("e"), lambda x, i: ~F.coalesce(F.get(F.col("e"), i + 1)["name"] == x["name"], F.lit(False))
    )
    fields = F.map_from_entries(F.transform(last_per_name, lambda x: F.struct(x["name"], x["value"])))
    return grouped.select(*W.ENTRY_HEADER, fields.alias("fields"))


def start_wide_rows_job(records: DataFrame, out: str, checkpoint: str, trigger: dict = AVAILABLE_NOW,
                        delay: str = "10 minutes", max_clock_lead_ms: int = MAX_CLOCK_LEAD_MS,
                        name: str | None = None) -> StreamingQuery:
    """Append closed wide rows to a Parquet table."""
    return _start(wide_rows_stream(records, delay, max_clock_lead_ms), checkpoint, trigger, name).format("parquet").start(out)
