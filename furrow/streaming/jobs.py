"""The long-running jobs of the two feeds, as Structured Streaming queries.

Each job takes the topic path, an output folder and a checkpoint folder.
Running a job again with the same checkpoint resumes where it stopped;
a new checkpoint replays the topic from its first record.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow import schemas
from furrow.functions import sensors as S
from furrow.operators import messages as msg_ops
from furrow.operators import quality
from furrow.operators import sensors as sensor_ops
from furrow.sources import tables
from furrow.sources.topics import stream_topic
from furrow.streaming import episodes, runner
from furrow.streaming.once import first_reads
from furrow.streaming.sinks import ChangelogSink, DayTable, TopicSink, batch_folder, latest, read_committed, summary_record


@dataclass
class JobPaths:
    out: str
    checkpoint: str

    def sink(self, name: str) -> str:
        return f"{self.out}/{name}"

    def state(self, name: str) -> str:
        return f"{self.checkpoint}/{name}"

    def rebuilt(self, generation: str) -> "JobPaths":
        """Paths for a rebuild: fresh state and a fresh output, replaying the topic from its first record.

        Earlier generations stay where they are; readers switch to the new one.
        """
        return JobPaths(out=f"{self.out}/rebuild={generation}", checkpoint=f"{self.checkpoint}/rebuild={generation}")


# --- sales --------------------------------------------------------------------------------------


def sales_summary(spark: SparkSession, topic_path: str, paths: JobPaths, drain: bool = True,
                  summary_topic: str = "sales-summary", max_files_per_trigger: int | None = None,
                  rebuild: str | None = None):
    """All-time revenue per category, published as a changelog of summary records; rejects kept aside.

    Every record read counts, copies and late records included.  Null and
    unparseable messages count as category 'error' and are also written to
    the reject output.  Run again with the same paths to resume; pass
    ``rebuild`` (a generation name) to start from the first record with
    fresh state, as ``paths.rebuilt(rebuild)`` lays out.
    """
    if rebuild:
        paths = paths.rebuilt(rebuild)
    stream = stream_topic(spark, topic_path, schemas.SALES_JSON_TOPIC, max_files_per_trigger)
    lines = msg_ops.exact_lines(stream)
    totals = lines.groupBy("category").agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("total_revenue"))

    def encode(batch: DataFrame) -> DataFrame:
        return batch.select("category", "total_revenue", *summary_record(F.col("category"), F.col("total_revenue"), summary_topic))

    q_totals = runner.start(
        totals.writeStream.outputMode("update").foreachBatch(ChangelogSink(paths.sink("summary"), encode)),
        paths.state("summary"), drain,
    )
    rejects = lines.where(F.col("status").isin("null_value", "invalid_json")).select(
        "log_partition", "log_offset", "log_time", "value", F.col("status").alias("reason")
    )
    q_rejects = runner.start(
        rejects.writeStream.format("parquet").option("path", paths.sink("rejects")), paths.state("rejects"), drain
    )
    if drain:
        runner.await_all(q_totals, q_rejects)
    return q_totals, q_rejects


def summary_totals(spark: SparkSession, paths: JobPaths) -> DataFrame:
    return latest(spark, paths.sink("summary"), ["category"], ["total_revenue"])


def sales_summary_exactly_once(spark: SparkSession, topic_path: str, paths: JobPaths, drain: bool = True,
                               max_files_per_trigger: int | None = None):
    """Revenue per category counting each log record once, however late it arrives."""
    stream = stream_topic(spark, topic_path, schemas.SALES_JSON_TOPIC, max_files_per_trigger)
    lines = first_reads(msg_ops.exact_lines(stream).select("log_partition", "log_offset", "category", "revenue"))
    totals = lines.groupBy("category").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("total_revenue"),
    )
    q = runner.start(totals.writeStream.outputMode("update").foreachBatch(ChangelogSink(paths.sink("summary"))),
                     paths.state("summary"), drain)
    if drain:
        runner.await_all(q)
    return q


def sales_minute_summary(spark: SparkSession, topic_path: str, paths: JobPaths, drain: bool = True,
                         watermark: str | None = None, summary_topic: str = "sales-summary-minute",
                         max_files_per_trigger: int | None = None):
    """Revenue per category per one-minute window of the message's own timestamp.

    Without a watermark every record counts however late it arrives and the
    window state is kept; with one, windows older than it are finalised and
    later records for them are dropped.
    """
    stream = stream_topic(spark, topic_path, schemas.SALES_JSON_TOPIC, max_files_per_trigger)
    lines = msg_ops.exact_lines(stream, event_time=True)
    timed = lines.withColumn("event_time", S.event_time(F.col("event_ms"))).where(F.col("event_time").isNotNull())
    if watermark:
        timed = timed.withWatermark("event_time", watermark)
    windows = timed.groupBy(F.window("event_time", "1 minute").alias("w"), "category").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("total_revenue")
    )

    def encode(batch: DataFrame) -> DataFrame:
        key = F.to_json(F.struct(F.col("w.start").alias("window_start"), F.col("category")))
        return batch.select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "category", "total_revenue",
            *summary_record(key, F.col("total_revenue"), summary_topic),
        )

    q = runner.start(windows.writeStream.outputMode("update").foreachBatch(ChangelogSink(paths.sink("summary"), encode)),
                     paths.state("summary"), drain)
    if drain:
        runner.await_all(q)
    return q


def minute_totals(spark: SparkSession, paths: JobPaths) -> DataFrame:
    return latest(spark, paths.sink("summary"), ["window_start", "category"], ["window_end", "total_revenue"]).select(
        "window_start", "window_end", "category", "total_revenue"
    )


def topic_scan(spark: SparkSession, topic_path: str, paths: JobPaths, drain: bool = True):
    """Copy the topic's records as text keys and values with their log position."""
    stream = stream_topic(spark, topic_path, schemas.SALES_JSON_TOPIC)
    q = runner.start(stream.writeStream.format("parquet").option("path", paths.sink("records")), paths.state("records"), drain)
    if drain:
        runner.await_all(q)
    return q


def sales_table(path: str) -> DayTable:
    """The loaded sales table."""
    return DayTable(path, schemas.SALES_TABLE, F.unix_date(F.to_date("timestamp")))


class SalesTableSink:
    """Loads generator records into the relational sales table.

    Insert time is the record's append time cut to the second, so a retried
    batch stamps the same time.  Rows the table cannot hold go to the
    reject table with a reason; the earliest appended record of each primary
    key is loaded, and keys already in the table are not loaded again.
    """

    def __init__(self, table_path: str, reject_path: str):
        self.table = sales_table(table_path)
        self.reject_path = reject_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stamped = batch.withColumn("timestamp", F.date_trunc("second", "log_time")).withColumn("reason", quality.sales_reject_reason())
        stamped.persist()
        stamped.where(F.col("reason").isNotNull()).select(
            "log_partition", "log_offset", "log_time", "transaction_id", "product_id", "category", "quantity", "price", "reason"
        ).write.parquet(batch_folder(self.reject_path, batch_id))
        accepted = stamped.where(F.col("reason").isNull()).withColumn("price", quality.rounded_money(F.col("price")))
        first = F.min(F.struct("log_time", "log_partition", "log_offset", "product_id", "category", "quantity", "price"))
        winners = accepted.groupBy("transaction_id", "timestamp").agg(first.alias("r")).select(
            "transaction_id", "r.product_id", "r.category", "r.quantity", "r.price", "timestamp"
        )
        fresh = _exclude_stored(spark, winners, self.table, list(schemas.SALES_KEY), batch_id)
        rows = fresh.select(*[f.name for f in schemas.SALES_TABLE.fields])
        tables.check_columns(rows, schemas.SALES_TABLE)
        self.table.write(rows, batch_id)
        stamped.unpersist()


def _exclude_stored(spark: SparkSession, rows: DataFrame, table: DayTable, key: list[str], batch_id: int,
                    base_path: str | None = None, usual_range: tuple | None = None) -> DataFrame:
    """Rows whose key is not yet stored by an earlier batch or in the base table.

    Of the loaded table only the batch's days are listed, and of the base table
    only keys inside the batch's time span are read (the bound is pushed into the
    scan).  With ``usual_range``, keys outside it (junk times) are looked up on
    their own, so one absurd time does not widen the span to the whole table.  The
    batch's own earlier attempt is ignored, so a retry writes the same rows again.
    """
    t = F.col("timestamp")
    usual = t.between(*usual_range) if usual_range else F.lit(True)
    bounds = rows.agg(
        F.min(F.when(usual, t)).alias("lo"), F.max(F.when(usual, t)).alias("hi"), F.count_if(~usual).alias("odd"),
        F.collect_set(table.day).alias("days"),
    ).first()
    if not bounds["days"]:
        return rows
    span = F.lit(False)
    if bounds["lo"] is not None:
        span = t.between(bounds["lo"], bounds["hi"])
    if bounds["odd"]:
        span = span | ~usual
    stored = table.read(spark, sorted(bounds["days"])).where(F.col("batch_id") != batch_id).where(span).select(*key)
    if base_path:
        stored = stored.unionByName(spark.read.parquet(base_path).where(span).select(*key))
    return rows.join(stored, key, "left_anti")


def sales_table_load(spark: SparkSession, topic_path: str, paths: JobPaths, drain: bool = True,
                     max_files_per_trigger: int | None = None):
    stream = stream_topic(spark, topic_path, schemas.SALES_RECORDS_TOPIC, max_files_per_trigger)
    sink = SalesTableSink(paths.sink("sales_transactions"), paths.sink("rejects"))
    q = runner.start(stream.writeStream.foreachBatch(sink), paths.state("load"), drain)
    if drain:
        runner.await_all(q)
    return q


# --- sensors ------------------------------------------------------------------------------------


#: Readings dated after 2099 are kept together, as those before 1970 are: junk times would fill a folder each.
LAST_DAY = 47_481
DAY_MS = 86_400_000


def inserted_readings(path: str) -> DayTable:
    """The readings that loads added to the stored readings table."""
    plausible = F.col("timestamp").between(0, (LAST_DAY + 1) * DAY_MS - 1)
    return DayTable(path, schemas.SENSOR_TABLE, F.when(plausible, F.expr(f"timestamp div {DAY_MS}")).otherwise(-1).cast("int"))


class SensorTableSink:
    """Inserts telemetry into the readings table under its key (sensor_id, timestamp).

    Never creates, alters, updates or deletes stored rows: the target's
    columns are checked first, only keys absent from the stored table are
    inserted (the earliest appended record of a key wins), and everything
    else goes to a reject table with its reason.
    """

    def __init__(self, base_table: str, insert_path: str, reject_path: str):
        self.base_table = base_table
        self.inserted = inserted_readings(insert_path)
        self.reject_path = reject_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = spark.read.parquet(self.base_table)
        tables.check_columns(target.select(*[f.name for f in schemas.SENSOR_TABLE.fields]), schemas.SENSOR_TABLE)
        checked = batch.withColumn("reason", quality.sensor_reject_reason())
        checked.persist()
        accepted = checked.where(F.col("reason").isNull()).withColumn("humidity_int", quality.rounded_humidity(F.col("humidity")))
        first = F.min(F.struct("log_time", "log_partition", "log_offset", "temperature", "humidity_int", "status"))
        winners = accepted.groupBy("sensor_id", "timestamp").agg(first.alias("r")).select(
            "sensor_id", "r.temperature", F.col("r.humidity_int").alias("humidity"), "r.status", "timestamp",
            "r.log_partition", "r.log_offset",
        )
        winners.persist()
        fresh = _exclude_stored(spark, winners, self.inserted, list(schemas.SENSOR_KEY), batch_id, self.base_table,
                                usual_range=(0, schemas.MAX_EPOCH_MS))
        rows = fresh.select(*[f.name for f in schemas.SENSOR_TABLE.fields])
        tables.check_columns(rows, schemas.SENSOR_TABLE)
        self.inserted.write(rows, batch_id)
        inserted = self.inserted.read(spark, batch_id=batch_id).select(*schemas.SENSOR_KEY)
        losers = accepted.join(
            winners.join(inserted, list(schemas.SENSOR_KEY), "left_semi").select("log_partition", "log_offset"),
            ["log_partition", "log_offset"], "left_anti",
        ).withColumn("reason", F.lit("duplicate_key"))
        cols = ["log_partition", "log_offset", "log_time", "sensor_id", "temperature", "humidity", "status", "timestamp", "reason"]
        checked.where(F.col("reason").isNotNull()).select(*cols).unionByName(losers.select(*cols)) \
            .write.parquet(batch_folder(self.reject_path, batch_id))
        winners.unpersist()
        checked.unpersist()


def sensor_table_load(spark: SparkSession, topic_path: str, base_table: str, paths: JobPaths, drain: bool = True,
                      max_files_per_trigger: int | None = None):
    stream = stream_topic(spark, topic_path, schemas.SENSOR_TOPIC, max_files_per_trigger)
    sink = SensorTableSink(base_table, paths.sink("inserted"), paths.sink("rejects"))
    q = runner.start(stream.writeStream.foreachBatch(sink), paths.state("load"), drain)
    if drain:
        runner.await_all(q)
    return q


def alert_value() -> Column:
    """An alert as JSON: the reading and which of the two rules it broke, nulls included."""
    reading = F.struct("sensor_id", "temperature", "humidity", "status", "timestamp", "high_temperature", "low_humidity")
    return F.to_json(reading, {"ignoreNullFields": "false"})


def sensor_alerts(spark: SparkSession, topic_path: str, paths: JobPaths, drain: bool = True,
                  alert_topic: str = "sensor-alerts", max_files_per_trigger: int | None = None):
    """Publish readings above 35 degrees or below 20% humidity, keyed by sensor id, with their reasons.

    Tombstones are dropped; a tap counts records, tombstones, NaN
    temperatures and alerts per batch as the named metrics ``sensor_tap``.
    """
    stream = stream_topic(spark, topic_path, schemas.SENSOR_TOPIC, max_files_per_trigger)
    tapped = stream.observe("sensor_tap", *sensor_ops.tap_metrics())
    values = tapped.where(~S.is_tombstone(*sensor_ops.value_cols()))
    flagged = sensor_ops.with_alert_flags(values).where(F.col("high_temperature") | F.col("low_humidity"))
    out = flagged.select(
        F.col("sensor_id").alias("key"), alert_value().alias("value"), F.lit(alert_topic).alias("topic"),
        "log_partition", "log_offset", "record_key", "sensor_id", "temperature", "humidity", "status", "timestamp",
        "high_temperature", "low_humidity",
    )
    q = runner.start(out.writeStream.format("parquet").option("path", paths.sink("alerts")), paths.state("alerts"), drain)
    if drain:
        runner.await_all(q)
    return q


class TapSink:
    """Writes each micro-batch unchanged, with the named counts observed while writing it.

    The counts come from an ``Observation`` on that same write and are kept
    per batch id (a retried batch's newest attempt wins), so every batch is
    counted however many batches a run has.
    """

    METRICS = ("records", "null_values", "nan_temperature", "alerts")

    def __init__(self, passthrough_path: str, metrics_path: str):
        self.passthrough_path = passthrough_path
        self.metrics_path = metrics_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from pyspark.sql import Observation

        seen = Observation("sensor_tap")
        batch.observe(seen, *sensor_ops.tap_metrics()).write.parquet(batch_folder(self.passthrough_path, batch_id))
        counts = seen.get
        schema = ", ".join(f"{m} long" for m in self.METRICS)
        batch.sparkSession.createDataFrame([tuple(counts[m] for m in self.METRICS)], schema) \
            .write.parquet(batch_folder(self.metrics_path, batch_id))


def stream_tap(spark: SparkSession, topic_path: str, paths: JobPaths, drain: bool = True,
               max_files_per_trigger: int | None = None):
    """Pass the sensor stream through unchanged while keeping per-batch named counts."""
    stream = stream_topic(spark, topic_path, schemas.SENSOR_TOPIC, max_files_per_trigger)
    sink = TapSink(paths.sink("passthrough"), paths.sink("metrics"))
    q = runner.start(stream.writeStream.foreachBatch(sink), paths.state("tap"), drain)
    if drain:
        runner.await_all(q)
    return q


def tap_totals(spark: SparkSession, metrics_path: str) -> DataFrame:
    """Sum the named counts the tap kept over all of its batches."""
    per_batch = read_committed(spark, metrics_path)
    return per_batch.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in TapSink.METRICS])


def alert_counts_per_minute(spark: SparkSession, topic_path: str, paths: JobPaths, drain: bool = True,
                            max_files_per_trigger: int | None = None):
    """Alerts per minute of reading time with the sensors that sent them, each record counted once.

    The stream keeps one counter per (minute, sensor), so late records are
    added however late they come; the per-minute totals are read from that
    keyed table.
    """
    stream = stream_topic(spark, topic_path, schemas.SENSOR_TOPIC, max_files_per_trigger)
    counted = S.valid_epoch_ms(F.col("timestamp")) & S.is_alert(F.col("temperature"), F.col("humidity"))
    minute = F.date_trunc("minute", F.timestamp_millis("timestamp"))
    marked = stream.select("log_partition", "log_offset", F.when(counted, minute).alias("minute"), F.when(counted, F.col("sensor_id")).alias("sensor_id"))
    counts = first_reads(marked).where("minute is not null").groupBy("minute", "sensor_id").agg(F.count(F.lit(1)).alias("alerts"))
    q = runner.start(counts.writeStream.outputMode("update").foreachBatch(ChangelogSink(paths.sink("minute_sensor"))),
                     paths.state("minute_sensor"), drain)
    if drain:
        runner.await_all(q)
    return q


def alert_minute_totals(spark: SparkSession, paths: JobPaths) -> DataFrame:
    per_sensor = read_committed(spark, paths.sink("minute_sensor"))
    newest = per_sensor.groupBy("minute", "sensor_id").agg(F.max(F.struct("batch_id", "alerts")).alias("s"))
    return newest.groupBy("minute").agg(
        F.sum("s.alerts").cast("bigint").alias("alerts"), F.count("sensor_id").cast("bigint").alias("sensors")
    )


def sensor_latest_state(spark: SparkSession, topic_path: str, paths: JobPaths, drain: bool = True,
                        max_files_per_trigger: int | None = None):
    """Keyed current-state table: each sensor's newest reading, merged as records arrive."""
    stream = stream_topic(spark, topic_path, schemas.SENSOR_TOPIC, max_files_per_trigger).drop("record_key")
    recs = first_reads(stream).where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())
    newest = F.max(F.struct("timestamp", "log_time", "log_partition", "log_offset", "temperature", "humidity", "status"))
    state = recs.groupBy("sensor_id").agg(newest.alias("r"), F.count(F.lit(1)).alias("updates")).select(
        "sensor_id", "r.temperature", "r.humidity", "r.status", "r.timestamp", "r.log_time", "updates"
    )
    q = runner.start(state.writeStream.outputMode("update").foreachBatch(ChangelogSink(paths.sink("state"))),
                     paths.state("state"), drain)
    if drain:
        runner.await_all(q)
    return q


STATE_VALUES = ["temperature", "humidity", "status", "timestamp", "log_time", "updates"]


def current_state(spark: SparkSession, paths: JobPaths) -> DataFrame:
    """The keyed current-state table: the newest snapshot merged with the changes after it."""
    return latest(spark, paths.sink("state"), ["sensor_id"], STATE_VALUES)


def compact_state(spark: SparkSession, paths: JobPaths) -> int:
    """Merge the latest-state changelog into a new snapshot of the current-state table."""
    from furrow.streaming.sinks import compact

    return compact(spark, paths.sink("state"), ["sensor_id"], STATE_VALUES)


def alert_episodes(spark: SparkSession, topic_path: str, paths: JobPaths, drain: bool = True,
                   max_files_per_trigger: int | None = None, gap_ms: int = episodes.EPISODE_GAP_MS,
                   slice_ms: int = episodes.SLICE_MS):
    """Group each sensor's alert readings into episode fragments with state per sensor and slice.

    One query writes the first read of every alert reading to a topic of its own, and a
    second merges these into fragments and publishes each change.  ``episode_changes``
    reads the changes; ``current_episodes`` with the same gap and slice width the episodes.
    """
    stream = stream_topic(spark, topic_path, schemas.SENSOR_TOPIC, max_files_per_trigger)
    fields = ("sensor_id", "timestamp", "temperature", "humidity")
    marked = stream.select("log_partition", "log_offset", *[F.when(episodes.is_alert_reading(), F.col(c)).alias(c) for c in fields])
    readings = first_reads(marked).where("sensor_id is not null").select(*fields)

    def collect_alerts(drain: bool):
        writer = readings.writeStream.format("parquet").option("path", paths.sink("alert_readings"))
        return runner.start(writer, paths.state("alert_readings"), drain)

    runner.await_all(collect_alerts(True))  # also a lasting run starts so: the second query needs a topic to watch
    q_alerts = None if drain else collect_alerts(False)
    alerts = spark.readStream.schema(readings.schema)
    if max_files_per_trigger:
        alerts = alerts.option("maxFilesPerTrigger", str(max_files_per_trigger))
    changes = episodes.episode_changes(episodes.with_extremes(alerts.parquet(paths.sink("alert_readings"))), gap_ms, slice_ms)
    q = runner.start(changes.writeStream.outputMode("update").foreachBatch(ChangelogSink(paths.sink("episodes"))),
                     paths.state("episodes"), drain)
    if drain:
        runner.await_all(q)
    return q if drain else (q_alerts, q)


def episode_changes(spark: SparkSession, paths: JobPaths) -> DataFrame:
    """Every published change to the fragments; a retried batch's changes are there once."""
    return read_committed(spark, paths.sink("episodes"))


def current_episodes(spark: SparkSession, paths: JobPaths, gap_ms: int = episodes.EPISODE_GAP_MS,
                     slice_ms: int = episodes.SLICE_MS) -> DataFrame:
    """The episode table: each fragment's newest change, removed ones left out, joined across slices."""
    state = latest(spark, paths.sink("episodes"), ["sensor_id", "episode_start"],
                   ["episode_end", "readings", "max_temperature", "min_humidity", "removed"])
    fragments = state.where(~F.col("removed")).drop("removed")
    return episodes.join_fragments(fragments, gap_ms, slice_ms)


def score_status_stream(spark: SparkSession, model_path: str, topic_path: str, paths: JobPaths, drain: bool = True,
                        max_files_per_trigger: int | None = None):
    """Score the sensor stream with a saved status classifier and write the predictions.

    Scoring is a stateless transform of each micro-batch, so it runs in
    append mode; readings without a usable temperature and humidity are skipped.
    """
    from pyspark.ml import PipelineModel

    from furrow.operators import models

    model = PipelineModel.load(model_path)
    stream = stream_topic(spark, topic_path, schemas.SENSOR_TOPIC, max_files_per_trigger)
    usable = stream.where(S.is_usable(F.col("temperature")) & S.is_usable(F.col("humidity")))
    scored = models.score_status(model, usable)
    out = scored.select("log_partition", "log_offset", "sensor_id", "timestamp", "status", "predicted")
    q = runner.start(out.writeStream.format("parquet").option("path", paths.sink("predictions")), paths.state("predictions"), drain)
    if drain:
        runner.await_all(q)
    return q


def output_topics(spark: SparkSession, sales_path: str, sensor_path: str, paths: JobPaths, drain: bool = True,
                  servers: str | None = None, summary_topic: str = "sales-summary", alert_topic: str = "sensor-alerts",
                  max_files_per_trigger: int | None = None):
    """Write category totals and sensor alerts to their output topics, each changed total and each alert as it comes.

    ``servers`` names a message broker (Spark's Kafka connector must be installed);
    without it the topics are kept below ``paths``, where ``output_records`` reads them.
    """
    sales = stream_topic(spark, sales_path, schemas.SALES_JSON_TOPIC, max_files_per_trigger)
    readings = stream_topic(spark, sensor_path, schemas.SENSOR_TOPIC, max_files_per_trigger)
    flagged = sensor_ops.with_alert_flags(readings).where("high_temperature or low_humidity")

    def summary(batch: DataFrame) -> DataFrame:
        return batch.select(*summary_record(F.col("category"), F.col("total_revenue"), summary_topic))

    def alerts(batch: DataFrame) -> DataFrame:
        return batch.select(F.lit(alert_topic).alias("topic"), F.encode("sensor_id", "UTF-8").alias("key"), F.encode(alert_value(), "UTF-8").alias("value"))

    queries = [
        runner.start(msg_ops.category_totals(msg_ops.exact_lines(sales)).writeStream.outputMode("update")
                     .foreachBatch(TopicSink(paths.sink(summary_topic), summary, servers)), paths.state(summary_topic), drain),
        runner.start(flagged.writeStream.foreachBatch(TopicSink(paths.sink(alert_topic), alerts, servers)), paths.state(alert_topic), drain)]
    if drain:
        runner.await_all(*queries)
    return queries


def output_records(spark: SparkSession, path: str, newest_only: bool = False) -> DataFrame:
    """The records (topic, key, value) kept at ``path``; with ``newest_only`` each key's last one."""
    records = read_committed(spark, path)
    if newest_only:
        records = records.groupBy("topic", "key").agg(F.max_by("value", "batch_id").alias("value"))
    return records.select("topic", "key", "value")
