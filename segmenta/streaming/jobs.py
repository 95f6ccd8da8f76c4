"""Streaming jobs: scoring, quarantine, re-delivery-aware counts, new points and the
customer segment table.

Every job reads export lines as a file stream, keeps its progress and state in a
checkpoint folder and writes through an exactly-once sink: the built-in Parquet file
sink, or ``foreachBatch`` writing each micro-batch to its own ``batch_id=N`` folder,
which a replayed batch overwrites rather than duplicates. ``run`` processes what has
arrived and stops (``availableNow``); running it again with the same folders resumes
where it stopped.

Jobs that ignore re-deliveries first pass the lines through a ``first deliveries``
stage (a streaming aggregate per physical line) whose Parquet output the next stage
streams from, so each stage has a single stateful operator. Keyed state is built-in
streaming aggregation throughout: it runs in the JVM, is combined map-side before the
shuffle and lives in the checkpointed state store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from segmenta.functions.vectors import zero_normalised
from segmenta.operators import models as M
from segmenta.sources import lines as L
from segmenta.sources.lines import LINE_SCHEMA
from segmenta.streaming.sources import line_stream

SCORED_SCHEMA = "line_id bigint, model_id string, cluster int, distance double"
QUARANTINE_SCHEMA = ("line_id bigint, dataset string, file_name string, line_no bigint, reason string, "
                     "field_count int, line string")
COUNTS_SCHEMA = "model_id string, window_start timestamp, cluster int, lines bigint"
NEW_POINTS_SCHEMA = "dataset string, point_id bigint, features array<double>, first_exported_at timestamp"
SEGMENT_SCHEMA = ("customer_ref bigint, line_id bigint, exported_at timestamp, features array<double>, "
                  "cluster int, distance double")


def run(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything that has arrived, then stop; progress goes to ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def batch_writer(path: str):
    """``foreachBatch`` function writing micro-batch N to ``<path>/batch_id=N``.

    A batch replayed after a failure overwrites its own folder, so every batch lands
    exactly once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")
    return write


def read_sink(spark: SparkSession, path: str, schema: str, batched: bool = False) -> DataFrame:
    """What a sink folder holds; an empty frame when nothing was written yet."""
    full = f"{schema}, batch_id bigint" if batched else schema
    try:
        df = spark.read.schema(full).parquet(path)
        df.inputFiles()
    except Exception as err:  # a sink folder exists only after the first batch
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise
    return df


def score_lines(spark: SparkSession, lines_path: str, models: list[M.StoredModel], out: str,
                checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Score each arriving valid line with its feed's model; quarantine the rest.

    Writes ``<out>/scored`` (line_id, model_id, cluster, distance) and
    ``<out>/quarantine``. Parsing and scoring are narrow projections, so a micro-batch
    is scanned once and never shuffled.
    """
    feeds = [m.dataset for m in models]

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = L.parse_lines(batch).persist()
        valid = parsed.where(F.col("reason").isNull() & F.col("dataset").isin(*feeds))
        M.score_all(valid, models, ["line_id"]).write.mode("overwrite").parquet(
            f"{out}/scored/batch_id={batch_id}")
        (parsed.where(F.col("reason").isNotNull())
         .select("line_id", "dataset", "file_name", "line_no", "reason", "field_count", "line")
         .write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}"))
        parsed.unpersist()

    stream = line_stream(spark, lines_path, max_files_per_trigger)
    run(stream.writeStream.foreachBatch(write), checkpoint)


def quarantine_lines(spark: SparkSession, lines_path: str, out: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Send each arriving line that fails parsing, with its reason, to a Parquet sink."""
    stream = line_stream(spark, lines_path, max_files_per_trigger)
    run(L.quarantine(stream).writeStream.format("parquet").option("path", out), checkpoint)


def high_water(spark: SparkSession, path: str, batch_id: int) -> int | None:
    """Largest line id of the micro-batches before ``batch_id``, or None before the first."""
    marks = read_sink(spark, path, "high_water bigint", batched=True)
    row = marks.where(F.col("batch_id") < batch_id).agg(F.max("high_water")).first()
    return None if row is None else row[0]


def first_arrival_writer(spark: SparkSession, out: str, marks: str, columns: list[str]):
    """``foreachBatch`` function keeping the keys whose first row arrived in this batch.

    The stream's aggregate emits every key touched by the batch with its first row
    (``line_id`` and the rest of ``columns``) and its largest line id (``last``). Lines arrive in
    ascending line id, so a key is new exactly when its first line id exceeds the
    largest line id of all earlier batches, the high-water mark saved per batch.
    Both writes go to the batch's own folder, so a replayed batch lands once. The
    batch is read twice (its largest line id, then its new keys) instead of cached: a
    cached aggregate batch trips Spark's cache lookup for array-valued state.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        prev = high_water(spark, marks, batch_id)
        top = batch.agg(F.max("last")).first()[0]
        new = batch if prev is None else batch.where(F.col("line_id") > F.lit(prev))
        new.select(*columns).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        mark = top if prev is None or (top is not None and top > prev) else prev
        spark.createDataFrame([(mark,)], "high_water bigint").coalesce(1).write.mode("overwrite").parquet(
            f"{marks}/batch_id={batch_id}")
    return write


def first_deliveries(spark: SparkSession, lines_path: str, out: str, checkpoint: str,
                     datasets: tuple[str, ...] | None = None, max_files_per_trigger: int | None = None) -> None:
    """Keep the first-arriving delivery of each physical line (file and line number).

    A streaming aggregate per physical line holds its first delivery and largest line
    id in the state store; only physical lines first seen in a batch are written, to
    ``<out>/batch_id=N``. The feed filter reaches the scan.
    """
    stream = line_stream(spark, lines_path, max_files_per_trigger)
    if datasets:
        stream = stream.where(F.col("dataset").isin(*datasets))
    agg = (stream.groupBy("file_name", "line_no")
           .agg(F.min(F.struct("line_id", "dataset", "line", "exported_at")).alias("first"),
                F.max("line_id").alias("last"))
           .select("file_name", "line_no", "first.*", "last"))
    cols = ["line_id", "dataset", "file_name", "line_no", "line", "exported_at"]
    writer = first_arrival_writer(spark, out, f"{out}_marks", cols)
    run(agg.writeStream.outputMode("update").foreachBatch(writer), checkpoint)


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """The first deliveries written by ``first_deliveries``, in the raw line layout."""
    return read_sink(spark, path, LINE_SCHEMA, batched=True).drop("batch_id")


def utc_hour(ts: Column) -> Column:
    """The start of the UTC hour, whatever the session's time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def cluster_counts(spark: SparkSession, deliveries_path: str, models: list[M.StoredModel], out: str,
                   checkpoint: str) -> None:
    """Lines per (model, export hour, cluster) over first deliveries.

    A streaming aggregation without a watermark, so a line is counted however late its
    export time is; the window state is small (hours x clusters). Complete mode writes
    the whole count table each micro-batch to its own folder; the newest is current.
    """
    stream = spark.readStream.schema(f"{LINE_SCHEMA}, batch_id bigint").parquet(deliveries_path)
    valid = L.parse_lines(stream).where(F.col("reason").isNull())
    scored = M.score_all(valid, models, ["line_id", "exported_at"])
    counts = (scored.groupBy("model_id", utc_hour(F.col("exported_at")).alias("window_start"), "cluster")
              .agg(F.count(F.lit(1)).alias("lines")))
    run(counts.writeStream.outputMode("complete").foreachBatch(batch_writer(out)), checkpoint)


def new_points(spark: SparkSession, lines_path: str, out: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> None:
    """Emit each feed's distinct vector once, from the first line that carries it.

    A streaming aggregate per (feed, vector) keeps the first line and the largest
    line id; it is combined map-side, so a vector carried by a large share of the lines
    costs one row per task. It reads the first deliveries, kept in ``<out>_deliveries``, because
    a re-delivered line may carry other text. Vectors are compared as numbers (``-0`` equals ``0``).
    """
    first_deliveries(spark, lines_path, f"{out}_deliveries", f"{checkpoint}_deliveries",
                     max_files_per_trigger=max_files_per_trigger)
    stream = spark.readStream.schema(f"{LINE_SCHEMA}, batch_id bigint").parquet(f"{out}_deliveries")
    valid = (L.valid_features(stream, extra=("exported_at",))
             .withColumn("features", zero_normalised("features")))
    # Streaming state keys on an exact text form of the vector: Spark's double-to-text
    # cast is one-to-one, and -0 is already folded into 0.
    vector_key = F.concat_ws(",", F.transform("features", lambda x: x.cast("string")))
    agg = (valid.groupBy("dataset", vector_key.alias("vector_key"))
           .agg(F.min(F.struct("line_id", "exported_at", "features")).alias("first"), F.max("line_id").alias("last"))
           .select("dataset", "first.*", "last"))
    writer = first_arrival_writer(spark, out, f"{out}_marks", ["dataset", "line_id", "features", "exported_at"])
    run(agg.writeStream.outputMode("update").foreachBatch(writer), checkpoint)


def read_new_points(spark: SparkSession, path: str) -> DataFrame:
    """Emitted points in their published layout."""
    rows = read_sink(spark, path, "dataset string, line_id bigint, features array<double>, exported_at timestamp",
                     batched=True)
    return rows.select("dataset", F.col("line_id").alias("point_id"), "features",
                       F.col("exported_at").alias("first_exported_at"))


def segment_changes(spark: SparkSession, deliveries_path: str, model: M.StoredModel, out: str,
                    checkpoint: str) -> None:
    """Upsert log of the customer segment table.

    Each keyed first delivery is scored; a streaming aggregate per customer keeps the
    row with the latest (export time, line id), so a line arriving late with an older
    export time never wins. Update mode emits, per micro-batch, the current row of every
    customer the batch touched, into that batch's folder; ``segment_table`` folds the
    log into the table.
    """
    stream = spark.readStream.schema(f"{LINE_SCHEMA}, batch_id bigint").parquet(deliveries_path)
    keyed = _keyed_with_time(stream, model.dataset)
    scored = M.score(keyed, model.centers, ["customer_ref", "line_id", "ts", "features"])
    latest = (scored.groupBy("customer_ref")
              .agg(F.max(F.struct("ts", "line_id", "features", "cluster", "distance")).alias("r"))
              .select("customer_ref", "r.*"))
    run(latest.writeStream.outputMode("update").foreachBatch(batch_writer(out)), checkpoint)


def _keyed_with_time(stream: DataFrame, dataset: str) -> DataFrame:
    parsed = L.parse_lines(stream.where(F.col("dataset") == dataset)).where(F.col("reason").isNull())
    return parsed.select("customer_ref", "line_id", F.unix_micros("exported_at").alias("ts"), "features")


def segment_table(changes: DataFrame) -> DataFrame:
    """Fold the upsert log: per customer, the change with the latest (time, line id).

    One hash aggregate keyed by customer; rows of a hot customer are combined map-side.
    """
    latest = F.max(F.struct("ts", "line_id", "features", "cluster", "distance")).alias("r")
    return (changes.groupBy("customer_ref").agg(latest)
            .select("customer_ref", F.col("r.line_id").alias("line_id"),
                    F.timestamp_micros(F.col("r.ts")).alias("exported_at"), F.col("r.features").alias("features"),
                    F.col("r.cluster").alias("cluster"), F.col("r.distance").alias("distance")))
