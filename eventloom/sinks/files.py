"""File sinks: the event table, the quarantine table, documents, topics and the relational layout.

The event table is Parquet partitioned by ``event_date``. Rows are
range-partitioned on ``(event_date, slot)`` before writing, so each task
writes a contiguous slot range (a busy day is split over many tasks instead of
landing in one) and every file is slot-sorted, which keeps min/max statistics
tight for slot-range reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions.columns import rfc3339
from ..operators.store import dedup_events, new_events
from ..session import run_dir


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def read_stored(spark: SparkSession, table: str) -> DataFrame | None:
    """A stored table, or None when it has not been written yet."""
    if not path_exists(spark, table):
        return None
    try:
        return spark.read.parquet(table)
    except AnalysisException:
        return None


# Parquet bloom filters on the point-lookup keys, so id and signature lookups skip row groups.
BLOOM_OPTIONS = {"parquet.bloom.filter.enabled#id": "true", "parquet.bloom.filter.enabled#signature": "true"}


def append_events(events: DataFrame, table: str, order_column: str = "slot") -> None:
    """Appends rows as day partitions with slot order inside each file."""
    (events.repartitionByRange("event_date", order_column)
     .sortWithinPartitions("event_date", order_column)
     .write.mode("append").options(compression="zstd", **BLOOM_OPTIONS).partitionBy("event_date").parquet(table))


def overwrite_batch(rows: DataFrame, path: str, query_id: str, batch_id: int) -> None:
    """Writes one micro-batch's rows as partitions of its own and replaces only those, so writing
    the same batch again leaves one copy."""
    (rows.withColumns({"query_id": F.lit(query_id), "batch_id": F.lit(batch_id).cast("long")})
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**BLOOM_OPTIONS)
     .partitionBy("query_id", "batch_id").parquet(path))


def unseen_events(spark: SparkSession, events: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows of ``events`` whose id is not stored.

    Only SHA-256 digests of ids, half as long as hex ids, are compared with the stored ones. The unseen
    digests are written to a folder, so Spark knows their size and broadcasts them when they are few;
    then whole rows are not shuffled at all.
    """
    path = run_dir(spark, "unseen-ids")
    digest = F.unhex(F.sha2("id", 256))
    ids = new_events(events.select(digest.alias("id")), stored.select(digest.alias("id")))
    ids.write.parquet(path)
    unseen = spark.read.schema(ids.schema).parquet(path)
    return events.join(unseen, F.unhex(F.sha2(events["id"], 256)).eqNullSafe(unseen["id"]), "left_semi")


def write_events(spark: SparkSession, events: DataFrame, table: str, arrival: str | None = None,
                 unique_ids: bool = False, checkpointed: bool = False) -> DataFrame:
    """Insert-if-absent into the event table (created when absent).

    Incoming rows are materialised once as a checkpoint, unless the caller has
    ``checkpointed`` them. Against an existing table only rows with unseen ids
    stay. These are deduplicated on id (earliest ``arrival`` when given) if any
    id repeats, which is not looked for when the caller guarantees
    ``unique_ids``, as the indexing transform does for deduplicated
    transactions. The rest is appended; stored rows are never changed. Returns
    the rows this call added, which do not change once the table has grown.
    """
    added = events if checkpointed else events.checkpoint(eager=True)
    stored = read_stored(spark, table)
    if stored is not None:
        added = unseen_events(spark, added, stored).checkpoint(eager=True)
    # Ids repeat only where their short hashes do.
    if not unique_ids and not added.groupBy(F.xxhash64("id")).count().filter("count > 1").isEmpty():
        added = (dedup_events(added, arrival) if arrival else added.dropDuplicates(["id"])).checkpoint(eager=True)
    append_events(added, table)
    return added


def write_quarantine(rejects: DataFrame, target: str) -> None:
    """Writes rejected responses with their reason, partitioned by reason."""
    rejects.write.mode("append").partitionBy("reject_reason").parquet(target)


def json_with_data(*fields: Column | str) -> Column:
    """An object of ``fields``, the event's ``data`` and its time. ``data`` is JSON text and goes in as it is,
    since events may be nested deeper than Spark's JSON parser allows."""
    first = F.to_json(F.struct(*fields))
    return F.concat(F.lit("{"), F.concat_ws(
        ",", F.nullif(F.substr(first, F.lit(2), F.length(first) - 2), F.lit("")), F.concat(F.lit('"data":'), "data"),
        F.concat(F.lit('"timestamp":"'), rfc3339(F.col("timestamp")), F.lit('"'))), F.lit("}"))


def documents(events: DataFrame) -> DataFrame:
    """``_id, document``: one JSON document per event with ``data`` nested as an object."""
    doc = json_with_data(F.col("id").alias("_id"), "slot", "signature", "event_name", "program_id")
    return events.select(F.col("id").alias("_id"), doc.alias("document"))


def write_documents(docs: DataFrame, target: str) -> None:
    """Writes the documents as JSON-lines text files."""
    docs.select("document").write.mode("append").text(target)


def topic_messages(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``topic, key, value`` messages (plus ``keep`` columns): topic is the event name, key the signature."""
    value = json_with_data("event_name", "signature", "program_id")
    return events.select(F.col("event_name").alias("topic"), F.col("signature").alias("key"),
                         value.alias("value"), *keep)


def write_topics(messages: DataFrame, target: str) -> None:
    """Writes messages grouped by topic (one folder per topic)."""
    messages.write.mode("append").partitionBy("topic").json(target)


def write_topics_kafka(messages: DataFrame, servers: str) -> None:
    """Publishes ``topic, key, value`` messages to a broker (needs the Kafka sink on the classpath)."""
    (messages.select("topic", "key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).save())


def relational_rows(events: DataFrame) -> DataFrame:
    """The six-column relational layout with a 32-byte binary id."""
    return events.select(F.unhex("id").alias("id"), "slot", "signature", "event_name", "data", "timestamp")


def export_relational(spark: SparkSession, events: DataFrame, target: str, jdbc_url: str | None = None,
                      properties: dict | None = None, create: bool = False) -> DataFrame:
    """Appends events to a relational table, skipping ids already there.

    With ``jdbc_url`` the table is ``target`` in that database; otherwise
    ``target`` is a Parquet folder with the same layout. A database table must exist
    unless ``create`` is set; a failed read is an error, never an empty table. Returns the rows added.
    """
    rows = relational_rows(events.dropDuplicates(["id"]))
    if jdbc_url:
        props = dict(properties or {})
        if not create:
            existing = spark.read.jdbc(jdbc_url, target, properties=props).select("id")
            rows = rows.join(existing, "id", "left_anti")
        added = rows.checkpoint(eager=True)
        added.write.mode("errorifexists" if create else "append").jdbc(jdbc_url, target, properties=props)
        return added
    stored = read_stored(spark, target)
    if stored is not None:
        rows = rows.join(stored.select("id"), "id", "left_anti")
    added = rows.checkpoint(eager=True)
    added.write.mode("append").parquet(target)
    return added
