"""Land order files continuously into the landing orders table, exactly once.

A file stream feeds micro-batches to ``foreachBatch``, which stamps each row
with the micro-batch time and lands the batch as a partition of ``raw.orders``
named for the stream's own identity and the batch id.  The identity lies beside
the stream's checkpoint, so it outlives restarts and no two streams share it.
Spark logs a batch's offsets before running it and replays the same id with
the same files after a restart; the replay replaces its partition, so a batch
that landed just before a crash is not landed twice.  No batch touches what
earlier ones landed.  Rows are never deduplicated by order id.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from martforge.functions import ntz
from martforge.plans.warehouse import Warehouse
from martforge.schemas import LANDING_SCHEMAS
from martforge.sources.conform import conform
from martforge.sources.files import FileSystem


#: Small files of one micro-batch.
FILES_PER_TRIGGER = 1000


def stream_identity(spark: SparkSession, checkpoint: str) -> str:
    """The name of the stream that keeps its progress in ``checkpoint``, made on its first start."""
    fs, path = FileSystem(spark), f"{checkpoint.rstrip('/')}/_identity"
    name = fs.read_text(path)
    if not name:
        name = uuid.uuid4().hex
        fs.write_text(path, name)
    return name


def start_order_stream(
    spark: SparkSession,
    source_path: str,
    wh: Warehouse,
    checkpoint: str,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
    available_now: bool = True,
):
    """Start the stream from ``source_path`` into ``wh``'s ``raw.orders``.

    ``source_path`` is a folder that order files arrive in, or one file (then
    its folder is watched for that file name only).
    """
    schema = LANDING_SCHEMAS["orders"]
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    path = source_path.rstrip("/")
    if not FileSystem(spark).is_dir(path):
        folder, name = path.rsplit("/", 1)
        reader, path = reader.option("pathGlobFilter", name), folder
    stream = reader.parquet(path)
    table = wh.raw_table("orders")
    identity = stream_identity(spark, checkpoint)

    def land(batch: DataFrame, batch_id: int) -> None:
        stamp = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        table.land(conform(batch, "orders", ntz(stamp)), f"stream-{identity}-{batch_id}")

    writer = stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_order_files(spark: SparkSession, source_path: str, wh: Warehouse, checkpoint: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Land every file available now, then return the landed table's source columns."""
    query = start_order_stream(spark, source_path, wh, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    return wh.table("orders").select(*LANDING_SCHEMAS["orders"].fieldNames())
