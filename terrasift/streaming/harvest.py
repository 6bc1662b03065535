"""Incremental harvest of newly landed rows with Structured Streaming.

New parts of the long form (`cells`) land in a folder over time. A file source stream
picks them up; each micro-batch is harvested with the roles of the accepted datasets
(read fresh from the tables folder) and written to its own epoch folder. An epoch whose
folder already holds a `_SUCCESS` marker was committed before and is skipped when the
batch is replayed after a failure, so every epoch is written exactly once and nothing
is ever deleted.
The code-nature vote needs a whole file, so each landed file must arrive within one
part, as the landing step writes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from terrasift.jobs.common import load
from terrasift.operators import harvest as H
from terrasift.session import checkpoint_dir


def harvest_batch(spark: SparkSession, batch: DataFrame, tables_dir: str) -> DataFrame:
    """Kept rows of one micro-batch of landed rows."""
    t, terr = load(spark, tables_dir)
    return H.harvest_rows(batch, t.landed_files, t.triage_log, terr, t.file_count)


def _committed(spark: SparkSession, folder: str) -> bool:
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def start_harvest_stream(spark: SparkSession, cells_dir: str, tables_dir: str, out_dir: str,
                         checkpoint: str | None = None, max_files_per_trigger: int = 64,
                         available_now: bool = False) -> StreamingQuery:
    """Start the stream; `available_now` processes what has landed and stops.

    The checkpoint defaults to a folder under the session's `spark.checkpoint.dir`.
    """
    schema = spark.read.parquet(cells_dir).schema
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(cells_dir))
    location = checkpoint or f"{checkpoint_dir(spark).rstrip('/')}/harvest-stream"

    def write(batch: DataFrame, epoch_id: int) -> None:
        target = f"{out_dir.rstrip('/')}/epoch={epoch_id}"
        if _committed(spark, target):
            return
        kept = harvest_batch(spark, batch, tables_dir)
        kept.write.mode("append").partitionBy("resource_id").parquet(target)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
