"""Exactly-once partial results for micro-batch streams.

Each micro-batch writes what it adds to ``<root>/batch=<id>/token=<uuid>/``.
A batch replayed after a failure writes a second token; readers keep one
token per batch id, so every batch counts once. A token is listed in
``<root>-done`` once its write has finished, and readers only take listed ones. Progress
through the source is kept by Spark in the query's checkpoint folder, so a
restarted query resumes after the last committed batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.sizing import bounded_broadcast
from starloom.sources.tables import read_if_present

DONE = "batch long, token string"
#: Size of the files that a stream takes in one batch.
BATCH_BYTES = 2**30


def write_partial(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's partial result under its batch id and a fresh token."""
    token = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{root}/batch={batch_id}/token={token}")
    df.sparkSession.createDataFrame([(batch_id, token)], DONE).coalesce(1).write.mode("append").parquet(f"{root}-done")


def read_partials(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Finished partials, one token per batch id; empty before the first batch."""
    tagged = StructType(list(schema.fields)).add("batch", "long").add("token", "string")
    parts = read_if_present(lambda: spark.read.schema(tagged).parquet(root), tagged)
    done = read_if_present(lambda: spark.read.schema(DONE).parquet(f"{root}-done"), StructType(tagged.fields[-2:]))
    chosen = done.groupBy("batch").agg(F.min("token").alias("token"))
    return parts.join(bounded_broadcast(chosen), ["batch", "token"], "left_semi").drop("batch", "token")


def run_stream(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    """Run ``handler(batch_df, batch_id)`` over everything available, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def file_stream(spark: SparkSession, path: str, schema: StructType, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A Parquet table read as a stream, new files of about ``batch_bytes`` in all per batch.

    A batch costs seconds however little it holds, so many small files share one.

    A table stored as one file is streamed from its folder with a file-name
    filter, since a stream source watches folders.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").rsplit("/", 1)[-1]):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
