"""The review change feed as a stream, kept as a table of current reviews.

Feed files are read as a Structured Streaming file source with an explicit
schema. Each micro-batch is stored under its batch id, reduced to one version
per Id; a batch replayed after a failure replaces only what it wrote before.
Readers take the latest version over all batches, so the result is the same
whatever the batches were and however often the job was restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from revbuzz.operators.reviews import current_reviews

REVIEW_SCHEMA = StructType([
    StructField("Id", LongType()), StructField("ProductId", StringType()), StructField("AuthorId", LongType()),
    StructField("ContentLocale", StringType()), StructField("IsRatingsOnly", BooleanType()),
    StructField("Title", StringType()), StructField("ReviewText", StringType()),
    StructField("SubmissionTime", StringType()), StructField("LastModificationTime", TimestampType()),
    StructField("UserNickname", StringType()), StructField("Rating", IntegerType()),
])
TABLE_COLUMNS = ["Id", "ProductId", "ContentLocale", "IsRatingsOnly", "Title", "ReviewText",
                 "SubmissionTime", "LastModificationTime", "Rating"]


def start_review_upsert(spark: SparkSession, feed_dir: str, table_dir: str, checkpoint_dir: str,
                        files_per_batch: int = 1, available_now: bool = True):
    """Start the stream; read its table with `read_current`."""
    def write(batch: DataFrame, batch_id: int) -> None:
        current_reviews(batch.select(*TABLE_COLUMNS)).write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")

    stream = (spark.readStream.schema(REVIEW_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(feed_dir))
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current reviews over all batches written so far."""
    return current_reviews(spark.read.parquet(table_dir).select(*TABLE_COLUMNS))
