"""Daily reconciliation of a fact table whose migrated copy arrives as a stream.

The migrated rows are profiled incrementally: every micro-batch updates the
running count per date column and calendar day in Spark's state store, with
no watermark, so a row that arrives late still lands on the day it belongs
to.  The state holds one row per (column, day) and so stays small however
many rows stream through.  Each batch publishes the complete state as a new
numbered folder; the checkpoint makes a restart resume after the last
committed batch without losing or double-counting rows, and a replayed batch
rewrites only its own folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migaudit.operators.profile import as_millis_timestamp, compare_counts


def daily_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per date column and calendar day of the rounded value (works on streams too)."""
    cells = F.explode(F.array(*[F.named_struct(F.lit("column_name"), F.lit(c),
                                          F.lit("column_value"), F.to_date(as_millis_timestamp(F.col(c))))
                                for c in columns]))
    return (rows.select(cells.alias("c")).select("c.*")
            .groupBy("column_name", "column_value").agg(F.count(F.lit(1)).cast("bigint").alias("row_count")))


def run_daily_counts(stream: DataFrame, columns: Sequence[str], sink_dir: str, checkpoint_dir: str) -> None:
    """Process everything available on ``stream`` into ``sink_dir``, then stop."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir}/batch_id={batch_id:012d}")

    query = (daily_counts(stream, columns).writeStream.outputMode("complete")
             .option("checkpointLocation", checkpoint_dir).foreachBatch(publish)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def latest_counts(spark, sink_dir: str) -> DataFrame:
    """The state published by the newest batch."""
    try:
        published = spark.read.parquet(sink_dir)
    except AnalysisException:
        return spark.createDataFrame([], "column_name string, column_value date, row_count bigint")
    newest = published.agg(F.max("batch_id")).first()[0]
    return published.filter(F.col("batch_id") == newest).drop("batch_id")


def stream_daily_compare(source: DataFrame, sink_dir: str, columns: Sequence[str]) -> DataFrame:
    """Batch source counts against the streamed target counts, per column and day."""
    spark = source.sparkSession
    return compare_counts(daily_counts(source, columns), latest_counts(spark, sink_dir), ["column_name", "column_value"])
