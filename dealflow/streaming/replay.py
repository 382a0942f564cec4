"""Replay stored tables through a streaming job for backfills and testing."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealflow.session import estimated_bytes, shuffle_partitions
from dealflow.sources import files
from dealflow.sources.scratch import create_temp_folder
from dealflow.streaming.polling import PollingConfig

_BYTES_PER_PARTITION = 128 * 2**20


def replay_in_batches(
    job: Callable[..., StreamingQuery],
    tables: Sequence[DataFrame],
    num_batches: int = 3,
    work_dir: str | None = None,
    **job_kwargs: object,
) -> str:
    """Replay all rows of ``tables`` in batches, restarting ``job`` for each batch, and return the target path.

    ``job`` is called as ``job(spark, *source_dirs, target, checkpoint, polling=..., **job_kwargs)``, with
    all paths under ``work_dir``, which defaults to a temporary directory. Rows are assigned to batches
    round-robin, so they arrive out of order and duplicates may arrive in different batches.
    """
    spark = tables[0].sparkSession
    work_dir = work_dir or create_temp_folder(spark)
    source_dirs = [f"{work_dir}/feed-{index}" for index in range(len(tables))]
    for source_dir, df in zip(source_dirs, tables, strict=True):
        batched_df = df.withColumn(
            "delivery", F.monotonically_increasing_id() % num_batches
        )
        batched_df.write.partitionBy("delivery").parquet(f"{source_dir}-waiting")
        files.make_folder(spark, source_dir)

    # Adaptive query execution doesn't resize a stateful query's partitions, so derive the count from the input size.
    estimated_partitions = sum(map(estimated_bytes, tables)) // _BYTES_PER_PARTITION
    polling = PollingConfig(
        partitions=min(
            max(estimated_partitions, spark.sparkContext.defaultParallelism),
            shuffle_partitions(spark),
        )
    )
    for batch_index in range(num_batches):
        for source_dir in source_dirs:
            staging_dir = f"{source_dir}-waiting/delivery={batch_index}"
            if files.exists(spark, staging_dir):
                files.move(spark, staging_dir, f"{source_dir}/{batch_index}")
        job(
            spark,
            *source_dirs,
            f"{work_dir}/target",
            f"{work_dir}/checkpoint",
            polling=polling,
            **job_kwargs,
        ).awaitTermination()
    return f"{work_dir}/target"
