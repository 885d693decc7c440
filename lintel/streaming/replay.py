"""Backfill a new streaming job by replaying historical data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx

from lintel.sources import filesystem
from lintel.sources.parquet import parquet_writer
from lintel.streaming.job import StreamJob


def replay(
    job: StreamJob, history: DataFrame, input_dir: str, num_batches: int = 3
) -> DataFrame:
    """Replay ``history`` into ``input_dir`` in arrival order and return the job's result.

    The history is partitioned in one pass into arrival-time ranges with similar row counts. For
    each range, the job resumes from its checkpoint and then stops, as it would under a scheduler,
    so each range is one batch regardless of file count. Live files can follow in the same folder.
    """
    arrival_time = col(job.arrival_time)
    quantiles = [n / num_batches for n in range(num_batches)]
    lower_bounds = history.agg(percentile_approx(arrival_time, quantiles, 100)).scalar()
    batch_index = sum(
        (arrival_time >= lower_bounds[n]).cast("int") for n in range(num_batches)
    )
    staging_dir = f"{job.folder}/replay"
    writer = parquet_writer(history.withColumn("delivery", batch_index))
    writer.partitionBy("delivery").parquet(staging_dir)

    filesystem.make_folder(job.spark, input_dir)
    for n in range(num_batches + 1):
        if filesystem.is_folder(job.spark, f"{staging_dir}/delivery={n}"):
            filesystem.move(
                job.spark, f"{staging_dir}/delivery={n}", f"{input_dir}/history-{n}"
            )
            job.catch_up(job.read_inbox(input_dir))
    return job.result()
