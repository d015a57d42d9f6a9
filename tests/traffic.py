"""Helpers for measuring Spark task I/O and generating synthetic ratings."""

from collections import Counter
from uuid import uuid4


def measure_task_io(spark, action) -> Counter:
    """Run ``action`` and return the total byte counts for its Spark tasks.

    ``moved`` covers shuffle writes, disk spill and output; ``returned`` covers
    task results sent to the driver.
    """
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    io_metrics = Counter()
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stage = scala_sc.statusStore().lastStageAttempt(stage_id)
            bytes_moved = (
                stage.shuffleWriteBytes()
                + stage.diskBytesSpilled()
                + stage.outputBytes()
            )
            io_metrics.update(moved=bytes_moved, returned=stage.resultSize())
    return io_metrics


def generate_random_ratings(spark, n_ratings, n_users, n_items):
    return spark.range(0, n_ratings, numPartitions=4).selectExpr(
        "id AS rating_id",
        f"pmod(xxhash64(id, 1), {n_users}) AS user_id",
        f"pmod(xxhash64(id, 2), {n_items}) AS item_id",
        "double(1 + pmod(xxhash64(id, 3), 5)) AS rating",
        "timestamp_ntz'2023-01-01' + make_dt_interval(int(id % 365)) AS rated_at",
    )
