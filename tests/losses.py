"""Simulate executor loss by dropping shuffle outputs and cached blocks."""

import threading
from contextlib import contextmanager

JOBS_BETWEEN_LOSSES = 3


def simulate_executor_loss(spark) -> None:
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, False)


@contextmanager
def repeated_losses(spark):
    """Simulate executor loss every few Spark jobs, leaving time to recover between failures."""
    scheduler = spark._jsc.sc().dagScheduler()
    stop_event = threading.Event()

    def inject_failures() -> None:
        jobs_at_last_loss = scheduler.numTotalJobs()
        while not stop_event.wait(0.01):
            if scheduler.numTotalJobs() >= jobs_at_last_loss + JOBS_BETWEEN_LOSSES:
                jobs_at_last_loss = scheduler.numTotalJobs()
                simulate_executor_loss(spark)

    thread = threading.Thread(target=inject_failures)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
