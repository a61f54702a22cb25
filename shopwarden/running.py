"""Helpers for jobs that take several Spark actions."""

import functools
import logging
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def reported(job: Callable) -> Callable:
    """Make a job log what it returns and how long it took, whoever calls it."""

    @functools.wraps(job)
    def run(*arguments, **keywords):
        started = time.monotonic()
        outcome = job(*arguments, **keywords)
        seconds = time.monotonic() - started
        logging.getLogger(job.__module__).info(
            "%s in %.1f s: %s", job.__name__, seconds, outcome
        )
        return outcome

    return run


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Submit independent Spark actions side by side and return their results in order.

    Every action has ended by the time this returns or raises.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
