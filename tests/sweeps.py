"""Helpers to run test cases concurrently and to force the query plans used for large data."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from tidewatch.plans.skew import SMALL_TABLE_SETTING, UNSLICED_ROWS_SETTING

# Spark jobs on small data are mostly idle, so several can share the same cores.
MAX_CONCURRENT_CASES = 5


def run_cases_concurrently(
    request, run_case: Callable[[str], None]
) -> Iterator[dict[str, Future]]:
    """Submit ``run_case(name)`` for each selected case and yield the futures by name.

    Intended for use in a class-scoped fixture.
    """
    selected = [item for item in request.session.items if item.cls is request.cls]
    names = [item.callspec.params["name"] for item in selected]
    with ThreadPoolExecutor(MAX_CONCURRENT_CASES) as pool:
        yield {name: pool.submit(run_case, name) for name in names}
        pool.shutdown(cancel_futures=True)


@contextmanager
def large_plans(spark) -> Iterator[None]:
    """Force the large-data plans (slicing, salting and pre-filtered scans) on small inputs."""
    spark.conf.set(UNSLICED_ROWS_SETTING, "3")
    spark.conf.set(SMALL_TABLE_SETTING, "0")
    try:
        yield
    finally:
        spark.conf.unset(UNSLICED_ROWS_SETTING)
        spark.conf.unset(SMALL_TABLE_SETTING)
