"""Run small test queries concurrently, since running them serially leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

_THREADS = 4


@contextmanager
def run_ahead(
    request: pytest.FixtureRequest, test: str, work: Callable
) -> Iterator[dict[str, Future]]:
    """Submit `work` with the parameters of each selected `test` case; yield futures by node ID."""
    cases = [
        item
        for item in request.session.items
        if item.module is request.module and item.originalname == test
    ]
    pool = ThreadPoolExecutor(_THREADS)
    try:
        yield {case.nodeid: pool.submit(work, **case.callspec.params) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
