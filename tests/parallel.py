"""Run parametrised test cases concurrently, since a single small query leaves cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def start_selected_cases(
    request: pytest.FixtureRequest,
    test_fn: Callable,
    check_fn: Callable[[str, str], None],
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit `check_fn(name, tables)` to a thread pool for each selected case of `test_fn`.

    Intended as the body of a fixture. Yields the futures, keyed by `(name, tables)`.
    """
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.function is test_fn
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(check_fn, *case) for case in cases}
    pool.shutdown(cancel_futures=True)
