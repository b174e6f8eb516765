"""Text model that calls a Python function on the executors under a cluster-wide rate limit."""

import math
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from threading import Lock

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructType

from tenderlake.arguments import DEFAULT_CALLS_PER_SECOND, validate_count
from tenderlake.schema import build_struct

# With four connections, this sustains 2.5 calls per second at latencies of up to 11 seconds.
CALLS_IN_FLIGHT = 8

_RESPONSE_SCHEMA = build_struct(
    reply=StringType(), error_message=StringType(), calls_made=LongType()
)

Respond = Callable[[str], str]
_BatchCaller = Callable[[list[str]], Iterator[tuple[str | None, str | None]]]


@dataclass(frozen=True)
class Client:
    """A session-based model client. Each task enters `connect()` once to get a `Respond`."""

    connect: Callable[[], AbstractContextManager[Respond]]


@dataclass(frozen=True)
class FunctionModel:
    """Sends each prompt to `respond`, which returns the reply or raises.

    `calls_per_second` is a cluster-wide rate limit that includes failed calls; None disables it.
    Time is divided into single-call slots assigned round-robin to `connections` tasks, so the tasks
    need no coordination. A task that is rerun repeats its calls.

    A task does not wait for a reply before using its next slot. It makes up to `in_flight`
    concurrent calls, one per thread. The default is eight with a rate limit and one without.
    """

    respond: Respond | Client
    calls_per_second: float | None = DEFAULT_CALLS_PER_SECOND
    connections: int = 4
    max_attempts: int = 3
    in_flight: int | None = None

    def __post_init__(self) -> None:
        if not callable(self.respond) and not isinstance(self.respond, Client):
            raise ValueError("a model needs a function that answers a prompt")
        if (
            self.calls_per_second is not None
            and not 0 < self.calls_per_second < math.inf
        ):
            raise ValueError("calls_per_second must be positive, or None for no limit")
        validate_count("connections", self.connections, at_least=1)
        validate_count("max_attempts", self.max_attempts, at_least=1)
        if self.in_flight is not None:
            validate_count("in_flight", self.in_flight, at_least=1)

    def ask(self, prompts: DataFrame, retry: bool = False) -> DataFrame:
        passthrough_df = prompts.drop("prompt")
        if self.calls_per_second is not None:
            prompts = prompts.repartition(self.connections)
        max_attempts = self.max_attempts if retry else 1

        def process_partition(
            batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            with self._calls() as call_batch:
                for batch in batches:
                    responses = _call_with_retries(
                        call_batch, list(batch.pop("prompt")), max_attempts
                    )
                    yield batch.join(
                        pd.DataFrame(responses, batch.index, _RESPONSE_SCHEMA.names)
                    )

        return prompts.mapInPandas(
            process_partition, StructType([*passthrough_df.schema, *_RESPONSE_SCHEMA])
        )

    @contextmanager
    def _calls(self) -> Iterator[_BatchCaller]:
        """Open a task's session and thread pool; yield a function returning (reply, error) pairs."""
        has_session = isinstance(self.respond, Client)
        session = self.respond.connect() if has_session else nullcontext(self.respond)
        max_in_flight = self.in_flight or (
            CALLS_IN_FLIGHT if self.calls_per_second else 1
        )
        rate_limiter = _RateLimiter(
            self.calls_per_second, self.connections, TaskContext.get().partitionId()
        )

        def call_model(prompt: str) -> tuple[str | None, str | None]:
            rate_limiter.wait()
            try:
                reply = respond(prompt)
            except Exception as error:
                return None, _sanitize_surrogates(str(error) or type(error).__name__)
            return (
                (_sanitize_surrogates(reply), None)
                if isinstance(reply, str)
                else (None, "no reply")
            )

        with session as respond, ThreadPoolExecutor(max_in_flight) as pool:
            yield lambda prompts: (pool.map if max_in_flight > 1 else map)(
                call_model, prompts
            )


class _RateLimiter:
    """Rate limiter that gives each of `num_tasks` tasks its own round-robin time slots."""

    def __init__(
        self, calls_per_second: float | None, num_tasks: int, task_index: int
    ) -> None:
        self.per_second = calls_per_second
        self.tasks = num_tasks
        self.own_task = task_index
        self._last_used = 0
        self._waiting = Lock()

    def wait(self) -> None:
        """Sleep until the task's next unused slot. The lock stops threads from sharing a slot."""
        if self.per_second is None:
            return
        with self._waiting:
            now = time.time()
            next_slot = max(math.floor(now * self.per_second), self._last_used) + 1
            self._last_used = next_slot + (self.own_task - next_slot) % self.tasks
            time.sleep(max(0.0, self._last_used / self.per_second - now))


def _call_with_retries(
    call_batch: _BatchCaller, prompts: list[str], max_attempts: int
) -> list[tuple]:
    """Send all prompts before retrying failures, giving transient outages time to clear."""
    responses = [(None, None, 0)] * len(prompts)
    for attempt in range(1, max_attempts + 1):
        pending_indices = [
            index for index, (reply, _, _) in enumerate(responses) if reply is None
        ]
        for index, response in zip(
            pending_indices, call_batch([prompts[index] for index in pending_indices])
        ):
            responses[index] = (*response, attempt)
    return responses


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which would otherwise fail the whole batch."""
    return text.encode(errors="replace").decode()
