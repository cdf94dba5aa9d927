"""Calling a hosted model from an executor. This is the library's only per-row Python."""

import json
import logging
import math
import sys
import threading
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial

from pyspark import cloudpickle

# Ship this module with each task, so that executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class ModelRequest:
    """One call. Nobody waits for its answer after ``timeout`` seconds."""

    task: str
    system: str
    prompt: str
    temperature: float
    max_tokens: int
    timeout: float


Client = Callable[[ModelRequest], str | None]


class TokenBucketShard:
    """One task's share of a token bucket that ``tasks`` tasks divide without talking to each other.

    The n-th token appears when the clock shows ``n / rate``, and belongs to task ``n % tasks``. One
    that nobody waits for is lost. So neither idle time, nor a task that starts late or runs again,
    can make a burst.
    """

    def __init__(self, rate: float, task: int, tasks: int):
        self._rate = rate
        self._task = task
        self._tasks = tasks
        self._next_turn, self._lock = 0, threading.Lock()

    def take(self) -> float:
        """Wait for the task's next token. Returns the seconds waited."""
        with self._lock:
            now = time.time()
            turn = max(
                self._next_turn,
                math.ceil((now * self._rate - self._task) / self._tasks),
            )
            self._next_turn = turn + 1
        wait = max((turn * self._tasks + self._task) / self._rate - now, 0.0)
        time.sleep(wait)
        return wait


@dataclass(frozen=True)
class CallPolicy:
    """How a model is called. ``deadline`` is in seconds and covers a call with all its retries.

    All tasks together start at most ``calls_per_second``, retries included. Waiting for that quota
    does not count towards the deadline.
    """

    temperature: float = 0.3
    max_tokens: int = 500
    retries: int = 2
    deadline: float = 30.0
    first_pause: float = 1.0
    calls_per_task: int = 4
    calls_per_second: float | None = None

    def __post_init__(self):
        if self.calls_per_second is not None and self.calls_per_second <= 0:
            raise ValueError(f"A quota must be positive, not {self.calls_per_second}")

    def share(self, task: int, tasks: int) -> TokenBucketShard | None:
        """The part of the quota, if there is one, that falls to one of the calling tasks."""
        return (
            TokenBucketShard(self.calls_per_second, task, tasks)
            if self.calls_per_second
            else None
        )

    def ask_all(
        self,
        client: Client,
        task: str,
        system: str,
        prompts: Iterable[str],
        quota: TokenBucketShard | None = None,
    ) -> list[str | None]:
        """The response bodies for several prompts, with a few calls under way at once."""
        with ThreadPoolExecutor(self.calls_per_task) as pool:
            return list(
                pool.map(partial(self.ask, client, task, system, quota=quota), prompts)
            )

    def ask(
        self,
        client: Client,
        task: str,
        system: str,
        prompt: str,
        quota: TokenBucketShard | None = None,
    ) -> str | None:
        """The response body, or None on failure. Only lost connections and timeouts are retried."""
        ends_at = time.monotonic() + self.deadline
        for pause in [0.0] + [
            self.first_pause * 2**retry for retry in range(self.retries)
        ]:
            time_left = ends_at - time.monotonic() - pause
            if time_left <= 0:
                break
            if pause:
                time.sleep(pause)
            if quota:
                ends_at += quota.take()
            request = ModelRequest(
                task,
                system,
                prompt,
                self.temperature,
                self.max_tokens,
                timeout=time_left,
            )
            try:
                body = _call_with_timeout(client, request)
            except Exception as error:
                logging.getLogger(__name__).warning("A %s call failed: %r", task, error)
                if not isinstance(error, ConnectionError | TimeoutError):
                    break
            else:
                return body if isinstance(body, str) else None
        return None


def _call_with_timeout(client: Client, request: ModelRequest) -> str | None:
    """Raise ``TimeoutError`` even if the client ignores the timeout and never returns."""
    outcome = Future()

    def call() -> None:
        try:
            outcome.set_result(client(request))
        except Exception as error:
            outcome.set_exception(error)

    threading.Thread(target=call, daemon=True).start()
    return outcome.result(request.timeout)


@dataclass(frozen=True)
class HttpClient:
    """Posts chat requests as JSON to ``url``.

    Some services take the system message as the first message, others as a field of its own;
    ``separate_system`` selects the second kind. Credentials go into ``headers``.
    """

    url: str
    model: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    separate_system: bool = False

    def __call__(self, request: ModelRequest) -> str:
        headers = {"Content-Type": "application/json", **self.headers}
        post = urllib.request.Request(
            self.url, json.dumps(self.body(request)).encode(), headers
        )
        try:
            with urllib.request.urlopen(post, timeout=request.timeout) as response:
                return response.read().decode()
        except urllib.error.HTTPError:
            raise
        except urllib.error.URLError as error:
            raise ConnectionError(error.reason) from error

    def body(self, request: ModelRequest) -> dict:
        """The JSON document that is posted for a request."""
        question = {"role": "user", "content": request.prompt}
        if self.separate_system:
            dialogue = {"system": request.system, "messages": [question]}
        else:
            dialogue = {
                "messages": [{"role": "system", "content": request.system}, question]
            }
        limits = {"temperature": request.temperature, "max_tokens": request.max_tokens}
        return {"model": self.model, **limits, **dialogue}
