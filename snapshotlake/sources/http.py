"""Send a DataFrame of HTTP requests from parallel tasks under a shared rate limit."""

import http.client
import math
import threading
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from snapshotlake.schemas import INT, STRING, struct
from snapshotlake.session import pickle_package_by_value

pickle_package_by_value(__name__)

Response = tuple[int | None, str | None]
"""An HTTP status code and body. Both are ``None`` if no response was received."""

# Maximum responses per batch returned to Spark, which limits the bodies held in memory.
_RESPONSES_PER_BATCH = 500


def http_get(url: str, timeout: float = 30.0) -> Response:
    """Fetch a URL. HTTP error statuses are returned rather than raised."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, http.client.HTTPException):
        return None, None


class RateLimiter:
    """Enforces one worker's share of a global rate limit.

    Wall-clock time is divided into slots of ``1 / rate`` seconds, assigned to workers round-robin,
    and each request waits for its own slot. Workers therefore need no coordination, and neither
    a retried task nor a subsequent job can cause a burst.
    """

    def __init__(self, rate: float, worker: int, workers: int):
        self._rate = rate
        self._worker = worker
        self._workers = workers
        self._last_slot = -1
        self._lock = threading.Lock()

    def reserve(self, now: float) -> float:
        """Reserve this worker's next free slot and return its start time."""
        with self._lock:
            earliest_slot = max(math.ceil(now * self._rate), self._last_slot + 1)
            self._last_slot = (
                earliest_slot + (self._worker - earliest_slot) % self._workers
            )
            return self._last_slot / self._rate

    def wait(self) -> None:
        """Sleep until this worker may send its next request."""
        delay = self.reserve(time.time()) - time.time()
        if delay > 0:
            time.sleep(delay)


@dataclass(frozen=True)
class HttpClient:
    """Fetches ``base_url + path`` for each request row.

    ``workers`` tasks share ``requests_per_second``. Each runs up to ``in_flight`` concurrent
    requests so that slow responses do not waste rate limit slots. Disable speculative execution
    for these jobs: a duplicate task would use the same slots.

    A request that gets no response is retried up to ``reconnects`` times with exponential backoff.
    After that, the service is considered unavailable and the task stops sending requests.
    """

    base_url: str
    requests_per_second: float = 2.0
    workers: int = 4
    in_flight: int = 4
    reconnects: int = 4
    transport: Callable[[str], Response] = http_get

    def ask(self, requests: DataFrame, attempt: int = 1) -> DataFrame:
        """Fetch each row's ``path`` and add ``status`` and ``body`` columns.

        The request rate is divided by ``attempt`` to give a throttling service time to recover.
        """
        schema = StructType([*requests.schema, *struct(status=INT, body=STRING)])
        send = partial(self._send, self.requests_per_second / attempt)
        return requests.repartition(self.workers, *requests.columns).mapInArrow(
            send, schema
        )

    def _send(
        self, rate: float, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rate_limiter = RateLimiter(rate, TaskContext.get().partitionId(), self.workers)
        service_down = threading.Event()

        def fetch(path: str) -> Response:
            for retry in range(self.reconnects + 1):
                if service_down.wait((2**retry - 1) / rate):
                    break
                rate_limiter.wait()
                status, body = self.transport(self.base_url + path)
                if status is not None:
                    return status, body
            service_down.set()
            return None, None

        with ThreadPoolExecutor(self.in_flight) as pool:
            for batch in batches:
                for offset in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                    chunk = batch.slice(offset, _RESPONSES_PER_BATCH)
                    statuses, bodies = zip(
                        *pool.map(fetch, chunk["path"].to_pylist()), strict=True
                    )
                    chunk = chunk.append_column(
                        "status", pa.array(statuses, pa.int32())
                    )
                    yield chunk.append_column("body", pa.array(bodies, pa.string()))
