"""Sending requests to the mail provider (retries: :mod:`sendlane.operators.retries`).

``deliver`` is the one place where Python runs on executors: a
``mapInArrow`` task sends its partition's requests with at most
``max_in_flight`` outstanding at a time (a thread pool per task) and returns
one outcome row per request.  The authorisation header is built once per
task and never stored.  Sends are side effects, so callers write the result
once (a table per batch or round) instead of reusing the lazy DataFrame;
``message_id`` travels as an idempotency key so a provider can drop replays.

A transport is a picklable callable ``transport(request: dict) ->
(status, error)``: ``status`` is the HTTP status or ``None`` on a network
error.  :class:`HttpTransport` talks to a real provider.  One that answers
without waiting can have ``answer_all``, which takes a list of requests.
"""

from __future__ import annotations

import base64
import http.client
import sys
import time
import urllib.error
import urllib.request
from collections import deque
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tasks carry this module's sender and transports with them, so executors
# need no copy of the package to run a delivery.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCHES_BEGUN = 2  # Arrow batches of a task that may wait for answers while the next one is sent

OUTCOME_FIELDS = [
    T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("sent_ms", T.LongType()),
]


class HttpTransport:
    """POST a form-encoded request with Basic authorisation.

    The timeout limits each wait for the network. A malformed reply is a network error.
    """

    def __init__(self, url: str, api_key: str, timeout_s: float = 10.0):
        self.url = url
        self.api_key = api_key
        self.timeout_s = timeout_s
        self._auth = None

    def __call__(self, request: dict) -> tuple[int | None, str | None]:
        if self._auth is None:
            self._auth = "Basic " + base64.b64encode(self.api_key.encode()).decode()
        req = urllib.request.Request(
            self.url,
            data=request["form"].encode("utf-8"),
            method="POST",
            headers={
                "Content-Type": "application/x-www-form-urlencoded",
                "Authorization": self._auth,
                "Idempotency-Key": str(request.get("message_id", "")),
            },
        )
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                body = resp.read().decode("utf-8", "replace")
                return resp.status, (None if resp.status == 200 else body)
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode("utf-8", "replace")
        except (http.client.HTTPException, urllib.error.URLError, TimeoutError, OSError) as exc:
            return None, str(getattr(exc, "reason", exc)) or type(exc).__name__


def _send_partition(transport, max_in_flight: int):
    answer_all = getattr(transport, "answer_all", None)

    def values(column: pa.Array) -> list:
        # Much faster than to_pylist, with the same values for these types.
        if pa.types.is_string(column.type) or (pa.types.is_integer(column.type) and not column.null_count):
            return column.to_numpy(zero_copy_only=False).tolist()
        return column.to_pylist()

    def as_requests(batch: pa.RecordBatch) -> list[dict]:
        return [dict(zip(batch.schema.names, row)) for row in zip(*map(values, batch.columns))]

    def one(request: dict) -> tuple[int | None, str | None, int | None]:
        status, error = transport(request)
        return status, error, (int(time.time() * 1000) if status is not None else None)

    def answered(batch: pa.RecordBatch, answers: list[tuple]) -> pa.RecordBatch:
        added = [pa.array([answer[at] for answer in answers], kind) for at, kind in enumerate((pa.int32(), pa.string(), pa.int64()))]
        return pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "status", "error", "sent_ms"])

    def answer_at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            now = int(time.time() * 1000)
            answers = answer_all(as_requests(batch))
            yield answered(batch, [(status, error, now if status is not None else None) for status, error in answers])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A request starts as soon as any other is answered, also while earlier batches still wait for a slow one.
        pool, begun = ThreadPoolExecutor(max_workers=max_in_flight), deque()
        try:
            for batch in batches:
                begun.append((batch, [pool.submit(one, request) for request in as_requests(batch)]))
                if len(begun) > BATCHES_BEGUN:
                    first, answers = begun.popleft()
                    yield answered(first, [answer.result() for answer in answers])
            for batch, answers in begun:
                yield answered(batch, [answer.result() for answer in answers])
        finally:
            pool.shutdown(cancel_futures=True)

    return send if answer_all is None else answer_at_once


def deliver(requests: DataFrame, transport, max_in_flight: int = 50) -> DataFrame:
    """Send every request (column ``form``) and add ``status``, ``error`` and
    ``sent_ms`` (null on network errors).  At most ``max_in_flight`` requests
    per task are outstanding; total sockets are tasks × ``max_in_flight``."""
    base = [f for f in requests.schema.fields if f.name not in {"status", "error", "sent_ms"}]
    schema = T.StructType(base + OUTCOME_FIELDS)
    return requests.select(*[f.name for f in base]).mapInArrow(_send_partition(transport, max_in_flight), schema)


def send_attempts(requests: DataFrame, transport, max_in_flight: int = 50) -> DataFrame:
    """Deliver and classify: adds the outcome columns and ``outcome``."""
    from sendlane.operators.messages import outcome

    return deliver(requests, transport, max_in_flight).withColumn("outcome", outcome(F.col("status")))
