"""Fetching per-media statistics from the HTTP API, spread over the cluster.

Each task fetches the ids of its partition with a bearer token and a timeout;
the number of partitions caps the number of requests in flight.  A transport
error becomes a row with a NULL status and the error text, never an
exception, so one bad media cannot fail the batch.

The token goes to the tasks and to the API's own host, and nowhere else: white
space around it is cut, it is blotted out of bodies and error texts, and a
redirect to another host does not carry it along.

Answers can be kept chunk by chunk in a shared folder.  A task that is repeated,
or a result that is read again, then asks the API only for what is not there.

When the API asks for a pause (Retry-After), all requests of the task wait for
it, and the one that was turned away is sent again.

The transport is a function (url, headers, timeout, row) -> (status, text), with
the value of Retry-After as a third item where there is one; the default uses
urllib.  Tests and replays inject their own.
"""

from __future__ import annotations

import hashlib
import threading
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from email.utils import parsedate_to_datetime
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FETCHED = T.StructType(
    [
        T.StructField("media_id", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("fetched_at", T.StringType()),
        T.StructField("response_text", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)
HIDDEN = "[token]"

Transport = Callable[[str, dict, float, dict], tuple]


class TokenStaysHome(urllib.request.HTTPRedirectHandler):
    """Follows redirects, without the Authorization header when they lead to another host or drop encryption."""

    def redirect_request(self, req, fp, code, msg, headers, newurl):
        new = super().redirect_request(req, fp, code, msg, headers, newurl)
        old, target = urlsplit(req.full_url), urlsplit(newurl)
        if new is not None and (old.scheme, old.netloc) != (target.scheme, target.netloc):
            new.remove_header("Authorization")
        return new


def urllib_transport(url: str, headers: dict, timeout: float, row: dict, *handlers: urllib.request.BaseHandler) -> tuple:
    """GET with urllib; returns (status, body text, Retry-After or None)."""
    opener = urllib.request.build_opener(TokenStaysHome, *handlers)
    req = urllib.request.Request(url, headers=headers, method="GET")
    try:
        with opener.open(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace"), err.headers.get("Retry-After")


def pause_seconds(retry_after: str | None) -> float | None:
    """The pause that a Retry-After header asks for, given as seconds or as a date; None without a readable one."""
    text = (retry_after or "").strip()
    if text.isdecimal():
        return float(text)
    try:
        until = parsedate_to_datetime(text)
    except ValueError:
        return None
    return max(0.0, (until.replace(tzinfo=until.tzinfo or timezone.utc) - datetime.now(timezone.utc)).total_seconds())


class Pause:
    """The moment before which no request of this task may be sent."""

    def __init__(self):
        self.until, self.lock = 0.0, threading.Lock()

    def ask(self, seconds: float) -> None:
        with self.lock:
            self.until = max(self.until, time.monotonic() + seconds)

    def wait(self) -> None:
        while (left := self.until - time.monotonic()) > 0:
            time.sleep(left)


class KeptChunks:
    """Answers of whole chunks of requests, in files named by what was asked."""

    def __init__(self, folder: str):
        self.store, self.root = fs.FileSystem.from_uri(folder)
        self.store.create_dir(self.root)

    def name(self, rows: list[dict]) -> str:
        return f"{self.root}/{hashlib.sha256(repr(rows).encode()).hexdigest()}.arrow"

    def read(self, rows: list[dict]) -> pa.Table | None:
        if self.store.get_file_info(self.name(rows)).type == fs.FileType.NotFound:
            return None
        with self.store.open_input_stream(self.name(rows)) as source:
            return pa.ipc.open_stream(source).read_all()

    def keep(self, rows: list[dict], answers: pa.Table) -> None:
        """Write under another name first, so that a file is whole once it has its own."""
        draft = f"{self.name(rows)}.{uuid.uuid4().hex}"
        with self.store.open_output_stream(draft) as sink, pa.ipc.new_stream(sink, answers.schema) as writer:
            writer.write_table(answers)
        try:
            self.store.move(draft, self.name(rows))
        except OSError:
            # Another attempt of the task may have been faster.
            if self.read(rows) is None:
                raise


def without_token(text: str | None, token: str) -> str | None:
    return text.replace(token, HIDDEN) if text and token else text


def fetch_media_stats(
    ids: DataFrame,
    url_template: str,
    token: str,
    concurrency: int = 8,
    timeout: float = 30.0,
    transport: Transport | None = None,
    carry: tuple[str, ...] = (),
    threads_per_task: int = 4,
    keep_in: str | None = None,
    chunk: int = 200,
    longest_pause: float = 120.0,
    resends: int = 3,
) -> DataFrame:
    """One GET per row of `ids` (column media_id; other columns are passed to the transport).

    `concurrency` tasks each keep up to `threads_per_task` requests in flight,
    so the API sees at most concurrency * threads_per_task at once.  Columns
    named in `carry` are copied from each request row to its answer.

    With `keep_in`, a shared folder, the answers of each `chunk` of ids are
    kept in a folder of this call's own below it.  A request that was turned away with a
    Retry-After of at most `longest_pause` seconds is sent again, up to
    `resends` times; a longer one stands as the answer.
    """
    send = transport or urllib_transport
    secret = token.strip()
    schema = T.StructType([*(ids.schema[c] for c in carry), *FETCHED.fields])
    folder = f"{keep_in}/{uuid.uuid4().hex}" if keep_in else None

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        headers = {"Authorization": f"Bearer {secret}", "Accept": "application/json"}
        pause, kept = Pause(), KeptChunks(folder) if folder else None

        def answer(url: str, row: dict) -> tuple:
            for left in range(resends, -1, -1):
                pause.wait()
                status, text, *more = send(url, headers, timeout, row)
                seconds = pause_seconds(more[0]) if more and status != 200 else None
                if seconds is None or seconds > longest_pause or not left:
                    break
                pause.ask(seconds)
            return status, text

        def one(row: dict) -> tuple:
            url = url_template.format(media_id=quote(row["media_id"], safe=""))
            try:
                status, text = answer(url, row)
                error = None
            except Exception as exc:  # transport failure: no answer
                status, text, error = None, None, f"{type(exc).__name__}: {exc}"
            stamp = datetime.now(timezone.utc).isoformat(timespec="microseconds")
            shown = [without_token(t, secret) for t in (url, text, error)]
            return row["media_id"], shown[0], status, stamp, *shown[1:]

        with ThreadPoolExecutor(max_workers=max(1, threads_per_task)) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, chunk):
                    asked = batch.slice(start, chunk)
                    rows = asked.to_pylist()
                    answers = kept.read(rows) if kept else None
                    if answers is None:
                        columns = [pa.array(c, pa.int32() if f.name == "status_code" else pa.string())
                                   for c, f in zip(zip(*pool.map(one, rows)), FETCHED)]
                        answers = pa.table([*(asked[c] for c in carry), *columns], names=schema.names)
                        if kept:
                            kept.keep(rows, answers)
                    yield from answers.to_batches()

    return ids.repartition(concurrency).mapInArrow(fetch, schema)


def with_request_ids(fetched: DataFrame, run_id: int) -> DataFrame:
    """Attach a run id and unique request ids to fetched answers."""
    return fetched.select(
        F.monotonically_increasing_id().alias("request_id"), F.lit(run_id).cast("bigint").alias("run_id"), "*"
    )
