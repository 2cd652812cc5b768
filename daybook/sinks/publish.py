"""Delivery of a written outbox to message brokers.

:func:`publish_outbox` runs one task per outbox partition; each task opens
one connection through the caller's client factory, declares the queues, sends
its rows in batches of at most ``batch_size`` messages per destination,
optionally at a limited rate, and closes the connection.  A client raises when
a message was not accepted, and the task then fails.

The outbox on storage is the record of what had to be sent, and a log beside it
of what was accepted (:class:`AcceptedLog`).  A retried task or a repeated run
sends only messages that the log lacks.  What an executor could not log before
it died goes out twice: delivery is at least once, and ``message_id`` lets
receivers tell copies apart.

Factories are called on the executors as ``factory(partition_id, attempt)``
and must be picklable.  Broker libraries are imported only inside the clients,
on the executors that use them.
"""

from __future__ import annotations

import json
import time
import uuid
from collections import Counter, deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain
from typing import Protocol

import pandas as pd
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.sinks.fs import shared_folder


class DeliveryFailed(RuntimeError):
    """The broker did not accept a message."""


class Client(Protocol):
    def declare(self, queues: Sequence[str]) -> None:
        """Make sure that the queues exist before anything is sent."""

    def send(self, destination: str, bodies: list[str], ids: list[str | None]) -> None:
        """Send messages and return once the broker has accepted all of them."""

    def close(self) -> None: ...


class RateLimit:
    """At most ``per_second`` messages per connection."""

    def __init__(self, per_second: float | None, clock=time.monotonic, sleep=time.sleep):
        self.interval = 0.0 if not per_second else 1.0 / per_second
        self.clock, self.sleep = clock, sleep
        self.next_at = None

    def free(self) -> bool:
        return self.next_at is None or self.clock() >= self.next_at

    def wait(self, n: int = 1) -> None:
        if not self.interval:
            return
        now = self.clock()
        if self.next_at is not None and now < self.next_at:
            self.sleep(self.next_at - now)
            now = self.next_at
        self.next_at = now + self.interval * n


class Connections:
    """A client that sends through several connections in turn, each with its own limit.

    ``numbers`` are those of the connections it may open.  Another one is opened
    only when all others would have to wait, so a short outbox needs few.
    """

    def __init__(self, connect: Callable[[int], Client], numbers: Iterable[int], per_second: float | None):
        self.connect, self.numbers, self.per_second = connect, deque(numbers), per_second
        self.opened: deque[tuple[RateLimit, Client]] = deque()

    def declare(self, queues: Sequence[str]) -> None:
        """Each connection declares its queues when it is opened."""

    def send(self, destination: str, bodies: list[str], ids: list[str | None]) -> None:
        if self.numbers and not (self.opened and self.opened[0][0].free()):
            self.opened.appendleft((RateLimit(self.per_second), self.connect(self.numbers.popleft())))
        limit, client = self.opened[0]
        self.opened.rotate(-1)
        limit.wait(len(bodies))
        client.send(destination, bodies, ids)

    def close(self) -> None:
        for _, client in self.opened:
            client.close()


#: Connections of a task that wait for their broker at the same time.
THREADS = 64

#: Rows that a thread gets at once.
DEALT = 20

#: Accepted ids in one file of the log; on storage that shows files only once they are closed, as many may be lost with an executor.
LOG_IDS = 1000


class AcceptedLog:
    """Ids of accepted messages, as text files in a folder shared by all executors.

    Each task of a delivery has a folder of its own, where it finds what its
    earlier attempts sent.
    """

    def __init__(self, folder: str):
        self.fs, self.base = shared_folder(folder)
        self.fs.create_dir(self.base, recursive=True)
        self.sent: set[str] = set()
        for file in self.fs.get_file_info(FileSelector(self.base)):
            with self.fs.open_input_stream(file.path) as stream:
                self.sent.update(stream.read().decode("utf-8").split("\n")[:-1])
        self.handle, self.held = None, 0

    def add(self, ids: list[str | None]) -> None:
        if self.handle is None:
            self.handle = self.fs.open_output_stream(f"{self.base}/{uuid.uuid4().hex}.txt")
        self.handle.write("".join(f"{i}\n" for i in ids).encode("utf-8"))
        self.handle.flush()
        self.held += len(ids)
        if self.held >= LOG_IDS:
            self.close()

    def close(self) -> None:
        if self.handle is not None:
            self.handle.close()
        self.handle, self.held = None, 0


def read_accepted(spark: SparkSession, log: str) -> DataFrame:
    """The ``message_id`` of every message in a log, each once."""
    try:
        return spark.read.option("recursiveFileLookup", "true").text(log).select(F.col("value").alias("message_id")).distinct()
    except AnalysisException:  # nothing was sent yet
        return spark.createDataFrame([], "message_id string")


def publish_partition(rows, client: Client, batch_size: int = 10, per_second: float | None = None, log: AcceptedLog | None = None) -> Counter:
    """Send ``(destination, payload, message_id)`` rows through one client; return the count per destination.

    With a log, rows that it has are passed over, and accepted ones are added.
    """
    limit = RateLimit(per_second)
    size = 1 if per_second else batch_size
    pending: dict[str, list[tuple[str, str | None]]] = {}
    sent: Counter = Counter()

    def flush(destination: str) -> None:
        if batch := pending.pop(destination, None):
            limit.wait(len(batch))
            client.send(destination, [body for body, _ in batch], [i for _, i in batch])
            if log:
                log.add([i for _, i in batch])
            sent[destination] += len(batch)

    for row in rows:
        if log and row.message_id in log.sent:
            continue
        pending.setdefault(row.destination, []).append((row.payload, getattr(row, "message_id", None)))
        if len(pending[row.destination]) >= size:
            flush(row.destination)
    for destination in list(pending):
        flush(destination)
    return sent


def _deliver(rows, client: Client, log: AcceptedLog | None, batch_size: int, per_second: float | None) -> Counter:
    try:
        return publish_partition(rows, client, batch_size, per_second, log)
    finally:
        client.close()
        if log:
            log.close()


def _deliver_threaded(rows, open_client, connections: int, batch_size: int, per_second: float | None, open_log=lambda index: None) -> Counter:
    """Deal rows round-robin to ``connections`` clients, each on its own thread and with its own log."""
    import queue
    import threading

    done = object()
    queues = [queue.Queue(maxsize=1000 // DEALT) for _ in range(connections)]
    failures: list[BaseException] = []
    counts: list[Counter] = []

    def drain(q: queue.Queue, index: int) -> None:
        ended = False

        def rows_left():
            nonlocal ended
            yield from chain.from_iterable(iter(q.get, done))
            ended = True

        try:
            counts.append(_deliver(rows_left(), open_client(index), open_log(index), batch_size, per_second))
        except BaseException as exc:
            failures.append(exc)
            while not ended and q.get() is not done:  # the feeding side must not wait for a dead connection
                pass

    threads = [threading.Thread(target=drain, args=(q, i), daemon=True) for i, q in enumerate(queues)]
    for t in threads:
        t.start()
    for n, some in enumerate(batched(rows, DEALT)):
        queues[n % connections].put(some)
    for q in queues:
        q.put(done)
    for t in threads:
        t.join()
    if failures:
        raise failures[0]
    return sum(counts, Counter())


def publish_outbox(
    outbox: DataFrame,
    client_factory,
    batch_size: int = 10,
    per_second: float | None = None,
    connections_per_task: int = 1,
    queues: Sequence[str] = (),
    log: str | None = None,
) -> dict[str, int]:
    """Deliver the outbox rows; return the number of messages sent to each destination.

    ``log`` is a folder that keeps the ids of accepted messages.  Rows whose
    ``message_id`` it has are not sent again; with a log every row needs an id.

    Every connection first declares ``queues``.  With a rate limit, the rows
    are dealt evenly to the tasks that can run at once, and up to
    ``connections_per_task`` connections (each with its own limit and client
    id) share a task's rows, so throughput grows with connections rather than
    with sleeping tasks.
    """
    message_id = F.col("message_id") if "message_id" in outbox.columns else F.lit(None)
    rows = outbox.select("destination", "payload", message_id.cast("string").alias("message_id"))
    delivery = f"{log}/{uuid.uuid4().hex[:12]}"
    if log:
        rows = rows.join(read_accepted(outbox.sparkSession, log), "message_id", "left_anti")
    if per_second:
        rows = rows.repartition(outbox.sparkSession.sparkContext.defaultParallelism, "message_id", "payload")

    def deliver(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        pid, attempt = ctx.partitionId(), ctx.attemptNumber()
        messages = (row for batch in batches for row in batch.itertuples(index=False))

        def connect(i: int) -> Client:
            client = client_factory(pid * connections_per_task + i, attempt)
            if queues:
                client.declare(queues)
            return client

        def keep(i: int) -> AcceptedLog | None:
            return AcceptedLog(f"{delivery}/{pid}") if log else None

        if connections_per_task <= 1:
            sent = _deliver(messages, connect(0), keep(0), batch_size, per_second)
        else:
            threads = min(connections_per_task, THREADS)

            def share(i: int) -> Client:
                return Connections(connect, range(i, connections_per_task, threads), per_second)

            sent = _deliver_threaded(messages, share, threads, 1 if per_second else batch_size, None, keep)
        if sent:  # a frame without rows has no text column
            yield pd.DataFrame({"destination": list(sent.keys()), "sent": list(sent.values())})

    sent = rows.mapInPandas(deliver, "destination string, sent long")
    return {r.destination: r.sent for r in sent.groupBy("destination").agg(F.sum("sent").alias("sent")).collect()}


# --- clients ---------------------------------------------------------------


class FolderClient:
    """Writes delivered messages as JSON lines into a shared folder.

    A dry-run transport: each connection writes one file
    ``<folder>/part-<partition>-<attempt>-<id>.jsonl`` with one object
    ``{"destination": ..., "body": ..., "message_id": ...}`` per message.  Once
    queues are declared it refuses other destinations, as a broker would.
    """

    def __init__(self, folder: str, partition_id: int, attempt: int):
        self.fs, base = shared_folder(folder)
        self.fs.create_dir(base, recursive=True)
        self.path = f"{base.rstrip('/')}/part-{partition_id:05d}-{attempt}-{uuid.uuid4().hex[:8]}.jsonl"
        self.handle = None
        self.queues: Sequence[str] = ()

    def declare(self, queues: Sequence[str]) -> None:
        self.queues = queues

    def send(self, destination: str, bodies: list[str], ids: list[str | None]) -> None:
        if self.queues and destination not in self.queues:
            raise DeliveryFailed(f"no queue {destination!r}")
        if self.handle is None:
            self.handle = self.fs.open_output_stream(self.path)
        for body, message_id in zip(bodies, ids, strict=True):
            line = json.dumps({"destination": destination, "body": body, "message_id": message_id})
            self.handle.write((line + "\n").encode("utf-8"))

    def close(self) -> None:
        if self.handle is not None:
            self.handle.close()


@dataclass(frozen=True)
class FolderClientFactory:
    folder: str

    def __call__(self, partition_id: int, attempt: int) -> FolderClient:
        return FolderClient(self.folder, partition_id, attempt)


def read_delivered(spark: SparkSession, folder: str) -> DataFrame:
    """What folder clients received: ``destination, body, message_id``."""
    schema = "destination string, body string, message_id string"
    try:
        return spark.read.schema(schema).json(folder)
    except AnalysisException:  # nothing was sent, so no connection made the folder
        return spark.createDataFrame([], schema)


class SqsClient:
    """Amazon SQS via boto3: ``send_message_batch`` of up to ten messages.

    Entries that the queue rejects are sent again ``retries`` times; then the
    send fails.
    """

    def __init__(self, queue_urls: dict[str, str], region: str | None = None, retries: int = 3, sqs=None):
        if sqs is None:
            import boto3

            sqs = boto3.client("sqs", region_name=region)
        self.sqs, self.queue_urls, self.retries = sqs, queue_urls, retries

    def declare(self, queues: Sequence[str]) -> None:
        for queue in queues:
            if queue not in self.queue_urls:
                self.queue_urls[queue] = self.sqs.create_queue(QueueName=queue)["QueueUrl"]

    def send(self, destination: str, bodies: list[str], ids: list[str | None]) -> None:
        entries = [{"Id": str(i), "MessageBody": body} for i, body in enumerate(bodies)]
        for start in range(0, len(entries), 10):
            left = entries[start : start + 10]
            for _ in range(self.retries + 1):
                reply = self.sqs.send_message_batch(QueueUrl=self.queue_urls[destination], Entries=left)
                rejected = {f["Id"]: f for f in reply.get("Failed", [])}
                left = [e for e in left if e["Id"] in rejected]
                if not left:
                    break
            else:
                raise DeliveryFailed(f"{destination} rejected {len(left)} messages: {next(iter(rejected.values()))}")

    def close(self) -> None:
        return None


@dataclass(frozen=True)
class SqsClientFactory:
    queue_urls: tuple[tuple[str, str], ...]
    region: str | None = None

    def __call__(self, partition_id: int, attempt: int) -> SqsClient:
        return SqsClient(dict(self.queue_urls), self.region)


class AmqpClient:
    """AMQP 0-9-1 via pika, with durable queues, persistent messages and publisher confirms.

    With confirms on, pika raises when the broker returns or refuses a message.
    """

    def __init__(self, url: str):
        import pika

        self.pika = pika
        self.connection = pika.BlockingConnection(pika.URLParameters(url))
        self.channel = self.connection.channel()
        self.channel.confirm_delivery()

    def declare(self, queues: Sequence[str]) -> None:
        for queue in queues:
            self.channel.queue_declare(queue=queue, durable=True)

    def send(self, destination: str, bodies: list[str], ids: list[str | None]) -> None:
        for body, message_id in zip(bodies, ids, strict=True):
            properties = self.pika.BasicProperties(delivery_mode=2, message_id=message_id)
            self.channel.basic_publish(exchange="", routing_key=destination, body=body, properties=properties, mandatory=True)

    def close(self) -> None:
        self.connection.close()


@dataclass(frozen=True)
class AmqpClientFactory:
    url: str

    def __call__(self, partition_id: int, attempt: int) -> AmqpClient:
        return AmqpClient(self.url)


#: Seconds that an MQTT broker has to acknowledge a message.
ACKNOWLEDGED_WITHIN = 60.0


class MqttClient:
    """MQTT via paho with a client id unique to the task attempt."""

    def __init__(self, host: str, port: int, client_id: str, username: str | None = None, password: str | None = None):
        import paho.mqtt.client as mqtt

        self.client = mqtt.Client(client_id=client_id)
        if username is not None:
            self.client.username_pw_set(username, password)
        self.client.connect(host, port)
        self.client.loop_start()

    def declare(self, queues: Sequence[str]) -> None:
        """Topics need no declaration."""

    def send(self, destination: str, bodies: list[str], ids: list[str | None]) -> None:
        for body in bodies:
            info = self.client.publish(destination, body, qos=1)
            info.wait_for_publish(timeout=ACKNOWLEDGED_WITHIN)
            if not info.is_published():
                raise DeliveryFailed(f"no acknowledgement from {destination} in {ACKNOWLEDGED_WITHIN} s")

    def close(self) -> None:
        self.client.loop_stop()
        self.client.disconnect()


@dataclass(frozen=True)
class MqttClientFactory:
    host: str
    port: int = 1883
    client_prefix: str = "daybook"
    username: str | None = None
    password: str | None = None

    def __call__(self, partition_id: int, attempt: int) -> MqttClient:
        client_id = f"{self.client_prefix}-{partition_id}-{attempt}-{uuid.uuid4().hex[:8]}"
        return MqttClient(self.host, self.port, client_id, self.username, self.password)


# Messages per second and connection allowed on the MQTT transport.
MQTT_RATE = 10.0

# Connections that a task may open on the MQTT transport.
MQTT_CONNECTIONS = 1024
