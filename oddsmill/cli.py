"""Command-line interface. See ``python -m oddsmill --help``."""

from __future__ import annotations

import argparse
import inspect
import signal
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

import oddsmill
from oddsmill.functions.times import as_utc, utc_now
from oddsmill.operators.upkeep import RETENTION_DAYS
from oddsmill.plans import (
    collections,
    dashboards,
    loader,
    maintenance,
    producer,
    routes,
    scanner,
)
from oddsmill.queries import catalogue
from oddsmill.reports.views import create_all_views
from oddsmill.session import get_session
from oddsmill.sources.dataset import LiveDataset, open_dataset
from oddsmill.sources.exports import read_json_lines
from oddsmill.sources.feed import PAGE_LIMIT, TIMEOUT_SECONDS, FeedClient
from oddsmill.sources.sinks import MAX_CONSOLE_BYTES, ConsoleSink, JdbcTable
from oddsmill.sources.topic import DEFAULT_TOPIC, FolderTopic, KafkaTopic, Topic
from oddsmill.sources.warehouse import Warehouse
from oddsmill.streaming import consumer, incidents, typed, watch
from oddsmill.streaming.loader import load_topic
from oddsmill.streaming.runner import TriggerConfig

STREAMING_BATCH_SIZE = 100


def _time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


# Shared argparse definitions, keyed by the argument name that commands reference.
OPTIONS: dict[str, dict] = {
    "name": {"help": "a name from the list command"},
    "statement": {"help": "Spark SQL over the ten tables and the views"},
    "data": {"help": "folder of an export or a warehouse"},
    "warehouse": {"help": "folder of the warehouse"},
    "source": {"help": "file or folder of JSON lines"},
    "url": {"help": "address of the events feed"},
    "--as-of": {"type": _time, "help": "the UTC time to take for now"},
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "a parameter",
    },
    "--output": {"help": "write the whole result to this new Parquet folder"},
    "--rows": {"type": int, "default": 50, "help": "rows to print"},
    "--pages": {"type": int, "help": "pages to fetch; all of the feed by default"},
    "--limit": {"type": int, "default": PAGE_LIMIT, "help": "events per page"},
    "--attempts": {
        "type": int,
        "default": FeedClient.attempts,
        "help": "most requests per page",
    },
    "--timeout": {
        "type": float,
        "default": TIMEOUT_SECONDS,
        "help": "seconds to wait for a page",
    },
    "--kafka": {
        "metavar": "SERVERS",
        "help": "use a broker instead of the warehouse's topic",
    },
    "--topic": {"default": DEFAULT_TOPIC, "help": "name of the topic on the broker"},
    "--topic-folder": {
        "help": "use this folder of messages instead of the warehouse's topic"
    },
    "--batch-size": {"type": int, "help": "messages per batch"},
    "--batch-files": {
        "type": int,
        "help": "files that a stream takes from a folder at a time",
    },
    "--trigger-bytes": {"type": int, "help": "bytes that a stream reads at a time"},
    "--flush": {
        "action": "store_true",
        "help": "also land the batches that are not full",
    },
    "--every": {
        "type": float,
        "metavar": "SECONDS",
        "help": "keep running at this interval",
    },
    "--group": {
        "default": consumer.DEFAULT_GROUP,
        "help": "name of the consumer group",
    },
    "--start": {
        "default": "earliest",
        "help": "earliest, latest, logged, or a UTC time",
    },
    "--mode": {"choices": producer.FAN_OUT_MODES, "default": "both"},
    "--replace": {
        "action": "store_true",
        "help": "replace the collection instead of appending",
    },
    "--append": {
        "action": "store_true",
        "help": "append to the collection instead of replacing",
    },
    "--strict": {
        "action": "store_true",
        "help": "require image, icon, series and source",
    },
    "--merge": {
        "action": "store_true",
        "help": "insert and update instead of replacing",
    },
    "--days": {"type": int, "default": RETENTION_DAYS, "help": "days to keep"},
    "--console": {
        "action": "store_true",
        "help": "print the rows instead of storing them",
    },
    "--jdbc-url": {
        "help": "append to the table category_totals of this database instead"
    },
}
TOPIC_OPTIONS = (
    "--kafka",
    "--topic",
    "--topic-folder",
    "--batch-size",
    "--batch-files",
    "--trigger-bytes",
)
FEED_OPTIONS = ("--pages", "--limit", "--attempts", "--timeout")
RESULT_OPTIONS = ("--as-of", "--output", "--rows")


@dataclass(frozen=True)
class Call:
    """Context for one command invocation: parsed arguments and the resources they reference."""

    args: argparse.Namespace
    stop: threading.Event

    @property
    def spark(self) -> SparkSession:
        return get_session()

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    @property
    def now(self) -> datetime:
        return self.args.as_of or utc_now()

    @property
    def topic(self) -> Topic:
        return self.topic_with()

    def topic_with(
        self, batch_size: int | None = None, trigger_bytes: int | None = None
    ) -> Topic:
        """Return the topic, using the given defaults for limits not set on the command line."""
        args = self.args
        max_messages = args.batch_size or batch_size
        max_bytes = args.trigger_bytes or (None if args.batch_files else trigger_bytes)
        if args.kafka:
            return KafkaTopic(
                self.spark, args.kafka, args.topic, max_messages, None, max_bytes
            )
        limits = args.batch_files, max_messages, max_bytes
        if args.topic_folder:
            return FolderTopic(self.spark, args.topic_folder, args.topic, *limits)
        return self.warehouse.topic(*limits)

    @property
    def pace(self) -> TriggerConfig:
        return TriggerConfig(self.args.every, self.stop)

    def show(self, df: DataFrame) -> None:
        if self.args.output:
            df.write.parquet(self.args.output)
        else:
            df.show(self.args.rows, truncate=False)


COMMANDS: dict[str, tuple[Callable[[Call], object], tuple[str, ...]]] = {}


def command(name: str, *options: str) -> Callable:
    """Register a function as a subcommand. Its return value is printed unless it is None."""

    def register(handler: Callable[[Call], object]) -> Callable[[Call], object]:
        COMMANDS[name] = handler, options
        return handler

    return register


@command("list")
def list_queries(call: Call) -> str:
    """List the queries."""
    return "\n".join(
        f"{name:30} {query.purpose}" for name, query in catalogue().items()
    )


@command("query", "name", "data", "--set", *RESULT_OPTIONS)
def run_query(call: Call) -> None:
    """Run a read-only query against an export or a warehouse."""
    if call.args.name not in catalogue():
        raise SystemExit(f"there is no query {call.args.name!r}; see the list command")
    query_fn = catalogue()[call.args.name].run
    defaults = {
        name: p.default
        for name, p in list(inspect.signature(query_fn).parameters.items())[2:]
    }
    overrides = {}
    is_live = isinstance(open_dataset(call.spark, call.args.data), LiveDataset)
    if "as_of" in defaults and (call.args.as_of or is_live):
        overrides["as_of"] = call.now
    for key, _, raw_value in (setting.partition("=") for setting in call.args.set):
        if key not in defaults:
            raise SystemExit(
                f"{call.args.name} has the parameters {list(defaults)}, not {key!r}"
            )
        param_type = type(defaults[key])
        overrides[key] = {datetime: _time, date: date.fromisoformat}.get(
            param_type, param_type
        )(raw_value)
    call.show(query_fn(call.spark, call.args.data, **overrides))


@command("sql", "statement", "data", *RESULT_OPTIONS)
def run_sql(call: Call) -> None:
    """Run SQL over the tables and views of an export or a warehouse."""
    create_all_views(open_dataset(call.spark, call.args.data).read, call.now)
    call.show(call.spark.sql(call.args.statement))


@command("import", "source", "warehouse", "--replace")
def import_documents(call: Call) -> int:
    """Import a JSON Lines export into the raw collection."""
    docs = read_json_lines(call.spark, call.args.source, utc_now())
    return collections.import_documents(docs, call.warehouse, call.args.replace)


@command("fetch", "url", "warehouse", *FEED_OPTIONS)
def fetch(call: Call) -> int:
    """Fetch and store raw feed pages."""
    return _fetch_feed(call).count()


@command(
    "fan-out", "url", "warehouse", "--mode", "--replace", *FEED_OPTIONS, *TOPIC_OPTIONS
)
def fan_out(call: Call) -> int:
    """Fetch the feed, and send its events to the topic, the raw collection or both."""
    return producer.fan_out(
        _fetch_feed(call), call.topic, call.warehouse, call.args.mode, call.args.replace
    )


def _fetch_feed(call: Call) -> DataFrame:
    args = call.args
    client = FeedClient(attempts=args.attempts, timeout_seconds=args.timeout)
    return scanner.scan_feed(args.url, call.warehouse, client, args.limit, args.pages)


@command("publish", "warehouse", *TOPIC_OPTIONS)
def publish(call: Call) -> int:
    """Publish fetched pages that have not been published yet."""
    return producer.publish_pages(
        call.warehouse.feed_pages.read(), call.topic, call.warehouse
    )


@command("land", "warehouse", "--group", "--start", "--every", *TOPIC_OPTIONS)
def land(call: Call) -> int:
    """Ingest topic messages into the raw collection."""
    start, group = call.args.start, call.args.group
    if start == "earliest":
        return consumer.land_topic(call.topic, call.warehouse, group, call.pace)
    if start == "logged":
        return consumer.ingest_after_logged_offsets(
            call.topic, call.warehouse, group, call.pace
        )
    start_timestamp = None if start == "latest" else _time(start)
    return consumer.ingest_from_tail(
        call.topic, call.warehouse, start_timestamp, group, call.pace
    )


@command("clean", "warehouse", "--strict", "--append")
def clean(call: Call) -> object:
    """Clean the raw collection."""
    return collections.clean_collection(
        call.warehouse, call.args.strict, not call.args.append
    )


@command("load", "warehouse", "--merge", "--as-of")
def load(call: Call) -> object:
    """Load the cleaned collection into the typed table."""
    load_fn = loader.merge_load if call.args.merge else loader.full_load
    return load_fn(call.warehouse.cleaned_docs.read(), call.warehouse, call.now)


@command("load-new", "warehouse", "--as-of")
def load_new(call: Call) -> object:
    """Clean and upsert only the documents ingested since the last run."""
    return routes.refresh_incrementally(call.warehouse, call.now)


@command("sync", "warehouse", "--flush", "--every", "--as-of", *TOPIC_OPTIONS)
def sync(call: Call) -> object:
    """Ingest full batches, clean and load new data, and record metrics; flush on shutdown."""
    topic = call.topic_with(batch_size=STREAMING_BATCH_SIZE)
    while call.args.every and not call.stop.is_set():
        print(routes.sync_cycle(topic, call.warehouse, call.now), flush=True)
        call.stop.wait(call.args.every)
    flush = call.args.flush or call.stop.is_set()
    return routes.sync_cycle(topic, call.warehouse, call.now, flush)


@command("ingest", "warehouse", *TOPIC_OPTIONS)
def ingest(call: Call) -> int:
    """Publish and ingest. Schedule every five minutes, after fetch."""
    return routes.ingest_cycle(
        call.warehouse.feed_pages.read(), call.topic, call.warehouse
    )


@command("refresh", "warehouse", "--as-of", *TOPIC_OPTIONS)
def refresh(call: Call) -> object:
    """Publish, ingest, clean and load. Schedule hourly, after fetch."""
    pages_df = call.warehouse.feed_pages.read()
    return routes.refresh_from_feed(pages_df, call.topic, call.warehouse, call.now)


@command("rebuild", "warehouse", "--as-of", *TOPIC_OPTIONS)
def rebuild(call: Call) -> object:
    """Ingest, clean in strict mode and load."""
    return routes.rebuild_from_topic(call.topic, call.warehouse, call.now)


@command("stream-events", "warehouse", "--console", "--every", *TOPIC_OPTIONS)
def stream_events(call: Call) -> None:
    """Parse topic messages into seven typed columns."""
    name = "console" if call.args.console else "typed_events"
    sink = ConsoleSink() if call.args.console else typed.typed_events(call.warehouse)
    topic = call.topic_with(
        trigger_bytes=MAX_CONSOLE_BYTES if call.args.console else None
    )
    messages = topic.stream_for_parsing()
    typed.emit_typed_events(messages, sink, call.warehouse.progress(name), call.pace)


@command("stream-totals", "warehouse", "--jdbc-url", "--every", *TOPIC_OPTIONS)
def stream_totals(call: Call) -> None:
    """Append running totals per category to a table."""
    name = "category_totals"
    sink = typed.get_totals_history(call.warehouse)
    if call.args.jdbc_url:
        sink = JdbcTable(
            call.spark, call.args.jdbc_url, name, identified_by=["category"]
        )
        name += "_jdbc"
    messages = call.topic.stream_for_parsing()
    typed.emit_category_totals(messages, sink, call.warehouse.progress(name), call.pace)


@command("stream-load", "warehouse", "--every", *TOPIC_OPTIONS)
def stream_load(call: Call) -> int:
    """Load the typed table directly from the topic."""
    return load_topic(call.topic, call.warehouse, call.pace)


@command("watch-quality", "warehouse", "--every", *TOPIC_OPTIONS)
def watch_quality(call: Call) -> None:
    """Keep the hourly data quality table up to date."""
    watch.watch_quality(call.topic, call.warehouse, call.pace)


@command("watch-events", "warehouse", "--every", *TOPIC_OPTIONS)
def watch_events(call: Call) -> None:
    """Keep the latest event state table up to date."""
    watch.watch_events(call.topic, call.warehouse, call.pace)


@command("watch-runs", "warehouse", "--every")
def watch_runs(call: Call) -> None:
    """Keep the run outcomes table up to date."""
    warehouse = call.warehouse
    incidents.track_runs(
        warehouse.stage_runs.stream(), warehouse.run_ends.stream(), warehouse, call.pace
    )


@command("watch-errors", "warehouse", "--every")
def watch_errors(call: Call) -> None:
    """Keep the error bursts table up to date."""
    incidents.track_error_bursts(
        call.warehouse.error_log.stream(), call.warehouse, call.pace
    )


@command("snapshot", "warehouse", "--every")
def snapshot(call: Call) -> None:
    """Log the raw and cleaned collection sizes, once or at an interval such as 300 seconds."""
    if call.args.every:
        maintenance.collect_snapshots_until(call.stop, call.warehouse, call.args.every)
    else:
        maintenance.collect_snapshots(call.warehouse, utc_now())


@command("dashboards", "warehouse", "--as-of")
def refresh_dashboards(call: Call) -> None:
    """Refresh the materialized panels of the three dashboards."""
    now = call.now
    dashboards.refresh_analysis(call.warehouse, now)
    dashboards.refresh_comparison(call.warehouse, now)
    dashboards.refresh_operations(call.warehouse, now)


@command("expire", "warehouse", "--days", "--as-of")
def expire(call: Call) -> None:
    """Delete ended events and old snapshots."""
    maintenance.expire_events(call.warehouse, call.now, call.args.days)
    maintenance.expire_snapshots(call.warehouse, call.now, call.args.days)


@command("tidy", "warehouse")
def tidy(call: Call) -> str:
    """Compact the logs and tables, and list orphaned files and folders."""
    return "\n".join(maintenance.tidy(call.warehouse))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="oddsmill", description=oddsmill.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    call = Call(args, threading.Event())
    if getattr(args, "every", None):
        # Start Spark first: it installs its own SIGINT handler, which would overwrite ours.
        get_session()
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: call.stop.set())
    if (result := args.run(call)) is not None:
        print(result)
