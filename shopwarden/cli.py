"""Command-line interface: run a job against a warehouse, or compute a report from a data directory."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shopwarden import models, plans, streaming
from shopwarden.operators.comments import COMMENT_FIELD, COMMENT_TOPIC
from shopwarden.operators.lexicons import WordLists
from shopwarden.plans import (
    accounts,
    enriched_table,
    enrichment,
    ingest,
    lexicons,
    log_metrics,
    orders,
    violations,
)
from shopwarden.plans.archives import compact_archive
from shopwarden.plans.keyed import USER_CELLS
from shopwarden.session import build_session
from shopwarden.sources.databases import Database
from shopwarden.sources.datasets import dataset_path, read_dataset, stream_dataset
from shopwarden.sources.folders import Folder
from shopwarden.sources.keyed_tables import KeyedTable
from shopwarden.sources.line_archives import MAX_FILE_BYTES, LineArchive
from shopwarden.sources.tables import Batch
from shopwarden.sources.topics import KafkaBroker, dataset_broker
from shopwarden.sources.warehouse import Warehouse
from shopwarden.streaming import (
    archives,
    keyed,
    logs,
    moderation,
    monitoring,
    sync,
    visits,
)
from shopwarden.streaming.replica import start_replica
from shopwarden.streaming.runner import await_queries


class Jobs:
    """CLI jobs. Each public method becomes a subcommand, and its parameters become options."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self._spark = spark
        self._data = args.data
        self._batch = (
            None if args.run is None else Batch(f"{args.command}-{args.run}", 0)
        )
        database = target_broker = None
        if args.jdbc_url:
            jdbc_options = args.jdbc_options
            assigns_ids = args.jdbc_identity
            database = Database(
                spark, args.jdbc_url, jdbc_options, assigns_ids=assigns_ids
            )
        if args.publish_to:
            target_broker = KafkaBroker(spark, args.publish_to, args.kafka_options)
        self._warehouse = Warehouse(spark, args.warehouse, database, target_broker)
        if args.consume_from:
            self._source = KafkaBroker(spark, args.consume_from, args.kafka_options)
        else:
            self._source = dataset_broker(spark, args.data)
        if args.word_lists:
            self._lists = WordLists.from_files(spark, args.word_lists)
        elif args.stored_terms:
            self._lists = WordLists.from_table(
                self._warehouse.stored(lexicons.TERMS.name).read()
            )
        else:
            self._lists = WordLists.from_dataset(spark, args.data)

    def adopt_history(self):
        """Bootstrap the enriched order, violation and user tables from the existing datasets."""
        specs_by_dataset = {
            "enriched_history": enriched_table.ENRICHED_ORDERS,
            "violation_history": violations.VIOLATIONS,
            "user_profiles": accounts.USERS,
        }
        for dataset, spec in specs_by_dataset.items():
            self._warehouse.adopt(spec, dataset_path(self._data, dataset))

    def load_terms(self):
        """Load the word lists into the term table."""
        return lexicons.load_terms(self._lists, self._warehouse)

    def load_orders(self):
        """Conform orders to the order table's schema and append them."""
        return orders.load_orders(
            self._read("order_details"), self._warehouse, self._batch
        )

    def ingest_devices(self, folder: str):
        """Append the JSON Lines files in a directory tree to the device table."""
        return ingest.ingest_devices(folder, self._warehouse, self._batch)

    def publish_logs(self):
        """Store the page events as JSON and publish them."""
        return ingest.publish_logs(
            self._read("behavior_logs"), self._warehouse, batch=self._batch
        )

    def publish_reviews(self, topic: str):
        """Publish reviews as comment messages, quarantining oversized ones."""
        reviews_df = self._read("order_reviews")
        return ingest.publish_reviews(reviews_df, topic, self._warehouse, self._batch)

    def enrich(self):
        """Enrich orders with parsed titles and masked reviews; record and handle violations."""
        inputs = self._read("order_details"), self._read("order_reviews"), self._lists
        return enrichment.run_enrichment(*inputs, self._warehouse, self._batch)

    def enrich_graded(self):
        """Enrich orders using the manually graded word list, leaving reviews unmasked."""
        inputs = self._read("order_details"), self._read("order_reviews"), self._lists
        return enrichment.run_graded_enrichment(*inputs, self._warehouse, self._batch)

    def handle_violations(self):
        """Mark pending violations as handled for users with a serious violation."""
        return violations.handle_pending(self._warehouse)

    def rescan(self):
        """Update the stored moderation results after a word list change."""
        return enriched_table.rescan_reviews(self._lists, self._warehouse).count()

    def merge_contacts(self):
        """Upsert the user table from each user's latest order."""
        merged_df = accounts.merge_contacts(
            self._read("order_details"), self._warehouse
        )
        return dict(merged_df.groupBy("outcome").count().collect())

    def daily_metrics(self):
        """Recompute the daily device, region, search and page tables."""
        inputs = self._read("behavior_logs"), self._read("ip_ranges")
        return log_metrics.refresh_daily_metrics(*inputs, self._warehouse)

    def compact(self, table: str):
        """Compact a table's small files and list the directories it no longer references."""
        stored_table = self._warehouse.stored(table)
        if table == USER_CELLS.name:
            KeyedTable(stored_table).drop_superseded()
        else:
            stored_table.compact()
        return stored_table.unused_paths()

    def compact_archive(
        self, topic: str, target: str, max_file_bytes: int = MAX_FILE_BYTES
    ):
        """Copy a topic's archive to another directory, compacting files up to a size limit."""
        target_archive = LineArchive(Folder(self._spark, target))
        return compact_archive(
            self._warehouse.archive(topic), target_archive, max_file_bytes
        )

    def sync(self, topic: str = sync.ORDER_TOPIC, polls: int | None = None):
        """Poll for newly inserted enriched orders and publish them."""

        def read_rows_after(cursor: int) -> DataFrame:
            return self._warehouse.table(enriched_table.ENRICHED_ORDERS).rows_after(
                cursor
            )

        return sync.TableSync(read_rows_after, self._warehouse, topic).run(polls)

    def replicate(self, topic: str, every: str | None = None):
        """Maintain a typed replica of the enriched order table from its sync topic."""
        spec = enriched_table.ENRICHED_ORDERS
        await_queries(
            start_replica(self._warehouse.broker, topic, spec, self._warehouse, every)
        )

    def moderate(
        self,
        topic: str = COMMENT_TOPIC,
        field: str = COMMENT_FIELD,
        show: bool = False,
        every: str | None = None,
    ):
        """Annotate comments, raise alerts, report invalid messages and update the blacklist."""
        outputs = [
            *moderation.STANDARD_OUTPUTS,
            *([moderation.print_records] if show else []),
        ]
        inputs = self._source, self._lists, self._warehouse
        await_queries(
            moderation.start_moderation(*inputs, outputs, topic, field, every=every)
        )

    def watch_comments(self, every: str | None = None):
        """Escalate repeat offenders, track the block rate and collect dead-letter messages."""
        inputs = self._source, self._lists, self._warehouse
        await_queries(
            monitoring.start_escalations(*inputs, every=every),
            monitoring.start_comment_rates(*inputs, every=every),
            moderation.start_dead_letters(self._source, self._warehouse, every=every),
        )

    def archive(
        self,
        topic: str,
        time_field: str | None = None,
        max_file_bytes: int = MAX_FILE_BYTES,
        once: bool = False,
    ):
        """Archive a topic as text files, partitioned by day if a time field is given."""
        trigger_interval = None if once else archives.ROLL_INTERVAL
        inputs = self._source, topic, self._warehouse
        await_queries(
            archives.start_archive(
                *inputs, time_field, max_file_bytes, trigger_interval
            )
        )

    def relay(self, topics: str, since: str | None = None, every: str | None = None):
        """Republish topics (e.g. `logs,alerts=old_alerts`), optionally from a UTC start time."""
        start_time = (
            datetime.fromisoformat(since).replace(tzinfo=UTC) if since else None
        )
        routes = (route.partition("=") for route in topics.split(","))
        topic_map = {topic: target or topic for topic, _, target in routes}
        await_queries(
            archives.start_relay(
                self._source, self._warehouse, topic_map, start_time, every
            )
        )

    def clean_logs(self, every: str | None = None):
        """Stream the log topic into a typed table with one row per event."""
        await_queries(
            logs.start_log_cleaning(self._source, self._warehouse, every=every)
        )

    def count_logs(self, every: str | None = None):
        """Maintain daily device, region, search and page counts from the log topic."""
        ip_ranges_df = self._read("ip_ranges")
        await_queries(
            logs.start_log_metrics(
                self._source, ip_ranges_df, self._warehouse, every=every
            )
        )

    def sessions(self, every: str | None = None):
        """Maintain the user session table."""
        await_queries(
            visits.start_sessions(
                self._stream("behavior_logs"), self._warehouse, every=every
            )
        )

    def match_payments(self, every: str | None = None):
        """Track each order's payment status."""
        inputs = self._stream("order_details"), self._stream("behavior_logs")
        await_queries(
            visits.start_payment_matching(*inputs, self._warehouse, every=every)
        )

    def upsert_cells(self, every: str | None = None):
        """Apply puts and deletes to the keyed table, and count its rows."""
        return keyed.apply_keyed_writes(
            self._stream("keyed_writes"), self._warehouse, every
        )

    def widen_orders(self, every: str | None = None):
        """Join each order to its buyer's keyed row as of the order time, and store the result."""
        inputs = self._stream("order_details"), self._read("keyed_writes")
        await_queries(keyed.start_order_lookup(*inputs, self._warehouse, every=every))

    def _read(self, dataset: str) -> DataFrame:
        return read_dataset(self._spark, self._data, dataset)

    def _stream(self, dataset: str) -> DataFrame:
        return stream_dataset(self._spark, self._data, dataset)


def discover_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find public functions callable as `(spark, data_dir) -> DataFrame`, keyed by name."""
    candidates = {}
    for package in (plans, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in _get_public_functions(
                importlib.import_module(module.name)
            ):
                parameters = inspect.signature(function).parameters.values()
                if [p.name for p in parameters if p.default is p.empty] == [
                    "spark",
                    "data_dir",
                ]:
                    candidates[name] = function
    return {
        name: f
        for name, f in candidates.items()
        if f.__annotations__["return"] is DataFrame
    }


def build_parser() -> argparse.ArgumentParser:
    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "--data", default=".", help="folder of the input datasets"
    )
    common_parser = argparse.ArgumentParser(add_help=False, parents=[input_parser])
    common_parser.add_argument(
        "--warehouse", required=True, help="shared folder for tables and progress"
    )
    common_parser.add_argument(
        "--run", type=int, help="any number; a load that repeats it adds nothing"
    )
    common_parser.add_argument(
        "--word-lists", help="folder of word-list files, in place of the dataset"
    )
    common_parser.add_argument(
        "--stored-terms", action="store_true", help="use the terms of load-terms"
    )
    common_parser.add_argument(
        "--consume-from", help="Kafka servers to read, in place of the dataset"
    )
    common_parser.add_argument(
        "--publish-to", help="Kafka servers to write, in place of the warehouse"
    )
    common_parser.add_argument(
        "--kafka-options", type=_json_file, help="JSON file of connector options"
    )
    common_parser.add_argument("--jdbc-url", help="database for the relational tables")
    common_parser.add_argument(
        "--jdbc-options", type=_json_file, help="JSON file of user, password, ..."
    )
    common_parser.add_argument(
        "--jdbc-identity", action="store_true", help="the database assigns the ids"
    )

    parser = argparse.ArgumentParser(prog="shopwarden", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in _get_public_functions(Jobs):
        job_parser = subparsers.add_parser(
            _to_kebab_case(name), parents=[common_parser], help=job.__doc__
        )
        job_parser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            job_parser.add_argument(
                f"--{_to_kebab_case(parameter.name)}", **_get_argument_kwargs(parameter)
            )
    report_parser = subparsers.add_parser(
        "report", parents=[input_parser], help="Compute one named result."
    )
    report_parser.add_argument(
        "name", choices=sorted(discover_reports()), metavar="NAME", help="%(choices)s"
    )
    report_parser.add_argument(
        "--output", help="new Parquet folder; without it, the first rows are shown"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shopwarden").setLevel(logging.INFO)
    spark = build_session(f"shopwarden {args.command}")
    if args.command == "report":
        report_df = discover_reports()[args.name](spark, args.data)
        if args.output:
            report_df.write.parquet(args.output)
        else:
            report_df.show()
        return
    job_kwargs = {p.name: getattr(args, p.name) for p in _get_job_parameters(args.job)}
    try:
        result = args.job(Jobs(spark, args), **job_kwargs)
    except KeyboardInterrupt:
        raise SystemExit(f"{args.command}: stopped") from None
    if result is not None:
        print(f"{args.command}: {result}")


def _get_public_functions(namespace) -> list[tuple[str, Callable]]:
    return [
        (n, f)
        for n, f in vars(namespace).items()
        if inspect.isfunction(f) and n[0] != "_"
    ]


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _get_argument_kwargs(parameter: inspect.Parameter) -> dict:
    if parameter.annotation is bool:
        return {"action": "store_true"}
    if parameter.default is parameter.empty:
        return {"required": True}
    is_int = parameter.annotation in (int, int | None)
    return {"default": parameter.default, "type": int if is_int else str}


def _json_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
