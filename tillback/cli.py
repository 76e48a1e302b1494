"""Run abandoned-cart campaigns, keep their tables and report on them."""

from __future__ import annotations

import inspect
import logging
import os
import tomllib
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillback.functions.times import start_of_day
from tillback.operators.audience import pending_count
from tillback.operators.conversion import conversion_report
from tillback.operators.relational import union_all
from tillback.plans.daily_run import OUTBOX_TABLE, daily_run, get_run_changes
from tillback.plans.delivery import (
    DELIVERY_OUTCOMES_TABLE,
    reconcile_deliveries,
    refresh_blocklist,
)
from tillback.plans.privacy import erase_customers, export_customer_data
from tillback.plans.report_history import refresh_history, get_refresh_outcome
from tillback.plans.run_export import export_run
from tillback.plans.send_log import compact_log, current_log, mailing_history
from tillback.plans.snapshot import (
    extract_database,
    ingest_customer_export,
    load_export,
    merge_cart_feed,
)
from tillback.queries.catalog import all_queries
from tillback.session import build_session
from tillback.settings import REPORT_DAYS, Settings
from tillback.sources.database import ShopDatabase
from tillback.sources.schemas import SCHEMAS, SNAPSHOT_TABLES
from tillback.sources.store import Store
from tillback.sources.tables import ShopTables, check_export_schemas, stream_table
from tillback.streaming import feed
from tillback.streaming.campaign import campaign_job
from tillback.streaming.idle_carts import idle_carts_job
from tillback.streaming.job import StreamJob
from tillback.streaming.outcomes import conversion_report_job, recovered_orders_job
from tillback.streaming.visits import customer_visits_job

# Secrets come from the environment, which keeps them out of settings files and process lists.
SECRET_ENV_VAR = "TILLBACK_VOUCHER_SECRET"
PASSWORD_ENV_VAR = "TILLBACK_DATABASE_PASSWORD"

# The streaming jobs that take the feed, a store and a lateness.
_STATEFUL_JOBS = {
    "carts": feed.cart_upsert_job,
    "activity": feed.shop_activity_job,
    "visits": customer_visits_job,
    "idle": idle_carts_job,
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Parse the command line and run its command."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillback").setLevel(logging.INFO)
    args.command(spark or build_session(), args)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the campaign and the purge, as far as the settings switch them on."""
    settings = _load_settings(args)
    store = Store(spark, args.store)
    run_id = args.run_id or args.now.date().isoformat()
    if not daily_run(_tables(spark, args), store, run_id, args.now, settings):
        print(f"Run {run_id} had finished before; nothing was changed.")
    get_run_changes(store, run_id).groupBy("effect").count().orderBy("effect").show()


def export(spark: SparkSession, args: Namespace) -> None:
    """Write a finished run's vouchers, names, log rows and deletions as files for the shop."""
    files = export_run(
        _tables(spark, args), Store(spark, args.store), args.run_id, args.target
    )
    for effect, rows in files.items():
        print(effect, rows.count())


def deliveries(spark: SparkSession, args: Namespace) -> None:
    """Store each message's fate by the mailer's reports, and the addresses not to mail again."""
    names = ["mail_delivery", "mail_outbox", "log_email", "shop_customer"]
    tables = _load_export(spark, args, names)
    store = Store(spark, args.store)
    sent = [tables.mail_outbox.select("id_log_email", "date_add")]
    for outbox in store.latest().read_existing(OUTBOX_TABLE):
        sent.append(outbox.selectExpr("id_log_email", "sent_at AS date_add"))
    log = current_log(store.latest(), tables.log_email)
    reconcile_deliveries(
        store, tables.replacing(mail_outbox=union_all(sent), log_email=log)
    )
    refresh_blocklist(store, tables)
    store.read(DELIVERY_OUTCOMES_TABLE).groupBy("outcome").count().orderBy(
        "outcome"
    ).show()


def access(spark: SparkSession, args: Namespace) -> None:
    """Write every record of the customers who asked for a copy of their data as JSON lines."""
    export_customer_data(_load_export(spark, args, SCHEMAS), args.target)


def erase(spark: SparkSession, args: Namespace) -> None:
    """Erase those who asked for it from a store, and list the folders that must now be deleted."""
    store = Store(spark, args.store)
    erase_customers(store, _load_export(spark, args, ["privacy_request", "cart"]))
    print(*store.superseded_folders(), sep="\n")


def preview(spark: SparkSession, args: Namespace) -> None:
    """Count the messages that the next run would send at most."""
    tables = _tables(spark, args)
    log = mailing_history(Store(spark, args.store).latest(), tables.log_email)
    print(
        pending_count(tables.replacing(log_email=log), args.now, _load_settings(args))
        .first()
        .pending
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Show messages sent, vouchers used and the conversion rate per day."""
    tables = _tables(spark, args)
    log = current_log(Store(spark, args.store).latest(), tables.log_email)
    _deliver(conversion_report(tables.replacing(log_email=log), args.now), args)


def load(spark: SparkSession, args: Namespace) -> None:
    """Validate a Parquet export and store it as a snapshot."""
    load_export(Store(spark, args.store), args.input, args.prefix)


def extract(spark: SparkSession, args: Namespace) -> None:
    """Copy the shop's database into a snapshot over JDBC."""
    login = {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    options = {name: value for name, value in login.items() if value}
    database = ShopDatabase(args.url, args.prefix, args.replica_url, options)
    extract_database(Store(spark, args.store), database)


def customers(spark: SparkSession, args: Namespace) -> None:
    """Load a CSV export as a snapshot's customer table, setting the unmailable aside."""
    ingest_customer_export(
        Store(spark, args.store), args.csv, "\r\n" if args.crlf else "\n"
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Bring a snapshot's cart table up to date from an export's change feed."""
    tables = _load_export(spark, args, ["cart", "cart_event"])
    merge_cart_feed(Store(spark, args.store), tables.cart, tables.cart_event)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Bring the stored conversion history up to date, and show the days that changed."""
    tables = _tables(spark, args)
    store = Store(spark, args.store)
    refresh_id = str(args.now)
    log = current_log(store.latest(), tables.log_email)
    refresh_history(store, tables.replacing(log_email=log), refresh_id, args.since)
    changed = get_refresh_outcome(store, refresh_id).filter("outcome != 'kept'")
    _deliver(changed.orderBy("date_stat", "id_email_type"), args)


def archive(spark: SparkSession, args: Namespace) -> None:
    """Move the send log rows that the report no longer covers to the archive."""
    compact_log(Store(spark, args.store), start_of_day(args.now, -REPORT_DAYS).date())


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a scattered table as one folder, and list the folders that can now be deleted."""
    store = Store(spark, args.store)
    store.compact(args.table)
    print(*store.superseded_folders(), sep="\n")


def follow(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job until it has caught up, or on a fixed interval."""
    job = _build_stream_job(spark, args)
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the ready-made queries on a Parquet export."""
    function = all_queries()[args.name]
    given = {
        "now": args.now,
        "settings": _load_settings(args) if args.settings else None,
    }
    options = {name: value for name, value in given.items() if value is not None}
    if unknown := sorted(set(options) - set(inspect.signature(function).parameters)):
        raise SystemExit(f"{args.name} does not take --{unknown[0]}")
    _deliver(function(spark, args.input, **options), args)


def _build_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    store = Store(spark, args.store)

    def stream(name: str) -> DataFrame:
        return stream_table(spark, f"{args.inbox.rstrip('/')}/{name}", name)

    def tables() -> ShopTables:
        return _tables(spark, args)

    if args.job in ("campaign", "conversion") and not args.input:
        raise SystemExit(f"the {args.job} job needs --input")
    if args.job == "idle" and not args.lateness_hours:
        raise SystemExit(
            "the idle job needs --lateness-hours: how long it waits for late changes"
        )
    match args.job:
        case "ingest":
            return feed.feed_ingest_job(stream("cart_event"), store)
        case "campaign":
            return campaign_job(
                stream("cart_event"), store, _load_settings(args), tables, datetime.now
            )
        case "conversion":
            log = stream("log_email")
            uses = stream("order_cart_rule")
            return conversion_report_job(log, uses, tables().shop_order, store)
        case "recovered":
            return recovered_orders_job(
                stream("log_email"), stream("shop_order"), store
            )
        case name:
            lateness = (
                timedelta(hours=args.lateness_hours) if args.lateness_hours else None
            )
            return _STATEFUL_JOBS[name](stream("cart_event"), store, lateness)


def _load_settings(args: Namespace) -> Settings:
    values = (
        tomllib.loads(args.settings.read_text(encoding="utf-8"))
        if args.settings
        else {}
    )
    return Settings.from_mapping(
        {"secret": os.environ.get(SECRET_ENV_VAR, ""), **values}
    )


def _tables(spark: SparkSession, args: Namespace) -> ShopTables:
    snapshot = Store(spark, args.input)
    if snapshot.latest().number:
        return ShopTables.from_store(snapshot)
    return _load_export(spark, args, SNAPSHOT_TABLES)


def _load_export(
    spark: SparkSession, args: Namespace, needed: Iterable[str]
) -> ShopTables:
    check_export_schemas(spark, args.input, args.prefix, needed)
    return ShopTables.from_folder(spark, args.input, args.prefix)


def _deliver(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50)


def _build_parser() -> ArgumentParser:
    time = {"type": datetime.fromisoformat, "help": "the time on the shop's clock"}
    options = {
        "--input": {"help": "the folder of a Parquet export, or of a stored snapshot"},
        "--prefix": {"default": "", "help": "the prefix of the table names"},
        "--store": {
            "help": "the folder of the store, on storage that all executors share"
        },
        "--settings": {
            "type": Path,
            "help": "a TOML file with the campaign's settings",
        },
        "--now": {**time, "default": datetime.now()},
        "--run-id": {"help": "a finished id is never run again; the date by default"},
        "--output": {"help": "a new folder to write the result to as Parquet"},
        "--target": {"help": "the folder to write the files to"},
        "--url": {"help": "the JDBC URL of the shop's database"},
        "--replica-url": {"help": "the JDBC URL of a replica to read instead"},
        "--user": {
            "help": f"the database user; the password is taken from {PASSWORD_ENV_VAR}"
        },
        "--csv": {"help": "the folder of the CSV files"},
        "--crlf": {
            "action": "store_true",
            "help": "rows end in a carriage return and a line feed",
        },
        "--since": {
            **time,
            "help": "look only for the effect of messages and orders from then on",
        },
        "--table": {"help": "the name of a table in the store"},
        "--inbox": {
            "help": "where new Parquet files arrive, in one subfolder per table"
        },
        "--lateness-hours": {
            "type": float,
            "help": "drop changes that arrive this late or later",
        },
        "--every": {"help": "keep running at this interval, such as '10 minutes'"},
    }
    parser = ArgumentParser(prog="tillback", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, required: str, optional: str = "") -> ArgumentParser:
        about = command.__doc__
        subparser = commands.add_parser(command.__name__, help=about, description=about)
        subparser.set_defaults(command=command)
        for flag in required.split():
            subparser.add_argument(flag, required=True, **options[flag])
        for flag in optional.split():
            subparser.add_argument(flag, **options[flag])
        return subparser

    add(run, "--input --store", "--settings --now --run-id --prefix")
    add(export, "--input --store --run-id --target", "--prefix")
    add(deliveries, "--input --store", "--prefix")
    add(access, "--input --target", "--prefix")
    add(erase, "--input --store", "--prefix")
    add(preview, "--input --store", "--settings --now --prefix")
    add(report, "--input --store", "--now --prefix --output")
    add(load, "--input --store", "--prefix")
    add(extract, "--url --store", "--replica-url --user --prefix")
    add(customers, "--csv --store", "--crlf")
    add(merge, "--input --store", "--prefix")
    add(refresh, "--input --store", "--since --now --prefix --output")
    add(archive, "--store", "--now")
    add(compact, "--store --table")
    stream = add(
        follow,
        "--inbox --store",
        "--lateness-hours --every --input --settings --prefix",
    )
    jobs = ["ingest", "campaign", "conversion", "recovered", *_STATEFUL_JOBS]
    stream.add_argument("job", choices=jobs)
    ready_made = add(query, "--input", "--settings --output")
    ready_made.add_argument("--now", **time)
    ready_made.add_argument(
        "name", choices=all_queries(), metavar="name", help="%(choices)s"
    )
    return parser
