"""Command-line interface for loading, querying and maintaining a retail warehouse."""

import argparse
import csv
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.errors import StrongroomError
from strongroom.functions.display import format_for_display
from strongroom.functions.measures import PROFIT_MEASURES, sum_columns
from strongroom.plans.catalog import Job, discover_jobs
from strongroom.retail.dataset import BusinessKey, RetailData
from strongroom.retail.imports import trace_imports
from strongroom.retail.mart import refresh_mart
from strongroom.retail.model import DEFAULT_SOURCE, RETAIL
from strongroom.retail.monthly_run import LANDING_DIR, load_export, run_warehouse
from strongroom.sources.housekeeping import compact, find_unreferenced_folders
from strongroom.sources.views import publish_views, register_views, refresh_views
from strongroom.sources.warehouse import Warehouse
from strongroom.streaming.csv_staging import stream_files
from strongroom.vault.loader import BadKeys, Vault
from strongroom.vault.maintenance import archive_closed
from strongroom.vault.rekeying import rekey_in_place
from strongroom.vault.rollback import roll_back

MAX_DISPLAY_ROWS = 40
INSTANT = {"type": datetime.fromisoformat, "metavar": "INSTANT"}

type Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and display its result or write it to ``--result``."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("strongroom").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("strongroom").config(
        "spark.ui.enabled", False
    )
    try:
        result_df = args.command(builder.getOrCreate(), args)
    except StrongroomError as error:
        raise SystemExit(f"strongroom: {error}") from error
    if result_df is None:
        return
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)


def _load_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a monthly CSV export into the staging, vault and mart layers."""
    load_ts = args.load_ts or datetime.now(UTC)
    export_args = args.csv, args.warehouse, args.month, load_ts, args.source
    return _summarize_by_month(load_export(spark, *export_args, args.lenient))


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load new deliveries from an input directory into the staging, vault and mart layers."""
    return _summarize_by_month(
        run_warehouse(spark, args.input, args.warehouse, args.bad_keys)
    )


def _stream_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream CSV files from an input directory into staging, ready for the next run."""
    stream_files(
        f"{args.input}/{LANDING_DIR}",
        lambda: RetailData(spark, args.input).deliveries,
        Warehouse(spark, args.warehouse),
        args.every,
    ).awaitTermination()


def _import_vault(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import an existing vault's seven NAME.parquet tables into a warehouse and build the mart."""
    source_vault = RetailData(spark, args.input).vault
    vault = Vault(Warehouse(spark, args.warehouse), source_vault.model)
    vault.import_tables(source_vault)
    refresh_mart(vault)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL query against the warehouse tables."""
    warehouse = Warehouse(spark, args.warehouse)
    register_views(warehouse)
    if args.publish:
        publish_views(warehouse)
    return spark.sql(args.query)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in report, check or dry-run load on a warehouse or a directory of tables."""
    options = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_options(args.job)
    }
    return args.job(spark, args.data_dir, **options)


def _roll_back(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back all loads after a timestamp and rebuild the mart."""
    vault = _open_vault(spark, args)
    roll_back(vault, args.to, args.for_good)
    refresh_mart(vault)


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive satellite rows that were end-dated before a timestamp."""
    vault = _open_vault(spark, args)
    archive_closed(vault, args.before)
    refresh_views(vault.warehouse)


def _rekey(spark: SparkSession, args: argparse.Namespace) -> None:
    """Migrate the vault to SHA-256 hash keys, which subsequent loads also use."""
    refresh_mart(rekey_in_place(_open_vault(spark, args)))


def _trace(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show link measures for the given keys after each delivery, with their source delivery."""
    dataset = RetailData(spark, args.warehouse)
    return format_for_display(trace_imports(dataset, dataset.requests(args.keys)))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files and list directories that are no longer referenced by any table."""
    warehouse = Warehouse(spark, args.warehouse)
    compact(warehouse)
    refresh_views(warehouse)
    print(*find_unreferenced_folders(warehouse), sep="\n")


def _open_vault(spark: SparkSession, args: argparse.Namespace) -> Vault:
    return Vault.open(Warehouse(spark, args.warehouse), RETAIL)


def _summarize_by_month(mart_df: DataFrame) -> DataFrame:
    totals_df = mart_df.groupBy("report_period").agg(
        F.count("*").alias("rows"), *sum_columns(*PROFIT_MEASURES)
    )
    return totals_df.orderBy(F.desc("report_period"))


def _parse_month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters after ``spark`` and ``data_dir``."""
    return list(inspect.signature(job).parameters.values())[2:]


def _parse_business_key(text: str) -> BusinessKey:
    return next(csv.reader([text]))


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: object, default: object
) -> None:
    """Add a CLI option for a parameter based on its type annotation."""
    month_kwargs = {"type": _parse_month, "metavar": "YYYY-MM"}
    kwargs_by_type = {
        bool: {"action": "store_true"},
        int: {"type": int},
        date: month_kwargs,
        datetime: INSTANT,
        BadKeys: {
            "type": BadKeys,
            "metavar": "|".join(policy.value for policy in BadKeys),
        },
        Sequence[date]: {"nargs": "+", **month_kwargs},
        Sequence[datetime]: {"nargs": "+", **INSTANT},
        Sequence[BusinessKey]: {
            "nargs": "+",
            "type": _parse_business_key,
            "metavar": "HUB,VALUE,...",
        },
    }
    parser.add_argument(
        "--" + name.replace("_", "-"),
        default=default,
        **kwargs_by_type.get(annotation, {}),
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="strongroom",
        description=__doc__,
        epilog="Instants without a zone are UTC.",
    )
    parser.add_argument(
        "--result", help="write the whole result to this new Parquet folder"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *positionals: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        command_parser.set_defaults(command=command)
        for positional in positionals:
            command_parser.add_argument(positional)
        return command_parser

    load_parser = add_command("load-csv", _load_csv, "csv", "warehouse")
    load_parser.add_argument(
        "--month", type=_parse_month, required=True, metavar="YYYY-MM"
    )
    load_parser.add_argument(
        "--source", default=DEFAULT_SOURCE, help="the sending system"
    )
    load_parser.add_argument(
        "--load-ts", help="the time to stamp; now by default", **INSTANT
    )
    load_parser.add_argument(
        "--lenient", action="store_true", help="quarantine bad lines and go on"
    )
    run_parser = add_command("run", _run, "input", "warehouse")
    _add_option(run_parser, "bad_keys", BadKeys, BadKeys.REJECT_DELIVERY)
    add_command("import-vault", _import_vault, "input", "warehouse")
    add_command("stream-csv", _stream_csv, "input", "warehouse").add_argument(
        "--every",
        help="keep running and look for files at this interval, such as '5 minutes'",
    )
    add_command("sql", _sql, "warehouse", "query").add_argument(
        "--publish",
        action="store_true",
        help="keep the tables in the catalog from now on",
    )
    _add_option(
        add_command("trace", _trace, "warehouse"), "keys", Sequence[BusinessKey], ()
    )
    rollback_parser = add_command("roll-back", _roll_back, "warehouse")
    rollback_parser.add_argument("--to", required=True, **INSTANT)
    rollback_parser.add_argument(
        "--for-good", action="store_true", help="never load those deliveries again"
    )
    add_command("rekey", _rekey, "warehouse")
    add_command("archive", _archive, "warehouse").add_argument(
        "--before", required=True, **INSTANT
    )
    add_command("compact", _compact, "warehouse")

    job_subparsers = add_command("job", _run_job).add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in sorted(discover_jobs().items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = job_subparsers.add_parser(
            name, help=summary, description=description
        )
        job_parser.add_argument("data_dir")
        job_parser.set_defaults(job=job)
        for parameter in _get_job_options(job):
            _add_option(
                job_parser, parameter.name, parameter.annotation, parameter.default
            )
    return parser
