"""End-to-end CLI tests, from loading a CSV export to reporting and maintenance."""

from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from strongroom import Warehouse
from strongroom.cli import main
from strongroom.plans.marts_sql import MART_REBUILD
from strongroom.retail.mart import read_mart
from strongroom.retail.staging import STAGED_LINES
from tests.sales import EXPORT_CSV, HEADER, NOVEMBER, arrival, csv_line, listed
from tests.support import assert_same_rows, data_dir, run_duckdb_sql, tuples


class CliHarness:
    """Writes delivery files and metadata to an input directory and runs CLI commands on it."""

    def __init__(self, spark: SparkSession, folder: Path, root: str):
        self.spark = spark
        self.folder = folder
        self.root = root

    def land(self, delivery_id: int, *lines: str) -> None:
        path = (
            self.folder
            / "landing"
            / f"delivery_id={delivery_id}"
            / f"file_id={delivery_id}.csv"
        )
        path.parent.mkdir(parents=True)
        path.write_text("\n".join([HEADER, *lines]))

    def run(self, command: str, delivery_ids: list[int]) -> None:
        listed(self.spark, delivery_ids).write.parquet(
            f"{self.folder}/deliveries.parquet", "overwrite"
        )
        main([command, str(self.folder), self.root])


@pytest.fixture
def sender(spark, warehouse, tmp_path) -> CliHarness:
    return CliHarness(spark, tmp_path, warehouse.root)


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a function that runs a CLI command and returns its full result as a DataFrame."""
    result_dirs = (str(tmp_path / f"answer-{index}") for index in count())

    def run_command(*argv: object) -> DataFrame:
        main(["--result", result_dir := next(result_dirs), *map(str, argv)])
        return spark.read.parquet(result_dir)

    return run_command


def test_load_query_and_maintain_warehouse(spark, warehouse, tmp_path, capsys):
    def run_cli(*argv: object) -> str:
        main([str(argument) for argument in argv])
        return capsys.readouterr().out

    root = warehouse.root
    total_sales_sql = "SELECT sum(sales) FROM profit"
    for day, text in (
        ("2025-12-01", EXPORT_CSV),
        ("2025-12-02", f"{HEADER}\n{csv_line(sales=1)}\n"),
    ):
        (tmp_path / day).write_text(text)
        stdout = run_cli(
            "load-csv", tmp_path / day, root, "--month", "2025-11", "--load-ts", day
        )
        assert "2025-11-01" in stdout
    assert "341.0000" in run_cli("sql", root, total_sales_sql)

    run_cli("--result", tmp_path / "pareto", "job", "postal_code_pareto", root)
    ranking = tuples(
        spark.read.parquet(str(tmp_path / "pareto")), "sales_rank", "postal_code"
    )
    assert ranking == [(1, "05401"), (2, "97301")]

    run_cli("archive", root, "--before", "2026-01-01")
    run_cli("roll-back", root, "--to", "2025-12-01T12:00")
    assert "cdm/profit/write=" in run_cli("compact", root)
    assert "510.0000" in run_cli(
        "sql", root, "SELECT sum(sales) FROM cdm.profit", "--publish"
    )


def test_rejected_load_exits_with_error_message(warehouse, tmp_path):
    (tmp_path / "export.csv").write_text(f"{HEADER}\n{csv_line(city='')}\n")
    with pytest.raises(SystemExit, match="strongroom: null key columns"):
        main(
            [
                "load-csv",
                str(tmp_path / "export.csv"),
                warehouse.root,
                "--month",
                "2025-11",
            ]
        )


def test_single_file_imports_are_auditable_and_refresh_published_mart(
    spark, warehouse, tmp_path, answer
):
    root = warehouse.root
    key = "location,US,West,Oregon,Salem,97301"
    # The truncated line is synthetic test data.
    for day, lines in (
        (1, csv_line(sales=1)),
        (2, f"{csv_line(sales=2)}\ncut,off"),
        (3, ""),
    ):
        (path := tmp_path / f"export {day}.csv").write_text(f"{HEADER}\n{lines}\n")
        options = [
            "--month",
            "2025-11",
            "--load-ts",
            str(arrival(day)),
            *["--lenient"] * (day > 1),
        ]
        main(["load-csv", str(path), root, *options])
        if day == 1:
            main(["sql", root, "SELECT 1", "--publish"])
    assert tuples(spark.table("cdm.profit"), "sales") == [(2,)]
    assert tuples(spark.table("control.rejected_lines"), "line_no", "raw_line") == [
        (3, "cut,off")
    ]

    assert tuples(answer("job", "sat_as_of", root, "--as-of", arrival(1)), "sales") == [
        (1,)
    ]
    assert tuples(answer("job", "link_lookup", root, "--keys", key), "requests") == [
        (1,)
    ]
    summary_df = answer("job", "delivery_change_summary", root)
    assert tuples(summary_df, "new_links", "changed_links") == [(0, 1), (1, 0)]
    traced = tuples(
        answer("trace", root, "--keys", key), "import_no", "version_import_no", "sales"
    )
    assert traced == [(1, 1, 1), (2, 2, 2), (3, 2, 2)]
    with pytest.raises(SystemExit, match="has no table snapshot_times"):
        main(["job", "sat_as_of", root])


def test_streaming_and_batch_runs_can_alternate_on_same_input_dir(
    warehouse, sender, answer
):
    sender.land(1, csv_line(postal_code=1))
    sender.run("run", [1])
    sender.land(2, csv_line(postal_code=2))
    sender.run("stream-csv", [1])
    sender.run("run", [1, 2])
    mart_rows = tuples(read_mart(warehouse), "postal_code", "report_period", "sales")
    assert mart_rows == [("1", NOVEMBER, 10), ("2", NOVEMBER, 10)]
    assert tuples(warehouse.read(STAGED_LINES), "report_period") == [(NOVEMBER,)] * 2
    reconciliation_df = answer("job", "stage_vault_reconciliation", warehouse.root)
    assert tuples(reconciliation_df, "status") == [("equal",)] * 2


@pytest.mark.parametrize("in_place", [True, False])
def test_incremental_loads_continue_after_rekeying(
    spark, sender, answer, tmp_path, in_place
):
    sender.land(1, csv_line(), csv_line(postal_code=1))
    sender.run("run", [1])
    if in_place:
        main(["rekey", sender.root])
    else:
        main(
            [
                "job",
                "vault_rekey",
                sender.root,
                "--output-dir",
                str(tmp_path / "rekeyed"),
            ]
        )
        sender.root = str(tmp_path / "rekeyed")
    sender.land(2, csv_line(sales=20))
    sender.run("run", [1, 2])

    mart_rows = tuples(read_mart(Warehouse(spark, sender.root)), "postal_code", "sales")
    assert mart_rows == [("1", 10), ("97301", 20)]
    jobs = ("link_resolve", "link_effectivity", "member_change_feed", "stage_hash_keys")
    link_hashes, *other_hash_sets = (
        set(tuples(answer("job", job, sender.root), "hk_lnk_sales_agg")) for job in jobs
    )
    assert [len(link_hash) for (link_hash,) in link_hashes] == [64, 64]
    assert other_hash_sets == [link_hashes] * 3


def test_imports_existing_vault(warehouse):
    main(["import-vault", data_dir("sf0.001"), warehouse.root])
    assert_same_rows(
        read_mart(warehouse), run_duckdb_sql(data_dir("sf0.001"), MART_REBUILD)
    )


def test_job_accepts_parameters_as_cli_options(vault):
    options = ["--output-dir", vault.warehouse.root, "--cutoff", "2024-06-01"]
    main(["job", "vault_rollback", data_dir("sf0.001"), *options])
    (latest_load_ts,) = max(tuples(vault.tables().link, "s_load_dts"))
    assert (latest_load_ts.year, latest_load_ts.month) == (2024, 5)


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    assert "check_orphans" in capsys.readouterr().out
