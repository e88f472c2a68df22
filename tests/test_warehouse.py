"""Tests for warehouse CSV loads, full refreshes, SQL, reports, validation and the CLI."""

import inspect
import shutil

import pytest
from pyspark.errors import AnalysisException

from martwright.cli import main
from martwright.plans import sql
from martwright.plans.registry import JOBS
from martwright.quality.checks import AREAS
from martwright.reports.dashboard import dashboard
from martwright.reports.marts import SourceMart, WarehouseMart
from martwright.reports.registry import REPORTS
from martwright.sources.csv_files import CsvFolder
from martwright.sources.schemas import SOURCES
from martwright.sources.tables import Sources
from martwright.storage.table import MissingTableError
from martwright.warehouse import catalog
from martwright.warehouse.load import WarehouseLoad, load_warehouse
from martwright.warehouse.schemas import ORDER_FACT, QUALITY_TABLE, TABLES
from martwright.warehouse.store import Warehouse
from martwright.warehouse.validation import InvalidWarehouseError, validate
from tests.support import (
    add_source_file,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    make_sources,
    rows,
)

FILTERS = {
    "year": 2024,
    "state": "KAV",
    "origin": "social",
    "min_orders": 1,
    "min_leads": 1,
}


@pytest.fixture(scope="module")
def home(spark, messy_folder, tmp_path_factory):
    """Return a directory with CSV exports and the warehouse and quality report built from them."""
    base_dir = tmp_path_factory.mktemp("home")
    CsvFolder(spark, f"{base_dir}/csv").write(Sources.from_parquet(spark, messy_folder))
    assert (
        main(
            [
                "refresh",
                f"{base_dir}/csv",
                f"{base_dir}/dw",
                f"{base_dir}/docs/quality.md",
            ]
        )
        == 0
    )
    return base_dir


@pytest.fixture(scope="module")
def parsed_folder(spark, home):
    """Parse the CSV exports, write them as Parquet sources and return their directory."""
    parsed_sources = CsvFolder(spark, f"{home}/csv").read()
    for name, source in SOURCES.items():
        parsed_sources[name].write.parquet(f"{home}/parsed/{source.table}.parquet")
    add_source_file(home / "parsed", "csv_drops", [])
    return f"{home}/parsed"


@pytest.fixture(scope="module")
def from_sources(spark, parsed_folder):
    return SourceMart(Sources.from_parquet(spark, parsed_folder))


@pytest.fixture
def warehouse(spark, home):
    return Warehouse.open(spark, f"{home}/dw")


def test_quality_table_records_source_and_warehouse_row_counts(
    spark, messy_folder, warehouse
):
    check_values = dict(rows(warehouse.table(QUALITY_TABLE), "check_name", "value"))
    sources = Sources.from_parquet(spark, messy_folder)
    assert len(check_values) == 39
    for name in SOURCES:
        assert check_values[name] == str(sources[name].count())
    for name in TABLES.keys() - {QUALITY_TABLE}:
        assert check_values[name] == str(warehouse.table(name).count())


def test_parquet_files_match_declared_schemas(spark, warehouse):
    for name, columns in TABLES.items():
        df = spark.read.parquet(f"{warehouse.folder}/{name}").drop("purchase_year")
        assert df.dtypes == list(columns.items())


def test_quality_report_has_one_section_per_area(home):
    lines = (home / "docs" / "quality.md").read_text().splitlines()
    assert [line[3:] for line in lines if line.startswith("## ")] == list(AREAS)
    assert "| product_category_name_translation | available |" in lines


@pytest.mark.parametrize("name", REPORTS)
def test_reports_agree_between_warehouse_and_sources(from_sources, warehouse, name):
    report = REPORTS[name]
    supported_filters = {
        key: FILTERS[key]
        for key in inspect.signature(report).parameters
        if key in FILTERS
    }
    for filters in [{}, supported_filters] if supported_filters else [{}]:
        expected = rows(report(from_sources, **filters))
        assert_same_rows(report(WarehouseMart(warehouse), **filters), expected)


@pytest.mark.usefixtures("large_table_plans")
@pytest.mark.parametrize(
    "job",
    [
        "executive_kpis",
        "top_categories",
        "conversion_by_segment",
        "warehouse_completeness",
    ],
)
def test_report_jobs_accept_warehouse_path_as_input(spark, home, parsed_folder, job):
    assert_matches_sql(
        JOBS[job](spark, f"{home}/dw"), sql.statement(job), parsed_folder
    )


def test_dashboard_metrics_match_reports(warehouse, parsed_folder):
    dashboard_rows = rows(dashboard(warehouse, 2024, "KAV", "search_ads"))
    assert len({row[:3] for row in dashboard_rows}) == len(dashboard_rows)
    # One of the 21 reports is empty: no category has 20 reviewed orders in this state.
    assert (
        rows(REPORTS["lowest_rated_categories"](WarehouseMart(warehouse), "KAV")) == []
    )
    assert len({row[0] for row in dashboard_rows}) == 20
    label_exprs = {
        "executive_kpis": "'all'",
        "funnel_kpis": "'all'",
        "vw_sales_monthly": "year_month",
        "warehouse_completeness": "check_name",
    }
    for report, label_expr in label_exprs.items():
        reference = connect_duckdb(parsed_folder).sql(
            f"SELECT {label_expr}, * FROM ({sql.statement(report)})"
        )
        numeric_indices = [
            i for i, dtype in enumerate(reference.types) if str(dtype) != "VARCHAR"
        ]
        columns = reference.columns
        expected = [
            (row[0], columns[i], row[i])
            for row in reference.fetchall()
            for i in numeric_indices
        ]
        assert_same_rows(
            [row[1:] for row in dashboard_rows if row[0] == report], expected
        )


def test_dashboard_error_lists_all_missing_required_tables(spark, home, tmp_path):
    ignore_tables = shutil.ignore_patterns("dim_seller", "dim_sales_team", "dim_date")
    path = str(shutil.copytree(home / "dw", tmp_path / "dw", ignore=ignore_tables))
    with pytest.raises(MissingTableError, match="no dim_seller, dim_sales_team$"):
        dashboard(Warehouse.open(spark, path))


def test_job_that_writes_tables_requires_output_path(messy_folder, capsys):
    with pytest.raises(SystemExit):
        main(["run", "quality_offending_rows", messy_folder])
    assert "required: --output" in capsys.readouterr().err


def test_year_filter_prunes_partitions(warehouse, capsys):
    WarehouseMart(warehouse).sales(year=2024).explain("formatted")
    plan = capsys.readouterr().out
    (partition_filters,) = [
        line for line in plan.splitlines() if "PartitionFilters" in line
    ]
    assert "= 2024" in partition_filters


def test_sql_resolves_tables_and_views_and_binds_parameters_safely(warehouse):
    statement = """
        SELECT (SELECT round(sum(revenue), 2) FROM vw_sales_monthly),
               (SELECT round(sum(revenue), 2) FROM vw_category_performance),
               (SELECT double(sum(item_total_value)) FROM fact_order_performance),
               (SELECT count(*) FROM vw_lead_funnel WHERE origin = :origin)
    """
    result = catalog.run_sql(warehouse, statement, {"origin": "x' OR 'a' = 'a"})
    ((by_month, by_category, total, origin_count),) = rows(result)
    assert by_month == by_category == total
    assert origin_count == 0


def test_invalid_sql_raises_analysis_exception(warehouse):
    with pytest.raises(AnalysisException, match="no_such_column"):
        catalog.run_sql(warehouse, "SELECT no_such_column FROM dim_date")


def test_partial_load_is_not_visible_and_rerun_replaces_all_tables(
    spark, home, tmp_path, capsys
):
    path = str(shutil.copytree(home / "dw", tmp_path / "dw"))
    initial_customer_count = Warehouse.open(spark, path).table("dim_customer").count()
    sources = make_sources(
        spark,
        orders=[{"order_id": "o", "customer_id": "c"}],
        order_items=[{"order_id": "o"}],
        customers=[{"line_no": 9, "customer_id": "c"}],
    )

    WarehouseLoad(sources, path).write_dimensions()
    assert (
        Warehouse.open(spark, path).table("dim_customer").count()
        == initial_customer_count
    )

    load_warehouse(sources, path)
    reloaded = Warehouse.open(spark, path)
    assert rows(reloaded.table(ORDER_FACT), "order_item_key", "customer_key") == [
        (1, 1)
    ]
    assert reloaded.table("dim_seller").count() == 0
    assert main(["superseded", path]) == 0
    superseded_dirs = capsys.readouterr().out.split()
    assert len(superseded_dirs) == 2 and reloaded.folder not in superseded_dirs


def test_validation_reports_all_errors(spark, home, tmp_path):
    ignore_tables = shutil.ignore_patterns("dim_product_category", "dim_order_status")
    path = str(shutil.copytree(home / "dw", tmp_path / "dw", ignore=ignore_tables))
    invalid_warehouse = Warehouse.open(spark, path)
    statuses_sql = (
        "VALUES (1L, 'a'), (1L, 'b'), (NULL, 'c') AS t(order_status_key, order_status)"
    )
    invalid_warehouse.write("dim_order_status", spark.sql(statuses_sql))

    with pytest.raises(InvalidWarehouseError) as exc_info:
        validate(spark, path)
    assert sorted(exc_info.value.problems) == [
        "dim_order_status has 1 null and 1 repeated keys",
        "missing table dim_product_category",
        "missing view vw_category_performance",
    ]
    with pytest.raises(MissingTableError, match="dim_product_category"):
        invalid_warehouse.table("dim_product_category")


def test_validate_command_is_read_only_and_sets_exit_code(home, tmp_path, capsys):
    def get_mtimes():
        return {file: file.stat().st_mtime_ns for file in home.rglob("*")}

    initial_mtimes = get_mtimes()
    assert main(["validate", f"{home}/dw"]) == 0
    assert get_mtimes() == initial_mtimes
    assert main(["validate", str(tmp_path)]) == 1
    assert capsys.readouterr().err.count("missing") == len(TABLES) + len(catalog.VIEWS)


def test_commands_print_or_save_results(spark, home, messy_folder, tmp_path, capsys):
    param_args = ["--param", "word=a=b", "--param", "n=1"]
    assert (
        main(["sql", f"{home}/dw", "SELECT :word AS said LIMIT :n", *param_args]) == 0
    )
    assert "a=b" in capsys.readouterr().out

    assert main(["totals", f"{home}/csv", "--file", "categories=absent.csv"]) == 0
    assert "product_category_name_english|0 " in capsys.readouterr().out

    report_args = ["report", "top_sellers", f"{home}/dw", "--year", "2024", "--k", "3"]
    assert main([*report_args, "--save", f"{tmp_path}/top"]) == 0
    assert spark.read.parquet(f"{tmp_path}/top").count() == 3

    assert main(["run", "leads_by_origin", messy_folder, "--origin", "social"]) == 0
    stdout = capsys.readouterr().out
    assert "social" in stdout and "search_ads" not in stdout


@pytest.mark.parametrize(("command", "names"), [("run", JOBS), ("report", REPORTS)])
def test_help_lists_every_choice(command, names, capsys):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    assert set(names) <= set(capsys.readouterr().out.split())
