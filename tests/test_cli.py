import pyarrow.parquet as pq
import pytest

from starmart.cli import ANALYSES, main
from tests.extracts import (
    make_customer,
    make_order_line,
    order,
    product,
    write_extracts,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(*args):
        main([*map(str, args), "--warehouse", str(tmp_path / "warehouse")])
        return capsys.readouterr().out

    return run_command


def test_daily_workflow_end_to_end(run, tmp_path):
    order_lines = [
        make_order_line(1),
        make_order_line(2, day="2025-01-03", modifieddate=None),
    ]
    extracts_dir = write_extracts(
        tmp_path,
        product=[product()],
        salescustomer=[make_customer()],
        salesorderheader=[order()],
        salesorderdetail=order_lines,
    )
    run("refresh", "--extracts", extracts_dir, "--at", "2025-01-02")
    assert "insert" in run("repair", "--extracts", extracts_dir)
    assert run("rekey") == "0 facts moved\n"
    assert "fact_sales/data" in run("compact")
    assert "fact_sales" in run("status")
    run("export", "--output", tmp_path / "export")
    assert (tmp_path / "export" / "sales_wide" / "order_year=2025").is_dir()
    run(
        "sql",
        "select explode(sequence(1, 150)) as n from fact_sales",
        "--output",
        tmp_path / "result",
    )
    assert pq.read_table(tmp_path / "result").num_rows == 300
    assert "200.0000" in run("sql", "select sum(net_revenue) from fact_sales")
    run("summarise")
    run("follow", "feed-health", "--extracts", extracts_dir)
    run("report", "--output", tmp_path / "reports")
    run("audit", "--extracts", extracts_dir, "--output", tmp_path / "audits")
    assert len(list((tmp_path / "reports").iterdir())) == 10
    assert (tmp_path / "audits" / "monthly_reconciliation" / "_SUCCESS").exists()


@pytest.mark.parametrize("analysis", ANALYSES)
def test_every_analysis_runs_on_persisted_warehouse(
    spark, loaded_once, tmp_path, analysis
):
    output_path = str(tmp_path / "result")
    main(
        [
            "analyse",
            analysis,
            "--warehouse",
            loaded_once.location,
            "--at",
            "2025-07-01",
            "--output",
            output_path,
        ]
    )
    assert not spark.read.parquet(output_path).isEmpty()


def test_failed_strict_refresh_exits_with_error(run, tmp_path):
    with pytest.raises(SystemExit, match="not all tables"):
        run(
            "refresh",
            "--strict",
            "--extracts",
            write_extracts(tmp_path, product=[product(name=None)]),
        )
