"""End-to-end CLI tests on a synthetic ledger."""

from tallyloom.cli import main
from tallyloom.schemas import FACTS
from tests.support import edits, collect_sorted_tuples

HEADER = "date,description,category,amount,type"


def test_csv_to_reports_end_to_end(spark, warehouse, tmp_path, capsys):
    def run_cli(*args):
        assert main([str(arg) for arg in args], spark) == 0
        return capsys.readouterr().out

    initial_csv = tmp_path / "first.csv"
    incremental_csv = tmp_path / "later.csv"
    root = warehouse.root
    initial_csv.write_text(
        f"{HEADER}\n2024-01-15,Salary,Income,45000,credit\n2024-01-16,Toys,Kid's,-1400,debit\n"
    )
    incremental_csv.write_text(
        f"line_id,{HEADER}\n3,2024-02-01,Bakery,Food,-70,debit\n"
    )
    edits(spark, {"transaction_id": 1, "is_delete": True}).write.parquet(
        str(tmp_path / "edits")
    )

    assert "43600.00" in run_cli("refresh", initial_csv, root)
    assert "-₹1,400" in run_cli(
        "dashboard", root, "--start", "2024-01-16", "--direction", "Expenses"
    )
    query = (
        "SELECT total_spent FROM vw_spending_by_category WHERE category_name = :name"
    )
    assert "1400.00" in run_cli("sql", root, query, "--param", "name", "Kid's")
    run_cli("load", incremental_csv, root)
    run_cli("merge", tmp_path / "edits", root)
    assert "year_month=202401" in run_cli("compact", root, "--keep-versions", 1)
    assert collect_sorted_tuples(warehouse.read(FACTS), "transaction_id") == [
        (2,),
        (3,),
    ]
    assert "-70.00" in run_cli(
        "query", "period_kpis", root, "--param", "start", "2024-02-01"
    )
    run_cli("query", "kpi_summary", root, "--save", tmp_path / "kpis")
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "kpis"))) == [
        (0, 1470, -1470, 2)
    ]


def test_errors_print_message_and_return_nonzero_exit_code(spark, tmp_path, capsys):
    assert main(["dashboard", str(tmp_path)], spark) == 1
    assert "No warehouse found" in capsys.readouterr().err
    assert (
        main(["query", "kpi_summary", str(tmp_path), "--param", "start", "x"], spark)
        == 1
    )
    assert "no date or text parameter" in capsys.readouterr().err
