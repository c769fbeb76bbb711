import csv
from pathlib import Path

import pytest
from basketrank.cli import main
from basketrank.queries import all_queries
from basketrank.sources.outputs import OutputWriter
from tests.shops import EDGE_CASE_CODES, SMALL_BASKETS
from tests.support import COUNTS_SCHEMA, PAIRS_SCHEMA, rows, table


def read_csv_parts(export_dir: Path) -> tuple[list[str], list[list[str]]]:
    """Read an export's part files in order with ``csv.reader`` and return the header and records."""
    header, records = None, []
    for part in sorted(export_dir.rglob("part-*.csv")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            header, *part_records = csv.reader(csv_file)
        records += part_records
    return header, records


@pytest.fixture
def awkward_lists(spark):
    ranked = [(n, product_id, 1) for n, product_id in enumerate(EDGE_CASE_CODES)]
    return table(spark, ranked, f"{PAIRS_SCHEMA}, rank int")


@pytest.mark.parametrize("name", ["", "..", "lists/../.."])
def test_output_path_must_be_inside_output_directory(name):
    with pytest.raises(ValueError, match="inside the output folder"):
        OutputWriter("results").location(name)


def test_cli_run_overwrites_partial_output(spark, tmp_path):
    lines = [f"{basket},x,{customer}" for customer, basket in SMALL_BASKETS]
    (tmp_path / "bought.csv").write_text(
        "\n".join(["StockCode,Note,CustomerID", *lines, "A,x,?"])
    )
    (tmp_path / "listed.csv").write_text("CustomerID\n1\n2\n2\n3\n4\n5\n6\n9\n")
    output = tmp_path / "output"
    (output / "lists").mkdir(parents=True)
    (output / "lists" / "part-left-over.csv").write_text(
        "customerId,recommendedProducts\n1,Z"
    )

    input_args = [
        "--purchases",
        f"{tmp_path}/bought.csv",
        "--customers",
        f"{tmp_path}/listed.csv",
    ]
    main(["run", *input_args, "--output", str(output), "-k", "2"])

    recommendations = [
        ",".join(record) for record in read_csv_parts(output / "lists")[1]
    ]
    assert recommendations == [
        "1,D|E",
        "2,C|D",
        "3,B|E",
        "4,A|C",
        "5,A|B",
        "6,D|E",
        "9,A|B",
    ]
    assert len(read_csv_parts(output / "distinct_lists")[1]) == 5
    assert ["2", "['C']"] in read_csv_parts(output / "top_items")[1]
    assert spark.read.parquet(f"{output}/metrics").count() == 9 * 2
    assert spark.read.parquet(f"{output}/rejected_purchases").first().line == "A,x,?"
    row_counts = {
        "purchase_count": 14,
        "purchase_dummy": 14,
        "scaled_purchase_freq": 11,
    }
    assert {
        name: spark.read.parquet(f"{output}/{name}/*").count() for name in row_counts
    } == row_counts


def test_cli_lists_and_runs_queries(spark, awkward_shop, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    main(
        [
            "query",
            "user_item_matrix_wide",
            "--data",
            awkward_shop,
            "--output",
            str(tmp_path),
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/legend").count() == 10
    assert "top_10" in spark.read.parquet(f"{tmp_path}/user_item_matrix_wide").columns
