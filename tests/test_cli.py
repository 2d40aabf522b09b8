"""End-to-end CLI tests, from synthetic CSV files to the dashboard."""

import json

from roadledger.cli import main
from roadledger.plans.ingest.tables import ACCIDENTS, REJECTED_ROWS
from roadledger.sources.brazil import HEADERS
from roadledger.sources.inputs import CATALOG_ENTRIES
from roadledger.sources.store import Store
from tests.made_up import make_file_row


def write_csv(path, rows):
    fields = [field for field in rows[0] if field not in ("file_name", "line_no")]
    lines = [
        [HEADERS.get(field, field) for field in fields],
        *([row[f] for f in fields] for row in rows),
    ]
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(map(";".join, lines)), encoding="latin-1")


def test_csv_to_dashboard_end_to_end(spark, tmp_path, capsys):
    csv_dir, tables_dir, warehouse_dir, output_dir = (
        str(tmp_path / name) for name in ("files", "tables", "warehouse", "cards")
    )
    common_fields = {"state": "PI", "road": "7", "km": "1,5", "weather": "Ceu Claro"}
    rows = [
        make_file_row(
            "", 0, str(n), city=f"São {n % 3}", deaths=str(n % 3), **common_fields
        )
        for n in (1, 2, 3, 4, 5, 6, 6)
    ]
    write_csv(tmp_path / "files" / "2024.csv", rows)

    assert main(["ingest", csv_dir, "--brazil", "--store", tables_dir]) == 0
    ingested = Store(spark, tables_dir)
    assert [
        (row.line_no, row.reason) for row in ingested.read(REJECTED_ROWS).collect()
    ] == [(8, "repeat")]
    assert all(
        "/file_year=2024/" in file for file in ingested.read(ACCIDENTS).inputFiles()
    )
    assert {("state", "PI", "Piauí"), ("weather", "Céu Claro", None)} < set(
        ingested.read(CATALOG_ENTRIES).collect()
    )

    assert (
        main(
            [
                "bootstrap",
                "--source",
                tables_dir,
                "--store",
                warehouse_dir,
                "--min-accidents",
                "2",
                "--k",
                "2",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out == "loaded\n"
    assert main(["check", "--store", warehouse_dir]) == 0
    assert (
        json.loads(capsys.readouterr().out).items()
        >= {"facts": 6, "deaths": 6, "place_rows": 3}.items()
    )
    main(
        [
            "dashboard",
            "--store",
            warehouse_dir,
            "--state",
            "PI",
            "--start",
            "2024-05-05",
            "--output",
            output_dir,
        ]
    )
    assert ("top_roads", "7", 6) in spark.read.parquet(output_dir).collect()
    main(["segments", "sizes", "--store", warehouse_dir])
    assert "Maior Letalidade" in capsys.readouterr().out


def test_load_files_resumes_partial_load_and_includes_late_arriving_year(
    spark, tmp_path, capsys
):
    csv_dir, tables_dir, warehouse_dir = (
        str(tmp_path / name) for name in ("files", "tables", "warehouse")
    )

    def write_year_csv(year: int) -> None:
        place = {"state": "PI", "city": f"Cidade {year}", "road": "7", "km": "1"}
        write_csv(
            tmp_path / "files" / f"{year}.csv",
            [make_file_row("", 0, source_id, **place) for source_id in "122"],
        )

    write_year_csv(2022)
    write_year_csv(2023)
    assert (
        main(
            [
                "load-years",
                csv_dir,
                "--brazil",
                "--store",
                tables_dir,
                "--stop-after",
                "1",
            ]
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out) == {"committed_years": [2022]}
    committed_files = Store(spark, tables_dir).read(ACCIDENTS).inputFiles()

    write_year_csv(2021)
    assert (
        main(
            [
                "load-files",
                csv_dir,
                "--brazil",
                "--tables",
                tables_dir,
                "--store",
                warehouse_dir,
            ]
        )
        == 0
    )
    assert (
        json.loads(capsys.readouterr().out).items()
        >= {"facts": 6, "places_used": 3}.items()
    )
    accidents = Store(spark, tables_dir).read(ACCIDENTS)
    assert [row.file_year for row in sorted(accidents.collect())] == [
        2022,
        2022,
        2023,
        2023,
        2021,
        2021,
    ]
    assert set(committed_files) < set(accidents.inputFiles())


def test_runs_named_query_on_folder(spark, folders, capsys):
    assert main(["query", "accidents_by_weekday", folders["awkward"]]) == 0
    assert "Domingo" in capsys.readouterr().out


def test_command_fails_with_message_when_store_is_locked(folders, store, caplog):
    with store.run():
        assert (
            main(
                [
                    "incremental-load",
                    "--source",
                    folders["awkward"],
                    "--store",
                    store.root,
                ]
            )
            == 1
        )
    assert "Another run is writing" in caplog.text
