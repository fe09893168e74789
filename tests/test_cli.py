import json

import pytest

from titlemart.cli import main
from titlemart.jobs import JOBS
from titlemart.sources.tables import TEXT_COLUMNS


@pytest.fixture
def raw_dir(tmp_path):
    """Create a directory of synthetic raw files for one game across all five sources."""
    game = {
        "app_id": "10",
        "name": '"Iron Harbor™, Redux"',
        "windows": "True",
        "genres": '"A,B"',
    }
    catalogue_line = ",".join(
        game.get(column, "") for column in TEXT_COLUMNS["catalogue"]
    )
    files = {
        "catalogue/store.csv": f"short,header\n{catalogue_line}\n".encode(),
        "monthly_stats/chart.csv": "h\r\n1,IRON HARBOR™ Redux,3,2024,250\r\n".encode(
            "cp1252"
        ),
        "monthly_totals/site.csv": b"h\n2024,3,1000",
        "critic_reviews/scores.csv": b'h\nIron Harbor: Redux, PC,"March 7, 2024",Good.,88,tbd\n',
        "catalogue_json/crawl.json": json.dumps(
            {"10": {"name": "Iron Harbor Redux"}}
        ).encode(),
    }
    for name, content in files.items():
        path = tmp_path / "raw" / name
        path.parent.mkdir(parents=True)
        path.write_bytes(content)
    return str(tmp_path / "raw")


def test_builds_relational_and_document_models_from_raw_files(
    spark, raw_dir, tmp_path, capsys
):
    data_dir, output_dir, result_dir = (
        str(tmp_path / name) for name in ("tables", "output", "result")
    )
    main(["import-files", raw_dir, data_dir])
    main(["run", "relational_elt", data_dir, "--output-dir", output_dir])
    main(["run", "document_elt", data_dir, "--output-dir", output_dir])
    main(["run", "share_of_total", data_dir, "--result-dir", result_dir])
    assert spark.read.parquet(result_dir).collect() == [(10, 2024, 3, 250, 1000, 0.25)]
    capsys.readouterr()

    main(["compact", output_dir, "game"])
    assert spark.read.parquet(f"{output_dir}/game").count() == 1

    cross_model_query = """
        select concat_ws('/', g.name, r.meta_score, d.timeline[0].hours_watched)
        from game g join review_entry r using (app_id) join game_documents d using (app_id)
    """
    main(["sql", output_dir, cross_model_query])
    assert "Iron Harbor™, Redux/88/250" in capsys.readouterr().out

    main(["tables", output_dir])
    lines = capsys.readouterr().out.splitlines()
    (game_genre_cells,) = [
        line.split("|")[2:-1] for line in lines if "game_genre" in line
    ]
    assert [cell.strip() for cell in game_genre_cells] == [
        "Which games list which genre.",
        "2",
        "1",
    ]


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert {line.split()[0] for line in lines if line.endswith(".")} == set(JOBS)


def test_missing_input_exits_with_error_before_writing_output(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(
            [
                "run",
                "mart_rebuild",
                str(tmp_path),
                "--output-dir",
                str(tmp_path / "output"),
            ]
        )
    assert exc_info.value.code == 1
    assert (
        "catalogue, monthly_stats, monthly_totals, critic_reviews"
        in capsys.readouterr().err
    )
    assert list(tmp_path.iterdir()) == []


def test_rejects_unsupported_job_option(capsys):
    with pytest.raises(SystemExit):
        main(["run", "title_overlap", "tables", "--strict"])
    assert "title_overlap does not take: strict" in capsys.readouterr().err
