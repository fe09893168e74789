import pytest

from titlemart.llm.cli import main, run_standalone
from titlemart.llm.queries import url_verdicts
from titlemart.operators.sets import create_literal_df


def test_query_writes_result_and_fails_if_output_exists(spark, tmp_path, capsys):
    pages_df = create_literal_df(
        spark, [(1, "http://a.net/es/"), (2, None)], "page_id long, url string"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    argv = ["url_verdicts", str(tmp_path), f"{tmp_path}/out"]
    main(argv)
    with pytest.raises(SystemExit, match="1"):
        main(argv)
    assert "exists already" in capsys.readouterr().err
    verdicts_df = spark.read.parquet(f"{tmp_path}/out").select("page_id", "verdict")
    assert sorted(verdicts_df.collect()) == [(1, "block"), (2, "allow")]


def test_missing_input_error_includes_table_name(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        run_standalone(url_verdicts, [str(tmp_path), f"{tmp_path}/out"])
    assert "pages" in capsys.readouterr().err
