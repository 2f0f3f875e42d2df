"""End-to-end CLI tests, from ingesting a text file to displaying its report."""

import pytest

from lexitally.cli import main
from tests.helpers import write_files


@pytest.fixture(autouse=True)
def running_session(spark):
    """Ensure the test SparkSession is running so that CLI commands reuse it."""


@pytest.mark.parametrize(
    ("command", "row_format"), [("batch", "tsv"), ("staged", "tsv"), ("stream", "csv")]
)
def test_land_count_and_show(tmp_path, capsys, command, row_format):
    write_files(tmp_path, {"book.txt": "To be, or not to be"})
    base_args = ["--base", str(tmp_path / "project")]
    main(["land", str(tmp_path / "book.txt"), *base_args])
    main([command, *base_args])
    assert capsys.readouterr().out.splitlines() == [
        f"{tmp_path}/project/input_dir: landed input.txt",
        f"{tmp_path}/project/output_dir/output.txt: 6 words",
    ]
    main(["show", "--rows", "2", "--format", row_format, *base_args])
    output = capsys.readouterr().out.replace(" ", "")
    assert "|1|be|2|\n|2|to|2|" in output and "|not|" not in output


def test_stored_stream_resumes_from_backfill(tmp_path, capsys):
    write_files(tmp_path, {"input_dir/old.txt": "one two"})
    main(["backfill", "--base", str(tmp_path)])
    write_files(tmp_path, {"input_dir/new.txt": "three"})
    main(["stream", "--stored", "--base", str(tmp_path)])
    assert capsys.readouterr().out.splitlines() == [
        "backlog: 2 words",
        f"{tmp_path}/output_dir/output.txt: 3 words",
    ]


def test_loads_config_file_with_cli_overrides(tmp_path):
    config = f"""
hdfs_base: {tmp_path}/
input_dir: /texts/
tokenize: {{lowercase: false, allowed_charset: A-Za-z}}
pipeline: {{top_n: 1}}
output: {{filename: top.txt}}
security: {{encrypt_total_words: false}}
"""
    write_files(tmp_path, {"job.yaml": config, "texts/a.txt": "Be be Be 42 or"})
    main(["batch", "--config", str(tmp_path / "job.yaml"), "--top-n", "2"])
    assert (
        tmp_path / "output_dir" / "top.txt"
    ).read_text() == "total_words:4\nBe\t2\nbe\t1\n"


def test_lists_queries_and_writes_query_result(spark, awkward_dir, tmp_path, capsys):
    main(["queries"])
    assert "\nword_count: How often each word occurs" in capsys.readouterr().out
    main(["query", "word_count", awkward_dir, "--output", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).columns == ["word", "count"]
