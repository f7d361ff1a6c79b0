"""Tests for the command-line interface."""

import pytest

from twinframe.cli import main


def test_list_describes_jobs_and_their_parameters(capsys):
    main(["list"])
    assert (
        "top_n [n=...]\n    Peek at the `n` earliest readings"
        in capsys.readouterr().out
    )


def test_run_passes_parameters_and_saves_the_result(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr("twinframe.cli.build_session", lambda: spark)
    output_path = str(tmp_path / "result")
    main(
        ["run", "filter_by_id", odd.folder, 'ids=["room-main"]', "--save", output_path]
    )
    assert [row.twin_id for row in spark.read.parquet(output_path).collect()] == [
        "room-main"
    ]


@pytest.mark.parametrize(
    "arguments", [["nothing", "."], ["top_n", ".", "m=1"], ["top_n", ".", "1"]]
)
def test_invalid_arguments_exit_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        main(["run", *arguments])
