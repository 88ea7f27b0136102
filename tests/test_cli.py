import pytest

from reelwright import cli
from reelwright.commands import discover_commands
from tests.support import write_input_tables, rows_of


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert discover_commands().keys() <= set(capsys.readouterr().out.split())


def test_passes_options_to_query_and_saves_result(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path, model_scores=[(1, "a", 5, 1.0, None), (1, "a", 6, 3.0, None)]
    )
    args = [
        "hybrid_weighted",
        data_dir,
        "--weights",
        '{"a": 0.5}',
        "--n",
        "1",
        "--save",
        f"{tmp_path}/out",
    ]
    assert cli.main(args) == 0
    assert rows_of(spark.read.parquet(f"{tmp_path}/out")) == [(1, 6, 1.5, 1)]


def test_failed_quality_gate_returns_nonzero_exit_code(odd_dir, capsys):
    assert cli.main(["data_quality_report", odd_dir]) == 1
    assert "retention" in capsys.readouterr().err
