import pytest

from factorloom import cli
from factorloom.cli import main
from factorloom.registry import get_all_jobs
from factorloom.sources.tables import table_path
from tests.support import at


@pytest.fixture
def paths(odd_dir, tmp_path):
    return ["--ratings", table_path(odd_dir, "ratings"), "--store", f"{tmp_path}/store"]


@pytest.mark.parametrize(
    ("flags", "variable", "tuned"),
    [
        ([], "", False),
        (["--tune"], "", True),
        ([], "yes", True),
        (["--tune"], "false", False),
    ],
)
def test_tuning_is_resolved_from_flag_and_env_var(
    spark, paths, monkeypatch, flags, variable, tuned
):
    tune_values = []
    monkeypatch.setattr(cli, "train", lambda *_, tune, grid: tune_values.append(tune))
    main(["train", *paths, *flags], {cli.TUNING_ENV_VAR: variable})
    assert tune_values == [tuned]
