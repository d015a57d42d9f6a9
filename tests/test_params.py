import pytest

from factorloom.errors import InvalidSetting
from factorloom.params import AlsParams, resolve_params


def test_defaults():
    assert resolve_params({}, {}) == AlsParams(
        rank=6, reg_lambda=0.01, iterations=2, seed=42
    )


def test_env_vars_override_arguments_unless_empty():
    arguments = {"rank": "8", "iterations": "4", "reg_lambda": None}
    environ = {"RANK_VAL": "3.0", "ITS_VAL": ""}
    assert resolve_params(arguments, environ) == AlsParams(
        rank=3, reg_lambda=0.01, iterations=4
    )


@pytest.mark.parametrize("field", ["rank", "iterations"])
@pytest.mark.parametrize("value", ["0", 0, "-1", "2.5", "six", "", "nan", "inf"])
def test_rank_and_iterations_must_be_positive_integers(field, value):
    with pytest.raises(InvalidSetting, match=field):
        resolve_params({field: value}, {})


@pytest.mark.parametrize("value", ["0", "-0.1", "small", "nan", "inf"])
def test_lambda_must_be_positive(value):
    with pytest.raises(InvalidSetting, match="lambda"):
        resolve_params({}, {"LAMBDA_VAL": value})


def test_warns_only_on_unusual_values(caplog):
    resolve_params({"iterations": 10, "reg_lambda": 1}, {})
    assert not caplog.records
    resolve_params({"iterations": 11, "reg_lambda": 1.5}, {})
    assert "11 iterations" in caplog.text and "lambda 1.5" in caplog.text
