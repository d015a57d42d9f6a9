"""ALS hyperparameters and their resolution from arguments and environment variables."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from factorloom.errors import InvalidSetting
from factorloom.functions.sampling import DEFAULT_SEED

log = logging.getLogger(__name__)

# Values above these are allowed, but rarely intended.
TYPICAL_MAX_ITERATIONS = 10
TYPICAL_MAX_LAMBDA = 1.0

ENVIRONMENT_NAMES = {
    "rank": "RANK_VAL",
    "reg_lambda": "LAMBDA_VAL",
    "iterations": "ITS_VAL",
}


def parse_positive_float(name: str, value: object) -> float:
    try:
        number = float(value)
    except (TypeError, ValueError):
        number = math.nan
    if not 0 < number < math.inf:
        raise InvalidSetting(f"{name} must be a positive number, not {value!r}")
    return number


def parse_positive_int(name: str, value: object) -> int:
    number = parse_positive_float(name, value)
    if not number.is_integer():
        raise InvalidSetting(f"{name} must be a whole number, not {value!r}")
    return int(number)


@dataclass(frozen=True)
class AlsParams:
    """Validated hyperparameters for alternating least squares. Numeric strings are accepted.

    An id's regularisation penalty is ``reg_lambda`` times its rating count times the squared L2
    norm of its vector. Setting ``confidence`` enables implicit feedback, where ``rating`` is an
    event count.
    """

    rank: int = 6
    reg_lambda: float = 0.01
    iterations: int = 2
    seed: int = DEFAULT_SEED
    nonnegative: bool = False
    confidence: float | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "rank", parse_positive_int("rank", self.rank))
        object.__setattr__(
            self, "reg_lambda", parse_positive_float("lambda", self.reg_lambda)
        )
        object.__setattr__(
            self, "iterations", parse_positive_int("iterations", self.iterations)
        )

    @property
    def is_implicit(self) -> bool:
        return self.confidence is not None


@dataclass(frozen=True)
class FitSpec:
    """One of several fits on the same ratings. The ``unseen`` parts are held out of training."""

    params: AlsParams
    unseen: range = range(0)

    @classmethod
    def before(cls, params: AlsParams, part: int) -> Self:
        """Return a spec that trains only on the parts numbered below ``part``."""
        return cls(params, range(part, 2**63 - 1))


def shared_params(specs: Sequence[FitSpec]) -> AlsParams:
    """Return the parameters shared by a batch of fits, which may differ only in lambda."""
    if len({replace(spec.params, reg_lambda=1) for spec in specs}) != 1:
        raise InvalidSetting(
            "fits that run together must agree in all parameters but lambda"
        )
    return specs[0].params


# Presets: quick for routine retraining, thorough for jobs where accuracy matters more than runtime.
QUICK_FIT_PARAMS = AlsParams()
THOROUGH_FIT_PARAMS = AlsParams(rank=6, reg_lambda=0.09, iterations=10)


def resolve_params(
    arguments: Mapping[str, object], environ: Mapping[str, str]
) -> AlsParams:
    """Resolve parameters by precedence: non-empty environment variable, argument, then default."""
    overrides = {
        field: environ.get(env_var) or arguments.get(field)
        for field, env_var in ENVIRONMENT_NAMES.items()
    }
    params = AlsParams(
        **{field: value for field, value in overrides.items() if value is not None}
    )
    if params.iterations > TYPICAL_MAX_ITERATIONS:
        log.warning("%d iterations will make every fit slow", params.iterations)
    if params.reg_lambda > TYPICAL_MAX_LAMBDA:
        log.warning(
            "lambda %g is unusually high and may flatten the model", params.reg_lambda
        )
    return params
