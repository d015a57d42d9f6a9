"""Exceptions that callers can handle."""


class FactorloomError(Exception):
    """Base class for all errors explicitly raised by this package."""


class InvalidSetting(FactorloomError, ValueError):
    """A parameter or a Spark setting is missing or out of range."""


class NoUsableRatings(FactorloomError):
    """There are no usable ratings to train on."""


class TuningFailed(FactorloomError):
    """No trial in a hyperparameter search could be evaluated."""


class SourceError(FactorloomError):
    """The ratings database is unreachable, or its table has an unexpected schema."""


class CommitConflict(FactorloomError):
    """A concurrent writer committed to the same directory first."""


class InvalidModel(FactorloomError):
    """A model contains invalid vectors and must not be served."""


class VersionConflict(FactorloomError):
    """A model version already exists with different vectors."""


class SegmentationFailed(FactorloomError):
    """Too few vectors are distinguishable in double precision to form the segments."""
