"""Exceptions for problems with the data, as opposed to Spark failures."""


class DataError(ValueError):
    """The input cannot be processed as requested."""


class MissingColumnError(DataError):
    """A required column is missing from the input."""


class EmptyColumnError(DataError):
    """A column has no non-missing values to impute from."""


class BadValueError(DataError):
    """A CSV line or field cannot be parsed with the declared schema."""


class TooManyValuesError(DataError):
    """A column's cardinality is too high for its intended use."""


class ConvergenceError(DataError):
    """A model fit cannot converge within the available numerical precision."""


class NoRowsError(DataError):
    """There are no rows to fit on."""
