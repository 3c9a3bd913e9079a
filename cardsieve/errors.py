"""Exceptions for expected job failures."""


class CardsieveError(Exception):
    """Base class for errors caused by invalid input rather than a bug."""


class SchemaError(CardsieveError):
    """A table is missing required columns."""


class CheckpointError(CardsieveError):
    """A model checkpoint cannot be loaded as stored."""


class MissingInputError(CardsieveError):
    """An input does not exist, or the job that writes it has not finished."""


class SizeLimitError(CardsieveError):
    """Data that must fit in a single process's memory exceeds the size limit."""


class ConfigurationError(CardsieveError):
    """A setting or parameter is missing or invalid."""


class TrainingError(CardsieveError):
    """A model could not be fitted."""
