"""User-facing exceptions for invalid input or configuration."""


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


class UnusableSplitError(ValueError):
    """Raised when the training or test split cannot be used to fit or evaluate a model."""


class ConfigurationError(RuntimeError):
    """Raised when the Spark session is missing a setting that a job requires."""
