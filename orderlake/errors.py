"""Exceptions raised by the library."""


class OrderLakeError(Exception):
    """Base class for all orderlake exceptions."""


class LocationError(OrderLakeError):
    """A storage location is not set or is invalid for the requested operation."""


class SchemaError(OrderLakeError):
    """A required column is missing or has an incompatible type."""


class QualityGateError(OrderLakeError):
    """At least one quality check failed."""


class TrainingError(OrderLakeError):
    """A model cannot be fitted to the training data."""


class RegistryError(OrderLakeError):
    """No version in the model registry matches the request."""
