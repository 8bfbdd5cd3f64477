"""Exceptions that abort a job."""


class ValidationError(ValueError):
    """The input does not meet the job's requirements."""


class ModelRejected(RuntimeError):
    """A trained model does not meet the quality threshold for saving."""
