"""Exceptions raised when a job's input or output fails validation."""


class SchemaMismatch(ValueError):
    """The data's columns or types don't match the table's declared schema."""


class ValidationError(RuntimeError):
    """Rows violate a warehouse constraint. The write containing them was not committed."""
