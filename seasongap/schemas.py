"""Schema validation that checks for required columns before any data is read."""

from collections.abc import Iterable

from pyspark.sql.types import ArrayType, DataType, StructType


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    table: str, present: Iterable[str], required: Iterable[str]
) -> None:
    """Raise if any ``required`` column is not in ``present``, ignoring case and extra columns."""
    available = {name.lower() for name in present}
    missing = [name for name in required if name.lower() not in available]
    if missing:
        raise MissingColumnsError(
            f"{table} lacks the required columns: {', '.join(missing)}"
        )


def get_field_paths(data_type: DataType, prefix: str = "") -> list[str]:
    """Return the dotted paths of all schema fields, including those nested in arrays."""
    if isinstance(data_type, ArrayType):
        return get_field_paths(data_type.elementType, prefix)
    if not isinstance(data_type, StructType):
        return []
    paths = []
    for field in data_type:
        paths += [
            prefix + field.name,
            *get_field_paths(field.dataType, f"{prefix}{field.name}."),
        ]
    return paths
