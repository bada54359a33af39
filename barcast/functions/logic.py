"""Helpers for conditional column expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, expr, when


def any_null(columns: Sequence[str]) -> Column:
    """Return whether any of the columns is null."""
    return expr(" OR ".join(f"{name} IS NULL" for name in columns))


def _label_columns(conditions: Mapping[str, Column | str]) -> list[Column]:
    return [
        when(expr(cond) if isinstance(cond, str) else cond, label)
        for label, cond in conditions.items()
    ]


def first_match(conditions: Mapping[str, Column | str]) -> Column:
    """Return the label of the first true condition, or null if none match. Conditions are Columns or SQL strings."""
    return coalesce(*_label_columns(conditions))


def all_matches(conditions: Mapping[str, Column | str]) -> Column:
    """Return an array of the labels of all true conditions, in the given order."""
    return array_compact(array(*_label_columns(conditions)))
