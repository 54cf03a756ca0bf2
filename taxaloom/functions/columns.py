"""General-purpose helpers for column expressions."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    from_json,
    get,
    lit,
    struct,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with three-valued OR. Returns false for empty input."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with three-valued AND. Returns true for empty input."""
    return reduce(operator.and_, conditions, lit(True))


def is_true(condition: ColumnOrName) -> Column:
    """Treat a null condition as false, so that negating it keeps rows with nulls."""
    return as_column(condition).eqNullSafe(True)


def flag(condition: ColumnOrName) -> Column:
    """Encode a condition as a checklist flag: 1 or null, never 0."""
    return when(as_column(condition), 1)


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def all_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all true conditions, in the given order."""
    return array_compact(
        array(*(when(condition, label) for label, condition in cases.items()))
    )


def code_to_label(code: ColumnOrName, labels: Mapping[float | str, str]) -> Column:
    """Map a code to its label. Returns null for null and unknown codes."""
    code = as_column(code)
    return coalesce(*(when(code == value, label) for value, label in labels.items()))


def nulls_last_key(*sort_columns: ColumnOrName) -> Column:
    """Build a struct sort key that orders by the given columns, ascending with nulls last."""
    fields = []
    for index, column in enumerate(map(as_column, sort_columns)):
        fields += [
            column.isNull().alias(f"missing_{index}"),
            column.alias(f"value_{index}"),
        ]
    return struct(*fields)


def bigint_array(values: Iterable[int | None]) -> Column:
    """Build a constant array, passed to Spark as a single literal regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def count_below(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements less than `value` in an ascending array of size `length`, using binary search."""

    def advance(offset: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, offset + stride - 1) < value, offset + stride
        ).otherwise(offset)

    strides = bigint_array(1 << bit for bit in reversed(range(length.bit_length())))
    return aggregate(strides.cast("array<int>"), lit(0), advance)


def holdout_split(
    label: ColumnOrName, position: ColumnOrName, test_interval: int = 5
) -> Column:
    """Assign 'unlabelled' if the label is null, 'test' if `position` is divisible by `test_interval`, else 'train'."""
    cases = {
        "unlabelled": as_column(label).isNull(),
        "test": as_column(position) % test_interval == 0,
    }
    return first_matching_label(cases, otherwise="train")
