"""Allocate numbers from a reserved range, with the same result as processing requests sequentially."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from taxaloom.operators.ordering import OrderedScan


@dataclass(frozen=True)
class NumberRange:
    """An integer range with exclusive bounds `floor` and `ceiling`."""

    floor: int
    ceiling: int

    def contains(self, number: Column) -> Column:
        """Return whether the number is within the range."""
        return (number > self.floor) & (number < self.ceiling)

    def highest_used(self, df: DataFrame, column: str) -> int:
        """Return the column's maximum value within the range, or `floor` if there is none."""
        max_value = df.filter(self.contains(col(column))).agg(F.max(column)).first()[0]
        return self.floor if max_value is None else max_value


def allocate_numbers(
    requests: DataFrame,
    order_col: str,
    column: str,
    needs_number: Column,
    numbers: NumberRange,
    highest_used: int,
) -> DataFrame:
    """Set `column` to the highest number used so far plus one where `needs_number` is true, in `order_col` order.

    A number supplied by a request counts as used from that row on. After n allocations, the counter is n
    plus the maximum offset (a supplied number minus the allocation count at its row), so two running
    aggregates replace a sequential loop. Requests get null once the range is exhausted.
    """
    supplied = col(column)
    allocation_count = col("_allocations")
    scan = (
        OrderedScan.over(requests, [order_col])
        .running_sum("_allocations", when(needs_number, 1))
        .running_max(
            "_lead",
            when(numbers.contains(supplied), supplied - allocation_count),
            start=highest_used,
        )
    )
    counter = allocation_count + col("_lead")
    number = when(needs_number, when(numbers.contains(counter), counter)).otherwise(
        supplied
    )
    return scan.rows.withColumn(column, number).drop("_allocations", "_lead")
