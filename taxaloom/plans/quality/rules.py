"""Validation rules applied to checklist writes when enforcement is enabled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from taxaloom import schemas
from taxaloom.errors import Refused
from taxaloom.functions.numbers import parse_number, normalise_decimal
from taxaloom.functions.taxa import CHANGE_LABELS, MAX_ID_LENGTH
from taxaloom.functions.text import trim_to_null
from taxaloom.operators.joins import decode, semi_join
from taxaloom.operators.schema import align_to_schema
from taxaloom.plans.quality.integrity import (
    CODED_COLUMNS,
    UNIQUE_COLUMNS,
    rule_violation_conditions,
)
from taxaloom.sources.workspace import Workspace

VIOLATION_COLUMNS = ("batch_id", "row_id", "rule_name", "column_name")


def write_violations(
    workspace: Workspace, df: DataFrame, staying: DataFrame | None
) -> DataFrame:
    """Validate incoming rows and return one `VIOLATION_COLUMNS` record per row, violated rule and column.

    `df` has a `batch_id`, a `row_id` and any subset of the checklist columns, typed or as strings. Each batch is
    validated independently, as an append to the existing rows in `staying`. If `staying` is None, the batch is
    treated as an overwrite and every row requires an id. Ids and numbers are trimmed, and values that fail the
    'type' rule are treated as null by the other rules.
    """
    string_fields = [
        StructField(name, StringType()) for name in schemas.CHECKLIST.names
    ]
    aligned = align_to_schema(
        df, StructType([*df.select("batch_id", "row_id").schema, *string_fields])
    )
    casts = _cast_expressions()
    cast_errors = {
        f"_bad_{name}": trim_to_null(name).isNotNull() & value.isNull()
        for name, value in casts.items()
    }
    typed = aligned.withColumns(casts | cast_errors)

    with_lookups = typed
    row_rules = rule_violation_conditions()
    rules = {("type", name): col(f"_bad_{name}") for name in casts}
    for name, lookup_name in CODED_COLUMNS.items():
        with_lookups = decode(
            with_lookups, workspace.lookup(lookup_name), name, code_id=f"_known_{name}"
        )
        rules["code", name] = isnotnull(name) & isnull(f"_known_{name}")
    rules |= {
        ("required", "taxon_id"): isnull("taxon_id") & lit(staying is None),
        ("required", "is_ultrataxon"): row_rules["ssp_is_ultrataxon"],
        ("code", "is_coastal"): row_rules["coastal_code"],
        ("code", "global_change"): ~col("global_change").isin(*map(str, CHANGE_LABELS)),
        ("prefix", "taxon_id"): isnotnull("taxon_id") & row_rules["id_prefix"],
        ("words", "taxon_scientific_name"): row_rules["name_words"],
    }
    violation_exprs = (
        when(condition, struct(*map(lit, rule_key)))
        for rule_key, condition in rules.items()
    )
    row_violations = with_lookups.select(
        "batch_id", "row_id", inline(array_compact(array(*violation_exprs)))
    )
    return _find_unique_violations(typed, staying).union(row_violations)


def raise_on_violations(
    workspace: Workspace, df: DataFrame, staying: DataFrame | None = None
) -> None:
    """Validate `df` as a single batch with `write_violations` and raise `Refused` on any violation."""
    batch = df.withColumns({"batch_id": lit(0), "row_id": xxhash64("taxon_id")})
    if (
        counts := write_violations(workspace, batch, staying)
        .groupBy("rule_name", "column_name")
        .count()
        .collect()
    ):
        summary = ", ".join(
            f"{rule} on {column} ({count})" for rule, column, count in sorted(counts)
        )
        raise Refused(f"nothing was changed, as rows break these rules: {summary}")


def _cast_expressions() -> dict[str, Column]:
    """Return the cast expression for each type-checked column. `global_change` stays a string to avoid rounding."""
    taxon_id = trim_to_null("taxon_id")
    integer_fields = (
        field for field in schemas.CHECKLIST if isinstance(field.dataType, IntegralType)
    )
    return {
        "taxon_id": when(length(taxon_id) <= MAX_ID_LENGTH, taxon_id),
        "global_change": normalise_decimal(trim("global_change")),
        **{
            field.name: parse_number(trim(field.name), field.dataType)
            for field in integer_fields
        },
    }


def _find_unique_violations(typed: DataFrame, staying: DataFrame | None) -> DataFrame:
    def unpivot_unique_columns(df: DataFrame, *id_columns: str) -> DataFrame:
        string_df = df.select(
            *id_columns, *(col(name).cast("string") for name in UNIQUE_COLUMNS)
        )
        return string_df.unpivot(
            list(id_columns), list(UNIQUE_COLUMNS), "column_name", "value"
        ).dropna(subset="value")

    join_keys = ["column_name", "value"]
    incoming = unpivot_unique_columns(typed, "batch_id", "row_id").withColumn(
        "batch", struct("batch_id")
    )
    duplicates = incoming.groupBy("batch", *join_keys).count().filter("count > 1")
    violations = semi_join(incoming, duplicates, ["batch", *join_keys], unique=True)
    if staying is not None:
        violations = violations.union(
            semi_join(incoming, unpivot_unique_columns(staying), join_keys)
        ).distinct()
    return violations.withColumn("rule_name", lit("unique")).select(*VIOLATION_COLUMNS)
