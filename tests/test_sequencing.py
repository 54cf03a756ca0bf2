"""Scalability tests for edit sequencing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit

from taxaloom.operators import sequencing
from taxaloom.operators.allocation import NumberRange
from taxaloom.operators.sequencing import sequence_edits
from tests.measuring import measured

ID_RANGE = NumberRange(10**9, 2 * 10**9)


def entries(spark, count: int, position_expr: str) -> DataFrame:
    return spark.range(1, count + 1).selectExpr(
        "-id AS key", f"{position_expr} AS position"
    )


def create_insertions_df(spark, count: int, target_expr: str) -> DataFrame:
    null_exprs = (
        "string(null) AS fault",
        "bigint(null) AS key",
        "bigint(null) AS number",
    )
    ids_df = spark.range(1, count + 1)
    return ids_df.selectExpr(
        "id AS turn",
        "id AS unit",
        "1L AS unit_size",
        f"{target_expr} AS target",
        *null_exprs,
    )


def test_list_with_gaps_needs_single_pass_over_requests(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sequencing, "MAX_SLICE", 64)
    requests_df = create_insertions_df(spark, 640, "id * 37 % 199")
    entries_df = entries(spark, 100, "2 * id")
    with measured(spark, tmp_path) as metrics:
        timeline = sequence_edits(requests_df, entries_df, ID_RANGE, ID_RANGE.floor)
    occupied, applied_turns = set(range(2, 201, 2)), set()
    for turn in range(1, 641):
        if (target := turn * 37 % 199) in occupied:
            occupied = {position + (position > target) for position in occupied} | {
                target + 1
            }
            applied_turns.add(turn)
    assert {
        row.turn for row in timeline.outcomes.filter(isnull("fault")).collect()
    } == applied_turns
    assert timeline.highest == ID_RANGE.floor + len(applied_turns)
    assert metrics.rows_shuffled < 2 * 640


def test_edits_list_with_many_gaps(spark):
    requests_df = create_insertions_df(spark, 3, "1000 * id")
    entries_df = entries(spark, 600_000, "2 * id")
    outcomes_df = sequence_edits(
        requests_df, entries_df, ID_RANGE, ID_RANGE.floor
    ).outcomes.orderBy("turn")
    assert [row.fault for row in outcomes_df.collect()] == [
        None,
        "unknown_target",
        "unknown_target",
    ]


def test_moves_are_not_collected_to_driver(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    entries_df = entries(spark, 3, "id")
    count = 30_000
    with measured(spark, tmp_path) as metrics:
        timeline = sequence_edits(
            create_insertions_df(spark, count, "2L"),
            entries_df,
            ID_RANGE,
            ID_RANGE.floor,
        )
        shifted_rows = timeline.follow(
            entries_df, "position", lit(0), lit(sequencing.NEVER), spread_by="key"
        ).collect()
    assert dict(shifted_rows) == {-1: 1, -2: 2, -3: 3 + count}
    assert metrics.bytes_collected < 24 * count
