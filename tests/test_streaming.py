"""Test that streaming results are independent of batching, arrival order, restarts and replays."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from taxaloom.sources.location import Location
from taxaloom.sources.workspace import Workspace
from taxaloom.streaming import atlas, curation, sql
from tests.measuring import measured
from tests.support import (
    assert_equals_sql,
    to_multiset,
    read_rows,
    run_sql,
    write_rows,
    write_source,
)

STREAM_CASES = [
    (atlas.stream_atlas_match, "atlas_records", sql.STREAM_ATLAS_MATCH),
    (atlas.stream_record_upsert, "atlas_records", sql.STREAM_RECORD_UPSERT),
    (atlas.stream_new_unmatched_names, "atlas_records", sql.STREAM_NEW_UNMATCHED_NAMES),
    (atlas.stream_provider_quality, "atlas_records", sql.STREAM_PROVIDER_QUALITY),
    (
        curation.stream_classification_upsert,
        "class_reviews",
        sql.STREAM_CLASSIFICATION_UPSERT,
    ),
]
parametrize_streams = pytest.mark.parametrize(
    ("job", "feed", "statement"),
    STREAM_CASES,
    ids=[job.__name__ for job, *_ in STREAM_CASES],
)


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a runner that fails a job just before or after its first commit, forcing Spark to replay a batch."""
    original_write_text = Location.write_text

    def run_with_failure(job, after_commit: bool) -> None:
        def failing_write_text(location: Location, text: str) -> None:
            if after_commit:
                original_write_text(location, text)
            raise OSError("stopped for the test")

        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            patched.setattr(Location, "write_text", failing_write_text)
            job()

    return run_with_failure


@parametrize_streams
def test_out_of_order_input_with_restarts(
    spark, awkward, tmp_path, store, stop_at_commit, job, feed, statement
):
    source = write_source(
        tmp_path / "source", checklist=read_rows(awkward, "checklist")
    )
    rows = read_rows(awkward, feed)
    random.Random(7).shuffle(rows)

    def write_parts(*parts: int) -> None:
        for part in parts:
            write_rows(
                tmp_path / "source" / f"{feed}.parquet" / f"{part}.parquet",
                feed,
                rows[part::4],
            )

    def run_job():
        return job(spark, source, store, files_per_batch=1)

    write_parts(0)
    stop_at_commit(run_job, after_commit=False)
    assert_equals_sql(run_job(), source, statement)
    write_parts(1, 2, 3)
    stop_at_commit(run_job, after_commit=True)
    assert_equals_sql(run_job(), source, statement)
    assert_equals_sql(run_job(), awkward, statement)


@parametrize_streams
def test_feed_without_files_returns_empty_result(
    spark, tmp_path, store, job, feed, statement
):
    source = write_source(tmp_path / "source", checklist=[])
    (tmp_path / "source" / f"{feed}.parquet").mkdir()
    assert job(spark, source, store).isEmpty()


def test_each_record_version_is_stored_once_with_all_columns(spark, awkward, store):
    atlas.stream_atlas_match(spark, awkward, store)
    versions = run_sql(awkward, "SELECT DISTINCT * FROM atlas_records")
    stored_df = Workspace(spark, awkward, store).table("atlas_feed_matches")
    assert to_multiset(stored_df.select(*versions.columns)) == to_multiset(
        versions.fetchall()
    )


def test_running_stream_reads_new_files_and_external_commits(spark, tmp_path, store):
    source = write_source(tmp_path, checklist=[])

    def write_and_await_batch(batch_number: int) -> None:
        record = {
            "record_id": batch_number,
            "loaded_at": datetime(2024, 1, batch_number),
            "species_name": "Aus alba",
        }
        write_rows(tmp_path / "incoming", "atlas_records", [record])
        (tmp_path / "incoming").rename(
            tmp_path / "atlas_records.parquet" / f"{batch_number}.parquet"
        )
        deadline = time.monotonic() + 300
        while (
            Workspace(spark, source, store).mark("batches of atlas_match")
            != batch_number
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    (tmp_path / "atlas_records.parquet").mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            atlas.stream_atlas_match, spark, source, store, poll_seconds=1
        )
        try:
            write_and_await_batch(1)
            new_source = write_source(
                tmp_path / "new",
                checklist=[{"taxon_id": "u1", "taxon_scientific_name": "Aus alba"}],
            )
            with Workspace(spark, source, store).change() as txn:
                txn.replace(
                    "checklist", Workspace(spark, new_source).table("checklist")
                )
            write_and_await_batch(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert [row.matched_on for row in sorted(future.result().collect())] == [
        "Unmatched",
        "taxon_scientific_name",
    ]


@parametrize_streams
def test_late_rows_are_processed_incrementally(
    spark, tmp_path, store, configure, job, feed, statement
):
    def make_row(row_id: int, year: int) -> dict:
        timestamp = datetime(year, 1 + row_id % 12, 1)
        review = {
            "review_id": year * 100_000 + row_id,
            "reviewed_at": timestamp,
            "raw_line": f"t{row_id};1a;;{year}",
        }
        return {
            "record_id": row_id,
            "loaded_at": timestamp,
            "species_name": f"Aus n{row_id}",
            **review,
        }

    checklist = [
        {"taxon_id": f"t{row_id}"}
        for row_id in range(20_000 if feed == "class_reviews" else 3)
    ]
    source = write_source(tmp_path / "source", checklist=checklist)
    feed_dir = tmp_path / "source" / f"{feed}.parquet"
    write_rows(
        feed_dir / "large.parquet",
        feed,
        [make_row(row_id, 2020) for row_id in range(20_000)],
    )
    job(spark, source, store)
    write_rows(
        feed_dir / "small.parquet",
        feed,
        [make_row(row_id, 2019 + row_id % 3) for row_id in range(10)],
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    with measured(spark, tmp_path) as metrics:
        result_df = job(spark, source, store)
    assert 0 < metrics.rows_written < 200 and metrics.rows_shuffled < 400
    assert_equals_sql(result_df, source, statement)
