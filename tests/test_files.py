"""Tests for reading and writing delimited files. All file contents are synthetic."""

import json
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from taxaloom.errors import MissingInput
from taxaloom.sources import readers
from taxaloom.sources.csv_writer import write_csv
from tests.awkward_tables import FREE_TEXT
from tests.support import to_multiset, read_export


@pytest.fixture
def file_with(tmp_path):
    def write_file(content: str, name: str = "input.csv") -> str:
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(content.encode())
        return str(path)

    return write_file


def test_quotes_strings_but_not_numbers(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, "12"), (2, 'é "x"'), (3, ""), (None, None)],
        "taxon_sort long, taxon_id string",
    )
    write_csv(df, str(tmp_path / "out"), ["taxon_sort"], title=str.upper)
    (part,) = (tmp_path / "out").glob("part-*")
    assert (
        part.read_text(encoding="utf-8")
        == '"TAXON_SORT","TAXON_ID"\n1,"12"\n2,"é ""x"""\n3,""\n,\n'
    )


def test_preserves_sort_order_across_part_files(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    write_csv(
        spark.range(5000).select((col("id") * 7 % 5000).alias("n")),
        str(tmp_path / "out"),
        ["n"],
    )
    assert len(list((tmp_path / "out").glob("part-*"))) > 1
    assert [int(row["n"]) for row in read_export(tmp_path / "out")] == list(range(5000))


def test_empty_export_includes_header(spark, tmp_path):
    write_csv(spark.range(0), str(tmp_path / "out"), ["id"])
    assert (
        "".join(part.read_text() for part in (tmp_path / "out").glob("part-*"))
        == '"id"\n'
    )


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    texts = [
        *FREE_TEXT,
        None,
        '"',
        '\\"',
        "\r",
        "\0",
        "null",
        "\N{BIRD}",
        'long,"\n' * 200_000,
    ]
    df = spark.createDataFrame(
        [(text, n, text) for n, text in enumerate(texts)],
        "first string, n int, last string",
    )
    write_csv(df, str(tmp_path / "out"))
    assert to_multiset(
        readers.read_csv(spark, str(tmp_path / "out"), df.schema)
    ) == to_multiset(df)


def test_reads_semicolon_delimited_file_without_header(spark, file_with):
    schema = StructType.fromDDL("id string, n int")
    df = readers.read_csv(
        spark, file_with('007;1\n"a;b";\n'), schema, separator=";", header=False
    )
    assert to_multiset(df) == to_multiset([("007", 1), ("a;b", None)])


@pytest.mark.parametrize(
    "content", ["id,n\na,1,2\n", "id,n\na\n", "id,n\na,x\n", "n,id\n1,2\n"]
)
def test_malformed_files_fail(spark, file_with, content):
    with pytest.raises(Py4JJavaError):
        readers.read_csv(
            spark, file_with(content), StructType.fromDDL("id string, n int")
        ).collect()


def test_missing_file_error_includes_filename(spark, tmp_path):
    with pytest.raises(MissingInput, match="nowhere.csv"):
        readers.read_sheet(spark, str(tmp_path / "nowhere.csv"))


def test_reads_spreadsheet_export_and_normalizes_headers(spark, file_with):
    content = '\N{BYTE ORDER MARK}Taxon ID, Sp ID ,,Notes,notes\r\n007, 3.0 ,x,"a\nb",again\r\n,,,,\r\n'
    sheet_df = readers.read_sheet(spark, file_with(content))
    assert sheet_df.columns == ["sheet_row", "taxon_id", "sp_id", "unnamed_3", "notes"]
    assert to_multiset(sheet_df) == to_multiset(
        [(2, "007", " 3.0 ", "x", "a\nb"), (3, None, None, None, None)]
    )


def test_numbers_rows_across_files_in_file_order(spark, file_with, tmp_path):
    for name, numbers in (
        ("a.csv", range(2, 10)),
        ("b.csv", range(10, 900)),
        ("c.csv", range(900, 950)),
    ):
        file_with("n\n" + "".join(f"{n}\n" for n in numbers), f"sheet/{name}")
    rows = readers.read_sheet(spark, str(tmp_path / "sheet")).collect()
    assert sorted(map(tuple, rows)) == [(n, str(n)) for n in range(2, 950)]


def test_edit_batch_parses_identically_from_csv_and_json(spark, file_with):
    first_edit = {
        "p_taxon_sort_target": 7,
        "is_ultrataxon": 1,
        "order": "Aformes",
        "bird_sub_group": "Marine",
    }
    second_edit = {"taxon_sort_target": "8", "p_t_order": "Bformes", "p_rli_1990": 2}
    csv_content = "p_taxon_sort_target,is_ultrataxon,order,bird_sub_group,rli_1990\n7,1,Aformes,Marine,\n8,,Bformes,,2\n"
    batches = [
        readers.read_edit_batch(spark, path)
        for path in (
            file_with(csv_content),
            file_with(json.dumps([first_edit, second_edit], indent=1), "batch.json"),
        )
    ]
    assert to_multiset(batches[0]) == to_multiset(batches[1])
    columns = (
        "request_id",
        "edit_kind",
        "taxon_sort_target",
        "t_order",
        "bird_group",
        "rli_1990",
        "sp_id",
    )
    assert sorted(batches[0].select(*columns).collect()) == [
        (1, "add", "7", "Aformes", "Marine", None, None),
        (2, "add", "8", "Bformes", None, "2", None),
    ]

    single_edit_rows = readers.read_edit_batch(
        spark, file_with(json.dumps(first_edit), "one.json")
    ).collect()
    assert [row.t_order for row in single_edit_rows] == ["Aformes"]
    assert single_edit_rows[0].batch_id != batches[0].first().batch_id


def test_atlas_download_normalizes_column_names_and_casts_types(spark, file_with):
    content = "recordID,loadedAt,scientificName,vernacularName,order,basis\n5,2024-01-02 03:00:00,Aus alba,,Aformes,x\n"
    (record,) = readers.read_atlas_download(spark, file_with(content)).collect()
    assert (record.record_id, record.loaded_at, record.provider) == (
        5,
        datetime(2024, 1, 2, 3),
        None,
    )
    assert (record.species_name, record.taxonomic_order, record.basis) == (
        "Aus alba",
        "Aformes",
        "x",
    )


@pytest.mark.parametrize(
    ("name", "splittable"), [("Aus, alba", True), ("Aus\nalba", False)]
)
def test_atlas_download_is_splittable_unless_fields_are_multiline(
    spark, file_with, configure, name, splittable
):
    configure({"spark.sql.files.maxPartitionBytes": 500})
    atlas_df = readers.read_atlas_download(
        spark, file_with("recordID,scientificName\n" + f'5,"{name}"\n' * 100)
    )
    assert [record.species_name for record in atlas_df.collect()] == [name] * 100
    assert (atlas_df.rdd.getNumPartitions() > 1) == splittable
