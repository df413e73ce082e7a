"""Test write/read round trips for every table format. The edge-case strings are synthetic."""

from datetime import date, datetime

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from airshed.plans.readings import cast_readings
from airshed.plans.stations import clean_stations
from airshed.session import session_settings
from airshed.sources.files import create_temp_folder
from airshed.sources.folder import DataFolder, SchemaMismatch
from airshed.sources.formats import write_csv, write_parquet
from airshed.sources.ordered import sort_globally, with_sort_rank
from tests.build import (
    make_arrow_table,
    make_day_page,
    frame,
    reading,
    make_station,
    collect_sorted,
)
from tests.compare import assert_same_rows

STRINGS_NEEDING_QUOTES = ["a,b", 'say "hi"', '"', '\\"', "a\nb", "a\r\nb", "\r"]
EDGE_CASE_STRINGS = [
    *STRINGS_NEEDING_QUOTES,
    "back\\",
    " padded ",
    "\t",
    "#1",
    "NA",
    "null",
    "Jesień",
]
DATE_TYPES = [
    pa.date32(),
    pa.timestamp("ns"),
    pa.timestamp("us"),
    pa.timestamp("us", "UTC"),
]


@pytest.mark.parametrize("byte_order_mark", [False, True])
def test_csv_round_trip_preserves_strings_and_numeric_precision(
    spark, tmp_path, byte_order_mark
):
    data = [
        (text, 2**62 + n, 1e-7 / 3, date(2024, 2, 29))
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    df = spark.createDataFrame(
        [*data, (None,) * 4], "text string, id bigint, value double, day date"
    ).repartition(3)
    assert_same_rows(write_csv(df, str(tmp_path / "out"), byte_order_mark), df)

    part_files = sorted((tmp_path / "out").glob("*.csv"))
    expected_header = b"\xef\xbb\xbf" * byte_order_mark + b"text,id,value,day\n"
    assert len(part_files) == 3 and all(
        part.read_bytes().startswith(expected_header) for part in part_files
    )
    pdf = pd.concat(
        pd.read_csv(part, encoding="utf-8-sig", keep_default_na=False)
        for part in part_files
    )
    assert sorted(pdf["text"]) == sorted([*EDGE_CASE_STRINGS, ""])


@pytest.mark.parametrize("stored", DATE_TYPES, ids=str)
def test_date_and_timestamp_types_load_as_same_date(spark, tmp_path, stored):
    date_values = pa.array(
        [None, datetime(1969, 12, 31, 12), datetime(2024, 2, 29, 23)]
    ).cast(stored)
    table = make_arrow_table("measurements_daily", [reading()] * 3).set_column(
        0, "date", date_values
    )
    pq.write_table(table, tmp_path / "measurements_daily.parquet")
    loaded_df = DataFolder(spark, str(tmp_path)).readings()
    assert collect_sorted(loaded_df, "date") == [
        None,
        date(1969, 12, 31),
        date(2024, 2, 29),
    ]
    assert spark.conf.get("spark.sql.legacy.parquet.nanosAsLong") == "false"


def test_files_are_validated_against_declared_schema(spark, tmp_path):
    table = make_arrow_table("measurements_daily", [reading()]).drop_columns(
        ["unit", "value"]
    )
    pq.write_table(
        table.append_column("value", [["ten"]]), tmp_path / "measurements_daily.parquet"
    )
    with pytest.raises(
        SchemaMismatch, match="value is string, not double; unit is missing"
    ):
        DataFolder(spark, str(tmp_path)).readings()
    with pytest.raises(FileNotFoundError, match="no table stations"):
        DataFolder(spark, str(tmp_path)).stations()


@pytest.mark.parametrize("with_text", [False, True])
def test_files_with_mixed_date_types_load_as_same_date(spark, tmp_path, with_text):
    folder = tmp_path / "measurements_daily.parquet"
    date_types = DATE_TYPES + [pa.string()] * with_text
    spark_df = frame(spark, "measurements_daily", [reading()]).drop("date")
    spark_df.selectExpr("*", "TIMESTAMP '2024-02-29 23:00:00Z' AS date").write.parquet(
        str(folder)
    )
    for index, date_type in enumerate(date_types):
        date_values = pa.array([datetime(2024, 2, 29, 23)]).cast(date_type)
        table = make_arrow_table("measurements_daily", [reading()]).set_column(
            0, "date", date_values
        )
        pq.write_table(table, folder / f"{index}.parquet")
    data_folder = DataFolder(spark, str(tmp_path))
    assert collect_sorted(cast_readings(data_folder.readings()), "date") == [
        date(2024, 2, 29)
    ] * (len(date_types) + 1)
    with pytest.raises(SchemaMismatch, match="one type of date"):
        data_folder.as_streams().readings()


@pytest.mark.parametrize("name", ["measurements_daily", "reading_feed"])
def test_schema_is_validated_for_every_part_file(spark, tmp_path, name):
    folder = tmp_path / f"{name}.parquet"
    valid_table = make_arrow_table(name, [])
    folder.mkdir()
    for part, table in (
        ("a", valid_table),
        ("b", valid_table.drop_columns("value")),
        ("c", valid_table),
    ):
        pq.write_table(table, folder / f"{part}.parquet")
    data_folder = DataFolder(spark, str(tmp_path))
    with pytest.raises(SchemaMismatch, match="value is missing"):
        (
            data_folder.readings()
            if name == "measurements_daily"
            else data_folder.table(name)
        )


def test_empty_landing_folder_loads_as_empty_table(spark, tmp_path):
    (tmp_path / "measurements_daily.parquet").mkdir()
    assert DataFolder(spark, str(tmp_path)).readings().isEmpty()


def test_temp_folder_path_includes_filesystem_scheme(spark, tmp_path):
    assert create_temp_folder(spark, str(tmp_path)).startswith(f"file:{tmp_path}/")


@pytest.mark.parametrize("suffix", ["parquet", "csv"])
def test_deduplication_uses_file_order_without_sequence_column(spark, tmp_path, suffix):
    folder = tmp_path / f"stations.{suffix}"
    folder.mkdir()
    for part, names in (("b", ["third"] * 50), ("a", ["first", "second"])):
        pdf = pd.DataFrame([make_station(station_name=name) for name in names])
        getattr(pdf, f"to_{suffix}")(folder / f"{part}.{suffix}", index=False)
    assert collect_sorted(
        clean_stations(DataFolder(spark, str(tmp_path)).stations()), "station_name"
    ) == ["first"]


def test_pages_load_from_json_lines(spark, tmp_path):
    pages_df = frame(
        spark,
        "day_pages",
        [make_day_page(1, [1.5]), make_day_page(2, [], body=None, http_status=None)],
    )
    pages_df.write.json(str(tmp_path / "day_pages.jsonl"))
    assert_same_rows(DataFolder(spark, str(tmp_path)).table("day_pages"), pages_df)


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    write_parquet(
        spark.sql("SELECT 2024 AS year, 1D AS value").limit(0),
        str(tmp_path / "out"),
        ["year"],
    )
    assert spark.read.parquet(str(tmp_path / "out")).dtypes == [
        ("year", "int"),
        ("value", "double"),
    ]


@pytest.fixture
def many_files(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 12}
    ):
        yield


def test_hot_key_spans_multiple_files_with_same_rank(spark, tmp_path, many_files):
    df = spark.range(0, 1200, 1, 12).selectExpr(
        "CASE id % 3 WHEN 0 THEN 50 WHEN 1 THEN id div 12 END AS key"
    )
    stored_df = write_parquet(sort_globally(df, ["key"]), str(tmp_path / "out"))
    assert (
        stored_df.where("key = 50").select("_metadata.file_name").distinct().count() > 2
    )
    assert_same_rows(
        with_sort_rank(stored_df, ["key"]),
        df.selectExpr(
            "bigint(rank() OVER (ORDER BY key NULLS LAST)) AS sort_rank", "key"
        ),
    )
