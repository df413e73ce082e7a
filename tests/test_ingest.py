"""Page validation, flattening and download audits. The corrupt response bodies are synthetic test data."""

from dataclasses import replace
from datetime import date

from airshed.config import EUROPE, GLOBAL
from airshed.jobs.ingest import import_responses, run_ingest, validate_pages
from airshed.plans.download import Download
from airshed.plans.listings import resolve_countries
from airshed.queries import ingest
from airshed.sources.responses import read_countries
from tests.build import (
    make_day_page,
    frame,
    location,
    make_location_page,
    collect_sorted,
    write_download,
)

CORRUPT_BODIES = [
    None,
    "",
    "<html>Back soon</html>",
    '{"results":[{"value":1}',
    '{"results":[{"value":1}]',
    '{"results":[]} and more',
    '{"results":[]},{"results":[]}',
    '{"results":[]}]',
    '{"results":[{"value":1}]},{"_end":true}] junk',
    '[{"results":[]}]',
    "{'results':[]}",
    '{"Results":[]}',
    '{"results":null}',
    '{"results":{}}',
    '{"results":[{"value":NaN}]}',
    "null",
]


def test_valid_page_requires_complete_json_object_with_results(spark, tmp_path):
    bodies = [*CORRUPT_BODIES, ' {"extra":{"a":[1]},"results":[null,{"unknown":1}]}\n']
    folder = write_download(
        tmp_path,
        [],
        [make_day_page(n, [], page=n, body=body) for n, body in enumerate(bodies)],
    )
    states = collect_sorted(
        validate_pages(spark, folder, f"{tmp_path}/out"),
        "fetch_id",
        "state",
        "result_count",
    )
    assert [state[1:] for state in states] == [("corrupt", None)] * len(
        CORRUPT_BODIES
    ) + [("current", 2)]
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantine_pages.parquet")
    assert collect_sorted(quarantined_df, "fetch_id", "body") == list(
        enumerate(CORRUPT_BODIES)
    )


def test_uses_latest_successful_attempt(spark, tmp_path):
    attempts = [
        make_day_page(n, [n], http_status=status)
        for n, status in enumerate([200, 200, 500, None], start=1)
    ]
    folder = write_download(
        tmp_path, [make_location_page(1, [location(1, {11: 2})])], attempts
    )
    states = collect_sorted(
        ingest.page_validation(spark, folder).filter("kind = 'days'"),
        "fetch_id",
        "state",
    )
    assert states == [(1, "superseded"), (2, "current"), (3, "failed"), (4, "failed")]
    assert collect_sorted(ingest.ingest_europe_run(spark, folder), "value") == [2]


def test_country_id_resolves_to_first_lookup_entry(spark):
    config = [
        {"country_code": code, "country_name": code, "in_europe": True}
        for code in ("XA", "XB", "XC", "XD")
    ]
    entries = [
        (9, 2, "XA"),
        (1, 1, "XA"),
        (2, 0, "XB"),
        (3, 3, "XB"),
        (4, None, "XC"),
        (5, 4, "XC"),
        (6, 5, "xd"),
    ]
    country_lookup = [
        {"list_pos": position, "countries_id": country_id, "code": code}
        for position, country_id, code in entries
    ]
    tables = frame(spark, "country_config", config), frame(
        spark, "api_countries", country_lookup
    )
    resolved = collect_sorted(
        resolve_countries(*tables, EUROPE).frame, "country_code", "countries_id"
    )
    assert resolved == [("XA", 1), ("XB", None), ("XC", None), ("XD", None)]


def test_station_selection_requires_latitude_and_sensor_for_configured_pollutant(
    spark, tmp_path
):
    entries = [
        location(1, {11: 2}, latitude=0),
        location(2, {21: 2}, longitude=0),
        location(3, {31: 7}),
        {"id": 4, "coordinates": None},
        {
            "id": 5,
            "coordinates": {"latitude": 50},
            "sensors": [None, {"parameter": None}],
        },
        None,
    ]
    pages = [
        make_location_page(1, entries),
        make_location_page(2, [location(6, {61: 2})], monitor=False),
    ]
    folder = write_download(tmp_path, pages, [])
    assert collect_sorted(
        ingest.ingest_stations(spark, folder), "location_id", "page_pos"
    ) == [(2, 1)]
    assert collect_sorted(
        Download.open(spark, folder, replace(EUROPE, keep_equator=True)).stations,
        "location_id",
    ) == [1, 2]
    assert collect_sorted(
        Download.open(spark, folder, GLOBAL).stations, "location_id"
    ) == [2, 3]
    assert ingest.location_selection_funnel(spark, folder).first()[2:] == (
        7,
        1,
        3,
        2,
        1,
    )


def test_ingest_writes_all_tables_and_a_report(spark, tmp_path):
    locations = [
        location(9, {91: 4}),
        location(1, {11: 2, 12: 4}),
        location(2, {21: 2}),
        location(3, {31: 2}),
    ]
    day_pages = [
        make_day_page(1, [0, 1.23456, -0.00001, None], utc="2021-12-31T23:00:00Z"),
        make_day_page(2, [7], page=3, utc=""),
        make_day_page(3, [8], sensor=12),
        make_day_page(4, [9], sensor=31),
        make_day_page(5, [], page=2, body="{"),
    ]
    folder = write_download(tmp_path, [make_location_page(1, locations)], day_pages)
    raw_tables = run_ingest(spark, folder, f"{tmp_path}/out", station_limit=2)
    assert collect_sorted(raw_tables.stations, "location_id") == [1, 2]
    assert collect_sorted(raw_tables.readings, "date", "value", "unit") == [
        (None, 7, "µg/m³"),
        (date(2021, 12, 31), 0, "µg/m³"),
        (date(2021, 12, 31), 1.2346, "µg/m³"),
    ]
    assert collect_sorted(raw_tables.profiles, "location_id") == [1]
    report = {row[:3]: row.figure for row in raw_tables.report.collect()}
    assert report["countries", "stations", "TOTAL"] == 2
    assert report["parameters", "readings", "pm25"] == 3
    assert report["pages", "corrupt", "days"] == 1


def test_audits_classify_incomplete_downloads(spark, tmp_path):
    full_page_values = [1, 2, 3]
    day_pages = [
        make_day_page(1, [1], sensor=2, http_status=429),
        make_day_page(2, full_page_values, sensor=3, found=7),
        make_day_page(3, [1], sensor=3, page=3),
        make_day_page(4, [1], sensor=4, found="many"),
        make_day_page(5, full_page_values, sensor=5, found=">4"),
        make_day_page(6, [], sensor=5, page=2, body=""),
        make_day_page(7, full_page_values, sensor=6, found="3+"),
        make_day_page(8, [], sensor=6, page=2),
    ]
    folder = write_download(
        tmp_path,
        [make_location_page(1, [location(1, dict.fromkeys(range(1, 7), 2))])],
        day_pages,
    )
    statuses = [
        status
        for _, status in collect_sorted(
            ingest.day_page_completeness(spark, folder), "endpoint", "status"
        )
    ]
    assert statuses == [
        "not_fetched",
        "unreadable",
        "page_gap",
        "unknown_total",
        "short",
        "complete",
    ]
    resume_plan_df = ingest.download_resume_plan(spark, folder)
    assert collect_sorted(
        resume_plan_df, "sensor_id", "next_page", "failed_attempts", "readings_held"
    ) == [
        (1, 1, 0, 0),
        (2, 1, 1, 0),
        (3, 2, 0, 3),
        (5, 2, 1, 3),
    ]


def test_saved_response_files_are_imported_into_page_tables(spark, tmp_path):
    saved_files = {
        "country_config.csv": "country_code,country_name,in_europe,in_global\nXA,Avaria,true,false\n",
        "countries/0.json": '{"results": [\n{"id": 5, "code": "XA"},\n{"id": 6, "code": "XA"}\n]}',
        "locations/countries_id=5/monitor=true/page=1/1.json": make_location_page(
            1, [location(1, {11: 2})]
        )["body"],
        "days/sensor_id=11/page=1/9.json": make_day_page(9, [1])["body"],
        "days/sensor_id=11/page=1/10.json": make_day_page(10, [2, 3])["body"].replace(
            ",", ",\n"
        ),
        "days/sensor_id=11/page=1/11.json": '{"results": [',
    }
    for relative_path, content in saved_files.items():
        (tmp_path / "saved" / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "saved" / relative_path).write_text(content)
    import_responses(spark, f"{tmp_path}/saved", f"{tmp_path}/pages")
    raw_tables = run_ingest(spark, f"{tmp_path}/pages", f"{tmp_path}/raw")
    assert collect_sorted(raw_tables.readings, "country_name", "value") == [
        ("Avaria", 2),
        ("Avaria", 3),
    ]
    assert collect_sorted(raw_tables.bad_pages, "fetch_id", "endpoint") == [
        (11, "sensors/11/days")
    ]


def test_fetch_ids_can_repeat_across_pages(spark, tmp_path):
    attempts = [make_day_page(1, [1], page=page) for page in range(1, 6)] + [
        make_day_page(2, [1], page=1)
    ]
    states_df = validate_pages(
        spark, write_download(tmp_path / "in", [], attempts), str(tmp_path / "out")
    )
    other_page_states = [(page, 1, "current") for page in range(2, 6)]
    assert collect_sorted(states_df, "page", "fetch_id", "state") == [
        (1, 1, "superseded"),
        (1, 2, "current"),
        *other_page_states,
    ]


def test_uses_only_latest_country_lookup(spark, tmp_path):
    (tmp_path / "countries").mkdir()
    for attempt in (9, 10):
        (tmp_path / "countries" / f"{attempt}.json").write_text(
            f'{{"results": [{{"id": {attempt}, "code": "XA"}}]}}'
        )
    assert collect_sorted(
        read_countries(spark, str(tmp_path)), "list_pos", "countries_id"
    ) == [(0, 10)]
