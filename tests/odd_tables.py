"""Generate a small synthetic dataset with occasional edge-case values in nearly every column.

Readings are multiples of 0.25, so that sums and outlier bounds are exact regardless of aggregation order.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime, timedelta
from math import inf, nan
from pathlib import Path

from tests.build import write_folder

IDS = [*range(-2, 22), 2**53, 2**53 + 1, 2**63 - 1, -(2**63)]
CODES = ["XA", "XB", "xa", "ALL", "\N{GRINNING FACE}", "\N{FULLWIDTH TILDE}"]
POLLUTANTS = ["pm25", "pm10", "no2", "o3"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " x ",
    "NA",
    "null",
    'a,"b"\n\\',
    "\r\n",
    "#x",
    '"',
    "x\\",
    "\N{GRINNING FACE}",
]
EDGE_CASE_NAMES = [
    None,
    "",
    " PM25\n",
    "o3\N{IDEOGRAPHIC SPACE}",
    "\N{NO-BREAK SPACE}no2",
    "so2",
    "pm 10",
]
EDGE_CASE_VALUES = [
    None,
    nan,
    -inf,
    -1.0,
    -0.0,
    0.0,
    15.0,
    45.0,
    500.0,
    1000.0,
    2000.0,
    9999.0,
]
EDGE_CASE_DATES = [
    None,
    "",
    "9999-12-31",
    "0001-01-01",
    "1582-10-10",
    "2023-02-30",
    "2023-02-1",
    "2023/02/01",
]
NEW_YEAR = datetime(2022, 1, 1, tzinfo=UTC)
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1500, 1, 1, tzinfo=UTC),
    NEW_YEAR,
    NEW_YEAR - timedelta(microseconds=1),
]
FEED_START = datetime(2025, 12, 20, tzinfo=UTC)


class _DataGenerator(random.Random):
    def odd(self, default, edge_cases, probability=0.06):
        return self.choice(edge_cases) if self.random() < probability else default

    def with_holes(self, **fields) -> dict:
        """Return a JSON object with some fields randomly set to null or omitted."""
        return {
            name: self.odd(value, [None])
            for name, value in fields.items()
            if self.random() > 0.05
        }

    def place(self, location_id: int) -> dict:
        is_colocated = location_id in range(4)
        return {
            "location_id": location_id,
            "station_name": self.odd(f"Site {location_id}", EDGE_CASE_TEXTS, 0.4),
            "city": self.odd("Northport", EDGE_CASE_TEXTS, 0.3),
            "country_code": self.odd(self.choice(CODES[:2]), [*CODES, "", None], 0.3),
            "country_name": self.odd("Avaria", EDGE_CASE_TEXTS, 0.3),
            "latitude": (
                50 + location_id * 0.0008
                if is_colocated
                else self.odd(self.uniform(49, 53), [34.0, 72.0])
            ),
            "longitude": (
                0.0
                if is_colocated
                else self.odd(self.uniform(-2, 2), [-0.0, 45.0, -25.0], 0.2)
            ),
        }

    def stations(self, places: list[dict]) -> list[dict]:
        station_rows = places[1:] + self.choices(places[1:], k=8)
        return [
            {
                **place,
                "latitude": self.odd(place["latitude"], [None, nan, inf, 0.0], 0.12),
            }
            for place in station_rows
        ]

    def series(self, place: dict, pollutant: str) -> list[dict]:
        start = date(2021, 12, 1) + timedelta(self.choice([0, 0, 300, 1000, 1300]))
        step_days = self.choice([1, 1, 1, 7])
        constant_value = self.odd(None, [0.0, 20.25], 0.15)
        days = [
            (start + timedelta(n * step_days)).isoformat()
            for n in range(self.choice([1, 2, 40, 420, 420]))
        ]
        return [
            self.reading(place, pollutant, day, constant_value)
            for day in days
            for _ in range(self.odd(1, [0, 2, 3]))
        ]

    def reading(
        self, place: dict, pollutant: str, day: str, constant_value: float | None
    ) -> dict:
        value = (
            round(self.lognormvariate(3, 0.7) * 4) / 4
            if constant_value is None
            else constant_value
        )
        return {
            **place,
            **self.odd(
                {}, [{"latitude": nan}, *({column: None} for column in place)], 0.02
            ),
            "date": self.odd(
                day, [*EDGE_CASE_DATES, f"{day}T23:00:00Z", f" {day}"], 0.03
            ),
            "parameter": self.odd(pollutant, EDGE_CASE_NAMES, 0.03),
            "value": self.odd(value, EDGE_CASE_VALUES, 0.03),
            "unit": self.odd("µg/m³", [*EDGE_CASE_TEXTS, "ppm"]),
        }

    def delivery(self, delivery_id: int) -> dict:
        return {
            "delivery_id": delivery_id,
            "received_at": FEED_START + timedelta(hours=self.randint(0, 9)),
            "sensor_id": self.randint(1, 40),
            "location_id": self.odd(self.choice(IDS[:7]), [None, 77]),
            "parameter": self.odd(self.choice(POLLUTANTS[:2]), EDGE_CASE_NAMES),
            "period_start": self.odd(
                FEED_START + timedelta(hours=self.randint(-300, 400)),
                EDGE_CASE_TIMESTAMPS,
            ),
            "value": self.odd(self.randint(0, 200) / 4, [*EDGE_CASE_VALUES, inf]),
            "unit": self.odd("µg/m³", EDGE_CASE_TEXTS),
        }

    def sensor(self) -> dict:
        parameter = self.with_holes(
            id=self.choice([1, 2, 3, 5, 7, 10, 19, -1]),
            name=self.odd(self.choice(POLLUTANTS), EDGE_CASE_NAMES),
            units=self.odd("ppm", EDGE_CASE_TEXTS, 0.3),
        )
        return self.with_holes(id=self.randint(-2, 25), parameter=parameter)

    def location(self) -> dict:
        return self.with_holes(
            id=self.choice([*IDS, 70, 71]),
            name=self.odd("Quay", EDGE_CASE_TEXTS, 0.4),
            locality=self.odd("Northport", EDGE_CASE_TEXTS, 0.4),
            coordinates=self.with_holes(
                latitude=self.odd(50.5, [0, -0.0, 10]),
                longitude=self.odd(1.5, [0, 100]),
            ),
            sensors=[
                self.odd(self.sensor(), [None]) for _ in range(self.randint(0, 4))
            ],
        )

    def day(self) -> dict:
        start = self.odd(
            f"202{self.randint(1, 4)}-0{self.randint(1, 3)}-11T23:00:00Z",
            ["", "2023-02-30T", "x"],
        )
        return self.with_holes(
            value=self.odd(
                self.randint(0, 240) / 4 + 0.00002, [0, -0.0, -1e-7, 7, 1e9]
            ),
            period=self.with_holes(datetimeFrom=self.with_holes(utc=start)),
        )

    def attempt(self, fetch_id: int, make_result, **request_fields) -> dict:
        meta = self.with_holes(
            found=self.choice([0, 3, 9, ">4", "< 2 ", "5+", "many", "", 9999999])
        )
        results = [
            self.odd(make_result(), [None])
            for _ in range(self.choice([0, 1, 3, 3, 3, 4]))
        ]
        body = json.dumps(
            self.with_holes(meta=meta, results=results),
            ensure_ascii=self.random() < 0.5,
        )
        return {
            **request_fields,
            "fetch_id": fetch_id,
            "page": self.odd(self.randint(1, 3), [7, 2**31 - 1]),
            "page_limit": 3,
            "fetched_at": FEED_START,
            "http_status": self.odd(200, [None, 204, 500], 0.1),
            "body": self.odd(body, [None, "", body[:-1], body + "}", f"[{body}]"], 0.1),
        }


def write_edge_case_folder(path: Path, seed: int = 1) -> str:
    generator = _DataGenerator(seed)
    places = [generator.place(location_id) for location_id in IDS]
    place_pollutants = [
        (place, pollutant)
        for place in places
        for pollutant in generator.sample(POLLUTANTS, generator.randint(2, 4))
    ]
    feed = [generator.delivery(delivery_id) for delivery_id in range(-10, 1500)]
    endpoints = [
        *(f"sensors/{sensor_id}/days" for sensor_id in range(-2, 29)),
        "",
        "sensors/01/days",
        "sensors/1/days ",
    ]
    return write_folder(
        path,
        stations=generator.stations(places),
        measurements_daily=[
            {},
            {},
            *(
                row
                for place, pollutant in place_pollutants
                for row in generator.series(place, pollutant)
            ),
        ],
        reading_feed=feed + generator.choices(feed, k=200),
        country_config=[
            {
                "country_code": code,
                "country_name": f"Isles, {code}",
                "in_europe": code != "xa",
                "in_global": n < 3,
            }
            for n, code in enumerate(CODES)
        ],
        api_countries=[
            {
                "list_pos": -n,
                "countries_id": generator.odd(generator.randint(1, 4), [0, None], 0.15),
                "code": generator.choice(CODES),
            }
            for n in range(25)
        ],
        location_pages=[
            generator.attempt(
                n,
                generator.location,
                countries_id=generator.randint(0, 5),
                monitor=generator.random() < 0.8,
            )
            for n in range(90)
        ],
        day_pages=[
            generator.attempt(n, generator.day, endpoint=generator.choice(endpoints))
            for n in range(-20, 160)
        ],
    )
