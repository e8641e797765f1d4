"""Compare reports and checks with reference SQL on a few days of synthetic edge-case data."""

import random
from datetime import UTC, datetime, timedelta

import pytest

from skyledger.queries.statements import build_statement
from skyledger.schemas import PLACE, POLLUTANTS, SNAPSHOT_PLACE
from tests.builders import write_dataset
from tests.comparing import assert_same_rows, run_sql

PLACES = [
    ("Dateline", -16.0, 179.995, "Pacific/Fiji"),
    ("DATELINE ", -16.0, -179.995, "Pacific/Fiji"),
    ("Dateline", -16.25, 180.0, "Pacific/Fiji"),
    ("Dateline", -16.25, -180.0, "Pacific/Fiji"),
    ("Café", 0.0, 0.0, "Europe/Berlin"),
    ("Café", -0.0, -0.0, "Europe/Berlin"),
    ("Cafe\u0301", 0.015, -0.0005, "Europe/Berlin"),
    ("café", 0.03, 0.0, "America/New_York"),
    ("\U0001f327", 0.1, 0.1, "Europe/Berlin"),
    ("\uff21", 0.1, 0.1, "Europe/Berlin"),
    ("", -31.55, 159.08, "Australia/Lord_Howe"),
    ("Off the globe", 95.0, 200.0, "Local/Unlisted"),
    (None, 1.0, 1.0, "UTC"),
    ("No zone", 1.0, 1.0, None),
]
# The first period crosses the Unix epoch; the other three each span a DST change in a zone above.
START_TIMES = [
    datetime(1969, 12, 31, 12),
    datetime(2024, 3, 9, 20),
    datetime(2024, 4, 6, 20),
]
START_TIMES += [datetime(2024, 10, 26, 20)]


def generate_edge_case_hours(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(2500):
        time = rng.choice(START_TIMES) + timedelta(hours=rng.randrange(30))
        minute = rng.choice([0, 0, 0, 30, 59])
        padded = f"{time:%Y-%m-%d %H}:{minute:02}"
        unpadded = f"{time.year}-{time.month}-{time.day} {time.hour}:{minute}"
        choices = {
            "time": [padded] * 6 + [unpadded] * 2 + [padded + " ", None],
            "country": ["Northland"] * 4 + ["northland", "", None],
            "region": ["Lowlands"] * 4 + ["", None],
            "localtime_epoch": [None, -1, 5, 700_000, 9_000_000],
            "temp_c": [rng.randint(0, 300) / 10] * 6
            + [-90.0, 60.0, 60.1, -0.0, 0.0, None],
            "temp_f": [None, 32.0, 140.25],
            "condition_text": ["Fair", " FAIR ", "Étoilé", "\tfair", " ", "", None],
            "wind_kph": [0.0, 12.5, 410.0, 410.5, None],
            "wind_degree": [0, 11, 12, 348, 349, 360, 361, None],
            "pressure_mb": [849.0, 850.0, 1013.0, None],
            "precip_mm": [0.0, 0.0, 0.25, 3.0, -1.0, None],
            "humidity": [0, 55, 100, 255, None],
            "chance_of_rain": [0, 9, 10, 99, 100, 101, None],
        }
        place = dict(zip(PLACE, rng.choice(PLACES)))
        rows.append(
            place | {name: rng.choice(options) for name, options in choices.items()}
        )
    return rows + rows[:100] + [{}]


def generate_edge_case_snapshots(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(2500):
        time = rng.choice(START_TIMES) + timedelta(minutes=30 * rng.randrange(70))
        epoch = int(time.replace(tzinfo=UTC).timestamp())
        choices = {
            "country": ["Northland", "", None],
            "localtime_epoch": [epoch, epoch + 1799, None],
            "localtime": [time, time + timedelta(hours=2), None],
            "last_updated_epoch": [epoch] * 5 + [None],
            "last_updated": [time, time, time - timedelta(microseconds=1), None],
            "temperature_c": [5.0, 6.5, 999.9, None],
            "humidity": [70],
            "us_epa_index": [2, None] + [3, 4, 6] * 3,
            **dict.fromkeys(POLLUTANTS, [0.0, 7.5, 80.0, -1.0, None]),
        }
        place = dict(zip(SNAPSHOT_PLACE, rng.choice(PLACES)), id=3 * i - 100)
        rows.append(
            place | {name: rng.choice(options) for name, options in choices.items()}
        )
    return rows


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rng = random.Random(1)
    dataset_dir = tmp_path_factory.mktemp("odd")
    hours = generate_edge_case_hours(rng)
    snapshots = generate_edge_case_snapshots(rng)
    return write_dataset(dataset_dir, weather_daily=hours, weather_data=snapshots)


@pytest.mark.parametrize(
    "name",
    """
    air_weather_correlation condition_mix country_month_rollup daily_air_quality
    daily_place_summary district_versions hottest_districts hourly_gap_fill local_clock_audit
    measurement_checks missing_day_plan nearest_places neighbour_temperature_check
    place_alias_groups poll_gaps pollution_episodes rain_chance_calibration rain_spells
    rain_systems raw_column_profile rolling_day_weather snapshot_vs_history star_reconciliation
    star_refresh temperature_grid utc_hourly_series wind_rose
    """.split(),
)
def test_query_matches_reference_sql_on_edge_cases(results, data_dir, name):
    assert_same_rows(results[name].result(), run_sql(build_statement(name), data_dir))
