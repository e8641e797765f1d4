"""Test model accuracy on holdout data and check for target leakage."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from skyledger.queries import learning
from skyledger.queries.statements import build_statement
from tests.builders import make_raw_row, values, write_dataset
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture
def held_out(spark, data_dir):
    """Return a model runner that checks for the expected rows and non-null predictions."""

    def run(query, statement_name: str) -> pd.DataFrame:
        result = query(spark, data_dir).toArrow()
        prediction_col = result.column_names[-1]
        assert result[prediction_col].null_count == 0
        assert_same_rows(
            result.drop_columns(prediction_col),
            run_sql(build_statement(statement_name), data_dir),
        )
        return result.to_pandas()

    return run


def generate_weather_rows(places: int, last_day: date, days: int) -> list[dict]:
    rng = random.Random(1)
    start = datetime.combine(last_day, datetime.min.time()) - timedelta(days=days - 1)
    return [
        make_raw_row(
            f"{start + timedelta(hours=hour):%Y-%m-%d %H:%M}",
            name=f"place {place}",
            temp_c=round(12 + 5 * math.sin(hour * math.pi / 12) + rng.gauss(0, 0.4), 1),
            precip_mm=float(hour // 5 % 2),
        )
        for place in range(places)
        for hour in range(24 * days)
    ]


def test_temperature_forecast_beats_previous_day_baseline(held_out):
    holdout = held_out(learning.temperature_forecast, "partial/forecast_rows")
    mae = (
        holdout[["predicted_c", "day_before_c"]]
        .sub(holdout.temp_c, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_c <= 0.95 * mae.day_before_c


def test_rain_brier_score_beats_base_rate_baseline(held_out):
    holdout = held_out(learning.rain_next_hour, "partial/rain_rows")
    assert holdout.probability.between(0, 1).all()
    assert ((holdout.probability - holdout.wet) ** 2).mean() <= 0.6 * holdout.wet.var(
        ddof=0
    )


def test_pm25_estimate_halves_median_baseline_mae(held_out, data_dir):
    holdout = held_out(learning.pm25_estimate, "partial/dust_rows")
    median = np.median(
        run_sql(build_statement("partial/training_dust"), data_dir)["pm2_5"]
    )
    assert (holdout.estimated_pm2_5 >= 0).all()
    mae = (holdout.estimated_pm2_5 - holdout.pm2_5).abs().mean()
    assert mae <= (holdout.pm2_5 - median).abs().mean() / 2


def test_condition_classifier_meets_accuracy_threshold(held_out):
    holdout = held_out(learning.condition_text_fill, "partial/sky_rows").dropna(
        subset="sky"
    )
    assert (holdout.sky == holdout.predicted_sky).mean() >= 0.7


@pytest.mark.parametrize(
    ("query", "changed_from", "safe_until"),
    [
        (learning.temperature_forecast, "2024-04-03 01:00", "2024-04-04 00:00"),
        (learning.rain_next_hour, "2024-04-04 06:00", "2024-04-04 06:00"),
    ],
)
def test_future_readings_do_not_leak_into_predictions(
    spark, tmp_path_factory, query, changed_from, safe_until
):
    weather = generate_weather_rows(places=2, last_day=date(2024, 4, 4), days=12)
    outliers = {"temp_c": 55.0, "precip_mm": 9.0}
    altered = [
        row | outliers if row["time"] >= changed_from else row for row in weather
    ]

    def predict(rows: list[dict]) -> list[float]:
        result = query(
            spark, write_dataset(tmp_path_factory.mktemp("weather"), weather_daily=rows)
        )
        return values(
            result.where(f"time_recorded <= '{safe_until}'"), result.columns[-1]
        )

    original = predict(weather)
    assert original and predict(altered) == pytest.approx(original)


def test_condition_classifier_predicts_null_without_labels(spark, tmp_path):
    unlabelled_dir = write_dataset(tmp_path, weather_daily=[make_raw_row()])
    predictions_df = learning.condition_text_fill(spark, unlabelled_dir)
    assert values(predictions_df, "sky", "predicted_sky") == [(None, None)]


def test_condition_classifier_handles_high_cardinality_labels(spark, tmp_path):
    raw_rows = [
        make_raw_row(
            f"2024-04-{day:02} 12:00",
            name=str(n),
            vis_km=n / 10,
            condition_text=f"Sky {n}",
        )
        for n in range(160)
        for day in range(1, 5)
    ]
    predictions_df = learning.condition_text_fill(
        spark, write_dataset(tmp_path, weather_daily=raw_rows)
    )
    assert predictions_df.where("sky = predicted_sky").count() == 160


def test_climate_groups_form_six_compact_clusters(spark, data_dir):
    places = learning.climate_groups(spark, data_dir).toArrow().to_pandas()
    means = places.filter(like="mean_")
    features = (means - means.mean()) / means.std(ddof=0)
    centroids = features.groupby(places.climate_group).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_cluster = places.climate_group - 1
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    assert (squared_distances.argmin(axis=1) == assigned_cluster).mean() >= 0.98
    assert (
        squared_distances[places.index, assigned_cluster].sum()
        <= (features**2).to_numpy().sum() / 2
    )


@pytest.mark.parametrize(("temperatures", "groups"), [(3, 3), (6, 6), (7, 6)])
def test_cluster_count_matches_distinct_climates_up_to_six(
    spark, tmp_path, temperatures, groups
):
    constants = {"humidity": 50, "wind_kph": 5.0, "precip_mm": 0.1}
    raw_rows = [
        make_raw_row(name=str(n), temp_c=float(n % temperatures), **constants)
        for n in range(30)
    ]
    places_df = learning.climate_groups(
        spark, write_dataset(tmp_path, weather_daily=raw_rows)
    )
    assert set(values(places_df, "climate_group")) == set(range(1, groups + 1))


def test_flags_only_injected_sensor_faults(spark, tmp_path):
    weather = generate_weather_rows(places=6, last_day=date(2024, 4, 10), days=20)
    faults = {
        "place 0": lambda row: 12.0,
        "place 1": lambda row: row["temp_c"] + 20 * row["time"].endswith("09:00"),
        "place 2": lambda row: row["temp_c"] + 0.7 * int(row["time"][-5:-3]),
    }
    for row in weather:
        if row["name"] in faults and row["time"] >= "2024-04-10":
            row["temp_c"] = faults[row["name"]](row)

    scores_df = learning.sensor_fault_scores(
        spark, write_dataset(tmp_path, weather_daily=weather)
    )
    assert scores_df.count() == 6 * 20
    assert values(
        scores_df.dropna(subset="suspect_symptom"), "name", "dt", "suspect_symptom"
    ) == [
        ("place 0", date(2024, 4, 10), "stuck"),
        ("place 1", date(2024, 4, 10), "spike"),
        ("place 2", date(2024, 4, 10), "drift"),
    ]


def test_detects_faults_on_partial_days_at_midnight_and_in_snapshots(spark, tmp_path):
    weather = generate_weather_rows(places=6, last_day=date(2024, 4, 10), days=20)
    for row in weather:
        row["temp_c"] += 25 * (
            (row["name"], row["time"]) == ("place 0", "2024-04-05 23:00")
        )
    stuck_rows = [
        make_raw_row(f"2024-04-10 {hour}:00", name="brief") for hour in range(11)
    ]
    snapshots = [
        row
        | {
            "id": snapshot_id,
            "location_name": row["name"],
            "temperature_c": row["temp_c"],
        }
        | {"last_updated": datetime.fromisoformat(row["time"]), "localtime": None}
        | {
            "last_updated_epoch": int(
                datetime.fromisoformat(row["time"] + "Z").timestamp()
            )
        }
        for snapshot_id, row in enumerate(weather)
    ]
    raw_rows = [*weather, *stuck_rows, make_raw_row(name="lone")]
    scores_df = learning.sensor_fault_scores(
        spark, write_dataset(tmp_path, weather_daily=raw_rows, weather_data=snapshots)
    )
    flagged_df = scores_df.dropna(subset="suspect_symptom")
    assert values(flagged_df, "feed", "name", "dt", "suspect_symptom") == [
        ("current", "place 0", date(2024, 4, 5), "spike"),
        ("history", "brief", date(2024, 4, 10), "stuck"),
        ("history", "place 0", date(2024, 4, 5), "spike"),
    ]
    assert values(scores_df.where("name = 'lone'"), "readings", "fault_score") == [
        (1, None)
    ]
