"""Fuzz history parsing with synthetic corrupted bodies against a pure Python reference parser."""

import copy
import json
import random
from datetime import date

from skyledger.schemas import HISTORY_RESPONSES, HOUR, INTEGER, LOCATION, NUMBER
from skyledger.sources.history import check_history, explode_hours
from tests.builders import make_df, make_history_body, hour, make_response, values

FUZZ_VALUES = [
    None,
    True,
    0,
    -3,
    2.5,
    1e30,
    2**63,
    "",
    "7",
    [],
    [None],
    [{}],
    [[1]],
    {},
    {"a": 1},
]


def find_containers(value) -> list:
    if not isinstance(value, dict | list) or not value:
        return []
    children = value.values() if isinstance(value, dict) else value
    return [
        value,
        *(container for child in children for container in find_containers(child)),
    ]


def generate_corrupted_body(rng: random.Random) -> str:
    document = json.loads(make_history_body(hour(), hour(temp_c=-0.25, humidity=5)))
    document["forecast"]["forecastday"].append({"hour": [hour()]})
    for _ in range(rng.randrange(3)):
        parent = rng.choice(find_containers(document))
        key = rng.choice(
            list(parent) if isinstance(parent, dict) else range(len(parent))
        )
        parent[key] = copy.deepcopy(rng.choice(FUZZ_VALUES))
    text = json.dumps(document)
    offset = rng.randrange(len(text) + 1)
    with_extra_char = text[:offset] + rng.choice('{}[],:"\\ 0.e\n') + text[offset:]
    return rng.choice(
        [
            text,
            text,
            text,
            text[:offset],
            text[:offset] + text[offset + 1 :],
            with_extra_char,
        ]
    )


def has_type_mismatch(record: dict, schema) -> bool:
    validators = {
        INTEGER: lambda value: type(value) is int and -(2**63) <= value < 2**63,
        NUMBER: lambda value: type(value) in (int, float),
    }
    typed_values = (
        (field.dataType, record.get(field.name))
        for field in schema
        if field.dataType in validators
    )
    return any(
        value is not None and not validators[dtype](value)
        for dtype, value in typed_values
    )


def plain_reading(body: str) -> tuple[str, list[dict]]:
    try:
        document = json.loads(body)
    except ValueError:
        return "malformed", []
    match document:
        case {
            "location": dict(location),
            "forecast": {"forecastday": [{"hour": list(hours)}, *_]},
        }:
            if not all(isinstance(entry, dict) for entry in hours):
                return "no_hours", []
            if has_type_mismatch(location, LOCATION) or any(
                has_type_mismatch(entry, HOUR) for entry in hours
            ):
                return "wrong_type", []
            return "ok", hours
        case {"location": dict()}:
            return "no_hours", []
    return "no_location", []


def test_verdicts_and_values_match_reference_parser(spark):
    rng = random.Random(1)
    bodies = [generate_corrupted_body(rng) for _ in range(5000)]
    responses = [
        make_response(response_id, date(2024, 4, 11), body)
        for response_id, body in enumerate(bodies)
    ]
    validated_df = check_history(make_df(spark, HISTORY_RESPONSES, responses))
    expected = list(enumerate(map(plain_reading, bodies)))

    assert values(validated_df, "response_id", "verdict") == [
        (i, verdict) for i, (verdict, _) in expected
    ]
    hours_df = explode_hours(validated_df, "response_id", "position")
    assert values(hours_df, "response_id", "position", "temp_c", "humidity") == [
        (response_id, position, entry.get("temp_c"), entry.get("humidity"))
        for response_id, (_, hours) in expected
        for position, entry in enumerate(hours)
    ]
