"""Schemas for the warehouse's input and raw tables."""

from collections.abc import Mapping

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
NUMBER = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

# Metadata key for a string column's maximum length, in characters.
MAX_LENGTH = "max_length"


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def build_nested_schema(leaf_types: Mapping[tuple[str, ...], DataType]) -> StructType:
    """Build a nested schema from a mapping of leaf field paths to data types."""
    children: dict[str, dict[tuple[str, ...], DataType]] = {}
    for path, data_type in leaf_types.items():
        children.setdefault(path[0], {})[path[1:]] = data_type
    return columns(
        **{
            key: subtree.get(()) or build_nested_schema(subtree)
            for key, subtree in children.items()
        }
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas in order."""
    return StructType([field for schema in schemas for field in schema])


# Natural key of a place. Country and region are excluded because they change over time.
PLACE = ("name", "lat", "lon", "tz_id")
SNAPSHOT_PLACE = ("location_name", "lat", "lon", "tz_id")

POLLUTANTS = ("co", "no2", "o3", "so2", "pm2_5", "pm10")

# The API's location and hourly history fields, in raw table column order.
LOCATION = columns(
    name=TEXT,
    region=TEXT,
    country=TEXT,
    lat=NUMBER,
    lon=NUMBER,
    tz_id=TEXT,
    localtime_epoch=INTEGER,
    localtime=TEXT,
)
HOUR = columns(
    time=TEXT,
    temp_c=NUMBER,
    temp_f=NUMBER,
    condition_text=TEXT,
    condition_icon=TEXT,
    wind_mph=NUMBER,
    wind_kph=NUMBER,
    wind_degree=INTEGER,
    wind_dir=TEXT,
    pressure_mb=NUMBER,
    pressure_in=NUMBER,
    precip_mm=NUMBER,
    precip_in=NUMBER,
    snow_cm=NUMBER,
    humidity=INTEGER,
    cloud=INTEGER,
    feelslike_c=NUMBER,
    feelslike_f=NUMBER,
    windchill_c=NUMBER,
    windchill_f=NUMBER,
    heatindex_c=NUMBER,
    heatindex_f=NUMBER,
    dewpoint_c=NUMBER,
    dewpoint_f=NUMBER,
    will_it_rain=INTEGER,
    chance_of_rain=INTEGER,
    will_it_snow=INTEGER,
    chance_of_snow=INTEGER,
    vis_km=NUMBER,
    vis_miles=NUMBER,
    gust_mph=NUMBER,
    gust_kph=NUMBER,
    uv=NUMBER,
)
RAW_HOURS = concat_schemas(LOCATION, HOUR)
# The raw columns plus the additional hourly fields that the API is known to return.
EXTENDED_HOURS = concat_schemas(
    RAW_HOURS,
    columns(
        time_epoch=INTEGER,
        is_day=INTEGER,
        condition_code=INTEGER,
        solar_direct=NUMBER,
        solar_diffuse=NUMBER,
        flags=ArrayType(TEXT),
    ),
)
MEASUREMENTS = tuple(name for name in HOUR.names if name != "time")

# Fields stored per poll of current conditions and air quality, in snapshot table column order.
CONDITIONS = columns(
    location_name=TEXT,
    country=TEXT,
    lat=NUMBER,
    lon=NUMBER,
    tz_id=TEXT,
    localtime_epoch=INTEGER,
    localtime=TIMESTAMP_NTZ,
    temperature_c=NUMBER,
    temperature_f=NUMBER,
    condition_text=TEXT,
    condition_code=INTEGER,
    wind_mph=NUMBER,
    wind_kph=NUMBER,
    wind_degree=INTEGER,
    wind_dir=TEXT,
    pressure_mb=NUMBER,
    precip_mm=NUMBER,
    humidity=INTEGER,
    cloud=INTEGER,
    feelslike_c=NUMBER,
    feelslike_f=NUMBER,
    windchill_c=NUMBER,
    windchill_f=NUMBER,
    heatindex_c=NUMBER,
    heatindex_f=NUMBER,
    dewpoint_c=NUMBER,
    dewpoint_f=NUMBER,
    vis_km=NUMBER,
    vis_miles=NUMBER,
    uv=NUMBER,
    gust_mph=NUMBER,
    gust_kph=NUMBER,
    last_updated_epoch=INTEGER,
    last_updated=TIMESTAMP_NTZ,
    co=NUMBER,
    no2=NUMBER,
    o3=NUMBER,
    so2=NUMBER,
    pm2_5=NUMBER,
    pm10=NUMBER,
    us_epa_index=INTEGER,
    gb_defra_index=INTEGER,
)
SNAPSHOTS = concat_schemas(columns(id=INTEGER), CONDITIONS)

# Maximum length, in characters, of each string column in the snapshot table.
SNAPSHOT_TEXT_LIMITS = {
    "location_name": 255,
    "country": 255,
    "tz_id": 255,
    "condition_text": 255,
    "wind_dir": 50,
}
DECLARED_SNAPSHOTS = StructType(
    [
        (
            StructField(
                field.name,
                TEXT,
                metadata={MAX_LENGTH: SNAPSHOT_TEXT_LIMITS[field.name]},
            )
            if field.name in SNAPSHOT_TEXT_LIMITS
            else field
        )
        for field in SNAPSHOTS
    ]
)

WATCH_LIST = columns(
    location_id=INTEGER, q=TEXT, active=BOOLEAN, polled=BOOLEAN, aqi=BOOLEAN
)
HISTORY_RESPONSES = columns(
    response_id=INTEGER,
    location_id=INTEGER,
    dt=DATE,
    fetched_at=TIMESTAMP_NTZ,
    http_status=INTEGER,
    body=TEXT,
)
POLLS = columns(
    poll_id=INTEGER,
    location_id=INTEGER,
    polled_at=TIMESTAMP_NTZ,
    landed_at=TIMESTAMP_NTZ,
    http_status=INTEGER,
    body=TEXT,
)
CSV_DELIVERIES = columns(
    file_id=INTEGER,
    folder=TEXT,
    file_name=TEXT,
    delivered_at=TIMESTAMP_NTZ,
    content=TEXT,
)
