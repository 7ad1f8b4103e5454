"""Schemas of the four source trip file layouts, and the canonical columns they share."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from farelake.functions.names import quote_identifier

# Object key of the zone lookup within a bucket.
ZONE_LOOKUP_KEY = "raw/taxi-zones/taxi_zone_lookup.csv"

PICKUP = "pickup_datetime"
DROPOFF = "dropoff_datetime"
ROUTE = ["pulocationid", "dolocationid"]

# Trips have no id, so these four columns serve as the composite key for deduplication.
TRIP_KEY = [PICKUP, DROPOFF, *ROUTE]

MEASURES = [
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "tip_amount",
    "total_amount",
]
FARE_COMPONENTS = [
    "fare_amount",
    "extra",
    "tip_amount",
    "tolls_amount",
    "congestion_surcharge",
]
CANONICAL_COLUMNS = [*TRIP_KEY, "vendorid", *MEASURES]


def _meter_columns(pickup_column: str, dropoff_column: str) -> dict[str, str]:
    return {
        "source_path": "string",
        "vendorid": "bigint",
        pickup_column: "timestamp_ntz",
        dropoff_column: "timestamp_ntz",
        "passenger_count": "double",
        "trip_distance": "double",
        "ratecodeid": "bigint",
        "store_and_fwd_flag": "string",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "payment_type": "bigint",
        **dict.fromkeys(FARE_COMPONENTS, "double"),
        "total_amount": "double",
    }


# Target schema for all layouts: the metered trip columns, with unprefixed timestamp names.
NORMALISED_COLUMNS = _meter_columns(PICKUP, DROPOFF)


def to_schema_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark's readers."""
    return ", ".join(
        f"{quote_identifier(name)} {dtype}" for name, dtype in columns.items()
    )


TRIP_KEY_SCHEMA = to_schema_ddl({name: NORMALISED_COLUMNS[name] for name in TRIP_KEY})


@dataclass(frozen=True, eq=False)
class TripLayout:
    """The schema, table name and raw directory for one type of trip file."""

    table: str
    vehicle_type: str
    columns: Mapping[str, str]
    pickup: str = PICKUP
    dropoff: str = DROPOFF

    @property
    def schema(self) -> str:
        """The DDL schema string for Spark's readers."""
        return to_schema_ddl(self.columns)

    @property
    def key(self) -> list[str]:
        """The trip key, using this layout's source column names."""
        return [self.pickup, self.dropoff, *ROUTE]


YELLOW = TripLayout(
    table="yellow_trips",
    vehicle_type="yellow-trip-data",
    columns=_meter_columns("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
)
GREEN = TripLayout(
    table="green_trips",
    vehicle_type="green-trip-data",
    columns={
        **_meter_columns("lpep_pickup_datetime", "lpep_dropoff_datetime"),
        "ehail_fee": "double",
        "trip_type": "bigint",
    },
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
)
FOR_HIRE = TripLayout(
    table="fhv_trips",
    vehicle_type="fhv-trip-data",
    columns={
        "source_path": "string",
        "dispatching_base_num": "string",
        PICKUP: "timestamp_ntz",
        DROPOFF: "timestamp_ntz",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "sr_flag": "bigint",
        "affiliated_base_number": "string",
    },
)
RIDE_APP = TripLayout(
    table="fhvhv_trips",
    vehicle_type="fhvhv-trip-data",
    columns={
        "source_path": "string",
        "license_num": "string",
        "dispatching_base_num": "string",
        "request_datetime": "timestamp_ntz",
        PICKUP: "timestamp_ntz",
        DROPOFF: "timestamp_ntz",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "trip_miles": "double",
        "base_passenger_fare": "double",
        "tips": "double",
        "driver_pay": "double",
        "shared_request_flag": "string",
    },
)

METERED = (YELLOW, GREEN)
ALL_LAYOUTS = (YELLOW, GREEN, FOR_HIRE, RIDE_APP)


def columns_for_vehicle_type(vehicle_type: str) -> dict[str, str]:
    """Return the columns to read from a vehicle type's raw directory.

    Includes the type's own layout plus any columns from other layouts that normalisation uses, so
    a file stored under the wrong or an unknown type keeps its timestamps and measures.
    """
    layout_columns = next(
        (
            layout.columns
            for layout in ALL_LAYOUTS
            if layout.vehicle_type == vehicle_type
        ),
        {},
    )
    timestamp_columns = {
        name: "timestamp_ntz"
        for layout in ALL_LAYOUTS
        for name in (layout.pickup, layout.dropoff)
    }
    return {**layout_columns, **NORMALISED_COLUMNS, **timestamp_columns}
