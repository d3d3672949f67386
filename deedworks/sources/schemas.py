"""Explicit input schemas. Types are never inferred, so house numbers always stay strings."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SALES = _build_schema(
    transaction_id=STRING,
    price=LONG,
    date_of_transfer=TIMESTAMP,
    postcode=STRING,
    property_type=STRING,
    old_new=STRING,
    duration=STRING,
    paon=STRING,
    saon=STRING,
    street=STRING,
    locality=STRING,
    town_city=STRING,
    district=STRING,
    county=STRING,
    ppd_category_type=STRING,
    record_status_monthly_file_only=STRING,
)
SALES_COLUMNS = tuple(SALES.fieldNames())

CHANGES = StructType([*SALES.fields, StructField("release_date", DATE)])

CERTIFICATES = _build_schema(
    certificate_id=LONG,
    uprn=LONG,
    address1=STRING,
    address2=STRING,
    address3=STRING,
    postcode=STRING,
    post_town=STRING,
    inspection_date=DATE,
    property_type=STRING,
    built_form=STRING,
    construction_age_band=STRING,
    current_energy_rating=STRING,
    potential_energy_rating=STRING,
    current_energy_efficiency=INT,
    potential_energy_efficiency=INT,
    energy_consumption_current=INT,
    co2_emissions_current=DOUBLE,
    heating_cost_current=INT,
    lighting_cost_current=INT,
    total_floor_area=DOUBLE,
    number_habitable_rooms=INT,
    number_heated_rooms=INT,
    floor_height=DOUBLE,
    floor_level=STRING,
    mains_gas_flag=STRING,
    main_fuel=STRING,
    glazed_type=STRING,
    walls_energy_eff=STRING,
    roof_energy_eff=STRING,
)

# Required columns for each input; extra columns are allowed.
INPUTS = {
    "price_paid": SALES,
    "price_paid_changes": CHANGES,
    "price_paid_lines": _build_schema(line_id=LONG, file_name=STRING, line_text=STRING),
    "postcode_directory": _build_schema(
        pcds=STRING, pcd=STRING, rgn=STRING, oseast1m=INT, osnrth1m=INT
    ),
    "energy_certificates": CERTIFICATES,
    "region_names": _build_schema(rgn20cd=STRING, rgn20nm=STRING),
    "policy_rates": _build_schema(date_changed=STRING, rate=DOUBLE),
    "inflation_rates": _build_schema(month_text=STRING, rate=DOUBLE),
    "grid_squares": _build_schema(tile_name=STRING, wkt=STRING),
    "calendar_events": _build_schema(label=STRING, start_date=DATE, end_date=DATE),
    "boroughs": _build_schema(borough=STRING),
    "amenities": _build_schema(
        amenity_id=LONG, kind=STRING, easting=INT, northing=INT, rating=INT
    ),
}
# Only one report needs the postcode directory's district codes, so the others don't require them.
DISTRICT_CODES = _build_schema(pcds=STRING, laua=STRING)
