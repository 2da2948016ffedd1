"""The vaccination feed record: field list, staged names and table schemas.

One field table drives every layer: the raw table keeps the upper-case spec
names as strings, staging lower-cases them and marks the seven fields that are
typed later with a ``_raw`` suffix, and parsing gives those seven their types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 34 record fields of the v5 feed specification, in spec order, each with
# its level: M = Mandatory, R = Required, O = Optional.
FEED_FIELDS: tuple[tuple[str, str], ...] = (
    ("NHS_NUMBER", "R"),
    ("PERSON_FORENAME", "M"),
    ("PERSON_SURNAME", "M"),
    ("PERSON_DOB", "M"),
    ("PERSON_GENDER_CODE", "M"),
    ("PERSON_POSTCODE", "M"),
    ("DATE_AND_TIME", "M"),
    ("SITE_CODE", "M"),
    ("SITE_CODE_TYPE_URI", "M"),
    ("UNIQUE_ID", "M"),
    ("UNIQUE_ID_URI", "M"),
    ("ACTION_FLAG", "M"),
    ("PERFORMING_PROFESSIONAL_FORENAME", "O"),
    ("PERFORMING_PROFESSIONAL_SURNAME", "O"),
    ("RECORDED_DATE", "M"),
    ("PRIMARY_SOURCE", "M"),
    ("VACCINATION_PROCEDURE_CODE", "M"),
    ("VACCINATION_PROCEDURE_TERM", "R"),
    ("DOSE_SEQUENCE", "R"),
    ("VACCINE_PRODUCT_CODE", "R"),
    ("VACCINE_PRODUCT_TERM", "R"),
    ("VACCINE_MANUFACTURER", "R"),
    ("BATCH_NUMBER", "R"),
    ("EXPIRY_DATE", "R"),
    ("SITE_OF_VACCINATION_CODE", "R"),
    ("SITE_OF_VACCINATION_TERM", "R"),
    ("ROUTE_OF_VACCINATION_CODE", "R"),
    ("ROUTE_OF_VACCINATION_TERM", "R"),
    ("DOSE_AMOUNT", "R"),
    ("DOSE_UNIT_CODE", "R"),
    ("DOSE_UNIT_TERM", "R"),
    ("INDICATION_CODE", "R"),
    ("LOCATION_CODE", "M"),
    ("LOCATION_CODE_TYPE_URI", "M"),
)

FIELD_NAMES: tuple[str, ...] = tuple(name for name, _ in FEED_FIELDS)

# Fields whose staged name carries the _raw suffix because parsing types them.
TYPED_LATER = frozenset(
    {"PERSON_DOB", "DATE_AND_TIME", "RECORDED_DATE", "PRIMARY_SOURCE",
     "DOSE_SEQUENCE", "EXPIRY_DATE", "DOSE_AMOUNT"}
)

# The organisation-code URI that site code types are expected to start with.
ODS_URI = "https://fhir.nhs.uk/Id/ods-organization-code"

# Lineage columns that every record layer carries in front of the fields.
LINEAGE = ("_source_file", "_loaded_at", "_line_no")


def staged_name(field: str) -> str:
    """Staged column name of a spec field: lower case, ``_raw`` when typed later."""
    return field.lower() + ("_raw" if field in TYPED_LATER else "")


STAGED_NAMES: tuple[str, ...] = tuple(staged_name(f) for f in FIELD_NAMES)

# Parsed column name and Spark type of each field; unlisted fields stay strings.
PARSED_TYPES: dict[str, tuple[str, T.DataType]] = {
    "PERSON_DOB": ("person_dob", T.DateType()),
    "DATE_AND_TIME": ("vaccination_datetime", T.TimestampNTZType()),
    "RECORDED_DATE": ("recorded_date", T.DateType()),
    "PRIMARY_SOURCE": ("primary_source", T.BooleanType()),
    "DOSE_SEQUENCE": ("dose_sequence", T.IntegerType()),
    "EXPIRY_DATE": ("expiry_date", T.DateType()),
    "DOSE_AMOUNT": ("dose_amount", T.DoubleType()),
}


def parsed_name(field: str) -> str:
    """Parsed column name of a spec field."""
    return PARSED_TYPES[field][0] if field in PARSED_TYPES else field.lower()


PARSED_NAMES: tuple[str, ...] = tuple(parsed_name(f) for f in FIELD_NAMES)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("_source_file", T.StringType()),
        T.StructField("_loaded_at", T.TimestampNTZType()),
        T.StructField("_line_no", T.LongType()),
    ]
    + [T.StructField(f, T.StringType()) for f in FIELD_NAMES]
)

# Fact columns, in published order: the event id first, the other fields
# (without UNIQUE_ID), then the validity stamp and the load time.
FACT_FIELD_NAMES: tuple[str, ...] = tuple(
    parsed_name(f) for f in FIELD_NAMES if f != "UNIQUE_ID"
)
