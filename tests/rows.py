"""Building small raw-record tables for tests.

All records here are made up for the tests: the names, NHS numbers, codes and
sites are invented and belong to no one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from immunis import schema as S

VALID = {
    "NHS_NUMBER": "9434765919",
    "PERSON_FORENAME": "Ada",
    "PERSON_SURNAME": "Birch",
    "PERSON_DOB": "19800115",
    "PERSON_GENDER_CODE": "2",
    "PERSON_POSTCODE": "AB1 2CD",
    "DATE_AND_TIME": "20240301T10000000",
    "SITE_CODE": "Z1A2B",
    "SITE_CODE_TYPE_URI": S.ODS_URI,
    "UNIQUE_ID": "E1",
    "UNIQUE_ID_URI": "https://example.org/id",
    "ACTION_FLAG": "new",
    "PERFORMING_PROFESSIONAL_FORENAME": "Kit",
    "PERFORMING_PROFESSIONAL_SURNAME": "Marsh",
    "RECORDED_DATE": "20240301",
    "PRIMARY_SOURCE": "TRUE",
    "VACCINATION_PROCEDURE_CODE": "900000000000101",
    "VACCINATION_PROCEDURE_TERM": "Seasonal influenza vaccination",
    "DOSE_SEQUENCE": "1",
    "VACCINE_PRODUCT_CODE": "910000000000101",
    "VACCINE_PRODUCT_TERM": "Influenza vaccine",
    "VACCINE_MANUFACTURER": "Harbour Pharma",
    "BATCH_NUMBER": "AB12CD34",
    "EXPIRY_DATE": "20250301",
    "SITE_OF_VACCINATION_CODE": "940000101",
    "SITE_OF_VACCINATION_TERM": "Left upper arm",
    "ROUTE_OF_VACCINATION_CODE": "920000101",
    "ROUTE_OF_VACCINATION_TERM": "Intramuscular route",
    "DOSE_AMOUNT": "0.5",
    "DOSE_UNIT_CODE": "950000101",
    "DOSE_UNIT_TERM": "millilitre",
    "INDICATION_CODE": "930000101",
    "LOCATION_CODE": "Z1A2B",
    "LOCATION_CODE_TYPE_URI": S.ODS_URI,
}

LOADED = dt.datetime(2024, 3, 2, 2, 0, 0)


def record(line: int = 2, source: str = "Flu_Vaccinations_v5_Z1A2B_20240302T010000.csv",
           loaded_at: dt.datetime = LOADED, **changes) -> tuple:
    """One raw row: a valid record with the given fields changed."""
    values = dict(VALID)
    values.update(changes)
    return (source, loaded_at, line, *[values[f] for f in S.FIELD_NAMES])


def raw(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, S.RAW_SCHEMA)
