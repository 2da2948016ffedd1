"""Seeded synthetic feed records, generated by Spark and independent of partitioning.

Every value of record ``i`` is drawn from hashes of ``(seed, i, purpose)``,
so the same ``n`` and ``seed`` give the same records however the ids are
partitioned or ordered. Records are valid by the feed specification: each
has a fresh event id, a correct NHS check digit and the spec formats.

The pools and the vaccine catalogue below are illustrative values made up
for generated data, not a clinical reference.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immunis import schema as S

# Names are put together from syllables, and postcodes from letters and digits.
SYLLABLES = ("ba", "dor", "el", "fen", "gri", "ho", "is", "kel", "lum", "mar", "no", "pra", "ris", "ta", "ven", "wil")
POSTCODE_LETTERS = tuple("ABDEFGHJLNPQRSTUWXYZ")
SITE_COUNT = 40


@dataclass(frozen=True)
class Vaccine:
    """What a type of vaccination is called, who makes it, and how it is given."""

    name: str
    makers: tuple[str, ...]
    millilitres: str
    doses: int
    route: str = "Intramuscular"


# Invented makers and amounts; codes are numbered in this order.
CATALOGUE = {
    "Flu": Vaccine("Influenza vaccination", ("Lindqvist", "Tamar Vale", "Oryx"), "0.25", 1),
    "HPV": Vaccine("Human papillomavirus vaccination", ("Tamar Vale",), "0.6", 2),
    "PNEUMO": Vaccine("Pneumococcal vaccination", ("Oryx", "Brightwater"), "0.4", 1),
    "ROTA": Vaccine("Rotavirus vaccination", ("Brightwater",), "1.5", 2, "Oral"),
    "SHINGLES": Vaccine("Shingles vaccination", ("Lindqvist", "Oryx"), "0.55", 2, "Subcutaneous"),
}
BODY_SITES = ("Left arm", "Right arm")
DOSE_WEIGHTS = ((1, 50), (2, 30), (3, 20))
ACTION_WEIGHTS = (("new", 85), ("update", 10), ("delete", 5))
UNIT = ("7000001", "millilitre")
ODS_URI = S.ODS_URI
ID_URI = "https://example.org/immunis/vaccination-id"


def _u(seed: int, purpose: str) -> Column:
    """A uniform draw in [0, 1) from (seed, id, purpose)."""
    h = F.xxhash64(F.lit(seed), F.col("id"), F.lit(purpose))
    return F.pmod(h, F.lit(1_000_000_007)).cast("double") / F.lit(1_000_000_007.0)


def _pick(values: tuple | list, draw: Column) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.floor(draw * len(values)) + 1).cast("int"))


def _weighted(pairs, draw: Column) -> Column:
    total = sum(w for _, w in pairs)
    expr, edge = None, 0
    for value, weight in pairs:
        edge += weight
        test = draw < F.lit(edge / total)
        expr = F.when(test, F.lit(value)) if expr is None else expr.when(test, F.lit(value))
    return expr.otherwise(F.lit(pairs[-1][0]))


def _nhs_number(seed: int) -> Column:
    """Nine random digits (no leading zero) plus a valid check digit."""
    digits = [(F.floor(_u(seed, f"nhs{i}") * (9 if i == 0 else 10)) + (1 if i == 0 else 0)).cast("int")
              for i in range(9)]
    total = sum(d * (10 - i) for i, d in enumerate(digits))
    check = F.lit(11) - F.pmod(total, F.lit(11))
    # A stem whose digit would be 10 is unusable; bumping the ninth digit by
    # one moves the weighted sum by 2 and makes it usable.
    bumped = F.when(check == 10, F.pmod(digits[8] + 1, F.lit(10))).otherwise(digits[8])
    total2 = sum(d * (10 - i) for i, d in enumerate(digits[:8])) + bumped * 2
    check2 = F.lit(11) - F.pmod(total2, F.lit(11))
    check2 = F.when(check2 == 11, F.lit(0)).otherwise(check2)
    return F.concat(*[d.cast("string") for d in digits[:8]], bumped.cast("string"), check2.cast("string"))


def synthetic_records(ids: DataFrame, seed: int, as_of: dt.datetime,
                      types: tuple[str, ...] = tuple(CATALOGUE)) -> DataFrame:
    """Valid feed records, one per ``id`` of ``ids``, as raw-table string fields."""
    kinds = []
    for t in types:
        vaccine, number = CATALOGUE[t], list(CATALOGUE).index(t) + 1
        kinds.append(F.struct(
            F.lit(t).alias("type"), F.lit(vaccine.name).alias("name"), F.lit(vaccine.doses).alias("doses"),
            F.lit(number).alias("number"), F.array(*map(F.lit, vaccine.makers)).alias("makers"),
            F.lit(vaccine.millilitres).alias("amount"), F.lit(vaccine.route).alias("route"),
        ))
    catalogue = F.array(*kinds)

    def elem(arr: Column, draw: Column) -> Column:
        return F.element_at(arr, (F.floor(draw * F.size(arr)) + 1).cast("int"))

    def code(kind: int, *parts: Column) -> Column:
        """A made-up digit code: the kind of thing, then its numbers."""
        return F.concat(F.lit(str(kind)), *[F.lpad(x.cast("string"), 3, "0") for x in parts])

    def name(purpose: str) -> Column:
        return F.initcap(F.concat(*[_pick(SYLLABLES, _u(seed, f"{purpose}-{x}")) for x in range(3)]))

    def letter(purpose: str) -> Column:
        return _pick(POSTCODE_LETTERS, _u(seed, f"postcode-{purpose}"))

    def digit(purpose: str) -> Column:
        return (F.floor(_u(seed, f"postcode-{purpose}") * 9) + 1).cast("string")

    dose = _weighted(DOSE_WEIGHTS, _u(seed, "dose"))
    given = F.date_sub(F.lit(as_of.date()), (F.floor(_u(seed, "days") * 90) + 1).cast("int"))
    seconds = F.floor(_u(seed, "time") * 86400).cast("int")
    born = F.make_date(
        (F.floor(_u(seed, "year") * 81) + 1940).cast("int"),
        (F.floor(_u(seed, "month") * 12) + 1).cast("int"),
        (F.floor(_u(seed, "day") * 28) + 1).cast("int"),
    )
    uuid_hex = F.concat(
        F.lpad(F.hex(F.xxhash64(F.lit(seed), F.col("id"), F.lit("uuid-a"))), 16, "0"),
        F.lpad(F.hex(F.xxhash64(F.lit(seed), F.col("id"), F.lit("uuid-b"))), 16, "0"),
    )
    uuid = F.lower(F.concat_ws("-", F.substring(uuid_hex, 1, 8), F.substring(uuid_hex, 9, 4),
                               F.substring(uuid_hex, 13, 4), F.substring(uuid_hex, 17, 4),
                               F.substring(uuid_hex, 21, 12)))
    site = F.concat(F.lit("Y"), F.lpad((F.floor(_u(seed, "site") * SITE_COUNT) + 100).cast("string"), 4, "0"))
    base = ids.select(
        "id",
        elem(catalogue, _u(seed, "type")).alias("_t"),
        dose.alias("_dose"),
        given.alias("_given"),
        seconds.alias("_secs"),
        born.alias("_born"),
    )
    kind, course = F.col("_t.number"), F.least(F.col("_dose"), F.col("_t.doses"))
    maker = elem(F.col("_t.makers"), _u(seed, "maker"))
    maker_number = F.array_position("_t.makers", maker)
    body = _pick(BODY_SITES, _u(seed, "body"))
    body_number = F.array_position(F.array(*map(F.lit, BODY_SITES)), body)
    when_given = F.make_timestamp_ntz(
        F.year("_given"), F.month("_given"), F.dayofmonth("_given"),
        (F.col("_secs") / 3600).cast("int"), (F.col("_secs") % 3600 / 60).cast("int"),
        (F.col("_secs") % 60).cast("decimal(16,6)"))
    ymd = F.date_format("_given", "yyyyMMdd")
    values = {
        "NHS_NUMBER": _nhs_number(seed),
        "PERSON_FORENAME": name("forename"),
        "PERSON_SURNAME": name("surname"),
        "PERSON_DOB": F.date_format("_born", "yyyyMMdd"),
        "PERSON_GENDER_CODE": _pick(("1", "2"), _u(seed, "gender")),
        "PERSON_POSTCODE": F.concat(letter("a"), letter("b"), digit("c"), F.lit(" "), digit("d"), letter("e"), letter("f")),
        "DATE_AND_TIME": F.concat(F.date_format(when_given, "yyyyMMdd'T'HHmmss"), F.lit("00")),
        "SITE_CODE": site,
        "SITE_CODE_TYPE_URI": F.lit(ODS_URI),
        "UNIQUE_ID": uuid,
        "UNIQUE_ID_URI": F.lit(ID_URI),
        "ACTION_FLAG": _weighted(ACTION_WEIGHTS, _u(seed, "action")),
        "PERFORMING_PROFESSIONAL_FORENAME": name("staff-forename"),
        "PERFORMING_PROFESSIONAL_SURNAME": name("staff-surname"),
        "RECORDED_DATE": ymd,
        "PRIMARY_SOURCE": F.lit("TRUE"),
        "VACCINATION_PROCEDURE_CODE": code(1, kind, course),
        "VACCINATION_PROCEDURE_TERM": F.concat("_t.name", F.lit(", dose "), course),
        "DOSE_SEQUENCE": F.col("_dose").cast("string"),
        "VACCINE_PRODUCT_CODE": code(2, kind, maker_number),
        "VACCINE_PRODUCT_TERM": F.concat(maker, F.lit(" "), F.lower("_t.type"), F.lit(" vaccine")),
        "VACCINE_MANUFACTURER": maker,
        "BATCH_NUMBER": F.upper(F.substring(F.hex(F.xxhash64(F.lit(seed), F.col("id"), F.lit("batch"))), 1, 8)),
        "EXPIRY_DATE": F.date_format(F.date_add("_given", 365), "yyyyMMdd"),
        "SITE_OF_VACCINATION_CODE": code(3, body_number),
        "SITE_OF_VACCINATION_TERM": body,
        "ROUTE_OF_VACCINATION_CODE": code(4, F.length("_t.route")),
        "ROUTE_OF_VACCINATION_TERM": F.concat("_t.route", F.lit(" route")),
        "DOSE_AMOUNT": F.col("_t.amount"),
        "DOSE_UNIT_CODE": F.lit(UNIT[0]),
        "DOSE_UNIT_TERM": F.lit(UNIT[1]),
        "INDICATION_CODE": code(5, kind),
        "LOCATION_CODE": site,
        "LOCATION_CODE_TYPE_URI": F.lit(ODS_URI),
    }
    return base.select(
        F.col("id").cast("bigint").alias("record_id"),
        F.col("_t.type").alias("vaccine_type"),
        *[values[f].alias(f) for f in S.FIELD_NAMES],
    )


def synthetic_feed(spark: SparkSession, n: int, seed: int, as_of: dt.datetime,
                   types: tuple[str, ...] = tuple(CATALOGUE)) -> DataFrame:
    """``n`` seeded valid records for the given vaccine types."""
    return synthetic_records(spark.range(n), seed, as_of, types)
