"""Linking records of the same person across missing or mistyped NHS numbers.

Records are linked when they share an event id, a usable NHS number (ten
digits, not the all-zero placeholder) or a full demographic key (forename,
surname, birth date, postcode). Clusters are the connected components of
these links.

The links are never expanded into pairs: each event id is a node, numbered
1..N in id order, and each shared key joins all nodes that hold it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immunis.functions import patterns as PT
from immunis.operators.components import connected_components
from immunis.operators.keys import with_dense_id
from immunis.operators.records import VALID

PLACEHOLDER_NHS = "0000000000"
_SEP = "\u0001"


def link_keys(validated: DataFrame) -> DataFrame:
    """Membership of event ids in shared keys: (unique_id, key), distinct."""
    valid = validated.filter(F.col("validation_status") == VALID)
    nhs = F.col("nhs_number")
    usable_nhs = PT.matches(nhs, PT.NHS) & (nhs != PLACEHOLDER_NHS)
    fore = F.upper(F.trim(F.col("person_forename")))
    sur = F.upper(F.trim(F.col("person_surname")))
    dob = F.col("person_dob").cast("string")
    postcode = F.regexp_replace(F.upper(F.col("person_postcode")), " ", "")
    demo_ok = (fore != "") & (sur != "") & dob.isNotNull() & (postcode != "")
    by_nhs = valid.filter(usable_nhs).select(
        "unique_id", F.concat(F.lit("n" + _SEP), nhs).alias("key"))
    by_person = valid.filter(demo_ok).select(
        "unique_id", F.concat_ws(_SEP, F.lit("d"), fore, sur, dob, postcode).alias("key"))
    return by_nhs.unionByName(by_person).distinct()


def record_linkage(validated: DataFrame) -> DataFrame:
    """One row per event id of a valid record: its cluster's least id and size.

    Event ids are numbered 1..N in code-point order first, so the least
    number of a cluster is its least id.
    """
    valid = (
        validated.filter(F.col("validation_status") == VALID)
        .select("unique_id", "nhs_number", "person_forename", "person_surname", "person_dob",
                "person_postcode", "validation_status")
        .checkpoint(eager=True)
    )
    ids = valid.select("unique_id").filter(F.col("unique_id").isNotNull()).distinct()
    numbered = with_dense_id(ids, [F.col("unique_id").asc()], "node")
    members = link_keys(valid).join(numbered, "unique_id").select("node", "key")
    labels = connected_components(numbered.select("node"), members)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    names = numbered.select(F.col("node").alias("label"), F.col("unique_id").alias("cluster_id"))
    return (
        labels.join(sizes, "label")
        .join(names, "label")
        .join(numbered, "node")
        .select("unique_id", "cluster_id", "cluster_size")
    )


def _segments(name: Column, length: Column, edits: int) -> list[tuple[Column, Column]]:
    """Start (from 1) and length of the ``edits + 1`` parts that names of this length are cut into."""
    parts = edits + 1
    short = F.floor(length / parts).cast("int")
    longer = length - short * parts  # so many of the last parts have one character more
    return [(F.lit(1) + short * i + F.greatest(longer - parts + i, F.lit(0)), short + (i >= parts - longer).cast("int"))
            for i in range(parts)]


def _similar_names(names: DataFrame, edits: int) -> DataFrame:
    """Pairs of different names with one birth date and at most ``edits`` edits between them.

    Cut one name into ``edits + 1`` parts: so few edits leave at least one part as it
    is, moved by no more than the edits before and after it. So a name is looked up only
    under the parts that it can share with others, not compared with all of its birth date.
    """
    size = F.length("name")
    held = names.select("person_dob", "name", F.posexplode(F.array(*[
        F.substring(F.col("name"), start, length) for start, length in _segments(F.col("name"), size, edits)
    ])).alias("part", "piece"), size.alias("length"))
    lookups = []
    for shorter in range(edits + 1):  # the other name has so many characters less
        for part, (start, length) in enumerate(_segments(F.col("name"), size - shorter, edits)):
            for moved in range(max(-part, shorter - (edits - part)), min(part, shorter + edits - part) + 1):
                inside = (start + moved >= 1) & (start + moved + length - 1 <= size) & (size >= shorter)
                lookups.append(F.when(inside, F.struct(
                    F.lit(part).alias("part"), F.substring(F.col("name"), start + moved, length).alias("piece"),
                    (size - shorter).alias("length"))))
    asked = names.select("person_dob", F.col("name").alias("other"), F.inline(F.array_compact(F.array(*lookups))))
    distance = F.levenshtein("name", "other", edits)
    return (
        asked.join(held, ["person_dob", "part", "piece", "length"])
        .filter(F.col("name") != F.col("other"))
        .select("person_dob", F.least("name", "other").alias("one"), F.greatest("name", "other").alias("other"),
                distance.alias("name_distance"))
        .filter("name_distance >= 0").distinct()
    )


def patient_fuzzy_matches(patients: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs of NHS numbers with one birth date and names that differ by at most ``max_distance`` typing errors.

    Equal names are compared once, however many patients bear them.
    """
    nhs = F.col("nhs_number")
    name = F.concat_ws(" ", *[F.upper(F.trim(c)) for c in ("person_forename", "person_surname")])
    people = (
        patients.filter(PT.matches(nhs, PT.NHS) & (nhs != PLACEHOLDER_NHS) & F.col("person_dob").isNotNull()
                        & F.col("person_forename").isNotNull() & F.col("person_surname").isNotNull())
        .select("nhs_number", "person_dob", name.alias("name")).distinct()
    )
    names = people.select("person_dob", "name").distinct()
    alike = _similar_names(names, max_distance).unionByName(
        names.select("person_dob", F.col("name").alias("one"), F.col("name").alias("other"), F.lit(0).alias("name_distance")))
    first = people.toDF("nhs_one", "person_dob", "one")
    second = people.toDF("nhs_other", "person_dob", "other")
    ordered = F.col("nhs_one") < F.col("nhs_other")
    return (
        alike.join(first, ["person_dob", "one"]).join(second, ["person_dob", "other"])
        .filter(ordered | ((F.col("one") != F.col("other")) & (F.col("nhs_one") != F.col("nhs_other"))))
        .select(F.least("nhs_one", "nhs_other").alias("nhs_number_a"), F.greatest("nhs_one", "nhs_other").alias("nhs_number_b"),
                "person_dob", F.when(ordered, F.col("one")).otherwise(F.col("other")).alias("name_a"),
                F.when(ordered, F.col("other")).otherwise(F.col("one")).alias("name_b"), "name_distance")
    )
