"""Full refresh of the published layers from the raw table.

Each model is written as a table and the next model reads the stored table,
so every layer is computed once and later steps never recompute its lineage.
Checks never gate the build: they read the stored tables afterwards.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immunis.operators import marts as M
from immunis.operators import records as R
from immunis.plans.lake import MODEL_TABLES, read_table, replace_table

EVENTS = "int_vaccinations_deduplicated"
SUMMARY = "mart_vaccination_summary"


#: Every model in build order: its layer, its input (None: the raw table) and how it is made.
_MODELS = {
    "stg_vaccinations": ("staging", None, lambda df, as_of: R.stage(df)),
    "int_vaccinations_parsed": ("intermediate", "stg_vaccinations", lambda df, as_of: R.parse(df)),
    "int_vaccinations_validated": ("intermediate", "int_vaccinations_parsed", lambda df, as_of: R.validate(df)),
    EVENTS: ("intermediate", "int_vaccinations_validated", lambda df, as_of: R.resolve(df)),
    "fct_vaccination_events": ("marts", EVENTS, R.fact),
    "dim_patient": ("marts", EVENTS, M.dim_patient),
    "dim_site": ("marts", EVENTS, M.dim_site),
    "dim_vaccine": ("marts", EVENTS, M.dim_vaccine),
    SUMMARY: ("marts", EVENTS, M.vaccination_summary),
}


def _with_inputs(names: Collection[str]) -> set[str]:
    """These models and all that they are made from."""
    needed = set(names)
    for name, (_, source, _) in reversed(_MODELS.items()):
        if name in needed and source:
            needed.add(source)
    return needed


def build_models(raw: DataFrame, as_of: dt.datetime, wanted: Collection[str] | None = None) -> dict[str, DataFrame]:
    """Write the model tables from ``raw``; return them read back, by name.

    With ``wanted``, only those models are written and returned. Inputs that are
    not wanted themselves are computed on the way; other models are not computed,
    and their tables stay as they are. Resolved events are also written when the
    summary or several models need them, so that versions are resolved once.
    """
    names = set(_MODELS) if wanted is None else set(wanted)
    if SUMMARY in names or sum(_MODELS[n][1] == EVENTS for n in names) > 1:
        names.add(EVENTS)
    needed = _with_inputs(names)
    models: dict[str, DataFrame] = {}
    for name, (layer, source, make) in _MODELS.items():
        if name not in needed:
            continue
        df = make(models[source] if source else raw, as_of)
        models[name] = replace_table(df, layer, name) if name in names else df
    return {name: df for name, df in models.items() if name in names}


def row_counts(tables: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """One row per table: layer, table_name, row_count."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
        for layer, name, df in tables
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def publish(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Create the layers if absent and replace all nine model tables.

    Returns one row per written table with its row count. Re-running on the
    same input replaces the tables and gives the same counts.
    """
    build_models(raw, as_of)
    return published_counts(raw.sparkSession)


def published_counts(spark) -> DataFrame:
    """Row counts of the nine published tables as they are stored now."""
    return row_counts([(layer, name, read_table(spark, layer, name)) for layer, name in MODEL_TABLES])
