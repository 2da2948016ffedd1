"""Vaccination feed analytics on Spark: load supplier feed files, type and
validate records, resolve competing event versions, publish a fact table,
dimensions and daily summaries, and check data quality at every layer."""
