"""Offence flags, the cannabis relabel and arrest-by-offence indicators as DataFrame transforms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rules import ARREST_INDICATORS, DEFAULT_RULES, FLAG_COLUMNS, OffenceRules, flag_values, relabelled_type


def add_offence_flags(df: DataFrame, rules: OffenceRules = DEFAULT_RULES) -> DataFrame:
    """Add the fifteen 0/1 flags and relabel simple cannabis in ``primary_type``.

    All rules read the stored ``primary_type``; the relabel is applied in the same projection, so
    no rule ever sees the rewritten value.
    """
    flags = flag_values(F.col("primary_type"), F.col("description"), F.col("domestic"), rules)
    flags["primary_type"] = relabelled_type(F.col("primary_type"), F.col("description"), rules)
    return df.withColumns(flags)


def add_arrest_indicators(df: DataFrame) -> DataFrame:
    """``is_arrest`` (arrest true as 1, false or null as 0) and the seven ``is_arrest * flag`` columns."""
    is_arrest = F.when(F.col("arrest"), F.lit(1)).otherwise(F.lit(0))
    out = df.withColumn("is_arrest", is_arrest)
    return out.withColumns({name: F.col("is_arrest") * F.col(flag) for name, flag in ARREST_INDICATORS})


def offense_flags(current: DataFrame, rules: OffenceRules = DEFAULT_RULES) -> DataFrame:
    """Per incident: ``incident_id``, relabelled ``primary_type`` and the fifteen flags."""
    return add_offence_flags(current, rules).select("incident_id", "primary_type", *FLAG_COLUMNS)


def cannabis_relabel(current: DataFrame, rules: OffenceRules = DEFAULT_RULES) -> DataFrame:
    """Per incident: ``incident_id``, relabelled ``primary_type`` and ``simple_cannabis``."""
    return add_offence_flags(current, rules).select("incident_id", "primary_type", "simple_cannabis")


def arrest_indicators(current: DataFrame, rules: OffenceRules = DEFAULT_RULES) -> DataFrame:
    """Per incident: ``incident_id``, ``is_arrest`` and the seven arrest-by-offence indicators."""
    cols = ["is_arrest"] + [name for name, _ in ARREST_INDICATORS]
    return add_arrest_indicators(add_offence_flags(current, rules)).select("incident_id", *cols)
