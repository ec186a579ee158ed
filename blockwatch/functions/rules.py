"""Rule-based offence classification as data.

Each flag is a 0/1 integer built from a boolean predicate over the stored ``primary_type`` (exact,
case-sensitive), the lower-cased ``description`` and the ``domestic`` flag.  Predicates are native
Spark expressions; a null input makes the predicate null, which ``when(...).otherwise(0)`` turns
into 0.  Callers may pass their own :class:`OffenceRules` to change the vocabularies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offence types whose counts mostly reflect police activity rather than reported victimisation.
ENFORCEMENT_DRIVEN_TYPES = (
    "GAMBLING",
    "CONCEALED CARRY LICENSE VIOLATION",
    "NARCOTICS",
    "WEAPONS VIOLATION",
    "OBSCENITY",
    "PROSTITUTION",
    "INTERFERENCE WITH PUBLIC OFFICER",
    "LIQUOR LAW VIOLATION",
    "OTHER NARCOTIC VIOLATION",
)
# Offence types that count as domestic violence when the incident is flagged domestic.
DOMESTIC_VIOLENCE_TYPES = ("BATTERY", "ASSAULT", "CRIM SEXUAL ASSAULT")
# Substring of the lower-cased description marking domestic battery (it also matches "domestic").
DOMESTIC_DESCRIPTION_TERMS = ("dom",)
# Exact descriptions of simple cannabis possession or small delivery under NARCOTICS.
SIMPLE_CANNABIS_DESCRIPTIONS = ("POSS: CANNABIS 30GMS OR LESS", "MANU/DEL:CANNABIS 10GM OR LESS")
CANNABIS_PARENT_TYPE = "NARCOTICS"
CANNABIS_LABEL = "NARCOTICS-CANNABIS"
# Substrings of the lower-cased description marking a gun incident.
GUN_TERMS = ("gun", "firearm")
# Substrings that, together with a gun term, mark gun possession.
POSSESSION_TERMS = ("unlawful poss", "possession", "register", "report")
# Offence types counted as criminal sexual offences.
SEX_OFFENCE_TYPES = ("CRIM SEXUAL ASSAULT", "CRIMINAL SEXUAL ABUSE", "AGG CRIMINAL SEXUAL ABUSE")
AGG_ASSAULT_TYPE = "ASSAULT"
AGG_ASSAULT_TERM = "agg"
VIOLENT_TYPES = ("ROBBERY", "HOMICIDE")

# The fifteen flag columns, in output order.
FLAG_COLUMNS = (
    "enforcement_driven",
    "domestic_battery",
    "domestic_violence",
    "simple_cannabis",
    "is_gun",
    "gun_possession",
    "crim_sex_offense",
    "is_agg_assault",
    "is_violent",
    "is_burglary",
    "is_homicide",
    "is_theft",
    "is_domestic",
    "is_robbery",
    "violent_gun",
)

# Arrest-by-offence indicators: output column and the flag it multiplies with ``is_arrest``.
ARREST_INDICATORS = (
    ("gun_arrests", "is_gun"),
    ("gun_poss_arrests", "gun_possession"),
    ("robbery_arrests", "is_robbery"),
    ("violent_arrests", "is_violent"),
    ("homicide_arrests", "is_homicide"),
    ("agg_assault_arrests", "is_agg_assault"),
    ("theft_arrests", "is_theft"),
)


@dataclass(frozen=True)
class OffenceRules:
    enforcement_types: tuple[str, ...] = ENFORCEMENT_DRIVEN_TYPES
    domestic_violence_types: tuple[str, ...] = DOMESTIC_VIOLENCE_TYPES
    domestic_terms: tuple[str, ...] = DOMESTIC_DESCRIPTION_TERMS
    cannabis_descriptions: tuple[str, ...] = SIMPLE_CANNABIS_DESCRIPTIONS
    cannabis_parent: str = CANNABIS_PARENT_TYPE
    cannabis_label: str = CANNABIS_LABEL
    gun_terms: tuple[str, ...] = GUN_TERMS
    possession_terms: tuple[str, ...] = POSSESSION_TERMS
    sex_offence_types: tuple[str, ...] = SEX_OFFENCE_TYPES
    agg_assault_type: str = AGG_ASSAULT_TYPE
    agg_assault_term: str = AGG_ASSAULT_TERM
    violent_types: tuple[str, ...] = VIOLENT_TYPES
    burglary_type: str = "BURGLARY"
    homicide_type: str = "HOMICIDE"
    theft_type: str = "THEFT"
    robbery_type: str = "ROBBERY"


DEFAULT_RULES = OffenceRules()


def _has_any(text: Column, terms) -> Column:
    cond = None
    for t in terms:
        c = text.contains(t)
        cond = c if cond is None else (cond | c)
    return cond


def _flag(pred: Column) -> Column:
    return F.when(pred, F.lit(1)).otherwise(F.lit(0))


def flag_columns(
    primary_type: Column, description: Column, domestic: Column, rules: OffenceRules = DEFAULT_RULES
) -> dict[str, Column]:
    """Boolean predicates of every flag, keyed by output column, in terms of the raw inputs.

    Each predicate repeats its dependencies rather than referring to sibling columns, so the whole
    set can be added in one ``withColumns``; common subexpressions are shared by code generation.
    """
    t = primary_type
    d = F.lower(description)
    dom = domestic
    domestic_battery = _has_any(d, rules.domestic_terms)
    is_gun = _has_any(d, rules.gun_terms)
    crim_sex = t.isin(*rules.sex_offence_types)
    agg_assault = (t == F.lit(rules.agg_assault_type)) & d.contains(rules.agg_assault_term)
    violent = t.isin(*rules.violent_types) | crim_sex | agg_assault
    preds = {
        "enforcement_driven": t.isin(*rules.enforcement_types),
        "domestic_battery": domestic_battery,
        "domestic_violence": domestic_battery | (dom & t.isin(*rules.domestic_violence_types)),
        "simple_cannabis": (t == F.lit(rules.cannabis_parent)) & description.isin(*rules.cannabis_descriptions),
        "is_gun": is_gun,
        "gun_possession": is_gun & _has_any(d, rules.possession_terms),
        "crim_sex_offense": crim_sex,
        "is_agg_assault": agg_assault,
        "is_violent": violent,
        "is_burglary": t == F.lit(rules.burglary_type),
        "is_homicide": t == F.lit(rules.homicide_type),
        "is_theft": t == F.lit(rules.theft_type),
        "is_domestic": dom,
        "is_robbery": t == F.lit(rules.robbery_type),
        "violent_gun": violent & is_gun,
    }
    return preds


def flag_values(
    primary_type: Column, description: Column, domestic: Column, rules: OffenceRules = DEFAULT_RULES
) -> dict[str, Column]:
    """0/1 integer flag columns keyed by output name."""
    return {k: _flag(v) for k, v in flag_columns(primary_type, description, domestic, rules).items()}


def relabelled_type(primary_type: Column, description: Column, rules: OffenceRules = DEFAULT_RULES) -> Column:
    """``primary_type`` with simple cannabis relabelled; other values (and null) unchanged."""
    simple = (primary_type == F.lit(rules.cannabis_parent)) & description.isin(*rules.cannabis_descriptions)
    return F.when(simple, F.lit(rules.cannabis_label)).otherwise(primary_type)
