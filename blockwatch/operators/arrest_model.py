"""Arrest likelihood: a logistic model over smoothed arrest shares of offence and place.

Categorical features (offence pair, offence type, kind of place, beat, community) are turned into
smoothed training arrest shares by grouped aggregation over the training rows, which scales with
the data and needs no vocabulary on the driver.  A share is shrunk towards the overall share by
``prior_weight`` pseudo-rows, so rare or unseen categories fall back to the overall share.  The
log-odds of these shares, the domestic flag and the hour of day feed a Spark ML logistic
regression trained on incidents before ``cutoff``; incidents from ``cutoff`` on are scored.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import join_dimension, materialize

CATEGORIES = {
    "pair": ("primary_type", "description"),
    "ptype": ("primary_type",),
    "place": ("location_description",),
    "beat": ("beat",),
    "area": ("community_area",),
}
PRIOR_WEIGHT = 20.0
_EPS = 1e-4


def _label() -> F.Column:
    return F.when(F.col("arrest"), F.lit(1.0)).otherwise(F.lit(0.0))


def _logit(p: F.Column) -> F.Column:
    q = F.least(F.greatest(p, F.lit(_EPS)), F.lit(1.0 - _EPS))
    return F.log(q / (F.lit(1.0) - q))


def _shares(train: DataFrame, overall: float, prior_weight: float) -> dict[str, DataFrame]:
    """The smoothed arrest share of each value, by category."""
    share = (F.sum("__label") + F.lit(prior_weight * overall)) / (F.count(F.lit(1)) + F.lit(prior_weight))
    return {
        name: materialize(train.groupBy(*[F.col(k).alias(f"__k_{k}") for k in keys]).agg(share.alias(f"__s_{name}")), f"arrest-shares-{name}")
        for name, keys in CATEGORIES.items()
    }


def _encode(shares: dict[str, DataFrame], rows: DataFrame, overall: float) -> DataFrame:
    out = rows
    for name, keys in CATEGORIES.items():
        # Null keys are a category of their own (a missing place is informative).
        out = join_dimension(out, shares[name], [out[k].eqNullSafe(F.col(f"__k_{k}")) for k in keys], "left")
        out = out.drop(*[f"__k_{k}" for k in keys]).withColumn(f"f_{name}", _logit(F.coalesce(F.col(f"__s_{name}"), F.lit(overall)))).drop(f"__s_{name}")
    return out


def _features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "f_domestic": F.when(F.col("domestic"), F.lit(1.0)).otherwise(F.lit(0.0)),
            "f_hour": F.hour("date").cast("double") / F.lit(23.0),
        }
    )


def arrest_probabilities(current: DataFrame, cutoff: str = "2025-01-01", prior_weight: float = PRIOR_WEIGHT) -> DataFrame:
    """``incident_id`` and ``arrest_probability`` for current incidents dated from ``cutoff``."""
    cols = ["incident_id", "date", "arrest", "domestic"] + sorted({k for keys in CATEGORIES.values() for k in keys})
    # Written once: the shares, the training and the scores all read these rows.
    base = materialize(current.select(*cols).withColumn("__label", _label()), "arrest-model-rows")
    is_train = F.col("date") < F.lit(cutoff).cast("timestamp_ntz")
    train = base.where(is_train)
    scored = base.where(~is_train)
    overall = train.agg(F.avg("__label")).first()[0]
    overall = 0.0 if overall is None else float(overall)
    names = [f"f_{n}" for n in CATEGORIES] + ["f_domestic", "f_hour"]
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    shares = _shares(train, overall, prior_weight)
    train_x = assembler.transform(_features(_encode(shares, train, overall))).select("features", "__label")
    model = LogisticRegression(featuresCol="features", labelCol="__label", maxIter=50, regParam=1e-4).fit(train_x)
    scored_x = assembler.transform(_features(_encode(shares, scored, overall)))
    out = model.transform(scored_x)
    return out.select("incident_id", vector_to_array(F.col("probability"))[1].alias("arrest_probability"))
