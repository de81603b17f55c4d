"""Jobs over property deals: keyed splits, feature vectors and price models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sparkworks.operators import ml
from sparkworks.operators.nearest import nearest_earlier
from sparkworks.operators.relational import distinct_on
from sparkworks.operators.splits import hash_split
from sparkworks.sources.tables import read_table

FEATURES = ("house_age", "distance_to_station", "stores")
LABEL = "price_per_area"
SPLIT_SEED = 42

ESTATE_COLUMNS = ["deal_id", "transaction_date", "house_age", "distance_to_station", "stores",
                  "latitude", "longitude", "price_per_area"]

# The five nearest deals of an earlier date for every deal, by comparing all deals.
ESTATE_COMPARABLES_SQL = """
WITH e AS (SELECT DISTINCT ON (deal_id) * FROM estates
           WHERE isfinite(transaction_date) AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
p AS (SELECT a.deal_id, b.deal_id AS comparable_id, b.transaction_date AS sold, b.price_per_area AS comparable_price,
             round(2 * 6371000 * asin(least(1, sqrt(
                 sin(radians(b.latitude - a.latitude) / 2) ** 2 + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * sin(radians(b.longitude - a.longitude) / 2) ** 2))), 2) AS distance_m
      FROM e a JOIN e b ON b.transaction_date < a.transaction_date AND b.price_per_area IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY deal_id ORDER BY distance_m, sold DESC, comparable_id) AS INTEGER) AS rank
      FROM p)
SELECT deal_id, rank, comparable_id, distance_m, comparable_price FROM r WHERE rank <= 5
"""


def _estates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "estates").select(*ESTATE_COLUMNS)


def estates_split(spark: SparkSession, base_dir: str, weights: Sequence[float] = (0.5, 0.5),
                  seed: int = SPLIT_SEED) -> DataFrame:
    """All deals with ``part``: a reproducible random part drawn from deal_id and seed."""
    return hash_split(_estates(spark, base_dir), "deal_id", weights, seed)


def estates_feature_vectors(spark: SparkSession, base_dir: str, features: Sequence[str] = FEATURES,
                            label: str = LABEL, observation: Observation | None = None) -> DataFrame:
    """Deal id, the feature vector (as array<double>) and label of each complete deal.

    How many rows were left out for nulls is reported when the result is
    computed: to ``observation`` if given, else as the named metrics
    ``estates_feature_vectors`` seen by the session's query listeners.
    """
    rows = ml.complete_rows(_estates(spark, base_dir), label, features,
                            observation if observation is not None else "estates_feature_vectors")
    assembled = ml.assemble_features(rows, features, "_vec")
    return assembled.select("deal_id", ml.as_array("_vec").alias("features"),
                            F.col(label).cast("double").alias("label"))


def _halves(spark: SparkSession, base_dir: str, features: Sequence[str], label: str):
    rows = ml.complete_rows(estates_split(spark, base_dir), label, features)
    return rows.filter(F.col("part") == 0), rows.filter(F.col("part") == 1)


def linear_regression_holdout(spark: SparkSession, base_dir: str, features: Sequence[str] = FEATURES,
                              label: str = LABEL) -> DataFrame:
    """Elastic-net regression (reg 0.3, mixing 0.8, 20 iterations) fit on one half
    of the deals, predicting the other half."""
    train, test = _halves(spark, base_dir, features, label)
    model = ml.linear_regression(train, label, features)
    return ml.score_holdout(model, test, label, features, ["deal_id"])


def tree_regression_holdout(spark: SparkSession, base_dir: str, features: Sequence[str] = FEATURES,
                            label: str = LABEL) -> DataFrame:
    """Regression tree (depth 5, 32 bins) fit on one half, predicting the other."""
    train, test = _halves(spark, base_dir, features, label)
    model = ml.tree_regression(train, label, features)
    return ml.score_holdout(model, test, label, features, ["deal_id"])


def estate_comparables(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest earlier deals of every deal with their prices, as an appraiser compares them.

    Deals without a price get comparables but are none themselves. Deals whose date or
    place is not a finite number, or whose place is not on the globe, are left out.
    """
    deals = distinct_on(_estates(spark, base_dir), ["deal_id"]).where(
        "abs(transaction_date) < double('infinity') AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
    found = nearest_earlier(deals.select(
        F.col("deal_id").alias("id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
        F.col("transaction_date").alias("time"), F.col("price_per_area").alias("value")), k)
    return found.select(F.col("for_id").alias("deal_id"), "rank", F.col("id").alias("comparable_id"), "distance_m",
                        F.col("value").alias("comparable_price"))
