"""Classifier for whether two names refer to the same substance, trained on shared CAS numbers.

Candidate pairs are names with similar trigram fingerprints. When both have a CAS number, the pair
is labelled automatically as a match or non-match. Logistic regression can then learn what a fixed
threshold cannot: that a changed letter in a rare spelling is a typo, but a changed digit is not.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogspark.functions.cas import cas_key
from catalogspark.functions.fingerprints import hash_to_fingerprint
from catalogspark.functions.text import (
    normalize_text,
    lower_name,
    null_if_empty,
    shingles,
)
from catalogspark.operators.fingerprint_join import FingerprintGroups
from catalogspark.operators.harmonization import compute_group_mode
from catalogspark.operators.joins import lookup_join
from catalogspark.settings import DEFAULTS

CANDIDATE_SIMILARITY = 0.7
LINK_PROBABILITY = 0.5
REGULARIZATION = 1e-4

# Hold out all names of one in five substances for evaluation.
IS_HOLDOUT = "pmod(hash(name.number), 5) = 0"

FEATURES = {
    "trigram_similarity": "similarity",
    "edits": "ln(1 + levenshtein(name.text, known.text))",
    "length_gap": "ln(1 + abs(length(name.text) - length(known.text)))",
    "same_digits": """regexp_replace(name.text, '[^0-9]+', '')
                    = regexp_replace(known.text, '[^0-9]+', '')""",
    "same_start": "left(name.text, 2) = left(known.text, 2)",
    "same_end": "right(name.text, 3) = right(known.text, 3)",
    "extends_known": "startswith(name.text, known.text)",
    "name_listings": "ln(name.listings)",
    "known_listings": "ln(known.listings)",
    "known_agreement": "known.agreement",
}


def normalize_listings(listings: DataFrame) -> DataFrame:
    """Return each listing's normalized name (`text`) and CAS `number`; either may be null."""
    return listings.select(
        "listing_id",
        null_if_empty(normalize_text(lower_name("ingredient_name"))).alias("text"),
        cas_key("cas").alias("number"),
    )


def aggregate_names(normalized: DataFrame) -> DataFrame:
    """Aggregate by `text`: `listings` count, most common `number`, its `agreement`, and `bits`."""
    modes = compute_group_mode(normalized.dropna(subset="text"), ["text"], "number")
    return modes.select(
        "text",
        F.col("all_rows").alias("listings"),
        F.col("top_value").alias("number"),
        F.try_divide("top_rows", "filled_rows").alias("agreement"),
        hash_to_fingerprint(shingles("text")).alias("bits"),
    )


def build_candidate_pairs(
    names: DataFrame, band_size: int = DEFAULTS.band_size
) -> DataFrame:
    """Pair each `name` with similar `known` names (those with a CAS number) and add `features`."""
    index = names.selectExpr(
        "xxhash64(text) AS name_id",
        "struct(text, listings, number, agreement) AS name",
        "bits",
    )
    groups = FingerprintGroups.of(index, "name_id")
    members = groups.label(index).select("group_id", "name")
    known_names = members.filter("name.number IS NOT NULL").toDF("other_group", "known")
    features = ", ".join(f"double({feature})" for feature in FEATURES.values())
    return (
        groups.probably_similar(CANDIDATE_SIMILARITY, band_size)
        .reach()
        .selectExpr("own.group_id", "other.group_id AS other_group", "similarity")
        .join(known_names, "other_group")
        .join(members, "group_id")
        .filter("name.text <> known.text")
        .selectExpr("name", "known", f"array({features}) AS features")
    )


def train(pairs: DataFrame) -> dict[str, float] | None:
    """Fit on the pairs outside the holdout set and return the intercept and feature weights.

    Returns None unless there are both positive and negative examples.
    """
    examples = pairs.filter(f"name.number IS NOT NULL AND NOT {IS_HOLDOUT}").select(
        array_to_vector("features").alias("features"),
        F.expr("double(name.number = known.number) AS label"),
    )
    num_positive, num_negative = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not (num_positive and num_negative):
        return None
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=REGULARIZATION, tol=1e-3
    )
    model = estimator.fit(examples)
    return {
        "intercept": model.intercept,
        **dict(zip(FEATURES, map(float, model.coefficients))),
    }


def select_best_matches(
    pairs: DataFrame, weights: Mapping[str, float] | None
) -> DataFrame:
    """Return each name's best `known` match if its `probability` is at least `LINK_PROBABILITY`.

    Returns an empty DataFrame if `weights` is None.
    """
    if weights is None:
        return pairs.selectExpr("name", "0D AS probability", "known").limit(0)
    weighted_sum = " + ".join(
        f"{weights[feature]}D * features[{i}]" for i, feature in enumerate(FEATURES)
    )
    probability_expr = f"round(1 / (1 + exp(-({weights['intercept']}D + {weighted_sum}))), 6) AS probability"
    return (
        pairs.selectExpr("name", "known", probability_expr)
        .filter(F.col("probability") >= LINK_PROBABILITY)
        .groupBy("name")
        .agg(F.max(F.struct("probability", "known")).alias("best"))
        .select("name", "best.*")
    )


def evaluate(pairs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row of holdout metrics: link count, precision and recall among candidates."""
    holdout_filter = f"name.number IS NOT NULL AND {IS_HOLDOUT}"
    actual_positives = (
        pairs.filter(f"{holdout_filter} AND name.number = known.number")
        .select("name")
        .distinct()
    )
    predictions = matches.filter(holdout_filter).selectExpr(
        "name.number = known.number AS is_right"
    )
    return predictions.unionByName(
        actual_positives, allowMissingColumns=True
    ).selectExpr(
        "count(is_right) AS held_out_links",
        "try_divide(count_if(is_right), count(is_right)) AS precision",
        "try_divide(count_if(is_right), count(name)) AS recall_among_candidates",
    )


def link_listings_without_cas(
    normalized: DataFrame, names: DataFrame, matches: DataFrame
) -> DataFrame:
    """Suggest missing CAS numbers by exact name match, then by the model; null if both fail."""
    exact_matches = names.dropna(subset="number").selectExpr(
        "text",
        "number AS suggested_cas",
        "text AS matched_name",
        "agreement AS probability",
        "'same_name' AS method",
    )
    model_matches = matches.filter("name.number IS NULL").selectExpr(
        "name.text", "known.number", "known.text", "probability", "'model'"
    )
    missing_cas = normalized.filter("number IS NULL")
    return lookup_join(
        missing_cas, exact_matches.union(model_matches), "text", "listing_id"
    ).selectExpr(
        "listing_id",
        "suggested_cas",
        "matched_name",
        "probability",
        "coalesce(method, 'none') AS method",
    )
