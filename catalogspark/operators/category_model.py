"""Predict an ingredient's category from the words in its name and description.

Each word votes with the category distribution of the labelled rows that contain it. Votes are
weighted by how far that distribution is from the prior, so stop words have almost no effect. The
model is count-based, so one aggregation trains all folds, each with its own rows held out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogspark.functions.taxonomy import CATEGORIES, main_category
from catalogspark.functions.text import normalize_text, is_not_blank, words
from catalogspark.operators.joins import lookup_join
from catalogspark.session import materialize

NUM_FOLDS = 5

# Unlabelled rows get a separate fold, so their model is trained on all labelled rows.
FULL_TRAINING_FOLD = NUM_FOLDS

# Every row includes an empty-string token, which contributes the prior with this minimum weight.
MIN_VOTE = 1e-6


def build_examples(ingredients: DataFrame) -> DataFrame:
    """Return each ingredient's `words`, `known_category` and `fold`. Equal names share a fold."""
    label = F.when(is_not_blank("function_list"), main_category("function_list"))
    fold_key = F.coalesce(
        normalize_text("inci_name"), F.col("ingredient_id").cast("string")
    )
    fold = F.when(
        is_not_blank("function_list"), F.pmod(F.hash(fold_key), F.lit(NUM_FOLDS))
    )
    return ingredients.select(
        "ingredient_id",
        label.alias("known_category"),
        fold.otherwise(FULL_TRAINING_FOLD).alias("fold"),
        F.array_append(words(F.concat_ws(" ", "inci_name", "description")), "").alias(
            "words"
        ),
    )


def train(examples: DataFrame) -> DataFrame:
    """Train the model, returning a `weight` and category `shares` for each `word` and `fold`."""
    counts = (
        examples.dropna(subset="known_category")
        .select("fold", "known_category", F.explode("words").alias("word"))
        .groupBy("word", "fold", "known_category")
        .count()
    )
    other_folds = F.expr(
        f"explode(array_remove(sequence(0, {FULL_TRAINING_FOLD}), fold))"
    )
    category_counts = [
        F.expr(f"sum(if(known_category = '{name}', count, 0))") for name in CATEGORIES
    ]
    out_of_fold_counts = materialize(
        counts.withColumn("fold", other_folds)
        .groupBy("word", "fold")
        .agg(F.array(category_counts).alias("seen"), F.sum("count").alias("rows"))
    )
    # Safe to broadcast: one row per fold, regardless of input size.
    priors = out_of_fold_counts.filter("word = ''").selectExpr(
        "fold", "transform(seen, n -> n / rows) AS prior"
    )
    return (
        out_of_fold_counts.join(F.broadcast(priors), "fold")
        .selectExpr(
            "*", "zip_with(seen, prior, (n, p) -> (n + p) / (rows + 1)) AS shares"
        )
        .selectExpr(
            "*",
            f"""aggregate(zip_with(shares, prior, (s, p) -> (s - p) * (s - p)),
                          {MIN_VOTE}D, (total, part) -> total + part) AS weight""",
        )
        .select("word", "fold", "weight", "shares")
    )


def predict(examples: DataFrame, model: DataFrame) -> DataFrame:
    """The `predicted_category` of each example, with its share of the votes as `confidence`."""
    group_columns = ["ingredient_id", "known_category"]
    occurrences = examples.select(
        *group_columns, "fold", F.explode("words").alias("word")
    )
    # Integer sums are order-independent, which keeps tie-breaking deterministic across runs.
    vote_sums = (
        f"sum(bigint(1e12 * weight * shares[{i}]))" for i in range(len(CATEGORIES))
    )
    best_position = F.expr("int(array_position(votes, array_max(votes)))")
    return (
        lookup_join(occurrences, model, ["word", "fold"], "ingredient_id")
        .groupBy(group_columns)
        .agg(F.expr(f"array({', '.join(vote_sums)}) AS votes"))
        .select(
            *group_columns,
            F.try_element_at(F.lit(list(CATEGORIES)), best_position).alias(
                "predicted_category"
            ),
            F.expr(
                "array_max(votes) / aggregate(votes, 0L, (sum, n) -> sum + n) AS confidence"
            ),
        )
    )


def predict_new(ingredients: DataFrame, model: DataFrame) -> DataFrame:
    """Score ingredients that a saved model has not seen."""
    unlabelled = ingredients.withColumn("function_list", F.lit(None).cast("string"))
    return predict(build_examples(unlabelled), model).drop("known_category")
