"""Jobs that impute missing catalogue values. Each saves its trained model and evaluation metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogspark.functions.taxonomy import CATEGORIES
from catalogspark.operators import category_model, logp_model, name_model
from catalogspark.plans.stored import current_catalogue
from catalogspark.session import materialize
from catalogspark.settings import DEFAULTS, Settings
from catalogspark.sources.store import Store
from catalogspark.sources.tables import read_table


def category_predict(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the category from name and description for ingredients with no listed functions.

    Returns one row per ingredient. Rows with a `known_category` are scored by a model trained without
    them or any row with the same name, so the reported accuracy is measured on held-out data.
    """
    store = Store(spark, settings.out_dir)
    ingredients = current_catalogue(spark, data_dir, settings, spread=True)
    examples = materialize(category_model.build_examples(ingredients))
    model = store.publish("category_model", category_model.train(examples))
    labelled_count = F.count("known_category")
    majority_class_count = F.greatest(
        *(F.count_if(F.col("known_category") == name) for name in CATEGORIES)
    )
    return store.publish(
        "predicted_categories",
        category_model.predict(examples, model),
        labelled_rows=labelled_count,
        held_out_accuracy=F.expr("avg(int(predicted_category = known_category))"),
        commonest_category_share=F.try_divide(majority_class_count, labelled_count),
    )


def logp_predict(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict missing logP (lipophilicity) values from molecular fingerprints.

    Returns one row per structure. Rows with a `known_logp` are scored by a model trained without
    them, so the reported RMSE is measured on held-out data.
    """
    store = Store(spark, settings.out_dir)
    examples = materialize(
        logp_model.as_examples(read_table(spark, data_dir, "structures"))
    )
    model = store.publish("logp_model", logp_model.train(examples))
    return store.publish(
        "predicted_logp",
        logp_model.predict(examples, model),
        labelled_rows=F.count("known_logp"),
        held_out_error=F.expr("sqrt(avg(pow(predicted_logp - known_logp, 2)))"),
        error_of_the_mean=F.stddev_pop("known_logp"),
    )


def name_match_learned(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest missing CAS numbers for listings using a trained name-matching model.

    Returns one row per listing without a CAS number. `method` is 'same_name', 'model' or 'none'.
    The report includes the model's precision on held-out substances.
    """
    store = Store(spark, settings.out_dir)
    listings = read_table(spark, data_dir, "listings", spread=True)
    normalized_listings = materialize(name_model.normalize_listings(listings))
    names = materialize(name_model.aggregate_names(normalized_listings))
    pairs = materialize(name_model.build_candidate_pairs(names, settings.band_size))
    weights = name_model.train(pairs)
    matches = store.publish(
        "learnt_name_matches", name_model.select_best_matches(pairs, weights)
    )
    metrics = name_model.evaluate(pairs, matches).first().asDict()
    store.report("name_model", {"weights": weights, **metrics})
    return name_model.link_listings_without_cas(normalized_listings, names, matches)
