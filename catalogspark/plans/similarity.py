"""Jobs that compare ingredients by fingerprint similarity."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogspark.functions.fingerprints import (
    normalize_bits,
    hash_to_fingerprint,
    name_fingerprint,
)
from catalogspark.functions.text import normalize_text, is_not_blank, shingles
from catalogspark.operators import structure_similarity
from catalogspark.operators.fingerprint_join import build_index
from catalogspark.operators.molecules import (
    fingerprint_aromatic_forms,
    fingerprint_structures,
)
from catalogspark.operators.neighbour_search import (
    find_nearest_ingredients,
    resolve_names,
)
from catalogspark.operators.pricing import PRICE_COLUMN
from catalogspark.plans.pricing import load_ingredient_offers
from catalogspark.plans.stored import current_catalogue, load_or_compute_structures
from catalogspark.session import materialize, run_concurrently
from catalogspark.settings import DEFAULTS, Settings
from catalogspark.sources.files import fingerprint_files
from catalogspark.sources.store import Store
from catalogspark.sources.tables import has_table, read_table

log = logging.getLogger(__name__)

# Minimum Tanimoto similarity for structures to count as analogues, related or neighbours.
ANALOGUE_THRESHOLD = 0.85
RELATED_THRESHOLD = 0.7
NEIGHBOUR_THRESHOLD = 0.6
MAX_NEIGHBOURS = 5

INDEX_TABLE = "fingerprint_index"
FINGERPRINTS_TABLE = "aromatic_fingerprints"


def build_structure_index(
    ingredients: DataFrame, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Return the ingredients that have a fingerprint, along with its `bits` column."""
    projected = ingredients.select(
        "ingredient_id", "inci_name", "smiles", *extra_columns
    )
    return build_index(projected, load_or_compute_structures(ingredients, data_dir))


def _inputs_signature(ingredients: DataFrame, data_dir: str) -> str:
    spark = ingredients.sparkSession
    paths = ingredients.select("ingredient_id", "inci_name", "smiles").inputFiles()
    if has_table(spark, data_dir, "structures"):
        paths += read_table(spark, data_dir, "structures").inputFiles()
    return fingerprint_files(spark, paths)


def _load_or_build_index(
    ingredients: DataFrame, data_dir: str, settings: Settings
) -> DataFrame:
    """Load the index saved in `out_dir`, rebuilding it if its inputs have changed.

    If there is no saved index or `settings.fresh` is set, build one without saving it.
    """
    spark = ingredients.sparkSession
    index_table = Store(spark, settings.out_dir).table(INDEX_TABLE)
    if settings.fresh or not index_table.exists():
        return build_structure_index(ingredients, data_dir)
    if index_table.built_from() == _inputs_signature(ingredients, data_dir):
        return index_table.read()
    log.warning(
        "The inputs of the saved fingerprint index have changed, so it is rebuilt"
    )
    return fingerprint_index(spark, data_dir, settings)


def _load_structure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the requests with `inci_name` set to null, so no ingredient is excluded by name."""
    requests = read_table(spark, data_dir, "similarity_requests")
    return requests.withColumn("inci_name", F.lit(None).cast("string"))


def _load_fingerprints(
    spark: SparkSession, data_dir: str, settings: Settings, *extra_columns: str
) -> DataFrame:
    index = build_structure_index(
        current_catalogue(spark, data_dir, settings), data_dir
    )
    return materialize(index.select("ingredient_id", "bits", *extra_columns))


def with_request_fingerprints(requests: DataFrame, data_dir: str) -> DataFrame:
    """Join requests to their fingerprints without first deduplicating all structures."""
    matched = (
        load_or_compute_structures(requests, data_dir)
        .select("smiles", "bits")
        .join(requests, "smiles")
    )
    return matched.dropDuplicates(["request_id"]).withColumn(
        "bits", normalize_bits("bits")
    )


def fingerprint_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build and save the fingerprint index of all ingredients with a valid structure.

    `bits` holds the positions of the set bits. Later searches with the same `out_dir` reuse this
    index as long as its input files are unchanged.
    """
    store = Store(spark, settings.out_dir)
    ingredients = current_catalogue(spark, data_dir, settings)
    signature, ingredient_count = run_concurrently(
        spark, lambda: _inputs_signature(ingredients, data_dir), ingredients.count
    )
    index = store.publish(
        INDEX_TABLE,
        build_structure_index(ingredients, data_dir).withColumn(
            "bit_count", F.size("bits")
        ),
        indexed=F.count("*"),
        skipped=ingredient_count - F.count("*"),
    )
    store.table(INDEX_TABLE).mark_built_from(signature)
    return index


def _load_named_structures(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    ingredients = current_catalogue(spark, data_dir, settings, spread=True)
    return ingredients.select("ingredient_id", "inci_name", "smiles")


def aromatic_fingerprints(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute and save a fingerprint for each valid structure, independent of ring notation.

    `aromatic_atoms` counts the atoms in aromatic rings. `computed_structure_search` with the same
    `out_dir` reuses these fingerprints as long as the catalogue files are unchanged.
    """
    structures = _load_named_structures(spark, data_dir, settings)
    signature = fingerprint_files(spark, structures.inputFiles())
    fingerprints_table = Store(spark, settings.out_dir).table(FINGERPRINTS_TABLE)
    fingerprints = fingerprints_table.replace(fingerprint_aromatic_forms(structures))
    fingerprints_table.mark_built_from(signature)
    return fingerprints.drop("inci_name", "smiles")


def text_fingerprints(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a 2048-bit fingerprint of each name, to compare ingredients that have no structure.

    Each character trigram is hashed to one bit. Case and whitespace are normalized first.
    """
    return (
        current_catalogue(spark, data_dir, settings, spread=True)
        .filter(is_not_blank("inci_name"))
        .withColumn("shingles", shingles(normalize_text("inci_name")))
        .select(
            "ingredient_id",
            F.size("shingles").alias("shingle_count"),
            hash_to_fingerprint("shingles").alias("bits"),
        )
    )


def similar_ingredients(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish each requested ingredient's nearest neighbours as JSON and quarantine unknown names.

    Returns one row per request and `rank`, up to the request's `top_n`. Ingredients with the
    requested name are excluded, and a name without a fingerprint produces no rows.
    """
    store = Store(spark, settings.out_dir)
    raw_requests = read_table(spark, data_dir, "similarity_requests")
    ingredients = current_catalogue(spark, data_dir, settings)
    requests = materialize(resolve_names(raw_requests, ingredients))
    index = _load_or_build_index(ingredients, data_dir, settings)

    def publish_neighbours() -> DataFrame:
        neighbours = find_nearest_ingredients(
            with_request_fingerprints(requests, data_dir), index
        )
        return store.publish("similar_ingredients", neighbours, "json")

    unmatched = requests.filter("ingredient_id IS NULL").select(
        "request_id", "inci_name"
    )
    return run_concurrently(
        spark,
        publish_neighbours,
        lambda: store.quarantine("unknown_ingredients", unmatched),
    )[0]


def structure_search(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the nearest catalogue ingredients for each requested structure present in `structures`.

    Returns one row per request and `rank`, up to the request's `top_n`. Exact structure matches
    are included.
    """
    requests = with_request_fingerprints(
        _load_structure_requests(spark, data_dir), data_dir
    )
    ingredients = current_catalogue(spark, data_dir, settings)
    return find_nearest_ingredients(
        requests, _load_or_build_index(ingredients, data_dir, settings)
    )


def computed_structure_search(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the nearest ingredients for any valid requested structure, including unseen ones.

    This job fingerprints both requests and ingredients, so no `structures` table is needed, and
    aromatic and Kekulé ring notations give the same results.
    """
    structures = _load_named_structures(spark, data_dir, settings)
    fingerprints_table = Store(spark, settings.out_dir).table(FINGERPRINTS_TABLE)
    saved_signature = None if settings.fresh else fingerprints_table.built_from()
    is_current = saved_signature and saved_signature == fingerprint_files(
        spark, structures.inputFiles()
    )
    index = (
        fingerprints_table.read() if is_current else fingerprint_structures(structures)
    )
    return find_nearest_ingredients(
        fingerprint_structures(_load_structure_requests(spark, data_dir)), index
    )


def similar_name_search(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fuzzy-match each requested name to other ingredients by trigram similarity.

    This covers cases that structure search cannot: misspelt names, extracts and mixtures.
    """

    def with_name_fingerprints(df: DataFrame) -> DataFrame:
        return df.filter(is_not_blank("inci_name")).withColumn(
            "bits", name_fingerprint("inci_name")
        )

    requests = read_table(spark, data_dir, "similarity_requests")
    ingredients = current_catalogue(spark, data_dir, settings, spread=True)
    return find_nearest_ingredients(
        with_name_fingerprints(requests), with_name_fingerprints(ingredients)
    )


def similar_structure_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find all ingredient pairs with a structural similarity of at least 0.85.

    The search is exact. Each pair appears once, with `id_a` < `id_b`.
    """
    return structure_similarity.find_similar_ingredient_pairs(
        _load_fingerprints(spark, data_dir, settings), ANALOGUE_THRESHOLD
    )


def similar_structure_pairs_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find pairs with a similarity of at least 0.7 using an approximate similarity join.

    Use this when the exact search is too expensive. There are no false positives, and similarity
    scores are exact. About 1% of pairs right at the threshold are missed, the same ones every run.
    """
    index = _load_fingerprints(spark, data_dir, settings)
    pairs = structure_similarity.find_similar_ingredient_pairs(
        index, RELATED_THRESHOLD, settings.band_size
    )
    return pairs.drop("shared_bits")


def structure_families(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group similar structures into chemical families using single-linkage clustering.

    Returns one row per indexed ingredient, with the lowest id in its family and the family size.
    """
    return structure_similarity.cluster_single_linkage(
        _load_fingerprints(spark, data_dir, settings), ANALOGUE_THRESHOLD
    )


def structure_representatives(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each ingredient to a cluster representative using Taylor-Butina clustering.

    Returns one row per indexed ingredient. Similarity is below 0.85 between any two
    representatives, and at least 0.85 between each remaining ingredient and its representative.
    """
    return structure_similarity.cluster_taylor_butina(
        _load_fingerprints(spark, data_dir, settings), ANALOGUE_THRESHOLD
    )


def all_neighbours_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Precompute and save each ingredient's five nearest neighbours to serve requests by lookup.

    Neighbours must have a different name and a similarity of at least 0.6. The search is
    approximate, so a few near the threshold may be missed.
    """
    index = _load_fingerprints(spark, data_dir, settings, "inci_name")
    neighbours = structure_similarity.find_all_neighbours(
        index, NEIGHBOUR_THRESHOLD, MAX_NEIGHBOURS, settings.band_size
    )
    return Store(spark, settings.out_dir).publish("neighbours", neighbours)


def cheaper_substitutes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find cheaper, unrestricted substitutes with a similar structure and a shared role.

    Returns one row per replaceable ingredient, with its cheapest substitute that has a similarity
    of at least 0.7. An ingredient's price is its lowest quote.
    """
    offers = load_ingredient_offers(spark, data_dir, settings)
    min_prices = offers.groupBy("ingredient_id").agg(F.min(PRICE_COLUMN).alias("price"))
    ingredients = current_catalogue(spark, data_dir, settings)
    index = build_structure_index(ingredients, data_dir, "restriction", "function_list")
    candidates = materialize(
        index.join(min_prices, "ingredient_id").drop("inci_name", "smiles")
    )
    return structure_similarity.find_substitutes(candidates, RELATED_THRESHOLD)
