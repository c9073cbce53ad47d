"""Jobs that process ingredient formulas, structures and molecular descriptors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogspark.functions import elements
from catalogspark.operators import descriptors, molecules
from catalogspark.operators.properties import compute_structures, estimate_properties
from catalogspark.plans.stored import (
    current_catalogue,
    load_stored_table,
    load_or_compute_structures,
)
from catalogspark.session import materialize, materialize_measured
from catalogspark.settings import DEFAULTS, Settings
from catalogspark.sources.store import Store
from catalogspark.sources.tables import has_table, read_table


def _load_with_descriptors(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    ingredients = current_catalogue(spark, data_dir, settings)
    return descriptors.attach_descriptors(
        ingredients, load_or_compute_structures(ingredients, data_dir)
    )


def _load_ingredient_smiles(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    ingredients = current_catalogue(spark, data_dir, settings, spread=True)
    return ingredients.select("ingredient_id", "smiles")


def formula_weight(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the molecular weight of each ingredient that has a formula.

    If the formula cannot be fully parsed, the weight is null rather than a partial sum.
    """
    weight = elements.formula_weight("formula").alias("mol_weight")
    ingredients = current_catalogue(spark, data_dir, settings)
    return ingredients.filter("formula IS NOT NULL").select(
        "ingredient_id", "formula", weight
    )


def descriptor_attach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the molecular weight, logP, TPSA and hydrogen-bond counts of every ingredient.

    All are null if the structure is missing or invalid; the report counts both cases.
    """
    output_columns = [
        "ingredient_id",
        "valid",
        "mol_weight",
        *descriptors.SUPPLIED_DESCRIPTORS,
    ]
    missing_expr = "coalesce(smiles, '') = '' AS missing"
    with_descriptors, counts = materialize_measured(
        _load_with_descriptors(spark, data_dir, settings).selectExpr(
            *output_columns, missing_expr
        ),
        valid=F.count_if("valid"),
        invalid=F.expr("count_if(NOT valid AND NOT missing)"),
        missing=F.count_if("missing"),
    )
    Store(spark, settings.out_dir).report("structures", counts)
    return with_descriptors.select(output_columns)


def descriptor_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the catalogue's coverage of structures and stored descriptors.

    Returns one row. Duplicate and orphaned descriptors are ignored, so coverage never exceeds 100%.
    """
    return descriptors.coverage(
        load_stored_table(spark, data_dir, settings, "ingredients"),
        load_stored_table(spark, data_dir, settings, "molecular_descriptors"),
    )


def role_descriptor_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the ingredient count, restricted count and mean descriptors for each role.

    An ingredient counts once in each of its stored roles. Each mean skips its own missing values.
    """
    roles = load_stored_table(spark, data_dir, settings, "functional_roles")
    return descriptors.profile_roles(
        roles, _load_with_descriptors(spark, data_dir, settings)
    )


def smiles_validate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate structures, derive their size, rings and weight, and quarantine invalid ones.

    A valid structure is well-formed SMILES of known elements in which no atom exceeds its valence.
    """
    smiles = _load_ingredient_smiles(spark, data_dir, settings)
    validated = materialize(molecules.measure_structures(smiles))
    invalid = validated.filter("NOT valid").select("ingredient_id", "smiles")
    Store(spark, settings.out_dir).quarantine("invalid_structures", invalid)
    return validated.drop("smiles")


def structure_properties(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute logP, TPSA and hydrogen-bond donor and acceptor counts from each valid structure.

    Returns one row per ingredient with a valid structure. `logp` and `tpsa` are sums of published
    per-atom contributions, so they are estimates and may differ from a chemistry toolkit's values.
    """
    return estimate_properties(
        _load_ingredient_smiles(spark, data_dir, settings), "ingredient_id"
    )


def circular_fingerprints(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute and publish a 2048-bit circular fingerprint of radius 2 for each valid structure.

    `bits` lists the set bit positions, using the bonds as written in the SMILES. The fingerprints
    are comparable with each other, but not with those of other toolkits, which hash differently.
    """
    smiles = _load_ingredient_smiles(spark, data_dir, settings)
    fingerprints = molecules.fingerprint_structures(smiles, as_written=True)
    store = Store(spark, settings.out_dir)
    return store.publish("circular_fingerprints", fingerprints.drop("smiles"))


def structure_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute descriptors and a fingerprint for every ingredient and listing structure.

    The result has the schema of the `structures` table, and replaces it for users who have no
    chemistry toolkit to generate one.
    """
    smiles = current_catalogue(spark, data_dir, settings).select("smiles")
    if has_table(spark, data_dir, "listings"):
        smiles = smiles.union(read_table(spark, data_dir, "listings").select("smiles"))
    return compute_structures(smiles).drop("mol_weight")
