"""Join, upsert and summarise the molecular descriptors supplied for each structure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogspark.functions.basic import nan_to_null, percent
from catalogspark.functions.elements import formula_weight
from catalogspark.functions.text import is_not_blank
from catalogspark.operators.joins import lookup_join

STORED_DESCRIPTORS = ["mol_weight", "logp", "tpsa"]
SUPPLIED_DESCRIPTORS = ["logp", "tpsa", "hbd", "hba"]


def attach_descriptors(ingredients: DataFrame, structures: DataFrame) -> DataFrame:
    """Add a `valid` flag and, for valid structures, the molecular weight and supplied descriptors.

    The weight is computed from the ingredient's formula unless `structures` has a `mol_weight`.
    """
    has_mol_weight = "mol_weight" in structures.columns
    valid_structures = (
        structures.filter("bits IS NOT NULL AND smiles <> ''")
        .drop("bits")
        .dropDuplicates(["smiles"])
        .selectExpr("smiles", "struct(* EXCEPT (smiles)) AS supplied")
    )
    mol_weight = (
        F.col("supplied.mol_weight") if has_mol_weight else formula_weight("formula")
    )
    return lookup_join(ingredients, valid_structures, "smiles", "ingredient_id").select(
        *ingredients.columns,
        F.isnotnull("supplied").alias("valid"),
        F.when(F.isnotnull("supplied"), mol_weight).alias("mol_weight"),
        *(f"supplied.{name}" for name in SUPPLIED_DESCRIPTORS),
    )


def upsert_descriptors(stored_descriptors: DataFrame, enriched: DataFrame) -> DataFrame:
    """Return the upserted descriptor table with an `action` column. Inserted rows have no ID yet."""
    values = F.struct(*STORED_DESCRIPTORS)
    existing = (
        stored_descriptors.dropna(subset="ingredient_id")
        .groupBy("ingredient_id")
        .agg(F.max("descriptor_id"), F.max_by(values, "descriptor_id"))
        .toDF("ingredient_id", "descriptor_id", "old")
    )
    updates = enriched.dropna(subset="mol_weight").select(
        "ingredient_id", values.alias("new")
    )
    return existing.join(updates, "ingredient_id", "full").selectExpr(
        "descriptor_id",
        "ingredient_id",
        *(f"coalesce(new, old).{name} AS {name}" for name in STORED_DESCRIPTORS),
        "nvl2(new, nvl2(old, 'updated', 'inserted'), 'kept') AS action",
    )


def coverage(ingredients: DataFrame, stored_descriptors: DataFrame) -> DataFrame:
    """Return one row counting the ingredients with a structure and those with stored descriptors."""
    covered_ids = stored_descriptors.selectExpr(
        "ingredient_id", "true AS described"
    ).distinct()
    total = F.count("*")
    with_descriptors = F.count("described")
    return ingredients.join(covered_ids, "ingredient_id", "left").agg(
        total.alias("ingredients_total"),
        F.expr("count_if(smiles <> '') AS with_smiles"),
        with_descriptors.alias("with_descriptors"),
        percent(with_descriptors, total, 1).alias("descriptor_coverage_pct"),
        (total - with_descriptors).alias("invalid_or_missing_smiles"),
    )


def profile_roles(roles: DataFrame, enriched: DataFrame) -> DataFrame:
    """Return the ingredient count, restricted count and mean descriptors for each role."""
    ingredient_roles = roles.select("ingredient_id", "role").dropna().distinct()
    descriptors = enriched.select(
        "ingredient_id",
        is_not_blank("restriction").alias("restricted"),
        *STORED_DESCRIPTORS,
    )
    return (
        ingredient_roles.join(descriptors, "ingredient_id")
        .groupBy("role")
        .agg(
            F.count("*").alias("ingredient_count"),
            F.count_if("restricted").alias("restricted_count"),
            F.count("mol_weight").alias("described_count"),
            F.avg(nan_to_null("mol_weight")).alias("mean_weight"),
            F.avg(nan_to_null("logp")).alias("mean_logp"),
            F.avg(nan_to_null("tpsa")).alias("mean_tpsa"),
        )
    )
