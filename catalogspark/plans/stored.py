"""Load the catalogue from the star tables, a CSV export or the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogspark.operators.properties import compute_structures
from catalogspark.operators.star import explode_roles, with_role_text
from catalogspark.session import materialize
from catalogspark.settings import Settings
from catalogspark.sources import formats
from catalogspark.sources.store import Store, Table
from catalogspark.sources.tables import (
    SCHEMAS,
    conform,
    empty_table,
    has_table,
    read_table,
    table_path,
)

# Maps inventory export column names to catalogue column names.
EXPORT_ALIASES = {"cas": "cas_no", "ec": "ec_no", "function": "function_list"}


def star_table(store: Store, name: str) -> Table:
    return store.table(f"star/{name}")


def _star_table_exists(spark: SparkSession, settings: Settings, name: str) -> bool:
    if not settings.out_dir or settings.fresh:
        return False
    return star_table(Store(spark, settings.out_dir), name).exists()


def load_stored_table(
    spark: SparkSession, data_dir: str, settings: Settings, name: str
) -> DataFrame:
    """Load the latest version of a star table from `out_dir`, falling back to `data_dir`."""
    if _star_table_exists(spark, settings, name):
        return conform(
            star_table(Store(spark, settings.out_dir), name).read(), SCHEMAS[name]
        )
    return read_table(spark, data_dir, name)


def has_star(spark: SparkSession, settings: Settings) -> bool:
    """Return whether a catalogue has been imported into `out_dir` and `fresh` is disabled."""
    return _star_table_exists(spark, settings, "ingredients")


def delivered_catalogue(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Read the same rows as `load_exported_catalogue`, with only the source files' columns."""
    if not settings.export_path:
        return spark.read.parquet(table_path(data_dir, "ingredients"))
    path = Table(spark, settings.export_path).current_folders() or settings.export_path
    df = formats.read(spark, path, "csv")
    aliases = {old: new for old, new in EXPORT_ALIASES.items() if new not in df.columns}
    return df.withColumnsRenamed(aliases)


def load_exported_catalogue(
    spark: SparkSession, data_dir: str, settings: Settings, spread: bool = False
) -> DataFrame:
    """Load the CSV at `export_path` (file, directory or saved table), or `ingredients` if unset."""
    if not settings.export_path:
        return read_table(spark, data_dir, "ingredients", spread)
    df = delivered_catalogue(spark, data_dir, settings)
    if "ingredient_id" not in df.columns:
        df = df.withColumn("ingredient_id", F.monotonically_increasing_id() + 1)
    return materialize(conform(df, SCHEMAS["ingredients"]))


def current_catalogue(
    spark: SparkSession, data_dir: str, settings: Settings, spread: bool = False
) -> DataFrame:
    """Load the catalogue that jobs search, classify and link to, with the `ingredients` schema.

    Sources in order of precedence: the star schema in `out_dir`, the export at `export_path`,
    then `data_dir`. For the star schema, `function_list` is derived from the role table.
    """
    if not has_star(spark, settings):
        return load_exported_catalogue(spark, data_dir, settings, spread)
    ingredients = load_stored_table(spark, data_dir, settings, "ingredients")
    roles = load_stored_table(spark, data_dir, settings, "functional_roles")
    with_roles = with_role_text(ingredients, roles)
    return with_roles.withColumn("function_list", F.col("roles")).select(
        ingredients.columns
    )


def load_searchable_catalogue(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load the stored ingredients with their concatenated `roles` and `role_count`.

    Falls back to the export at `export_path` if no ingredients are stored. Any other read error
    is propagated.
    """

    def load_table_or_empty(name: str) -> DataFrame:
        if _star_table_exists(spark, settings, name) or has_table(
            spark, data_dir, name
        ):
            return load_stored_table(spark, data_dir, settings, name)
        return empty_table(spark, SCHEMAS[name])

    if settings.export_path and load_table_or_empty("ingredients").isEmpty():
        exported = load_exported_catalogue(spark, data_dir, settings)
        return with_role_text(exported, explode_roles(exported, "ingredient_id"))
    ingredients = load_stored_table(spark, data_dir, settings, "ingredients")
    return with_role_text(ingredients, load_table_or_empty("functional_roles"))


def load_or_compute_structures(df: DataFrame, data_dir: str) -> DataFrame:
    """Load the `structures` table if it exists, or compute it from the `smiles` column of `df`."""
    spark = df.sparkSession
    if has_table(spark, data_dir, "structures"):
        return read_table(spark, data_dir, "structures")
    return materialize(compute_structures(df))
