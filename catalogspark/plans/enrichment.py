"""Jobs that enrich ingredients with compound data."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogspark.functions.basic import percent
from catalogspark.functions.text import is_true, null_if_empty, trim
from catalogspark.operators import enrichment
from catalogspark.operators.ordering import take_first_rows
from catalogspark.plans.inventory import (
    CLEAN_INVENTORY,
    load_parsed_lines,
    save_clean_inventory,
)
from catalogspark.plans.stored import load_exported_catalogue
from catalogspark.session import materialize, observe, run_concurrently
from catalogspark.settings import DEFAULTS, Settings
from catalogspark.sources.store import Store
from catalogspark.sources.tables import conform, empty_table, read_table

ENRICHED_INGREDIENTS = "enriched_ingredients"
ENRICHED_INVENTORY = "enriched_inventory"
ENRICHED_INVENTORY_CSV = "enriched_inventory_csv"


def _load_parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.parse_responses(read_table(spark, data_dir, "lookup_responses"))


def load_known_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the compound service's lookup result for each CAS number."""
    return enrichment.resolve_compounds(_load_parsed_responses(spark, data_dir))


def enrich_incrementally(
    store: Store,
    inventory: DataFrame,
    compounds: DataFrame,
    settings: Settings,
    refresh: bool = True,
) -> DataFrame:
    """Enrich a clean inventory and save it to `store`, resuming from the last saved version."""
    progress_table = store.table(ENRICHED_INVENTORY)
    if progress_table.exists() and not settings.fresh:
        previous_state = conform(
            progress_table.read(), enrichment.INVENTORY_PROGRESS_SCHEMA
        )
    else:
        previous_state = empty_table(store.spark, enrichment.INVENTORY_PROGRESS_SCHEMA)
    return store.publish(
        ENRICHED_INVENTORY,
        enrichment.enrich_inventory(
            inventory, compounds, previous_state, settings.lookup_cap, refresh
        ),
        tried=F.count_if("tried"),
        newly_found=F.expr("count_if(tried AND smiles IS NOT NULL)"),
        newly_not_found=F.expr("count_if(tried AND checked AND smiles IS NULL)"),
        found=F.count("smiles"),
        not_found=F.expr("count_if(checked AND smiles IS NULL)"),
        unanswered=F.expr("count_if(tried AND NOT checked)"),
        never_tried=F.expr(
            "count_if(cas IS NOT NULL AND NOT checked AND attempts = 0)"
        ),
    ).drop("attempts", "tried")


def enrich_saved_inventory(
    store: Store,
    compounds: DataFrame,
    settings: Settings = DEFAULTS,
    refresh: bool = True,
) -> DataFrame:
    """Enrich the clean inventory, which must already exist in `store`, and save the result there."""
    inventory = store.table(CLEAN_INVENTORY, "csv").read()
    enriched = enrich_incrementally(store, inventory, compounds, settings, refresh)
    store.publish(ENRICHED_INVENTORY_CSV, enriched, "csv")
    return enriched


def enrich_until_complete(
    store: Store, compounds: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Repeat `enrich_saved_inventory` until every target is attempted; return the saved CSV."""
    inventory = store.table(CLEAN_INVENTORY, "csv").read()
    targets_per_run = settings.targets_per_run or 0
    if 0 < targets_per_run < 1:
        targets_per_run *= inventory.dropna(subset="cas").count()
    run_settings = replace(settings, lookup_cap=math.ceil(targets_per_run))
    while True:
        enrich_saved_inventory(store, compounds, run_settings, refresh=False)
        metrics = store.read_report(ENRICHED_INVENTORY)
        _write_run_report(store, metrics)
        if not metrics["never_tried"]:
            return store.table(ENRICHED_INVENTORY_CSV).read()
        run_settings = replace(run_settings, fresh=False)


def _write_run_report(store: Store, metrics: Mapping[str, int]) -> None:
    """Write a run report, named after the saved table version to avoid overwriting earlier ones."""
    version = store.table(ENRICHED_INVENTORY).current_folders()[-1].rpartition("/")[2]
    run_metrics = {
        "tried": metrics["tried"],
        "found": metrics["newly_found"],
        "not_found": metrics["newly_not_found"],
        "unanswered": metrics["unanswered"],
    }
    totals = {name: metrics[name] for name in ("found", "not_found", "never_tried")}
    store.report(
        f"enrichment_runs/{version}", {"this_run": run_metrics, "totals": totals}
    )


def _clean_and_resolve(store: Store, data_dir: str, settings: Settings) -> DataFrame:
    """Materialize and return the known compounds while concurrently saving the clean inventory."""
    _, compounds = run_concurrently(
        store.spark,
        lambda: save_clean_inventory(
            load_parsed_lines(store.spark, data_dir, settings), store
        ),
        lambda: materialize(load_known_compounds(store.spark, data_dir)),
    )
    return compounds


def clean_and_enrich(store: Store, data_dir: str, settings: Settings) -> DataFrame:
    """Clean and enrich a release, saving both stages, and return the enriched inventory."""
    return enrich_saved_inventory(
        store, _clean_and_resolve(store, data_dir, settings), settings
    )


def _load_saved_ingredients(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    catalogue = load_exported_catalogue(spark, data_dir, settings)
    return catalogue.withColumns({"checked": is_true("checked"), "attempts": F.lit(0)})


def _load_current_ingredients(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load the ingredients, including any progress that previous runs saved in `out_dir`."""
    progress_table = Store(spark, settings.out_dir).table(
        ENRICHED_INGREDIENTS, key=["ingredient_id"]
    )
    if progress_table.exists() and not settings.fresh:
        return progress_table.read()
    return _load_saved_ingredients(spark, data_dir, settings)


def _split_into_partitions(df: DataFrame, num_partitions: int) -> Iterator[DataFrame]:
    """Hash-partition ingredients so they are computed once and each partition scans only its files."""
    partitioned = df.withColumn(
        "part", F.pmod(F.hash("ingredient_id"), F.lit(max(num_partitions, 1)))
    )
    if num_partitions > 1:
        partitioned = materialize(
            partitioned.hint("rebalance", "part"), partition_by=["part"]
        )
    return (
        partitioned.filter(F.col("part") == i).drop("part")
        for i in range(num_partitions)
    )


def compound_lookup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve each CAS number to a compound and its properties using the latest service responses.

    Each number maps to its first compound ID, the join key for properties. `outcome` is 'found',
    'not_found' or 'unanswered'. Malformed payloads count as not found and are quarantined.
    """
    responses = materialize(_load_parsed_responses(spark, data_dir))
    malformed = responses.dropna(subset="malformed_payload").drop("cid", "properties")
    Store(spark, settings.out_dir).quarantine("malformed_payloads", malformed)
    return enrichment.resolve_compounds(responses)


def compound_enrich(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich the clean inventory with compound ID, structure, formula and IUPAC name.

    A row stays unchecked until the service responds, so a later run retries it.
    Capped runs that share an `out_dir` resume where the previous run stopped.
    """
    enriched = clean_and_enrich(Store(spark, settings.out_dir), data_dir, settings)
    return enriched.select("inci_name", "cas", *enrichment.COMPOUND_COLUMNS, "checked")


def inventory_enrich_resume(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich the full clean inventory over multiple runs, each resuming from the last checkpoint.

    Each run attempts `targets_per_run` unchecked rows, prioritizing unattempted rows so that retries
    cannot starve them. `first_run` is the run that first attempted a row, or null if it has no CAS
    number. Progress saved in `out_dir` by any job is reused unless `fresh` is set.
    """
    store = Store(spark, settings.out_dir)
    enriched = enrich_until_complete(
        store, _clean_and_resolve(store, data_dir, settings), settings
    )
    compound_cols = (
        null_if_empty(name).alias(name) for name in enrichment.COMPOUND_COLUMNS
    )
    return enriched.select(
        "inci_name", "line_id", "cas", *compound_cols, "checked", "first_run"
    )


def enrich_next_batch(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ingredients for the next capped run to look up, with the total pending count.

    The batch contains up to `next_batch_size` unchecked rows that have a CAS number, taking the
    lowest IDs first.
    """
    pending = _load_current_ingredients(spark, data_dir, settings).filter(
        enrichment.is_pending()
    )
    candidates = pending.select(
        "ingredient_id", "inci_name", trim("cas_no").alias("lookup_cas")
    )
    return take_first_rows(
        candidates, "position", "ingredient_id", settings.next_batch_size
    ).select(
        "ingredient_id",
        F.col("position").cast("int"),
        "lookup_cas",
        F.coalesce(null_if_empty("inci_name"), "lookup_cas").alias("display_name"),
        pending.agg(F.count("*")).scalar().alias("pending_total"),
    )


def enrich_resume(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Look up unchecked ingredients, checkpointing progress to limit the work lost on interruption.

    Each checkpoint writes only the rows it looked up. The next run in the same `out_dir` resumes
    from there and, if capped, prioritizes the rows with the fewest attempts.
    """
    store = Store(spark, settings.out_dir)
    progress_table = store.table(ENRICHED_INGREDIENTS, key=["ingredient_id"])

    def initialize_state() -> DataFrame:
        if settings.fresh or not progress_table.exists():
            return progress_table.replace(
                _load_saved_ingredients(spark, data_dir, settings)
            )
        progress_table.compact()
        return progress_table.read()

    state, compounds = run_concurrently(
        spark,
        initialize_state,
        lambda: materialize(load_known_compounds(spark, data_dir)),
    )
    is_target = enrichment.is_target(state, settings.lookup_cap)
    row_count, checked_count, target_count = state.agg(
        F.count("*"), F.count_if("checked"), F.count_if(is_target)
    ).first()

    resolved_count = found_count = 0
    lookup_results = enrichment.look_up_pending(state.filter(is_target), compounds)
    for batch in _split_into_partitions(
        lookup_results, math.ceil(target_count / settings.save_every)
    ):
        metrics = {"settled": F.count_if("checked"), "found": F.count_if("found")}
        observed_batch, observation = observe(batch, metrics)
        progress_table.add(observed_batch.drop("found"))
        resolved_count += observation.get["settled"]
        found_count += observation.get["found"]

    store.report(
        ENRICHED_INGREDIENTS,
        {
            "this_run": {
                "targets": target_count,
                "found": found_count,
                "still_pending": target_count - resolved_count,
            },
            "totals": {
                "ingredients": row_count,
                "checked": checked_count + resolved_count,
            },
        },
    )
    return progress_table.read().select(
        "ingredient_id", "cas_no", "cid", "smiles", "formula", "iupac_name", "checked"
    )


def enrich_run_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute metrics and resulting coverage for a dry run of `enrich_resume` from the current state.

    Returns one row and saves nothing. `errors` counts targets for which no structure is found, and
    `still_pending` counts the subset with no response from the service.
    """
    state = _load_current_ingredients(spark, data_dir, settings)
    is_target = enrichment.is_target(state, settings.lookup_cap)
    lookup_results = enrichment.look_up_pending(
        state.filter(is_target), load_known_compounds(spark, data_dir)
    )
    target_count = F.count("found")
    found_count = F.count_if("found")
    return lookup_results.unionByName(
        state.filter(~is_target), allowMissingColumns=True
    ).agg(
        target_count.alias("total"),
        found_count.alias("success"),
        (target_count - found_count).alias("errors"),
        F.expr("count_if(NOT found AND NOT checked) AS still_pending"),
        percent(found_count, target_count, 1).alias("coverage_pct"),
        F.count("*").alias("ingredients_total"),
        F.count("smiles").alias("smiles_total"),
    )
