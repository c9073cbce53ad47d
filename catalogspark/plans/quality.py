"""Data quality jobs for stored tables and incoming records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogspark.functions.cas import cas_key
from catalogspark.functions.text import lower_name, null_if_empty, empty_if_null
from catalogspark.operators import quality
from catalogspark.plans.stored import (
    current_catalogue,
    delivered_catalogue,
    has_star,
    load_stored_table,
)
from catalogspark.session import run_concurrently
from catalogspark.settings import DEFAULTS, Settings
from catalogspark.sources.store import Store
from catalogspark.sources.tables import read_table

log = logging.getLogger(__name__)

# A HyperLogLog sketch with 2**14 registers estimates distinct counts with a 0.8% standard error.
SKETCH_PRECISION = 14


def _load_stored_tables(
    spark: SparkSession, data_dir: str, settings: Settings
) -> dict[str, DataFrame]:
    table_names = ("ingredients", "functional_roles", "molecular_descriptors")
    return {
        name: load_stored_table(spark, data_dir, settings, name) for name in table_names
    }


def integrity_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize foreign key violations, duplicate names and CAS coverage in the stored tables.

    Returns a single row. File storage enforces no constraints, so run this as a quick check after
    a load.
    """
    return quality.summarize_integrity(_load_stored_tables(spark, data_dir, settings))


def constraint_violations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the not-null, unique and foreign key constraint violations in the stored tables.

    Returns one row per violating row and rule. For unique constraints, the first occurrence of a
    duplicated value is not reported.
    """
    violations = quality.find_violations(_load_stored_tables(spark, data_dir, settings))
    return Store(spark, settings.out_dir).publish("constraint_violations", violations)


def inventory_quality_gate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate the catalogue against its acceptance thresholds and record the result.

    Returns one row per check. A low row count, duplicate names or null names fail the gate; low
    CAS number or role coverage is only a warning.
    """
    load_catalogue = (
        current_catalogue if has_star(spark, settings) else delivered_catalogue
    )
    return Store(spark, settings.out_dir).publish(
        "quality_gate",
        quality.run_acceptance_checks(load_catalogue(spark, data_dir, settings)),
        verdict=F.expr("if(bool_and(passed OR NOT blocking), 'passed', 'failed')"),
        failed_checks=F.expr("collect_list(if(passed, NULL, check_name))"),
    )


def source_error_breaker(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the valid listings unless a feed's error rate trips the circuit breaker.

    A feed is a (source, supplier) pair. Feeds above `max_error_rate` trip the breaker and are
    written to the `tripped_feeds` table. Whether or not it trips, invalid listings are quarantined
    with a reason and the error rates of all feeds are returned.
    """
    store = Store(spark, settings.out_dir)
    listings = read_table(spark, data_dir, "listings")
    feed_keys = [empty_if_null(name).alias(name) for name in ("source", "supplier")]
    checked_listings = listings.withColumn("reason", quality.first_listing_error())
    error_rates, _ = run_concurrently(
        spark,
        lambda: store.publish(
            "feed_error_rates",
            quality.compute_error_rates(listings, feed_keys, settings.max_error_rate),
        ),
        lambda: store.quarantine(
            "faulty_listings", checked_listings.filter("reason IS NOT NULL")
        ),
    )
    tripped_table = store.table("tripped_feeds", "json")
    tripped_count = tripped_table.replace(
        error_rates.filter("tripped").drop("tripped")
    ).count()
    (path,) = tripped_table.current_folders()
    if tripped_count:
        log.warning(
            "Publication is withheld because of the %d feeds named in %s",
            tripped_count,
            path,
        )
    else:
        store.publish(
            "accepted_listings",
            checked_listings.filter("reason IS NULL").drop("reason"),
        )
    status = {
        "published": not tripped_count,
        "tripped_feeds": tripped_count,
        "named_in": path,
    }
    store.report("publication", status)
    return error_rates


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of CAS numbers, names and suppliers, per source and overall.

    Overall counts come from merging the per-source HyperLogLog sketches, so the listings are
    scanned only once.
    """
    sketch_inputs = {
        "distinct_cas": cas_key("cas"),
        "distinct_names": null_if_empty(lower_name("ingredient_name")),
        # Sketches ignore empty strings, so add a prefix to make an empty supplier name count.
        "distinct_suppliers": F.concat(F.lit("supplier "), "supplier"),
    }
    sketches = (
        read_table(spark, data_dir, "listings", spread=True)
        .withColumns(sketch_inputs)
        .groupBy(empty_if_null("source").alias("source"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.hll_sketch_agg(name, SKETCH_PRECISION).alias(name)
                for name in sketch_inputs
            ),
        )
    )
    overall = sketches.selectExpr(
        "'all'",
        "''",
        "coalesce(sum(row_count), 0)",
        *(f"hll_union_agg({name})" for name in sketch_inputs),
    )
    # Union each sketch with itself so the estimate is deterministic regardless of input order.
    estimates = (
        f"hll_sketch_estimate(hll_union({name}, {name})) AS {name}"
        for name in sketch_inputs
    )
    all_sketches = sketches.selectExpr("'source' AS scope", "*").union(overall)
    return all_sketches.selectExpr("scope", "source", "row_count", *estimates)
