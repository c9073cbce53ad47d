"""Enrich records with compound data by CAS number, using logged compound service responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogspark.functions.text import is_not_blank, trim
from catalogspark.operators.joins import lookup_join
from catalogspark.operators.ordering import take_first_rows

# Fields read from the two payload types, and the mapping from property to column name.
PAYLOAD_SCHEMA = """struct<
    IdentifierList: struct<CID: array<bigint>>,
    PropertyTable: struct<Properties: array<
        struct<SMILES: string, InChI: string, MolecularFormula: string, IUPACName: string>>>>"""
PROPERTIES = {
    "SMILES": "smiles",
    "InChI": "inchi",
    "MolecularFormula": "formula",
    "IUPACName": "iupac_name",
}
COMPOUND_COLUMNS = ["cid", *PROPERTIES.values()]

# State that inventory enrichment carries over from a previous run.
INVENTORY_PROGRESS_SCHEMA = """
    inci_name string, cas string, cid string, smiles string, inchi string, formula string,
    iupac_name string, checked boolean, attempts int, first_run int"""

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Only these statuses resolve a lookup. Throttled and failed requests leave it pending.
IS_DEFINITIVE_RESPONSE = "http_status IN (200, 404)"
IS_RESOLVED = "coalesce(outcome IN ('found', 'not_found'), false)"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Extract the first `cid` and `properties` from each response, or set `malformed_payload`."""
    # Spark's JSON parser ignores trailing content and may return partial results for invalid input.
    # Wrap the payload in an outer object whose final sentinel field confirms a complete parse.
    payload = F.expr("if(http_status = 200, payload, NULL)")
    wrapped = F.concat(F.lit('{"body": '), payload, F.lit(', "ended": true}'))
    schema = f"body {PAYLOAD_SCHEMA}, ended boolean, corrupt string"
    body = "if(parsed.ended AND parsed.corrupt IS NULL, parsed.body, NULL)"
    return responses.withColumn(
        "parsed", F.from_json(wrapped, schema, STRICT_JSON_OPTIONS)
    ).selectExpr(
        "* EXCEPT (payload, parsed)",
        f"if(parsed IS NOT NULL AND {body} IS NULL, payload, NULL) AS malformed_payload",
        f"string(get({body}.IdentifierList.CID, 0)) AS cid",
        f"get({body}.PropertyTable.Properties, 0) AS properties",
    )


def _get_latest_responses(
    parsed: DataFrame, endpoint: str, value_column: str
) -> DataFrame:
    recency = F.expr(
        f"if({IS_DEFINITIVE_RESPONSE}, struct(fetched_at, response_id), NULL)"
    )
    return (
        parsed.filter(F.col("endpoint") == endpoint)
        .groupBy("lookup_key")
        .agg(
            F.max_by(value_column, recency),
            F.count_if(F.expr(IS_DEFINITIVE_RESPONSE)) > 0,
        )
    )


def resolve_compounds(parsed: DataFrame) -> DataFrame:
    """Return one row per requested CAS number with its `outcome`, `cid` and any properties found."""
    cids = _get_latest_responses(parsed, "cids", "cid").toDF(
        "cas", "cid", "id_answered"
    )
    properties = _get_latest_responses(parsed, "property", "properties").toDF(
        "cid", "found", "described"
    )
    outcome = """CASE WHEN NOT id_answered OR (cid IS NOT NULL AND described IS NOT TRUE)
                      THEN 'unanswered' WHEN found.SMILES <> '' THEN 'found' ELSE 'not_found' END"""
    return lookup_join(cids, properties, "cid", "cas").selectExpr(
        "cas",
        f"{outcome} AS outcome",
        "cid",
        *(
            f"if(found.SMILES <> '', found.{field}, NULL) AS {name}"
            for field, name in PROPERTIES.items()
        ),
    )


def within_cap(pending: DataFrame, id_column: str, cap: int | None) -> Column:
    """Return a predicate for the first `cap` pending rows, ordered by `attempts` and then id.

    Unresolved rows lose priority with each attempt, so retries cannot starve other rows. A cap of
    0 or None matches all rows.
    """
    if not cap:
        return F.lit(True)
    sort_keys = pending.select(F.struct("attempts", id_column).alias("turn"))
    cutoff = (
        take_first_rows(sort_keys, "place", "turn", cap).agg(F.max("turn")).first()[0]
    )
    if cutoff is None:
        return F.lit(False)
    attempts = F.col("attempts")
    return (attempts < cutoff[0]) | (attempts == cutoff[0]) & (
        F.col(id_column) <= cutoff[1]
    )


def enrich_inventory(
    inventory: DataFrame,
    compounds: DataFrame,
    previous_state: DataFrame,
    cap: int | None = None,
    refresh: bool = True,
) -> DataFrame:
    """Add the compound columns, `checked`, `attempts` and `tried` (attempted in this run).

    Rows that match `previous_state` on name and CAS number resume from it. Checked rows do not
    count towards the cap and keep their values, unless `refresh` is set and `compounds` resolves
    them. `first_run` numbers, from 1, the runs in which rows were first attempted.
    """
    saved_exprs = [
        "checked AS settled",
        f"struct({', '.join(COMPOUND_COLUMNS)}) AS saved",
    ]
    progress = previous_state.selectExpr(
        "inci_name", "cas", "attempts", "first_run", *saved_exprs
    )
    with_progress = inventory.join(progress, ["inci_name", "cas"], "left")
    state = with_progress.fillna({"attempts": 0, "settled": False})
    pending = F.expr("cas IS NOT NULL AND NOT settled")
    flagged = state.withColumn(
        "tried", pending & within_cap(state.filter(pending), "line_id", cap)
    )
    current_run = previous_state.selectExpr("coalesce(max(first_run), 0) + 1").scalar()
    needs_lookup = F.expr("tried OR settled" if refresh else "tried")
    with_lookup_key = flagged.withColumns(
        {
            "asked": F.when(needs_lookup, F.col("cas")),
            "first_run": F.coalesce("first_run", F.when(F.col("tried"), current_run)),
        }
    )
    compound_exprs = (
        f"if(tried OR {IS_RESOLVED}, {name}, saved.{name}) AS {name}"
        for name in COMPOUND_COLUMNS
    )
    lookup = compounds.withColumnRenamed("cas", "asked")
    return lookup_join(with_lookup_key, lookup, "asked", "line_id").selectExpr(
        *inventory.columns,
        *compound_exprs,
        f"settled OR {IS_RESOLVED} AS checked",
        "attempts + int(tried) AS attempts",
        "first_run",
        "tried",
    )


def is_pending() -> Column:
    """Return whether a saved row has an unchecked CAS number. `checked` must be boolean."""
    return is_not_blank("cas_no") & ~F.col("checked")


def is_target(state: DataFrame, cap: int | None) -> Column:
    """Return whether a row of `state` is among the next `cap` pending rows to look up."""
    return is_pending() & within_cap(state.filter(is_pending()), "ingredient_id", cap)


def look_up_pending(targets: DataFrame, compounds: DataFrame) -> DataFrame:
    """Attempt one lookup per pending row and add `found`. Unresolved rows keep their values."""
    lookup = compounds.selectExpr("cas AS asked", "outcome", "struct(*) AS new")
    updates = {
        name: F.expr(f"if(outcome = 'found', new.{name}, {name})")
        for name in PROPERTIES.values()
        if name in targets.columns
    }
    updates["cid"] = F.expr(f"if({IS_RESOLVED}, coalesce(new.cid, cid), cid)")
    updates["checked"] = F.expr(IS_RESOLVED)
    updates["attempts"] = F.col("attempts") + 1
    return (
        lookup_join(
            targets.withColumn("asked", trim("cas_no")),
            lookup,
            "asked",
            "ingredient_id",
        )
        .withColumns(updates)
        .selectExpr(*targets.columns, "outcome <=> 'found' AS found")
    )


def enrich_listings(listings: DataFrame, compounds: DataFrame) -> DataFrame:
    """Return the lookup outcome and compound data for each listing, joined on `canonical_cas`."""
    lookup = compounds.selectExpr(
        "cas AS canonical_cas", "outcome", "cid", "smiles AS found_smiles", "formula"
    ).filter("canonical_cas <> ''")
    return lookup_join(listings, lookup, "canonical_cas", "listing_id").selectExpr(
        "listing_id",
        "canonical_cas",
        "if(canonical_cas = '', 'no_cas', coalesce(outcome, 'not_asked')) AS outcome",
        "cid",
        "coalesce(found_smiles, smiles) AS smiles",
        "formula",
    )
