"""Tests that run jobs on a small synthetic catalogue and check hand-computed results."""

import csv
import json
from datetime import UTC, datetime

import pytest
from catalogspark.plans import enrichment, search, similarity, star
from tests.support import collect_sorted_tuples, write_tables

GLY = "56-81-5"
GLYCOL = "57-55-6"
OLIVE = "8001-25-0"
TRIOL, DIOL = "OCC(O)CO", "CC(O)CO"
FIRST = datetime(2026, 1, 1, tzinfo=UTC)
SECOND = datetime(2026, 1, 2, tzinfo=UTC)
MOLECULE = "Molécule chimique"
MIXTURE = "BEESWAX/(OLIVE OIL)"


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def build_cid_response(*ids):
    return json.dumps({"IdentifierList": {"CID": ids}})


TABLES = {
    "ingredients": table(
        "inci_name cas_no function_list restriction smiles formula checked",
        ("GLYCERIN", GLY, "HUMECTANT, Solvent", None, TRIOL, "C3H8O3", " TRUE "),
        ("PROPYLENE GLYCOL", GLYCOL, "humectant", None, DIOL, "C3H8O2", "False"),
        ("BEESWAX", None, "EMOLLIENT", "III/1 "),
        (MIXTURE, OLIVE, "PERFUMING"),
        ("GLYCERIN",),
        (None,),
    ),
    "listings": table(
        "source supplier ingredient_name cas price_raw listed_at in_stock country ec currency"
        " restriction",
        ("supplier", "A", "glycérine", "56815", "10", FIRST, 1, "FR", "1"),
        ("supplier", "A", "Glycerin", GLY, "8", SECOND, 1, "DE", "1 "),
        ("supplier", "B", "GLYCERIN", GLY, "2", FIRST, 0, None, "2"),
        ("supplier", "C", "glycerin", GLY, "4", FIRST),
        ("supplier", "C", "glycerin", GLY, "0,5/g", None),
        ("COSING", None, "GLYCEROL", GLY, None, FIRST, None, None, None, None, "IV"),
        ("supplier", "B", "Glycerin", None, "on request", SECOND),
        (
            "supplier",
            "A",
            "propylene  glycol",
            GLYCOL,
            "1",
            FIRST,
            None,
            "FR",
            None,
            "JPY",
        ),
        ("supplier", "B", "blend", f"57-55-7 / {GLYCOL}", "$3/l", FIRST),
        ("supplier", "C", "mystery", None, "7", SECOND),
    ),
    "functional_roles": table(
        "ingredient_id role",
        *[
            (1, "humectant"),
            (1, "humectant"),
            (2, "humectant"),
            (9, "solvent"),
            (None, "x"),
        ],
    ),
    "molecular_descriptors": table("ingredient_id mol_weight", (1, 1.0), (9, 2.0)),
    "structures": table(
        "smiles logp tpsa bits",
        (TRIOL, -1.5, 60.0, range(10)),
        (DIOL, -0.5, 40.0, range(9)),
    ),
    "lookup_responses": table(
        "endpoint lookup_key attempt fetched_at http_status payload",
        ("cids", GLYCOL, 1, FIRST, 200, build_cid_response(5)),
        ("cids", GLYCOL, 1, SECOND, 200, build_cid_response(7, 8)),
        (
            "property",
            "7",
            1,
            SECOND,
            200,
            '{"PropertyTable": {"Properties": [{"SMILES": "C"}]}}',
        ),
        ("cids", GLY, 1, FIRST, 200, '{"IdentifierList": {"CID": [7'),
        ("cids", OLIVE, 3, FIRST, 429),
    ),
    "inventory_lines": table(
        "file_name line_text",
        *(
            ("new.csv", line)
            for line in [
                "Release 2",
                "INCI name,CAS No,Function",
                f"Propylene glycol,{GLYCOL},humectant",
                f" glycerin ,{GLY},-",
                "",
                "GLYCERIN,1,",
                "nan,2,",
                "Water,,,surplus",
                "Aqua",
            ]
        ),
    ),
    "catalogue_files": table(
        "file_name file_bytes",
        (
            "A.v2.CSV",
            "Nom;Unit price;Tarif;CAS\ncire d'été;1,5;9;56815\n".encode("latin-1"),
        ),
        ("B.xlsx",),
        ("C.pdf",),
        ("D.txt", b"note"),
    ),
    "catalogue_cells": table(
        "file_id sheet cells",
        (2, "one", ["Spring list"]),
        (2, "one", ["Price", "Name"]),
        (2, "one", ["3", "Urea"]),
        (3, "p1", [" Produit ", "Prix"]),
        (3, "p2", [" Talc ", "2"]),
    ),
    "search_requests": table(
        "query_text match_mode wanted_roles matters",
        ("^gly", None),
        ("(", "regex"),
        ("(", "literal"),
        (None, None, ["SOLVENT", "Humectant"]),
        ("wax", None, None, ["Huile"]),
    ),
    "similarity_requests": table(
        "inci_name smiles top_n", ("GLYCERIN",), ("AQUA",), (None, DIOL, 1)
    ),
}

GLYCERIN_LISTINGS = [1, 2, 3, 4, 5, 6]
SUPPLIER_ROWS = [("A.v2", "cire d'été", "1,5"), ("B", "Urea", "3"), ("C", "Talc", "2")]
OFFER_COLUMNS = "supplier ingredient_name price_raw"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), **TABLES)


@pytest.mark.parametrize(
    ("run", "name", "columns", "rows"),
    [
        (enrichment.compound_lookup, "malformed_payloads", ["lookup_key"], [(GLY,)]),
        (search.ingredient_search, "invalid_search_patterns", ["*"], [(2, "(")]),
        (similarity.similar_ingredients, "unknown_ingredients", ["*"], [(2, "AQUA")]),
        (
            star.star_pricing,
            "unlinked_prices",
            ["unmatched.ingredient_name"],
            [("mystery",)],
        ),
    ],
)
def test_quarantined_rows_can_be_read_back(
    spark, folder, store, settings, run, name, columns, rows
):
    run(spark, folder, settings)
    assert (
        collect_sorted_tuples(store.table(f"quarantine/{name}").read().select(columns))
        == rows
    )
