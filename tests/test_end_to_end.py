"""End-to-end tests from synthetic raw files to search, sharing one output directory."""

import json
from dataclasses import replace
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from catalogspark import Explorer, Settings
from catalogspark.plans import catalogue, chemistry, quality, search, similarity, star
from catalogspark.sources.tables import table_path
from tests.support import arrow_table, collect_sorted_tuples

INVENTORY = """sep=,
INCI name,CAS No,Function
Glycerin,56-81-5,"HUMECTANT, SOLVENT"
Propylene Glycol,57-55-6,HUMECTANT
Benzoic Acid,65-85-0,ANTIMICROBIAL
Shea Butter,-,EMOLLIENT
"""
OFFERS = "Produit;N° CAS;Prix\nGlycérine;56815;2,50 EUR/kg\nShea Buttter;;9 EUR/kg\n"
STRUCTURES = {
    "56-81-5": "OCC(O)CO",
    "57-55-6": "CC(O)CO",
    "65-85-0": "OC(=O)C1=CC=CC=C1",
}


def generate_responses():
    metadata = {
        "attempt": 1,
        "fetched_at": datetime(2026, 1, 1, tzinfo=UTC),
        "http_status": 200,
    }
    for cid, (cas, smiles) in enumerate(STRUCTURES.items(), 1):
        for endpoint, key, body in (
            ("cids", cas, {"IdentifierList": {"CID": [cid]}}),
            (
                "property",
                str(cid),
                {"PropertyTable": {"Properties": [{"SMILES": smiles}]}},
            ),
        ):
            yield {
                "endpoint": endpoint,
                "lookup_key": key,
                "payload": json.dumps(body),
                **metadata,
            }


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Build the catalogue, import it into the star schema and return a job runner."""
    data_dir = tmp_path_factory.mktemp("raw")
    (data_dir / "inventory.csv").write_text(INVENTORY)
    (data_dir / "drop").mkdir()
    (data_dir / "drop" / "Acme.csv").write_text(OFFERS, "latin-1")
    for name, rows in {
        "lookup_responses": generate_responses(),
        "search_requests": [{"query_text": "gly", "wanted_roles": ["solvent"]}],
        "similarity_requests": [
            {"inci_name": "GLYCERIN", "smiles": "c1ccccc1C(O)=O", "top_n": 1}
        ],
    }.items():
        pq.write_table(arrow_table(name, rows), table_path(data_dir, name))
    settings = Settings(
        out_dir=f"{data_dir}/out",
        inventory_path=f"{data_dir}/inventory.csv",
        supplier_path=f"{data_dir}/drop",
        export_path=f"{data_dir}/out/catalogue_csv",
    )

    def run_job(job, **overrides):
        return job(spark, str(data_dir), replace(settings, **overrides))

    catalogue_df = run_job(catalogue.catalogue_build)
    assert collect_sorted_tuples(
        catalogue_df.select("canonical_name", "supplier", "price_eur_per_kg")
    ) == [
        ("Benzoic Acid", None, None),
        ("Glycerin", "Acme", 2.5),
        ("Propylene Glycol", None, None),
        ("Shea Buttter", "Acme", 9.0),
    ]
    run_job(star.star_import)
    return run_job


def test_quality_and_descriptor_jobs_run_on_imported_star_schema(run):
    assert collect_sorted_tuples(run(quality.integrity_report)) == [(0, 0, 0, 3, 100.0)]
    weights_df = run(star.descriptor_store).select("mol_weight")
    assert collect_sorted_tuples(weights_df) == [(76.1,), (92.09,), (122.12,)]
    assert run(chemistry.descriptor_coverage).first().descriptor_coverage_pct == 100
    assert run(quality.constraint_violations).isEmpty()


@pytest.mark.parametrize("from_export", [False, True])
def test_explorer_searches_star_schema_or_export(run, from_export):
    explorer = run(Explorer.open, fresh=from_export)
    roles = explorer.filters().filter("facet = 'function'").collect()
    assert [row.facet_value for row in roles] == [
        "antimicrobial",
        "humectant",
        "solvent",
    ]
    assert explorer.search("gly").count() == 2
    matches_df = explorer.search("gly", categories=["Humectant"], roles=["Solvent"])
    assert collect_sorted_tuples(matches_df.select("inci_name")) == [("GLYCERIN",)]


def test_explorer_finds_neighbours_by_name_and_arbitrary_smiles(run):
    def get_names(neighbours_df):
        return [row.inci_name for row in neighbours_df.collect()]

    explorer = run(Explorer.open)
    assert get_names(explorer.similar_to("GLYCERIN")) == [
        "PROPYLENE GLYCOL",
        "BENZOIC ACID",
    ]
    assert explorer.similar_to_structure("C(C(CO)O)O").first().similarity == 1
    assert get_names(explorer.similar_to_structure("OC(=O)C1=CC=CC=C1O", top_n=1)) == [
        "BENZOIC ACID"
    ]
    assert (
        get_names(explorer.similar_to("UNKNOWN"))
        == get_names(explorer.similar_to_structure("C("))
        == []
    )
