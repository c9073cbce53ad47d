"""Tests that fingerprints are invariant to SMILES ring notation."""

import pytest

from catalogspark.operators.molecules import fingerprint_aromatic_forms
from catalogspark.plans import chemistry, similarity
from tests.support import collect_dicts, collect_sorted_tuples, write_tables

# Maps each substance to its aromatic atom count, followed by equivalent SMILES strings.
SMILES_VARIANTS = {
    "benzoic acid": (6, "OC(=O)c1ccccc1", "C1=CC=C(C=C1)C(=O)O"),
    "salicylic acid": (
        6,
        "OC(=O)c1ccccc1O",
        "OC(=O)C1=CC=CC=C1O",
        "OC(=O)C1=C(O)C=CC=C1",
    ),
    "naphthalene": (
        10,
        "c1ccc2ccccc2c1",
        "C1=CC=C2C=CC=CC2=C1",
        "C1=CC2=C(C=C1)C=CC=C2",
    ),
    "biphenyl": (12, "c1ccccc1c1ccccc1", "c1ccccc1-c1ccccc1", "C1=CC=CC=C1C1=CC=CC=C1"),
    "pyrene": (
        16,
        "c1cc2ccc3cccc4ccc(c1)c2c34",
        "C1=CC2=C3C(=C1)C=CC4=CC=CC(=C43)C=C2",
    ),
    "indole": (9, "c1ccc2[nH]ccc2c1", "C1=CC=C2C(=C1)C=CN2", "C1=CC2=C(C=C1)C=CN2"),
    "furan": (5, "c1ccoc1", "C1=COC=C1"),
    "thiazole": (5, "c1cscn1", "C1=CSC=N1"),
    "methylpyridinium": (6, "C[n+]1ccccc1", "C[N+]1=CC=CC=C1"),
    "coumarin": (
        6,
        "O=c1ccc2ccccc2o1",
        "C1=CC=C2C(=C1)C=CC(=O)O2",
        "C1=CC2=C(C=C1)C=CC(=O)O2",
    ),
    "caffeine": (5, "Cn1cnc2c1c(=O)n(C)c(=O)n2C", "CN1C=NC2=C1C(=O)N(C(=O)N2C)C"),
    "bridged benzene": (6, "C1Cc2ccc1cc2", "C1CC2=CC=C1C=C2", "C1=CC2=CC=C1CC2"),
    "pyridone": (0, "O=c1cccc[nH]1", "c1cc[nH]c(=O)c1", "O=C1C=CC=CN1"),
    "benzoquinone": (0, "O=c1ccc(=O)cc1", "O=C1C=CC(=O)C=C1"),
    "cyclopentadiene": (0, "C1=CCC=C1", "C1C=CC=C1"),
    "thiophene oxide": (0, "O=S1C=CC=C1", "C1=CS(=O)C=C1"),
    "rings joined by double bonds": (
        0,
        "C1CC1=C1C=CC(C=C1)=C1CC1",
        "C1=CC(=C2CC2)C=CC1=C1CC1",
    ),
}


@pytest.fixture(scope="module")
def found(spark):
    all_smiles = [
        smiles for _, *variants in SMILES_VARIANTS.values() for smiles in variants
    ]
    df = spark.createDataFrame(
        [(s,) for s in [*all_smiles, "C(", " ", None]], "smiles string"
    )
    return {
        row.pop("smiles"): row for row in collect_dicts(fingerprint_aromatic_forms(df))
    }


@pytest.mark.parametrize("substance", SMILES_VARIANTS)
def test_equivalent_smiles_have_same_fingerprint(found, substance):
    aromatic_atoms, reference, *variants = SMILES_VARIANTS[substance]
    assert found[reference]["aromatic_atoms"] == aromatic_atoms
    assert all(found[variant] == found[reference] for variant in variants)


def test_fingerprints_differ_by_substance_and_invalid_smiles_are_skipped(found):
    assert len({tuple(row["bits"]) for row in found.values()}) == len(SMILES_VARIANTS)
    assert found["OC(=O)c1ccccc1"]["environment_count"] == 18


def test_only_aromatic_rings_change_a_fingerprint(spark, data_dir):
    baseline_df = chemistry.circular_fingerprints(spark, data_dir).select(
        "ingredient_id", "bits"
    )
    baseline_bits = dict(baseline_df.collect())
    rows = collect_dicts(similarity.aromatic_fingerprints(spark, data_dir))
    assert sorted(row["ingredient_id"] for row in rows) == sorted(baseline_bits)
    for row in rows:
        assert (row["bits"] == baseline_bits[row["ingredient_id"]]) == (
            row["aromatic_atoms"] == 0
        )


def test_search_reuses_saved_fingerprints_until_catalogue_changes(
    spark, tmp_path, settings
):
    def write_inputs(name):
        return write_tables(
            tmp_path / "data",
            ingredients=[{"inci_name": name, "smiles": "C1=CC=CC=C1O"}],
            similarity_requests=[{"smiles": "Oc1ccccc1"}],
        )

    def search(data_dir):
        neighbours_df = similarity.computed_structure_search(spark, data_dir, settings)
        is_reused = any(
            "aromatic_fingerprints" in path for path in neighbours_df.inputFiles()
        )
        return is_reused, collect_sorted_tuples(
            neighbours_df.select("inci_name", "similarity")
        )

    data_dir = write_inputs("PHENOL")
    similarity.aromatic_fingerprints(spark, data_dir, settings)
    assert search(data_dir) == (True, [("PHENOL", 1.0)])
    assert search(write_inputs("CARBOLIC ACID")) == (False, [("CARBOLIC ACID", 1.0)])
