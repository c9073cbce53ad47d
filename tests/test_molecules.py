"""Tests for SMILES validation, molecular weights, fingerprints and computed properties."""

import random

from catalogspark.operators.molecules import fingerprint_structures, measure_structures
from catalogspark.operators.properties import estimate_properties
from catalogspark.plans import chemistry
from catalogspark.sources.tables import read_table
from tests.support import (
    collect_dicts,
    read_stored_rows,
    collect_sorted_tuples,
    write_tables,
)

# Expected heavy atom count, fragment count, ring count and molecular weight.
VALID_SMILES = {
    "O": (1, 1, 0, 18.02),
    "C(C(CO)O)O": (6, 1, 0, 92.09),
    "C1=CC(=CN=C1)C(=O)N": (9, 1, 1, 122.13),
    "c1ccc2ccccc2c1": (10, 1, 2, 128.17),
    "CC(=O)[O-].[Na+]": (5, 2, 0, 82.03),
    "C[C@@H](N)C(=O)O": (6, 1, 0, 89.09),
    "F/C=C\\F": (4, 1, 0, 64.03),
    "[H]O[H]": (1, 1, 0, 18.02),
    "[H][H]": (0, 1, 0, 2.02),
    "C1.C1": (2, 1, 0, 30.07),
    "C=%12CC%12.C1CC1": (6, 2, 2, 82.15),
    "CS(=O)C": (4, 1, 0, 78.14),
    "CS(C)C": (4, 1, 0, 78.18),
    "[NH4+].[Cl-]": (2, 2, 0, 53.49),
    "[Zn++]": (1, 1, 0, 65.38),
}

# Synthetic, deliberately invalid SMILES strings.
INVALID_SMILES = """C(C C)C C1CC C11 C1C1 C=1CC#1 C() (C)C C((C)) =C C= C==C C. .C C..C C(C=) C=(C) C.(C)
    [Xx] [C Na unknown C(C)(C)(C)(C)C O=N(=O)C FCl(C) O#C""".split()

# Published logP and polar surface area, followed by hydrogen bond donor and acceptor counts.
PROPERTIES = {
    "C(C(CO)O)O": (-1.67, 60.69, 3, 3),
    "CCO": (0.0, 20.23, 1, 1),
    "C1=CC=CC=C1": (1.69, 0.0, 0, 0),
    "c1ccccc1": (1.69, 0.0, 0, 0),
    "C1=CC=C2C=CC=CC2=C1": (2.84, 0.0, 0, 0),
    "C1=COC=C1": (1.28, 13.14, 0, 1),
    "C1=CC=C(C=C1)C(=O)O": (1.38, 37.3, 1, 1),
    "C1=CC=C(C(=C1)C(=O)O)O": (1.09, 57.53, 2, 2),
    "C1=CC(=CN=C1)C(=O)N": (0.18, 55.98, 1, 2),
    "C(C(=O)O)C(CC(=O)O)(C(=O)O)O": (-1.25, 132.13, 4, 4),
    "CC(=O)OC1=CC=CC=C1C(=O)O": (1.31, 63.6, 1, 3),
    "CC(=O)NC1=CC=C(C=C1)O": (1.35, 49.33, 2, 2),
    "CC(C)CC1=CC=C(C=C1)C(C)C(=O)O": (3.07, 37.3, 1, 1),
}


def evaluate_by_smiles(spark, operator, structures):
    df = spark.createDataFrame([(smiles,) for smiles in structures], "smiles string")
    return {smiles: tuple(values) for smiles, *values in operator(df).collect()}


def test_valid_structures_are_measured_and_invalid_ones_flagged(spark):
    expected = {smiles: (True, *values) for smiles, values in VALID_SMILES.items()}
    expected |= dict.fromkeys(INVALID_SMILES, (False, None, None, None, None))
    assert (
        evaluate_by_smiles(spark, measure_structures, [*expected, None, " "])
        == expected
    )


def test_properties_match_published_values(spark):
    structures = [*PROPERTIES, "C(C"]
    actual = evaluate_by_smiles(
        spark, lambda df: estimate_properties(df, "smiles"), structures
    )
    assert actual == PROPERTIES


def random_molecule(rng):
    """Return each atom's element, bond orders by neighbour and hydrogen count for a random molecule."""
    valences = {"C": 4, "N": 3, "O": 2}
    elements = rng.choices("CCCCNO", k=rng.randint(1, 14))
    bonds = [{} for _ in elements]

    def get_free_valence(atom):
        return valences[elements[atom]] - sum(bonds[atom].values())

    for _ in range(len(elements) * 3 // 2):
        atom_a, atom_b = rng.choices(range(len(elements)), k=2)
        bond_order = min(
            rng.choice([1, 1, 1, 2]), get_free_valence(atom_a), get_free_valence(atom_b)
        )
        if atom_a != atom_b and atom_b not in bonds[atom_a] and bond_order:
            bonds[atom_a][atom_b] = bonds[atom_b][atom_a] = bond_order
    return elements, bonds, [get_free_valence(atom) for atom in range(len(elements))]


def to_random_smiles(elements, bonds, rng):
    """Serialize the molecule as SMILES using random start atoms and a random traversal order."""
    visited, ring_labels = set(), {}

    def traverse(atom, parent):
        children = [
            n
            for n in rng.sample(list(bonds[atom]), len(bonds[atom]))
            if n not in visited
        ]
        visited.update([atom, *children])
        smiles = elements[atom]
        for neighbour in bonds[atom].keys() - {parent, *children}:
            label = ring_labels.setdefault(
                frozenset((atom, neighbour)), 10 + len(ring_labels)
            )
            smiles += "=" * (bonds[atom][neighbour] - 1) + f"%{label}"
        return smiles + "".join(
            f"({'=' * (bonds[atom][n] - 1)}{traverse(n, atom)})" for n in children
        )

    start_atoms = rng.sample(range(len(elements)), len(elements))
    return ".".join(traverse(atom, None) for atom in start_atoms if atom not in visited)


def count_environments(elements, bonds, hydrogens):
    def is_in_ring(start_atom, path):
        neighbours = bonds[path[-1]]
        closes_ring = len(path) > 2 and start_atom in neighbours
        return closes_ring or any(
            is_in_ring(start_atom, [*path, n]) for n in neighbours if n not in path
        )

    atoms = range(len(elements))
    environments = [
        (elements[n], hydrogens[n], len(bonds[n]), is_in_ring(n, [n])) for n in atoms
    ]
    count = len(set(environments))
    for _ in range(2):
        environments = [
            (
                environments[n],
                *sorted((o, environments[m]) for m, o in bonds[n].items()),
            )
            for n in atoms
        ]
        count += len(set(environments))
    return count


def test_fingerprints_count_environments_and_match_for_equivalent_smiles(spark):
    rng = random.Random(9)
    molecules = [random_molecule(rng) for _ in range(200)]
    smiles_variants = [
        [to_random_smiles(*molecule[:2], rng) for _ in range(3)]
        for molecule in molecules
    ]
    equivalent_smiles = ["OC", "[H]O[C@H]([H])[H]"]
    actual = evaluate_by_smiles(
        spark, fingerprint_structures, [*sum(smiles_variants, equivalent_smiles), "C(C"]
    )
    for molecule, (first, *others) in zip(molecules, smiles_variants):
        count, bits = actual[first]
        assert count == count_environments(*molecule) >= len(bits) > 0
        assert all(actual[other] == actual[first] for other in others)
    assert actual[equivalent_smiles[0]] == actual[equivalent_smiles[1]]
    assert "C(C" not in actual
    assert {bit // 64 for _, bits in actual.values() for bit in bits} == set(range(32))


def test_chemistry_jobs_on_input_tables(spark, data_dir, store, settings):
    validated_rows = collect_dicts(chemistry.smiles_validate(spark, data_dir, settings))
    validated_by_id = {row["ingredient_id"]: row for row in validated_rows}
    input_rows = [
        row
        for row in read_stored_rows(data_dir, "ingredients")
        if (row["smiles"] or "").strip()
    ]
    assert validated_by_id.keys() == {row["ingredient_id"] for row in input_rows}
    valid_ids = {key for key, row in validated_by_id.items() if row["valid"]}
    assert store.table("quarantine/invalid_structures").read().count() == len(
        input_rows
    ) - len(valid_ids)

    rows_with_weight = [
        row
        for row in collect_dicts(chemistry.formula_weight(spark, data_dir))
        if row["mol_weight"] and row["ingredient_id"] in valid_ids
    ]
    assert len(rows_with_weight) > len(valid_ids) / 2
    for row in rows_with_weight:
        weight_diff = round(
            row["mol_weight"] - validated_by_id[row["ingredient_id"]]["mol_weight"], 2
        )
        # A hydrate's formula includes one water molecule (18.015 g/mol) that its SMILES omits.
        assert weight_diff in (
            (18.01, 18.02) if row["formula"].endswith("H2O") else (0,)
        )

    for job in (chemistry.circular_fingerprints, chemistry.structure_properties):
        assert sorted(
            row["ingredient_id"] for row in collect_dicts(job(spark, data_dir))
        ) == sorted(valid_ids)


def test_structure_table_deduplicates_smiles_and_includes_computed_values(
    spark, tmp_path
):
    input_rows = [
        {"smiles": smiles} for smiles in ("CCO", "OCC(O)CO", "CCO", "C(C", " ", None)
    ]
    data_dir = write_tables(
        tmp_path, ingredients=input_rows, listings=[*input_rows, {"smiles": "C1C"}]
    )
    structures_df = chemistry.structure_table(spark, data_dir)
    assert structures_df.dtypes == read_table(spark, data_dir, "structures").dtypes

    properties = collect_sorted_tuples(chemistry.structure_properties(spark, data_dir))
    fingerprints = collect_sorted_tuples(
        chemistry.circular_fingerprints(spark, data_dir)
    )
    assert collect_sorted_tuples(structures_df) == [
        ("C(C", *[None] * 5),
        ("C1C", *[None] * 5),
        ("CCO", *properties[0][1:], fingerprints[0][-1]),
        ("OCC(O)CO", *properties[1][1:], fingerprints[1][-1]),
    ]
