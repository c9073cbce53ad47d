"""Molecular descriptors from atom contributions: logP, TPSA and hydrogen bond donors and acceptors.

Molecules are exploded into one row of features per atom. The first matching rule gives each atom's
contribution, and contributions are summed per molecule.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogspark.functions.text import is_not_blank
from catalogspark.operators.aromaticity import aromatize
from catalogspark.operators.columns import with_pushdown_barrier
from catalogspark.operators.molecules import add_fingerprints, parse_heavy_atom_graphs
from catalogspark.operators.partitioning import repartition_for_parallelism
from catalogspark.session import materialize

AtomRules = Mapping[str, Mapping[str, float]]

# Contributions of heavy atoms to logP, by element (Wildman and Crippen, 1999).
ATOM_LOGP_RULES: AtomRules = {
    "C": {
        "aromatic AND hydrogens > 0": 0.1581,
        "aromatic AND doubles > 0": -0.8186,
        "aromatic AND substituent IS NULL": 0.2955,
        "aromatic AND aryls > 0": 0.2713,
        "aromatic AND substituent = 'C'": 0.1360,
        "aromatic AND substituent = 'N'": 0.4619,
        "aromatic AND substituent = 'O'": 0.5437,
        "aromatic AND substituent = 'S'": 0.1893,
        "aromatic AND substituent = 'Cl'": 0.2450,
        "aromatic AND substituent = 'Br'": 0.1980,
        "aromatic AND substituent IN ('F', 'I')": 0.0,
        "aromatic": -0.5443,
        "triples > 0": 0.0017,
        "double_partner <> 'C'": -0.2783,
        "doubles > 0 AND aryls > 0": 0.2640,
        "doubles > 0": 0.1551,
        "aryls > 0 AND hydrogens = 3 AND substituent = 'C'": 0.08452,
        "aryls > 0 AND hydrogens = 3": -0.1444,
        "aryls > 0 AND hydrogens = 2": -0.0516,
        "aryls > 0 AND hydrogens = 1": 0.1193,
        "aryls > 0": -0.0967,
        "beside_heteroatom AND hydrogens >= 2": -0.2035,
        "beside_heteroatom": -0.2051,
        "carbons < degree": 0.2148,
        "hydrogens >= 2": 0.1441,
        "true": 0.0,
    },
    "N": {
        "aromatic AND charge > 0": -1.119,
        "aromatic AND charge = 0": -0.3239,
        "charge > 0 AND hydrogens > 0": -1.950,
        "charge > 0 AND triples = 0": -0.3396,
        "charge <> 0": 0.2887,
        "triples > 0": 0.01508,
        "doubles > 0 AND hydrogens > 0": 0.08387,
        "doubles > 0": 0.1836,
        "hydrogens = 2 AND aryls > 0": -1.0270,
        "hydrogens = 2": -1.0190,
        "hydrogens = 1 AND aryls > 0": -0.5188,
        "hydrogens = 1": -0.7096,
        "hydrogens = 0 AND aryls > 0": -0.4458,
        "hydrogens = 0": -0.3187,
        "true": -0.4806,
    },
    "O": {
        "aromatic": 0.1552,
        "hydrogens > 0": -0.2893,
        "degree = 2 AND aryls > 0": -0.4195,
        "degree = 2": -0.0684,
        "substituent IN ('N', 'O')": 0.0335,
        "substituent = 'S'": -0.3339,
        "charge < 0 AND substituent = 'C' AND beside_double_bond": -1.326,
        "charge < 0": -1.189,
        "aryls > 0": 0.1788,
        "substituent = 'C' AND heteroatoms_beyond = 2": 0.4833,
        "substituent = 'C' AND aryl_beyond": 0.1129,
        "substituent = 'C'": -0.1526,
        "true": -0.1188,
    },
    "S": {
        "aromatic": 0.6237,
        "charge <> 0 OR double_partner IN ('N', 'O', 'P', 'S')": -0.0024,
        "true": 0.6482,
    },
    "P": {"true": 0.8612},
    "F": {"charge = 0": 0.4202, "true": -2.996},
    "Cl": {"charge = 0": 0.6895, "true": -2.996},
    "Br": {"charge = 0": 0.8456, "true": -2.996},
    "I": {"charge = 0": 0.8857, "true": -2.996},
    "Li Na K Rb Cs": {"charge > 0": -2.996, "true": -0.3808},
    "Be Mg Ca Sr Ba B Al Ga In Tl Si Ge Sn Pb As Sb Bi Se Te Po": {"true": -0.3808},
}
DEFAULT_METAL_LOGP = -0.0025

# Contributions of each hydrogen to logP, by the atom it is bonded to (same source).
HYDROGEN_LOGP_RULES: AtomRules = {
    "C": {"true": 0.1230},
    "N": {"true": 0.2142},
    "O": {
        "substituent = 'N'": 0.2142,
        "substituent IN ('O', 'S')": 0.2980,
        "substituent = 'C' AND aryls = 0 AND beside_double_bond": 0.2980,
    },
}
DEFAULT_HYDROGEN_LOGP = -0.2677

# Polar surface area of nitrogen and oxygen atoms in square angstroms (Ertl, Rohde and Selzer, 2000).
TPSA_RULES: AtomRules = {
    "N": {
        "aromatic AND charge > 0 AND hydrogens > 0": 14.14,
        "aromatic AND charge > 0 AND substituent IS NULL": 4.10,
        "aromatic AND charge > 0": 3.88,
        "aromatic AND hydrogens > 0": 15.79,
        "aromatic AND degree = 2": 12.89,
        "aromatic AND substituent IS NULL": 4.41,
        "aromatic": 4.93,
        "charge > 0 AND triples > 0": 4.36,
        "charge > 0 AND hydrogens >= 3": 27.64,
        "charge > 0 AND hydrogens = 2 AND doubles > 0": 25.59,
        "charge > 0 AND hydrogens = 2": 16.61,
        "charge > 0 AND hydrogens = 1 AND doubles > 0": 13.97,
        "charge > 0 AND hydrogens = 1": 4.44,
        "charge > 0 AND doubles > 0": 3.01,
        "charge > 0": 0.0,
        "triples > 0": 23.79,
        "hydrogens >= 2": 26.02,
        "hydrogens = 1 AND doubles > 0": 23.85,
        "hydrogens = 1 AND in_triangle": 21.94,
        "hydrogens = 1": 12.03,
        "doubles > 0": 12.36,
        "in_triangle": 3.01,
        "true": 3.24,
    },
    "O": {
        "aromatic": 13.14,
        "charge < 0": 23.06,
        "hydrogens > 0": 20.23,
        "doubles > 0": 17.07,
        "in_triangle": 12.53,
        "true": 9.23,
    },
}

# These rules treat a ring as aromatic if the SMILES marks it so, or if its atoms contribute six pi
# electrons: one for a double bond to a ring atom, two for a lone pair, none for a carbonyl.
SEXTET_RINGS = """filter(ring_atoms, ring ->
    forall(ring, at -> atoms[at].aromatic)
    OR size(ring) >= 5 AND 6 <=> aggregate(ring, 0, (electrons, at) -> electrons + CASE
        WHEN exists(atoms[at].bonds, bond -> bond.order = 2 AND atoms[bond.atom].on_ring) THEN 1
        WHEN atoms[at].element = 'C' AND exists(atoms[at].bonds,
            bond -> bond.order = 2 AND atoms[bond.atom].element <> 'C') THEN 0
        WHEN atoms[at].element IN ('N', 'O', 'S') AND atoms[at].charge <= 0
            AND array_max(atoms[at].bonds.order) = 1 THEN 2 END))"""

IS_DONOR = "element IN ('N', 'O', 'S') AND hydrogens > 0"

# Acid hydroxyls, amide nitrogens and pyrrole-type nitrogens (lone pair in the ring) are not acceptors.
IS_ACCEPTOR = """charge <= 0 AND CASE element
    WHEN 'O' THEN NOT (hydrogens > 0 AND beside_acyl)
    WHEN 'S' THEN degree <= 2
    WHEN 'N' THEN if(aromatic, degree + hydrogens = 2, doubles + triples > 0 OR NOT beside_acyl)
    END"""


def _contribution_expr(rules: AtomRules, default: float) -> Column:
    branches = []
    for elements, cases in rules.items():
        symbols = ", ".join(f"'{symbol}'" for symbol in elements.split())
        when_clauses = " ".join(
            f"WHEN {condition} THEN {value}" for condition, value in cases.items()
        )
        branches.append(f"WHEN element IN ({symbols}) THEN CASE {when_clauses} END")
    # Decimal literals keep the sum independent of aggregation order.
    return F.expr(f"coalesce(CASE {' '.join(branches)} END, {default})")


def _extract_atom_features(graphs: DataFrame, key: str) -> DataFrame:
    """Return one row per heavy atom of each molecule, with the feature columns used by the rules.

    `doubles`, `triples`, `aryls`, `substituent` and `double_partner` exclude bonds within the
    atom's own aromatic rings. The `*_beyond` columns describe the other atoms bonded to its first
    neighbour.
    """
    with_rings = with_pushdown_barrier(graphs, aromatic_rings=F.expr(SEXTET_RINGS))
    atom_structs_sql = """transform(atoms, (atom, at) -> named_struct(
        'element', atom.element,
        'charge', atom.charge,
        'hydrogens', atom.hydrogens,
        'degree', size(atom.bonds),
        'aromatic', array_contains(aromatic_atoms, at),
        'in_triangle', exists(ring_atoms, ring -> size(ring) = 3 AND array_contains(ring, at)),
        'near', transform(
            filter(atom.bonds, bond -> NOT (atom.on_ring AND exists(aromatic_rings,
                ring -> array_contains(ring, at) AND array_contains(ring, bond.atom)))),
            bond -> named_struct(
                'order', bond.order,
                'element', atoms[bond.atom].element,
                'aromatic', array_contains(aromatic_atoms, bond.atom),
                'beyond', if(atom.element = 'C', NULL, transform(
                    filter(atoms[bond.atom].bonds, far -> far.atom <> at),
                    far -> named_struct(
                        'order', far.order,
                        'element', atoms[far.atom].element,
                        'aromatic', array_contains(aromatic_atoms, far.atom))))))))"""
    heteroatoms = "array('N', 'O', 'P', 'S', 'F', 'Cl', 'Br', 'I')"
    feature_exprs = {
        "doubles": "size(array_remove(array_remove(near.order, 1), 3))",
        "triples": "size(array_remove(array_remove(near.order, 1), 2))",
        "aryls": "size(array_remove(near.aromatic, false))",
        "carbons": "size(near) - size(array_remove(near.element, 'C'))",
        "substituent": "get(near, 0).element",
        "double_partner": "get(near, int(array_position(near.order, 2)) - 1).element",
        "beside_heteroatom": f"arrays_overlap(near.element, {heteroatoms})",
        "beside_double_bond": "array_contains(get(near, 0).beyond.order, 2)",
        "beside_acyl": """exists(near, it -> NOT it.aromatic
            AND exists(it.beyond, far -> far.order = 2 AND far.element <> 'C'))""",
        "heteroatoms_beyond": "size(array_remove(get(near, 0).beyond.element, 'C'))",
        "aryl_beyond": "array_contains(get(near, 0).beyond.aromatic, true)",
    }
    atoms = (
        with_rings.withColumn("aromatic_atoms", F.flatten("aromatic_rings"))
        .selectExpr(key, f"inline({atom_structs_sql})")
        .filter("element <> 'H'")
    )
    return with_pushdown_barrier(
        atoms, **{name: F.expr(sql) for name, sql in feature_exprs.items()}
    )


def _sum_contributions(graphs: DataFrame, key: str) -> DataFrame:
    hydrogen_logp = F.col("hydrogens") * _contribution_expr(
        HYDROGEN_LOGP_RULES, DEFAULT_HYDROGEN_LOGP
    )
    logp = _contribution_expr(ATOM_LOGP_RULES, DEFAULT_METAL_LOGP) + hydrogen_logp
    return (
        _extract_atom_features(graphs, key)
        .groupBy(key)
        .agg(
            F.round(F.sum(logp), 2).cast("double").alias("logp"),
            F.sum(_contribution_expr(TPSA_RULES, 0.0)).cast("double").alias("tpsa"),
            F.count_if(F.expr(IS_DONOR)).cast("int").alias("hbd"),
            F.count_if(F.expr(IS_ACCEPTOR)).cast("int").alias("hba"),
        )
    )


def estimate_properties(df: DataFrame, key: str) -> DataFrame:
    """Estimate `logp`, `tpsa`, `hbd` and `hba` for rows with a valid `smiles`. `key` must be unique."""
    return _sum_contributions(parse_heavy_atom_graphs(df), key)


def compute_structures(df: DataFrame) -> DataFrame:
    """Build the `structures` table from the `smiles` in `df`, with an extra `mol_weight` column.

    Each distinct SMILES is parsed once. All derived columns are null for an invalid SMILES.
    """
    distinct_smiles = df.select("smiles").filter(is_not_blank("smiles")).distinct()
    graphs = materialize(
        parse_heavy_atom_graphs(repartition_for_parallelism(distinct_smiles))
    )
    descriptors = distinct_smiles.join(
        _sum_contributions(graphs, "smiles"), "smiles", "left"
    )
    fingerprints = add_fingerprints(aromatize(graphs))
    return descriptors.join(
        fingerprints.select("smiles", "bits", "mol_weight"), "smiles", "left"
    )
