"""Properties derived from a molecular structure: validity, size, weight and fingerprint.

Each molecule's atoms are stored in a single array column, so none of these require a shuffle.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogspark.functions.elements import atomic_weight_thousandths, total_weight
from catalogspark.functions.fingerprints import hash_to_fingerprint
from catalogspark.functions.smiles import parse_smiles
from catalogspark.functions.text import is_not_blank, trim
from catalogspark.operators.aromaticity import aromatize
from catalogspark.operators.columns import with_pushdown_barrier

# Maximum radius, in bonds, of the atom environments in a fingerprint.
FINGERPRINT_RADIUS = 2

# Allowed valences for the SMILES organic subset (elements that may be written without brackets).
VALENCES = """map(
    'C', array(4), 'O', array(2), 'N', array(3), 'S', array(2, 4, 6), 'P', array(3, 5),
    'B', array(3), 'F', array(1), 'Cl', array(1), 'Br', array(1), 'I', array(1))"""

# Hydrogens per atom: the explicit count, or else the implicit count that fills the lowest valence
# its bonds allow. Null if the bonds exceed every valence. An aromatic atom uses one free valence
# for its ring.
HYDROGEN_COUNTS_EXPR = f"""zip_with(
    atoms,
    transform(atoms, atom -> aggregate(atom.bonds, 0, (used, bond) -> used + bond.order)),
    (atom, used) -> coalesce(atom.written_h, array_min(transform(
        filter({VALENCES}[atom.element], valence -> valence >= used),
        valence -> greatest(valence - used - int(atom.aromatic), 0)))))"""


def parse_molecules(rows: DataFrame) -> DataFrame:
    """Parse `smiles` into `atoms`, `ring_atoms`, `hydrogens` and `mol_weight`, dropping blanks.

    The weight is null if and only if the structure is invalid: it is malformed, contains an
    unknown element, or has an atom that exceeds its maximum valence.
    """
    parsed = rows.filter(is_not_blank("smiles")).withColumn(
        "parsed", parse_smiles(trim("smiles"))
    )
    flattened = parsed.selectExpr(
        "* EXCEPT (parsed)",
        "parsed.atoms",
        "parsed.rings AS ring_atoms",
        "parsed.ring_count",
    )
    atom_weights = F.zip_with(
        "atoms",
        "hydrogens",
        lambda atom, hydrogens: atomic_weight_thousandths(atom.element)
        + hydrogens * atomic_weight_thousandths(F.lit("H")),
    )
    with_hydrogens = flattened.withColumn("hydrogens", F.expr(HYDROGEN_COUNTS_EXPR))
    return with_pushdown_barrier(with_hydrogens, mol_weight=total_weight(atom_weights))


def measure_structures(rows: DataFrame) -> DataFrame:
    """Add `valid` and, for valid structures, `heavy_atoms`, `fragments`, `rings` and weight."""
    bond_count_expr = (
        "int(aggregate(atoms, 0, (ends, atom) -> ends + size(atom.bonds)) / 2)"
    )
    return parse_molecules(rows).selectExpr(
        *rows.columns,
        "mol_weight IS NOT NULL AS valid",
        "if(valid, size(array_remove(atoms.element, 'H')), NULL) AS heavy_atoms",
        f"if(valid, size(atoms) + ring_count - {bond_count_expr}, NULL) AS fragments",
        "if(valid, ring_count, NULL) AS rings",
        "mol_weight",
    )


def parse_heavy_atom_graphs(rows: DataFrame) -> DataFrame:
    """Parse the valid molecules, adding explicit hydrogen atoms to their neighbours' counts.

    Each element of `atoms` has its `hydrogens`, `on_ring`, and `bonds` to heavy atoms only.
    """
    heavy_bonds_expr = """transform(atoms, atom ->
        filter(atom.bonds, bond -> atoms[bond.atom].element <> 'H'))"""
    graph_expr = """transform(atoms, (atom, at) -> named_struct(
        'element', atom.element,
        'aromatic', atom.aromatic,
        'charge', atom.charge,
        'hydrogens', hydrogens[at] + size(atom.bonds) - size(heavy_bonds[at]),
        'on_ring', exists(ring_atoms, ring -> array_contains(ring, at)),
        'bonds', heavy_bonds[at]))"""
    valid = parse_molecules(rows).dropna(subset="mol_weight")
    with_heavy_bonds = valid.withColumn("heavy_bonds", F.expr(heavy_bonds_expr))
    return with_pushdown_barrier(with_heavy_bonds, atoms=F.expr(graph_expr)).drop(
        "hydrogens", "heavy_bonds"
    )


def add_fingerprints(graphs: DataFrame, radius: int = FINGERPRINT_RADIUS) -> DataFrame:
    """Add `environment_count` and the `bits` of a circular fingerprint (Rogers and Hahn, 2010).

    An atom's environment at each radius is a hash of its own and its neighbours' environments at
    the previous radius. Neighbour hashes are sorted, so the result is independent of atom order.
    """
    initial_hash_expr = """transform(atoms, atom -> if(atom.element = 'H', NULL, xxhash64(
        atom.element, atom.aromatic, atom.charge, atom.hydrogens,
        size(atom.bonds), atom.on_ring)))"""
    radius_cols = [f"radius_{step}" for step in range(radius + 1)]
    hashed = with_pushdown_barrier(graphs, radius_0=F.expr(initial_hash_expr))
    for prev_col, radius_col in pairwise(radius_cols):
        next_hash_expr = f"""zip_with(atoms, {prev_col}, (atom, own) -> nvl2(own, xxhash64(own, sort_array(
            transform(atom.bonds, bond -> xxhash64(bond.order, {prev_col}[bond.atom])))), NULL))"""
        hashed = with_pushdown_barrier(hashed, **{radius_col: F.expr(next_hash_expr)})
    distinct_hashes = (
        F.array_distinct(F.array_compact(radius_col)) for radius_col in radius_cols
    )
    return hashed.withColumn("environments", F.concat(*distinct_hashes)).select(
        *graphs.columns,
        F.size("environments").alias("environment_count"),
        hash_to_fingerprint("environments").alias("bits"),
    )


def fingerprint_structures(
    rows: DataFrame, radius: int = FINGERPRINT_RADIUS, as_written: bool = False
) -> DataFrame:
    """Return the rows with a valid `smiles`, adding `environment_count` and `bits`.

    The aromatic and all Kekulé forms of a ring produce the same bits, unless `as_written` is set.
    """
    graphs = (
        parse_heavy_atom_graphs(rows)
        if as_written
        else aromatize(parse_heavy_atom_graphs(rows))
    )
    return add_fingerprints(graphs, radius).select(
        *rows.columns, "environment_count", "bits"
    )


def fingerprint_aromatic_forms(rows: DataFrame) -> DataFrame:
    """Like `fingerprint_structures`, but also return the `aromatic_atoms` count."""
    fingerprints = add_fingerprints(aromatize(parse_heavy_atom_graphs(rows)))
    return fingerprints.select(
        *rows.columns, "aromatic_atoms", "environment_count", "bits"
    )
