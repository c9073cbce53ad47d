"""Normalise structures in aromatic (lower-case) and Kekulé (double-bond) notation to one form.

Lower-case atoms are kekulised first, so that the same aromaticity rule applies to both notations.
All steps are expressions over a row's `atoms` column and need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogspark.operators.columns import with_pushdown_barrier

# Sentinel bond order for aromatic ring bonds. It never occurs in the input.
AROMATIC_ORDER = 5

ATOM_INDICES = "transform(atoms, (atom, at) -> at)"

# The ring bonds of each atom.
RING_BONDS = """transform(atoms, (atom, at) -> filter(atom.bonds, bond ->
    atom.on_ring AND exists(ring_atoms,
        ring -> array_contains(ring, at) AND array_contains(ring, bond.atom))))"""

# The lower-case atoms that have a free valence for a double bond.
FREE_VALENCE_ATOMS = f"""filter({ATOM_INDICES}, at -> atoms[at].aromatic
    AND aggregate(atoms[at].bonds, atoms[at].hydrogens, (used, bond) -> used + bond.order) < CASE
        WHEN atoms[at].element = 'C' THEN 4 - abs(atoms[at].charge)
        WHEN atoms[at].element = 'B' THEN 3 - atoms[at].charge
        WHEN atoms[at].element IN ('N', 'P', 'As') THEN 3 + atoms[at].charge
        ELSE 2 + atoms[at].charge END)"""

# Greedily pair free-valence atoms into double bonds, taking the one with fewest candidates first.
PAIRED_ATOMS = """aggregate(spare, cast(array() AS array<int>), (done, turn) -> concat(done, coalesce(
    array_min(transform(
        transform(array_except(spare, done), at -> array_prepend(
            array_except(array_intersect(ring_bonds[at].atom, spare), done), at)),
        choices -> if(size(choices) > 1, struct(size(choices), slice(choices, 1, 2) AS pair), NULL)
    )).pair, array())))"""

UNSATURATED_ATOMS = f"""filter({ATOM_INDICES}, at -> atoms[at].element IN ('C', 'N')
    AND (array_contains(ring_bonds[at].order, 2) OR array_contains(spare, at)))"""

LONE_PAIR_ATOMS = f"""filter({ATOM_INDICES}, at -> atoms[at].on_ring AND atoms[at].element IN ('N', 'O', 'S')
    AND atoms[at].charge = 0 AND array_max(atoms[at].bonds.order) = 1
    AND NOT array_contains(spare, at))"""


def _build_rings_expr(start_atoms: str, ring_size: int, allowed: str = "true") -> str:
    """Build SQL to find rings of `ring_size` from `start_atoms` via `allowed` unsaturated atoms.

    The bonds are traversed again, since in a bridged system these need not be the smallest rings.
    """
    extended_paths = f"""flatten(transform(paths, path -> transform(
        filter(ring_bonds[element_at(path, -1)].atom, next ->
            {allowed} AND array_contains(unsaturated, next) AND NOT array_contains(path, next)),
        next -> array_append(path, next))))"""
    initial_paths = (
        f"cast(transform({start_atoms}, at -> array(at)) AS array<array<int>>)"
    )
    return f"""filter(aggregate(sequence(2, {ring_size}), {initial_paths}, (paths, step) -> {extended_paths}), path ->
        path[1] < element_at(path, -1)
        AND array_contains(ring_bonds[path[0]].atom, element_at(path, -1)))"""


AROMATIC_RINGS = f"""concat(
    {_build_rings_expr("unsaturated", 6, allowed="next > path[0]")},
    {_build_rings_expr("lone_pairs", 5)})"""

REWRITTEN_ATOMS = f"""transform(atoms, (atom, at) -> named_struct(
    'element', atom.element,
    'aromatic', false,
    'charge', atom.charge,
    'hydrogens', atom.hydrogens,
    'on_ring', atom.on_ring,
    'bonds', transform(atom.bonds, bond -> named_struct('atom', bond.atom, 'order', CASE
        WHEN NOT atom.on_ring THEN bond.order
        WHEN exists(aromatic_rings, ring -> array_contains(ring, at)
            AND array_contains(ring, bond.atom)
            AND abs(array_position(ring, at) - array_position(ring, bond.atom))
                IN (1, size(ring) - 1)) THEN {AROMATIC_ORDER}
        WHEN array_contains(paired, at) AND (array_position(paired, at) + 1) DIV 2
            = (array_position(paired, bond.atom) + 1) DIV 2 THEN 2
        ELSE bond.order END))))"""


def aromatize(structures: DataFrame) -> DataFrame:
    """Set aromatic ring bonds to `AROMATIC_ORDER` and add an `aromatic_atoms` count.

    A carbon or nitrogen is unsaturated if it has a double bond on a ring. An aromatic ring has six
    such atoms, or four plus an uncharged N, O or S with only single bonds. The `aromatic`
    (lower-case) flag is cleared on every atom.
    """
    steps = (
        {"ring_bonds": RING_BONDS, "spare": FREE_VALENCE_ATOMS},
        {
            "paired": PAIRED_ATOMS,
            "unsaturated": UNSATURATED_ATOMS,
            "lone_pairs": LONE_PAIR_ATOMS,
        },
        {"aromatic_rings": AROMATIC_RINGS},
        {"atoms": REWRITTEN_ATOMS},
    )
    df = structures
    for step in steps:
        df = with_pushdown_barrier(
            df, **{name: F.expr(sql) for name, sql in step.items()}
        )
    aromatic_count = F.size(F.array_distinct(F.flatten("aromatic_rings")))
    return df.select(*structures.columns, aromatic_count.alias("aromatic_atoms"))
