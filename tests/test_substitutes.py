"""Tests for the substitute search: edge-case results and shuffle behaviour."""

import random
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from catalogspark.operators.blocking import find_bucket_pairs
from catalogspark.operators.fingerprint_join import FingerprintGroups, build_index
from catalogspark.operators.structure_similarity import find_substitutes
from catalogspark.session import materialize
from tests.support import configured, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("no_broadcast")

PRICED_SCHEMA = """
    ingredient_id bigint, bits array<int>, price double, restriction string, function_list string"""


def generate_priced_rows():
    """Generate analogues of varied sizes, with duplicates, repeated ids, nulls and empty values."""
    rng = random.Random(11)
    fingerprints = [None, [], [], [-5, 5000], [-5, 5000]]
    for size in [*range(1, 16), 40, 75, 200]:
        bits = rng.sample(range(2048), size)
        fingerprints += [
            sorted(rng.sample(bits, size - n * size // 16)) for n in range(6)
        ]
    roles = [
        None,
        "",
        "solvent",
        " Solvent, masking,,solvent",
        "masking",
        "MASKING,emollient",
    ]
    restrictions = [None, None, " ", "III"]
    rows = [
        (n, bits, float(rng.randint(1, 4)), rng.choice(restrictions), rng.choice(roles))
        for n, bits in enumerate(fingerprints)
    ]
    return [*rows, *rows[::7], (0, fingerprints[-1], 9.0, None, "solvent,masking")]


def expected_substitutes(rows, threshold):
    def parse_roles(text):
        return {role.strip().lower() for role in (text or "").split(",")} - {""}

    ingredients = [
        (n, set(bits), *fields, parse_roles(text))
        for n, bits, *fields, text in rows
        if bits
    ]
    candidates = {}
    for ingredient_id, bits, price, _, roles in ingredients:
        for other_id, other_bits, other_price, restriction, other_roles in ingredients:
            score = len(bits & other_bits) / len(bits | other_bits)
            is_unrestricted = not (restriction or "").strip()
            if (
                other_price < price
                and is_unrestricted
                and roles & other_roles
                and score >= threshold
            ):
                candidates.setdefault((ingredient_id, price), []).append(
                    (other_price, -score, other_id)
                )
    best = ((*key, *min(matches)) for key, matches in candidates.items())
    return sorted(
        (ingredient_id, price, other_id, other_price, -neg_score)
        for ingredient_id, price, other_price, neg_score, other_id in best
    )


@pytest.fixture
def priced(spark):
    return materialize(spark.createDataFrame(generate_priced_rows(), PRICED_SCHEMA))


@pytest.fixture
def shuffles_of(spark, monkeypatch, capsys):
    """Return a function listing each shuffle's columns in a query and its intermediate writes."""
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **options):
        writer._df.explain("formatted")
        original_parquet(writer, *args, **options)

    def capture_shuffle_columns(build_df):
        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", explain_and_write)
            with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
                materialize(build_df())
        exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
        return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]

    return capture_shuffle_columns


@pytest.mark.parametrize(("threshold", "tile"), [(0.7, 1024), (0.7, 4), (0.85, 1024)])
def test_substitutes_match_brute_force(priced, threshold, tile):
    expected = expected_substitutes(generate_priced_rows(), threshold)
    assert (
        collect_sorted_tuples(find_substitutes(priced, threshold, tile))
        == expected
        != []
    )


def test_every_row_is_labelled_with_its_group(priced):
    index_df = priced.selectExpr("nullif(ingredient_id, 108) AS ingredient_id", "bits")
    groups = FingerprintGroups.of(index_df)
    expected_df = index_df.join(groups.rows, "bits", "left").select(
        "ingredient_id", "group_id", "members"
    )
    assert groups.label(index_df).dtypes == expected_df.dtypes
    assert collect_sorted_tuples(groups.label(index_df)) == collect_sorted_tuples(
        expected_df
    )


@pytest.mark.parametrize("commonest", ["string(NULL)", "'7'", "'unknown'"])
def test_build_index_shuffles_structures_once(spark, shuffles_of, commonest):
    smiles_expr = (
        f"if(id % 2 = 0, {commonest}, nullif(string(id % 900), '1')) AS smiles"
    )
    ingredients_df = materialize(
        spark.range(8000).selectExpr("id % 7000 AS ingredient_id", smiles_expr)
    )
    distinct_df = spark.range(800).selectExpr(
        "string(id) AS smiles", "if(id % 9 = 0, NULL, array(int(id))) AS bits"
    )
    structures_df = materialize(distinct_df.union(distinct_df))
    index_df = build_index(ingredients_df, structures_df)
    expected_df = ingredients_df.join(distinct_df.dropna(), "smiles").select(
        index_df.columns
    )
    assert collect_sorted_tuples(index_df) == collect_sorted_tuples(expected_df)
    # In the shuffle that deduplicates structures, the fingerprint column is named `first`.
    assert not any("bits" in columns for columns in shuffles_of(lambda: index_df))


def test_fingerprints_are_shuffled_once_per_step(priced, shuffles_of):
    shuffles = shuffles_of(lambda: find_substitutes(priced, 0.7))
    grouping_shuffles = 1
    duplicate_label_shuffles = 2
    role_join_shuffles = 1
    fingerprint_shuffles = sum("bits" in columns for columns in shuffles)
    assert (
        fingerprint_shuffles
        == grouping_shuffles + duplicate_label_shuffles + role_join_shuffles
    )
    assert sum("block" in columns for columns in shuffles) == 1


def test_both_sides_of_bucket_join_share_one_shuffle(priced, shuffles_of):
    shuffles = shuffles_of(lambda: find_substitutes(priced, 0.7))
    assert (
        sum("bucket" in columns and "rare" not in columns for columns in shuffles) == 1
    )


@pytest.mark.parametrize(
    "tile", [1024, 16], ids=["no crowded bucket", "one crowded bucket"]
)
def test_ranked_bucket_pairs_match_self_join(spark, tile):
    entries_df = spark.range(600).selectExpr(
        "if(id % 5 = 0, -1, id % 97) AS bucket",
        "named_struct('size', id % 4, 'id', id % 388) AS item",
        "id % 3 > 0 AND id % 97 > 0 AS as_a",
        "true AS as_b",
    )
    left_df = entries_df.filter("as_a").selectExpr("bucket", "item AS a")
    joined_df = left_df.join(
        entries_df.selectExpr("bucket", "item AS b"), "bucket"
    ).filter("a < b")
    pairs_df = find_bucket_pairs(
        entries_df, 600, F.expr("a < b"), lambda df, _: df, tile, F.col("item.size")
    )
    assert collect_sorted_tuples(pairs_df) == collect_sorted_tuples(
        joined_df.drop("bucket")
    )
