"""Tests for name matching, fuzzy deduplication and clustering against brute-force results."""

import random
from collections import Counter
from string import ascii_lowercase

import pytest

from catalogspark.operators import deduplication as operators
from catalogspark.operators.linking import cluster_entities
from catalogspark.operators.name_matching import match_names, find_similar_names
from catalogspark.plans import deduplication
from catalogspark.plans.deduplication_sql import LISTING_LINKS, MERGED_LISTINGS
from catalogspark.plans.harmonization_sql import HARMONIZED_NAMES, KEYED_LISTINGS
from catalogspark.plans.pricing_sql import with_prices
from catalogspark.plans.shared_sql import clean_name
from catalogspark.settings import Settings
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_dicts,
    create_df,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)


def generate_misspelt_names(seed, count):
    """Generate names with typos from a small alphabet. Many share a long prefix or suffix."""
    rng = random.Random(seed)

    def random_text(length):
        return "".join(rng.choices("abcdé-", k=length))

    base_names = [
        random_text(length) for length in (1, 2, 5, 9, 10, 19, 20, 21, 30, 41, 60, 220)
    ]
    base_names += [random_text(12) + " leaf extract" for _ in range(25)]
    base_names += ["sodium laureth sulfate grade " + random_text(3) for _ in range(5)]
    names = []
    for name in rng.choices(base_names, k=count):
        for _ in range(rng.randrange(2 + len(name) // 12)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + random_text(rng.randrange(2))
                + name[pos + rng.randrange(2) :]
            )
        names.append(name)
    return names


def create_names_df(spark, names):
    return spark.createDataFrame(
        [(name,) for name in [*names, "", None]], "name string"
    )


@pytest.mark.parametrize(
    ("threshold", "tile"),
    [
        (0.95, 1024),
        (0.95, 4),
        (0.9, 1024),
        (0.8, 16),
        (0.5, 64),
        (0.5, 16),
        (1.0, 1024),
    ],
)
def test_finds_all_similar_pairs(spark, threshold, tile):
    names = generate_misspelt_names(threshold, 500 if threshold > 0.5 else 150)
    pairs_df = find_similar_names(create_names_df(spark, names), threshold, tile)
    assert collect_sorted_tuples(pairs_df) == brute_force.name_pairs(names, threshold)


def test_finds_all_pairs_when_skewed_suffix_bucket_is_split(spark, caplog):
    rng = random.Random(5)
    stems = (
        "".join(rng.choices(ascii_lowercase, k=size))
        for size in [23] * 4000 + [22] * 4000
    )
    names = [stem + " leaf extract" for stem in stems]
    # Each variant has a typo in every segment but the last, so it only matches in the skewed bucket.
    variants = [
        name[:2] + name[3:12] + "x" + name[12:20] + name[21:] for name in names[:300]
    ]
    with caplog.at_level("INFO", "catalogspark"):
        actual = collect_sorted_tuples(
            find_similar_names(create_names_df(spark, names + variants), 0.95)
        )
    assert "after 1 splits" in caplog.text
    assert actual == sorted(
        brute_force.name_pairs(pair, 0.95)[0] for pair in zip(names, variants)
    )


@pytest.mark.parametrize(("threshold", "tile"), [(0.95, 1024), (0.85, 8)])
def test_finds_all_matches_between_two_sets(spark, threshold, tile):
    names = generate_misspelt_names(6, 500)
    query_names = set(names[:300]) - {""}
    reference_names = set(names[200:]) - {""}
    matches_df = match_names(
        create_names_df(spark, query_names),
        create_names_df(spark, reference_names),
        threshold,
        tile,
    )
    assert collect_sorted_tuples(matches_df) == sorted(
        (name, candidate, brute_force.ratio(name, candidate))
        for name in query_names
        for candidate in reference_names
        if brute_force.is_similar(name, candidate, threshold)
    )


@pytest.mark.parametrize(
    ("threshold", "edges_per_task"), [(0.95, 10**6), (0.85, 10**6), (0.9, 150)]
)
def test_fuzzy_dedup_matches_sequential_reference(
    spark, no_broadcast, threshold, edges_per_task
):
    rng = random.Random(threshold)
    names = [" ".join(name.split()) for name in generate_misspelt_names(threshold, 600)]
    names += [max(names, key=names.count)] * 300 + [""] * 5
    rng.shuffle(names)
    records = [(name, rng.randrange(5)) for name in names]
    optional_cols = ["ec", "unit", "country", "smiles"]
    rows = [
        {"ingredient_name": name, **dict.fromkeys(optional_cols[:n], "")}
        for name, n in records
    ]
    scored_df = operators.score_listings(create_df(spark, "listings", rows))
    deduped_df = operators.deduplicate_by_name(
        scored_df, ["listing_id"], threshold, edges_per_task
    )
    assert sorted(
        row.listing_id - 1 for row in deduped_df.collect()
    ) == brute_force.fuzzy_survivors(records, threshold)


def test_record_dropped_mid_iteration_still_eliminates_later_duplicates(spark):
    rows = [
        {"ingredient_name": "Sodium Chloride"},
        {"ingredient_name": "Sodium Chloridee", "ec": "231-598-3"},
        {"ingredient_name": "Ssodium Chloride", "density": float("nan")},
    ]
    scored_df = operators.score_listings(create_df(spark, "listings", rows))
    assert collect_sorted_tuples(
        operators.deduplicate_by_name(scored_df, ["listing_id"], 0.95)
    ) == [("Sodium Chloridee", 2)]


@pytest.mark.parametrize(
    ("split_numbers", "empty_is_missing", "expected"),
    [
        (False, False, [("56-81-5", 1, "200-289-5"), ("5681456-81-5", 1, "")]),
        (True, False, [("56-81-5", 2, "")]),
        (True, True, [("56-81-5", 2, "200-289-5")]),
    ],
)
def test_hybrid_dedup_optionally_splits_cas_numbers_and_fills_empty_strings(
    spark, tmp_path, split_numbers, empty_is_missing, expected
):
    listings = [
        {"cas": "56-81-4/56-81-5", "ec": ""},
        {"cas": "56815", "ec": "200-289-5"},
    ]
    data_dir = write_tables(tmp_path, listings=[*listings, {"cas": "99-99-9"}, {}])
    settings = Settings(split_numbers=split_numbers, empty_is_missing=empty_is_missing)
    merged_df = deduplication.dedup_hybrid(spark, data_dir, settings)
    actual = collect_sorted_tuples(
        merged_df.select("canonical_cas", "merged_rows", "ec")
    )
    assert actual == [("", 1, None), *expected, ("99-99-9", 1, None)]


def test_merge_prefers_trusted_source_name_and_coalesces_fields_in_order(spark):
    rows = [
        {
            "cas": "56815",
            "source": "supplier",
            "ingredient_name": "glycerol",
            "ec": "first",
        },
        {
            "cas": "56-81-5",
            "source": "COSING",
            "ingredient_name": "GLYCERIN",
            "ec": "second",
        },
        {
            "cas": "56 81 5",
            "smiles": "OCC(O)CO",
            "unit": "",
            "country": "FR",
            "density": 1.26,
        },
        {"cas": "56-81-5", "unit": "kg"},
        {"cas": "n/a", "ingredient_name": "glycerin"},
    ]
    scored_df = operators.score_listings(create_df(spark, "listings", rows))
    merged_df = operators.merge_by_cas(
        scored_df, ["listing_id", "ec", "smiles", "unit", "currency"]
    )
    assert collect_sorted_tuples(merged_df) == [
        ("56-81-5", "Glycerin", 4, 3, "first", "OCC(O)CO", "", None)
    ]


@pytest.mark.parametrize("edges_per_task", [1000, 1])
def test_match_keys_of_different_types_never_link(spark, edges_per_task):
    rows = [
        {"cas": "56-81-5", "ingredient_name": "a"},
        {"ec": "56-81-5"},
        {"ingredient_name": "56-81-5"},
        {"ingredient_name": "A ", "ec": "200 -289"},
        {"cas": "7732-18-5", "ec": "200-289"},
        {"ingredient_name": "® ®", "ec": " ", "cas": "-"},
        {"ingredient_name": "® ®", "ec": " ", "cas": "-"},
    ]
    assert collect_sorted_tuples(
        cluster_entities(create_df(spark, "listings", rows), edges_per_task)
    ) == [
        (1, 1, 3, 2),
        (2, 2, 1, 0),
        (3, 3, 1, 0),
        (4, 1, 3, 2),
        (5, 1, 3, 2),
        (6, 6, 1, 0),
        (7, 7, 1, 0),
    ]


def keyed_listings(data_dir, condition="true"):
    sql = f"FROM ({KEYED_LISTINGS}) WHERE {condition} ORDER BY listing_id"
    return run_sql(data_dir, sql).to_pylist()


def expected_survivors(data_dir):
    rows = keyed_listings(data_dir, "canonical_cas = ''")
    num_derived_cols = 2
    records = [
        (
            row["clean_name"],
            sum(value is not None for value in row.values()) - num_derived_cols,
        )
        for row in rows
    ]
    survivor_indices = brute_force.fuzzy_survivors(records, 0.95)
    return [(rows[index]["listing_id"], *records[index]) for index in survivor_indices]


def test_fuzzy_and_hybrid_jobs(spark, data_dir):
    survivors = expected_survivors(data_dir)
    assert (
        collect_sorted_tuples(deduplication.dedup_fuzzy(spark, data_dir)) == survivors
    )

    deduped_df = deduplication.dedup_hybrid(spark, data_dir)
    surviving_ids = [survivor[0] for survivor in survivors]
    survivors_sql = (
        f"SELECT *, 1 AS merged_rows FROM listings WHERE listing_id IN {surviving_ids}"
    )
    union_sql = f"(SELECT * EXCLUDE (canonical_cas) FROM ({MERGED_LISTINGS}) UNION ALL BY NAME {survivors_sql})"
    sql = f"""SELECT {", ".join(deduped_df.columns)}
              FROM ({with_prices(union_sql)}) JOIN ({HARMONIZED_NAMES}) USING (listing_id)"""
    assert_same_rows(collect_dicts(deduped_df), run_sql(data_dir, sql).to_pylist())


def test_name_pair_and_cluster_jobs(spark, data_dir):
    rows = keyed_listings(data_dir, "canonical_cas = '' AND clean_name <> ''")
    names = [row["clean_name"].lower() for row in rows]
    pairs = brute_force.name_pairs(names, 0.95)
    assert (
        collect_sorted_tuples(deduplication.similar_name_pairs(spark, data_dir))
        == pairs
    )

    clusters = brute_force.components(set(names), pairs)
    name_counts = Counter(clusters.values())
    row_counts = Counter(map(clusters.get, names))
    assert collect_sorted_tuples(
        deduplication.name_clusters(spark, data_dir)
    ) == sorted(
        (name, label, name_counts[label], row_counts[label])
        for name, label in clusters.items()
    )


def test_entity_clusters_job(spark, data_dir):
    rows = keyed_listings(data_dir)
    first_id_by_key = {}
    edges = []
    for row in rows:
        values = (
            row["canonical_cas"],
            row["clean_name"],
            "".join((row["ec"] or "").split()),
        )
        for key in enumerate(values):
            if key[1].strip():
                edges.append(
                    (
                        row["listing_id"],
                        first_id_by_key.setdefault(key, row["listing_id"]),
                    )
                )
    entity_ids = brute_force.components([row["listing_id"] for row in rows], edges)
    sizes = Counter(entity_ids.values())
    cas_counts = Counter(
        entity_ids[first_id]
        for (key_type, _), first_id in first_id_by_key.items()
        if key_type == 0
    )
    assert collect_sorted_tuples(
        deduplication.entity_clusters(spark, data_dir)
    ) == sorted(
        (listing, entity, sizes[entity], cas_counts[entity])
        for listing, entity in entity_ids.items()
    )


def test_fuzzy_link_job(spark, data_dir):
    unmatched_filter = f"listing_id IN (SELECT listing_id FROM ({LISTING_LINKS}) WHERE matched_by = 'none')"
    sql = f"SELECT ingredient_id, lower({clean_name('inci_name')}) AS name FROM ingredients"
    ingredients = [
        row for row in run_sql(data_dir, sql).to_pylist() if row["name"].strip()
    ]
    expected = []
    for row in keyed_listings(data_dir, unmatched_filter):
        name = row["clean_name"].lower()
        matches = sorted(
            (-brute_force.ratio(name, candidate["name"]), candidate["ingredient_id"])
            for candidate in ingredients
            if brute_force.is_similar(name, candidate["name"], 0.95)
        )
        if matches:
            expected.append(
                (row["listing_id"], matches[0][1], -matches[0][0], len(matches))
            )
    assert expected
    assert (
        collect_sorted_tuples(deduplication.listing_fuzzy_link(spark, data_dir))
        == expected
    )
