"""Catalogue search by text, category, matter type and role.

A batch of searches runs as one equi-join. Each search is indexed by blocking keys, at least one of
which every match must have: the rarest trigram of its text, falling back to its roles, then its
classes. Each ingredient is therefore compared only with candidate searches. Regex patterns have no
such key, so they are inlined into the scan as literals, in batches, and each pattern serves as the
join key for the rows it matches.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogspark.functions.taxonomy import CATEGORIES, MATTER_TYPES
from catalogspark.functions.text import null_if_empty, parse_roles, shingles
from catalogspark.operators.classification import with_classes
from catalogspark.operators.columns import union_by_name, with_pushdown_barrier
from catalogspark.operators.joins import lookup_join
from catalogspark.operators.ordering import add_row_numbers
from catalogspark.operators.partitioning import sample_for_sizing
from catalogspark.session import materialize

# Unicode case-insensitive matching, Unicode-aware \w and \s, and \n as the only line terminator.
REGEX_FLAGS = "(?iUd)"

# A query without these characters is equivalent to a substring search, which is much cheaper.
REGEX_METACHARACTERS = r"[\\.^$|?*+()\[\]{}]"

CONDITION_COLUMNS = ["pattern", "plain_text", "categories", "matters", "wanted_roles"]
CLASS_COLUMNS = ["main_category", "matter_type"]

# Batch size per catalogue scan for regex patterns and search terms too short for a trigram.
TEXTS_PER_SCAN = 1000

# Trigram frequencies are estimated from a 1-in-N sample of the ingredients.
ROWS_PER_SAMPLE = 20

# Post-join filter. If several roles match, only the first is kept to avoid duplicate results.
MEETS_CONDITIONS = """
    (categories IS NULL OR array_contains(categories, main_category))
    AND (matters IS NULL OR array_contains(matters, matter_type))
    AND (wanted_roles IS NULL OR arrays_overlap(_roles, wanted_roles))
    AND (plain_text IS NULL
         OR contains(_lower_name, plain_text) OR contains(_lower_iupac_name, plain_text))
    AND (NOT startswith(_key, 'role ')
         OR _key = 'role ' || array_min(array_intersect(_roles, wanted_roles)))"""


def prepare_requests(requests: DataFrame) -> DataFrame:
    """Add the `CONDITION_COLUMNS` (null where unset) and a `valid` flag to each request.

    Requests with identical conditions share a `search_key` and are evaluated together.
    """
    is_pattern = F.expr("NOT match_mode <=> 'literal'") & F.col("query_text").rlike(
        REGEX_METACHARACTERS
    )
    pattern_compiles = (
        "try_reflect('java.util.regex.Pattern', 'compile', pattern) IS NOT NULL"
    )
    normalized = requests.withColumns(
        {
            "pattern": F.when(is_pattern, F.concat(F.lit(REGEX_FLAGS), "query_text")),
            "plain_text": F.when(~is_pattern, null_if_empty(F.lower("query_text"))),
            "categories": F.expr("nullif(categories, array())"),
            "matters": F.expr("nullif(matters, array())"),
            "wanted_roles": F.expr(
                "nullif(transform(wanted_roles, role -> lower(role)), array())"
            ),
        }
    )
    search_key = F.unhex(F.sha2(F.to_json(F.struct(*CONDITION_COLUMNS)), 256))
    is_valid = F.expr(f"pattern IS NULL OR {pattern_compiles}")
    return normalized.withColumns({"valid": is_valid, "search_key": search_key})


def match_searches(
    prepared_requests: DataFrame,
    ingredients: DataFrame,
    texts_per_scan: int = TEXTS_PER_SCAN,
) -> DataFrame:
    """Match each valid `search_key` to the classified ingredients that meet all its conditions."""
    searchable = _with_search_columns(ingredients)
    search_index = materialize(
        _index_searches(prepared_requests.filter("valid"), ingredients)
    )

    def match_on(keys: Column) -> DataFrame:
        exploded = searchable.withColumn("_key", F.explode(keys))
        matched = lookup_join(
            exploded, search_index, "_key", "ingredient_id", "inner"
        ).filter(MEETS_CONDITIONS)
        return matched.select("search_key", *ingredients.columns, *CLASS_COLUMNS)

    scan_terms = (
        search_index.filter("pattern IS NOT NULL OR length(_key) < 3")
        .select("_key")
        .distinct()
    )
    batches = batched(
        (term for (term,) in scan_terms.toLocalIterator()), texts_per_scan
    )
    join_keys = F.concat(
        _trigrams(),
        _role_keys("_roles"),
        F.array(_class_key(*map(F.col, CLASS_COLUMNS))),
        _matching_texts(next(batches, ())),
    )
    return union_by_name(
        [
            match_on(join_keys),
            *(materialize(match_on(_matching_texts(batch))) for batch in batches),
        ]
    )


def _index_searches(prepared_requests: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Build an index with one row per distinct search and blocking key (`_key`)."""
    sample = _with_name_columns(
        sample_for_sizing(ingredients, "ingredient_id", ROWS_PER_SAMPLE)
    )
    trigram_counts = (
        sample.select(F.explode(_trigrams()).alias("gram")).groupBy("gram").count()
    )
    searches = (
        prepared_requests.withColumn("gram", F.explode_outer(shingles("plain_text")))
        .join(trigram_counts, "gram", "left")
        .groupBy("search_key", *CONDITION_COLUMNS)
        .agg(F.min_by("gram", F.struct("count", "gram")).alias("rarest"))
    )
    categories, matters = (
        F.coalesce(
            F.array_intersect(F.lit(list(labels)), filter_col), F.lit(list(labels))
        )
        for filter_col, labels in (
            ("categories", CATEGORIES),
            ("matters", MATTER_TYPES),
        )
    )
    class_keys = F.transform(
        categories,
        lambda category: F.transform(
            matters, lambda matter: _class_key(category, matter)
        ),
    )
    text_key = F.coalesce("pattern", "rarest")
    text_keys = F.when(text_key.isNotNull(), F.array(text_key))
    keys = F.coalesce(text_keys, _role_keys("wanted_roles"), F.flatten(class_keys))
    return searches.select(
        "search_key", *CONDITION_COLUMNS, F.explode(keys).alias("_key")
    )


def _trigrams() -> Column:
    """Return name trigrams, padded so a very short name cannot collide with a short term's key."""
    return shingles(
        F.concat_ws("\n", "_lower_name", "_lower_iupac_name", F.lit("\n\n\n"))
    )


def _role_keys(roles: str) -> Column:
    return F.transform(
        F.array_distinct(roles), lambda role: F.concat(F.lit("role "), role)
    )


def _class_key(category: Column, matter: Column) -> Column:
    return F.concat_ws(" ", F.lit("class"), category, matter)


def _matching_texts(terms: Sequence[str]) -> Column:
    """Return an array of the `terms` (regex patterns or short strings) that match a row's names."""
    match_exprs = (
        f"if({_text_match_sql(term, term.startswith(REGEX_FLAGS))}, {_sql_literal(term)}, NULL)"
        for term in terms
    )
    return F.expr(f"array_compact(array({', '.join(['string(NULL)', *match_exprs])}))")


def _text_match_sql(term: str, is_pattern: bool) -> str:
    term_sql = _sql_literal(term)
    if is_pattern:
        return f"inci_name RLIKE {term_sql} OR _iupac_name RLIKE {term_sql}"
    return f"contains(_lower_name, lower({term_sql})) OR contains(_lower_iupac_name, lower({term_sql}))"


def _sql_literal(text: str) -> str:
    """Encode text as a hex SQL literal, so none of its characters can be parsed as SQL syntax."""
    return f"string(X'{text.encode().hex()}')"


def _with_name_columns(ingredients: DataFrame, **extra_cols: Column) -> DataFrame:
    iupac_name = F.expr(
        "iupac_name" if "iupac_name" in ingredients.columns else "string(NULL)"
    )
    return with_pushdown_barrier(
        ingredients,
        _iupac_name=iupac_name,
        _lower_name=F.lower("inci_name"),
        _lower_iupac_name=F.lower(iupac_name),
        **extra_cols,
    )


def _with_search_columns(ingredients: DataFrame) -> DataFrame:
    return _with_name_columns(
        with_classes(ingredients), _roles=parse_roles("function_list")
    )


def search(
    ingredients: DataFrame,
    query: str = "",
    categories: Sequence[str] = (),
    matters: Sequence[str] = (),
    roles: Sequence[str] = (),
    literal: bool = False,
) -> DataFrame:
    """Run a single search as a filter. `query` is a regular expression unless `literal` is set."""
    results = _with_search_columns(ingredients)
    if query:
        results = results.filter(
            _text_match_sql(query if literal else REGEX_FLAGS + query, not literal)
        )
    if roles:
        results = results.filter(
            F.arrays_overlap("_roles", F.lit([role.lower() for role in roles]))
        )
    for name, allowed_values in zip(CLASS_COLUMNS, (categories, matters)):
        if allowed_values:
            results = results.filter(F.col(name).isin(*allowed_values))
    return results.select(*ingredients.columns, *CLASS_COLUMNS)


def compute_facets(ingredients: DataFrame) -> DataFrame:
    """Return each facet's values with their sort `position` and ingredient count."""
    facets_sql = """explode(map(
        'category', array(main_category), 'matter', array(matter_type),
        'function', roles, 'inci_name', array(inci_name))) AS (facet, values)"""
    facet_counts = (
        with_classes(ingredients)
        .withColumn("roles", parse_roles("function_list"))
        .selectExpr(facets_sql)
        .selectExpr("facet", "explode(values) AS facet_value")
        .dropna()
        .groupBy("facet", "facet_value")
        .agg(F.count("*").alias("ingredient_count"))
    )
    numbered = add_row_numbers(facet_counts, "position", ["facet_value"], ["facet"])
    return numbered.select("facet", "facet_value", "position", "ingredient_count")
