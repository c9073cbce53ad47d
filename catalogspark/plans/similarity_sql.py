"""DuckDB reference queries for the exact similarity jobs."""

from catalogspark.plans.pricing_sql import LINKED_PRICES
from catalogspark.plans.shared_sql import is_blank, round_half_up, parse_roles

_SHARED_BITS = "len(list_intersect(a.bits, b.bits))"
_SIMILARITY = (
    f"{_SHARED_BITS} / greatest(len(a.bits) + len(b.bits) - {_SHARED_BITS}, 1)"
)

_FINGERPRINTS = """
SELECT DISTINCT smiles, list_sort(list_distinct(bits)) AS bits
FROM structures WHERE structures.bits IS NOT NULL"""

FINGERPRINT_INDEX = f"""
SELECT ingredient_id, inci_name, smiles, bits, len(bits)::INT AS bit_count
FROM ingredients JOIN ({_FINGERPRINTS}) USING (smiles)"""


def _nearest(requests_sql: str, join_condition: str) -> str:
    return f"""
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY similarity DESC, ingredient_id))::INT
           AS rank,
       ingredient_id, inci_name, smiles, similarity
FROM (SELECT request_id, top_n, b.*, {round_half_up(_SIMILARITY, 3)} AS similarity
      FROM (FROM ({requests_sql}) JOIN ({_FINGERPRINTS}) USING (smiles)) a
      JOIN ({FINGERPRINT_INDEX}) b ON {join_condition})
QUALIFY rank <= coalesce(top_n, 5)"""


NEAREST_TO_NAMES = _nearest(
    """SELECT request_id, top_n, inci_name, first(i.smiles ORDER BY ingredient_id) AS smiles
       FROM similarity_requests JOIN ingredients i USING (inci_name) GROUP BY ALL""",
    "a.inci_name IS DISTINCT FROM b.inci_name",
)

NEAREST_TO_STRUCTURES = _nearest("FROM similarity_requests", "true")

SIMILAR_PAIRS = f"""
WITH set_bits AS (SELECT ingredient_id, bit_count, unnest(bits) AS place FROM ({FINGERPRINT_INDEX}))
SELECT a.ingredient_id AS id_a, b.ingredient_id AS id_b, count(*)::INT AS shared_bits,
       count(*) / (a.bit_count + b.bit_count - count(*)) AS similarity
FROM set_bits a JOIN set_bits b ON a.place = b.place AND a.ingredient_id < b.ingredient_id
GROUP BY id_a, id_b, a.bit_count, b.bit_count HAVING similarity >= 0.85"""

SUBSTITUTES = f"""
WITH priced AS MATERIALIZED (
    SELECT ingredient_id, bits, price, {is_blank("restriction")} AS is_free,
           {parse_roles("function_list")} AS roles
    FROM (SELECT ingredient_id, min(price_eur_per_kg) AS price FROM ({LINKED_PRICES})
          WHERE price_eur_per_kg > 0 GROUP BY ALL)
    JOIN ({FINGERPRINT_INDEX}) USING (ingredient_id) JOIN ingredients USING (ingredient_id))
SELECT a.ingredient_id, a.price, b.ingredient_id AS substitute_id, b.price AS substitute_price,
       {_SIMILARITY} AS similarity
FROM priced a JOIN priced b ON b.price < a.price AND b.is_free AND list_has_any(a.roles, b.roles)
WHERE similarity >= 0.7
QUALIFY row_number() OVER (
    PARTITION BY a.ingredient_id ORDER BY b.price, similarity DESC, b.ingredient_id) = 1"""
