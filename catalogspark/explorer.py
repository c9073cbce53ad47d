"""Ad hoc catalogue queries for notebooks and services."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogspark.operators import search
from catalogspark.operators.molecules import fingerprint_structures
from catalogspark.operators.neighbour_search import (
    DEFAULT_TOP_N,
    find_nearest_ingredients,
    resolve_names,
)
from catalogspark.plans.stored import load_searchable_catalogue
from catalogspark.session import materialize
from catalogspark.settings import DEFAULTS, Settings
from catalogspark.sources.tables import SCHEMAS, conform


class Explorer:
    """Faceted search and nearest-neighbour queries over an ingredients table.

    The table requires `ingredient_id`, `inci_name`, `function_list` and `smiles`. The fingerprint
    index is built on the first similarity query and reused by later ones.
    """

    def __init__(self, ingredients: DataFrame) -> None:
        self.ingredients = ingredients

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> Explorer:
        """Load the stored tables or, if they are missing or empty, the CSV at `export_path`."""
        catalogue_df = load_searchable_catalogue(spark, data_dir, settings).drop(
            "function_list"
        )
        return cls(catalogue_df.withColumnRenamed("roles", "function_list"))

    def filters(self) -> DataFrame:
        """Return the ordered search facets: categories, matter types, roles and names."""
        return search.compute_facets(self.ingredients).orderBy("facet", "position")

    def search(
        self,
        query: str = "",
        categories: Sequence[str] = (),
        matters: Sequence[str] = (),
        roles: Sequence[str] = (),
        literal: bool = False,
    ) -> DataFrame:
        """Return the ingredients matching all given filters. `query` is a pattern unless `literal`."""
        return search.search(
            self.ingredients, query, categories, matters, roles, literal
        )

    def similar_to(self, inci_name: str, top_n: int = DEFAULT_TOP_N) -> DataFrame:
        """Return an ingredient's nearest neighbours, excluding itself; empty if its structure is unknown."""
        request_df = self._request(top_n, inci_name=inci_name)
        return self._nearest(resolve_names(request_df, self.ingredients))

    def similar_to_structure(
        self, smiles: str, top_n: int = DEFAULT_TOP_N
    ) -> DataFrame:
        """Return the ingredients most similar to a SMILES structure; empty if it is invalid."""
        return self._nearest(self._request(top_n, smiles=smiles))

    @cached_property
    def _index(self) -> DataFrame:
        structures_df = self.ingredients.select("ingredient_id", "inci_name", "smiles")
        return materialize(fingerprint_structures(structures_df))

    def _request(self, top_n: int, **query_fields: str) -> DataFrame:
        columns = {
            name: F.lit(value)
            for name, value in {**query_fields, "top_n": top_n}.items()
        }
        request_df = self.ingredients.sparkSession.range(1, numPartitions=1).toDF(
            "request_id"
        )
        return conform(request_df.withColumns(columns), SCHEMAS["similarity_requests"])

    def _nearest(self, request_df: DataFrame) -> DataFrame:
        neighbours_df = find_nearest_ingredients(
            fingerprint_structures(request_df), self._index
        )
        return neighbours_df.drop("request_id").orderBy("rank")
