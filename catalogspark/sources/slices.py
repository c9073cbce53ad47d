"""Export a table as one sorted CSV slice per dimension and label."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogspark.functions.basic import map_lookup
from catalogspark.sources import formats
from catalogspark.sources.files import FileSystem

# Maps each dimension to its label column and all possible labels in that column.
Dimensions = Mapping[str, tuple[str, Sequence[str]]]


def slice_name(dimension: str, label: str) -> str:
    """Build a path-safe slug: 'mat', 'Beurre végétal' becomes mat_beurre_vegetal."""
    ascii_label = (
        unicodedata.normalize("NFKD", label).encode("ascii", "ignore").decode()
    )
    return "_".join([dimension, *re.findall(r"\w+", ascii_label.lower())])


def write_slices(
    df: DataFrame, output_dir: str, dimensions: Dimensions, sort_cols: Sequence[str]
) -> DataFrame:
    """Write each row to one slice per dimension, then read the output back with a `slice` column.

    All slices are written in one job. Large slices are range-partitioned by `sort_cols`, so the
    sort order holds across part files. Empty slices get a header-only file.
    """
    slice_names = {
        dimension: {label: slice_name(dimension, label) for label in labels}
        for dimension, (_, labels) in dimensions.items()
    }
    slice_exprs = [
        map_lookup(col, slice_names[dimension])
        for dimension, (col, _) in dimensions.items()
    ]
    sliced_df = df.withColumn("slice", F.explode(F.array(slice_exprs)))
    sorted_df = sliced_df.repartitionByRange("slice", *sort_cols).sortWithinPartitions(
        "slice", *sort_cols
    )
    formats.write(sorted_df, output_dir, "csv", partition_by=["slice"])

    fs = FileSystem(df.sparkSession, output_dir)
    written_dirs = set(fs.folders_holding(output_dir, "part-*"))
    for names_by_label in slice_names.values():
        for missing_dir in {
            f"slice={name}" for name in names_by_label.values()
        } - written_dirs:
            fs.write_text(
                f"{output_dir}/{missing_dir}/part-00000.csv",
                formats.csv_header(df.columns),
            )
    return formats.read(df.sparkSession, output_dir, "csv", sliced_df.schema)


def count_slices(
    sliced_df: DataFrame, dimensions: Dimensions, *count_exprs: Column
) -> DataFrame:
    """Compute the given counts per `dimension` and `label`, with 0 for empty slices."""
    label_structs = [
        F.struct(F.lit(slice_name(dimension, label)), F.lit(dimension), F.lit(label))
        for dimension, (_, labels) in dimensions.items()
        for label in labels
    ]
    labels_df = sliced_df.sparkSession.tvf.inline(F.array(label_structs)).toDF(
        "slice", "dimension", "label"
    )
    return (
        labels_df.join(sliced_df.groupBy("slice").agg(*count_exprs), "slice", "left")
        .drop("slice")
        .fillna(0)
    )
