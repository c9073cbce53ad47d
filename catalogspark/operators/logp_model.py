"""Ridge regression model that predicts logP (lipophilicity) from fingerprints.

Spark aggregates each fold's normal equations in a single pass over the labelled rows. Their size
depends only on the number of bits, so the same exact estimator works for any row count. A fold is
held out by subtracting it from the total, which avoids a separate table scan per fold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogspark.functions.basic import finite_or_null
from catalogspark.functions.fingerprints import FINGERPRINT_BITS, normalize_bits
from catalogspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

NUM_FOLDS = 5

# Unlabelled rows get their own fold, so that fold's model is trained on all labelled rows.
FULL_TRAINING_FOLD = NUM_FOLDS

RIDGE_PENALTY = 5.0

# The terms of the Gram matrix are the fingerprint bits, a constant 1 (intercept) and the label.
CONSTANT, LABEL, TERMS = range(FINGERPRINT_BITS, FINGERPRINT_BITS + 3)
ROWS_PER_DENSE_BLOCK = 2048

MODEL_SCHEMA = pa.schema({"fold": pa.int32(), "weights": pa.list_(pa.float64())})


def as_examples(structures: DataFrame) -> DataFrame:
    """Return one row per distinct fingerprinted structure, with `bits`, `known_logp` and `fold`."""
    bit_indices = F.expr(f"transform(bits, bit -> pmod(bit, {FINGERPRINT_BITS}))")
    return (
        structures.filter("bits IS NOT NULL")
        .dropDuplicates(["smiles"])
        .select(
            "smiles",
            normalize_bits(bit_indices).alias("bits"),
            finite_or_null("logp").alias("known_logp"),
        )
        .selectExpr(
            "*",
            f"nvl2(known_logp, pmod(hash(smiles), {NUM_FOLDS}), {FULL_TRAINING_FOLD}) AS fold",
        )
    )


def train(examples: DataFrame) -> DataFrame:
    """Fit one model per held-out `fold`. `weights` has one value per bit, then the intercept."""
    labelled = examples.dropna(subset="known_logp").select("fold", "bits", "known_logp")
    partial_sums = labelled.mapInArrow(
        _sum_products, "fold int, term int, sums array<double>"
    )
    vector_sum = vector_to_array(Summarizer.sum(array_to_vector("sums")))
    gram_matrices = np.zeros((FULL_TRAINING_FOLD + 1, TERMS, TERMS))
    for fold, term, sums in zip(
        *partial_sums.groupBy("fold", "term").agg(vector_sum).toArrow().columns
    ):
        fold, term = fold.as_py(), term.as_py()
        gram_matrices[fold, term, term:] = gram_matrices[fold, term:, term] = (
            sums.values.to_numpy()
        )
    total_gram = gram_matrices.sum(axis=0)
    models = [
        {"fold": fold, "weights": _solve_ridge(total_gram - fold_gram)}
        for fold, fold_gram in enumerate(gram_matrices)
        if fold_gram[CONSTANT, CONSTANT] < total_gram[CONSTANT, CONSTANT]
    ]
    return examples.sparkSession.createDataFrame(
        pa.Table.from_pylist(models, MODEL_SCHEMA)
    )


def _sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle of each fold's Gram matrix for one partition, one row per term."""
    gram_matrices: dict[int, np.ndarray] = {}
    for batch in batches:
        for fold in batch["fold"].unique().to_pylist():
            fold_rows = pa.table(batch.filter(pc.equal(batch["fold"], fold)))
            for block in fold_rows.to_batches(ROWS_PER_DENSE_BLOCK):
                dense = np.zeros((len(block), TERMS))
                row_indices = np.repeat(
                    np.arange(len(block)), block["bits"].value_lengths().to_numpy()
                )
                dense[row_indices, block["bits"].flatten().to_numpy()] = dense[
                    :, CONSTANT
                ] = 1
                dense[:, LABEL] = block["known_logp"].to_numpy()
                gram_matrices[fold] = gram_matrices.get(fold, 0) + dense.T @ dense
    for fold, gram in gram_matrices.items():
        terms = np.arange(TERMS, dtype=np.int32)
        upper_triangle = pa.array([gram[term, term:] for term in terms])
        yield pa.record_batch(
            {"fold": np.full_like(terms, fold), "term": terms, "sums": upper_triangle}
        )


def _solve_ridge(gram: np.ndarray) -> np.ndarray:
    penalties = np.append(np.full(FINGERPRINT_BITS, RIDGE_PENALTY), 0)
    return np.linalg.solve(
        gram[:LABEL, :LABEL] + np.diag(penalties), gram[:LABEL, LABEL]
    )


def predict(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Compute `predicted_logp`. The model has one row per fold, so it is safe to broadcast."""
    prediction_expr = f"aggregate(bits, weights[{FINGERPRINT_BITS}], (total, bit) -> total + weights[bit])"
    with_weights = examples.join(F.broadcast(model), "fold", "left")
    return with_weights.selectExpr(
        "smiles", "known_logp", f"{prediction_expr} AS predicted_logp"
    )


def predict_new(structures: DataFrame, model: DataFrame) -> DataFrame:
    """Score unseen structures with a saved model."""
    unlabelled = structures.withColumn("logp", F.lit(None).cast("double"))
    return predict(as_examples(unlabelled), model).drop("known_logp")
