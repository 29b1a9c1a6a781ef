"""Fine-tuning of the recurrent encoder, so products in the same leaf embed closer to each other than to the rest.

Training uses a triplet loss on both the original and the supplier text. The positive is the centroid of the text's
leaf, and the negative is the nearest other leaf centroid in its block. The loss depends only on the margin between
the two: rewarding similarity alone would collapse the embeddings and raise incorrect scores along with correct ones.
Centroids are computed with the pretrained encoder and stay frozen. Training runs for one epoch, split into Adam steps.
In each step, tasks compute partial gradients over their rows and Spark sums them.
"""

import logging
from collections.abc import Callable
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, coalesce, col, lit, pmod, xxhash64

from shelfmark.operators.arrays import as_matrix
from shelfmark.operators.centres import centres
from shelfmark.operators.encoders import WordSequences, recurrent_states
from shelfmark.operators.grouping import lookup_join, union_all
from shelfmark.operators.match import best_matches
from shelfmark.operators.split import use_supplier_text
from shelfmark.operators.totals import sum_batch_arrays
from shelfmark.operators.vector_sources import TextToVectorSource
from shelfmark.operators.vectorise import ModelVectoriser
from shelfmark.sources.scratch import materialise, scratch_scope
from shelfmark.sources.text_model import SCHEMAS, TextModel

logger = logging.getLogger(__name__)

DIRECTIONS = ("forward", "backward")
# Margin between positive and negative similarity at which the gradient starts to decay.
TEMPERATURE = 0.1
ADAM_BETAS = (0.9, 0.999)


def fine_tune(
    train: DataFrame,
    vectoriser: ModelVectoriser,
    steps: int = 10,
    learning_rate: float = 0.02,
) -> TextModel:
    """Return the vectoriser's model with both recurrent matrices tuned on ``train``. Save it to reuse in later runs."""
    model = vectoriser.model
    spark = train.sparkSession
    if model.embed_type != "elmo":
        raise ValueError(
            "only the recurrent encoder, embed_type 'elmo', can be fine-tuned"
        )
    weights = np.stack([vectoriser.weights[name] for name in DIRECTIONS])
    momentum = np.zeros_like(weights)
    variance = np.zeros_like(weights)
    with scratch_scope(spark):
        triplets_df = _build_training_triplets(train, vectoriser).withColumn(
            "step", pmod(xxhash64("text"), lit(steps)) + 1
        )
        triplets_df = materialise(
            triplets_df.select("words", "own", "rival", "step"),
            "examples",
            partition_by="step",
        )
        for step in range(1, steps + 1):
            gradient_fn = partial(
                _batch_gradient, read_words=vectoriser.word_reader(), weights=weights
            )
            gradient = sum_batch_arrays(
                triplets_df.filter(col("step") == step), gradient_fn, weights.shape
            )
            momentum += (1 - ADAM_BETAS[0]) * (gradient - momentum)
            variance += (1 - ADAM_BETAS[1]) * (gradient**2 - variance)
            scale = np.sqrt(variance / (1 - ADAM_BETAS[1] ** step)) + 1e-8
            weights = (
                weights - learning_rate * momentum / (1 - ADAM_BETAS[0] ** step) / scale
            )
            logger.info(
                "fine-tuning step %d of %d: gradient norm %.4g",
                step,
                steps,
                np.linalg.norm(gradient),
            )

    weights_table = pa.table(
        {"matrix_name": DIRECTIONS, "weights": [matrix.ravel() for matrix in weights]}
    )
    tuned_weights_df = spark.createDataFrame(weights_table, SCHEMAS["encoder_weights"])
    frozen_weights_df = model.encoder_weights.filter(
        ~col("matrix_name").isin(*DIRECTIONS)
    )
    return replace(
        model, encoder_weights=frozen_weights_df.unionByName(tuned_weights_df)
    )


def loss_gradient(
    sequences: WordSequences,
    positive: np.ndarray,
    negative: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Compute the gradient of the summed triplet loss with respect to both recurrent matrices.

    The loss is ``softplus((u.negative - u.positive) / TEMPERATURE)``, where ``u`` is a text's L2-normalised embedding.
    ``positive`` and ``negative`` each hold one centroid per text.
    """
    gradient = np.zeros_like(weights)
    for text_indices, word_vectors in sequences.batches():
        states = recurrent_states(word_vectors, weights[0]), recurrent_states(
            word_vectors[:, ::-1], weights[1]
        )
        pooled = states[0].sum(axis=1) + states[1].sum(axis=1)
        norms = np.linalg.norm(pooled, axis=1, keepdims=True)
        norms[norms == 0] = np.inf
        unit = pooled / norms
        scaled_diff = (negative[text_indices] - positive[text_indices]) / TEMPERATURE
        d_unit = scaled_diff / (
            1 + np.exp(-(unit * scaled_diff).sum(axis=1, keepdims=True))
        )
        d_pooled = (d_unit - unit * (unit * d_unit).sum(axis=1, keepdims=True)) / norms
        gradient += [
            _transition_gradient(*direction, d_pooled)
            for direction in zip(states, weights)
        ]
    return gradient


def _transition_gradient(
    states: np.ndarray, transition: np.ndarray, d_state: np.ndarray
) -> np.ndarray:
    """Backpropagate through time, given the loss gradient ``d_state`` with respect to every hidden state."""
    gradient = np.zeros_like(transition)
    d_recurrent = 0.0
    for t in range(states.shape[1] - 1, 0, -1):
        d_preactivation = (d_state + d_recurrent) * (1 - states[:, t] ** 2)
        gradient += d_preactivation.T @ states[:, t - 1]
        d_recurrent = d_preactivation @ transition
    return gradient


def _batch_gradient(
    batch: pa.RecordBatch, read_words: Callable, weights: np.ndarray
) -> np.ndarray:
    return loss_gradient(
        read_words(batch["words"]),
        as_matrix(batch["own"]),
        as_matrix(batch["rival"]),
        weights,
    )


def _build_training_triplets(
    train: DataFrame, vectoriser: ModelVectoriser
) -> DataFrame:
    """Return each distinct training text with its ``words`` and its positive and negative centroids (``own, rival``).

    The negative is a zero vector if the block has no other leaf.
    """
    key_cols = ["block", "leaf", "text"]
    centroids_df = centres(train, vectoriser, by=["block", "leaf"])
    centroids_df = materialise(
        centroids_df.withColumn("features", col("features").cast("array<float>")),
        "centres",
    )
    texts_df = union_all([train, use_supplier_text(train)]).select(*key_cols)
    negatives_df = best_matches(
        texts_df,
        centroids_df,
        TextToVectorSource(vectoriser),
        per=key_cols,
        unlike="leaf",
    )
    triplets_df = texts_df.distinct().join(negatives_df, key_cols, "left")
    for leaf_col, centroid_col in (("leaf", "own"), ("leaf_matched", "rival")):
        triplets_df = lookup_join(
            triplets_df,
            centroids_df.toDF("block", leaf_col, centroid_col),
            ["block", leaf_col],
            "left",
        )
    zero_vector = array_repeat(lit(0).cast("float"), vectoriser.dimensions)
    return vectoriser.with_words(
        triplets_df.dropna(subset=["own"]).withColumn(
            "rival", coalesce("rival", zero_vector)
        )
    )
