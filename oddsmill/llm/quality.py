"""Document quality classifier: a small byte-level convolutional network in NumPy.

Each text is split into overlapping chunks. Every chunk passes through a convolution, global max
pooling and a hidden layer to produce a logit. The sigmoid of the mean logit over all chunks is
the document's probability. Because it operates on bytes, the network is language-agnostic and
needs no tokenizer.

Training runs on the executors, with the labelled documents partitioned into shards. In each round,
every shard trains on its own full documents from the same weights, and the results are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from oddsmill.llm.ragged import RaggedArray, lengths_to_bounds, concat_ranges
from oddsmill.llm.texts import bytes_or_empty, limit_arrow_batches, apply_text_kernel
from oddsmill.sources.scratch import scratch_scope, stage

CHUNK_BYTES = 192
FILTER_BYTES = 6
FILTERS = 24
HIDDEN_UNITS = 16

# Maximum training sample size. Sampled documents are not truncated.
TRAINING_DOCUMENTS = 8192

# Minimum shard count. More shards are used if their average text size would exceed SHARD_BYTES.
SHARDS = 4
SHARD_BYTES = 16 << 20

ROUNDS = 6
STEPS_PER_ROUND = 80
BATCH_DOCUMENTS = 8
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.02

# Chunks per convolution batch, sized so that the activations fit in the CPU cache.
CHUNKS_PER_BATCH = 32

# Pads texts shorter than one chunk. This byte never occurs in UTF-8.
_PADDING = 0xFF

# Chunks overlap so that every filter-width window is fully contained in at least one chunk.
_STRIDE = CHUNK_BYTES - FILTER_BYTES + 1
_POSITIONS = _STRIDE


@dataclass(frozen=True)
class QualityModel:
    """Network weights. ``filters[offset, byte]`` is a byte's contribution to each activation."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def score(self, text: str | Column) -> Column:
        """Return the probability that the full text is high quality. NULL is scored as empty."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(RaggedArray.of_bytes(texts)))

        return apply_text_kernel(score_batch, "double", bytes_or_empty(text))

    def probabilities(self, texts: RaggedArray) -> np.ndarray:
        chunks, chunk_counts = _chunk_texts(texts)
        pooled = np.concatenate(
            [self._responses(batch).max(axis=0) for batch in _batch_chunks(chunks)]
        )
        # Use double precision so that a score does not depend on the other texts in the batch.
        return _aggregate_chunk_scores(
            self._log_odds(pooled.astype(np.float64))[0], chunk_counts
        )

    def flattened(self) -> np.ndarray:
        return np.concatenate([array.ravel() for array in astuple(self)])

    def with_weights(self, flat_weights: np.ndarray) -> QualityModel:
        """Return a model of the same shape whose fields are views of ``flat_weights``."""
        arrays = astuple(self)
        views = np.split(flat_weights, np.cumsum([array.size for array in arrays])[:-1])
        return QualityModel(
            *(view.reshape(array.shape) for view, array in zip(views, arrays))
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Compute the convolution activations, with shape (positions, chunks, filters)."""
        columns = np.ascontiguousarray(chunks.T, np.intp)
        activations = self.filters[0].take(columns[:_POSITIONS], axis=0)
        for offset in range(1, FILTER_BYTES):
            activations += self.filters[offset].take(
                columns[offset : offset + _POSITIONS], axis=0
            )
        return activations

    def _log_odds(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden_out = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return hidden_out @ self.output + self.output_bias, hidden_out

    def gradients(self, texts: RaggedArray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean document-level cross-entropy loss for each field."""
        chunks, chunk_counts = _chunk_texts(texts)
        pooled, max_indices = [], []
        for activations in map(self._responses, _batch_chunks(chunks)):
            pooled.append(activations.max(axis=0))
            max_indices.append((activations == pooled[-1]).argmax(axis=0))
        pooled = np.concatenate(pooled)
        max_indices = np.concatenate(max_indices)
        logits, hidden_out = self._log_odds(pooled)
        errors = (_aggregate_chunk_scores(logits, chunk_counts) - labels) / (
            chunk_counts * len(labels)
        )
        grad_logits = np.repeat(errors, chunk_counts)
        grad_hidden = np.outer(grad_logits, self.output) * (hidden_out > 0)
        grad_pooled = (grad_hidden @ self.hidden.T).ravel()

        # With max pooling, only the bytes in each filter's highest-scoring window get a gradient.
        grad_filters = np.empty_like(self.filters)
        for offset, grad_table in enumerate(grad_filters):
            input_bytes = np.take_along_axis(
                chunks, max_indices + offset, axis=1
            ).astype(np.intp)
            flat_indices = (input_bytes * FILTERS + np.arange(FILTERS)).ravel()
            grad_table.flat = np.bincount(flat_indices, grad_pooled, grad_table.size)
        grad_output = hidden_out.T @ grad_logits
        return [
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_output,
            grad_logits.sum(),
        ]


def train(
    docs: DataFrame,
    labels: DataFrame,
    most_documents: int = TRAINING_DOCUMENTS,
    seed: int = 0,
) -> QualityModel:
    """Fit the network on the full texts of a sample of at most ``most_documents`` labelled rows.

    ``docs`` has ``doc_id`` and ``text``, and ``labels`` has ``doc_id`` and ``quality``, 1 for good
    and 0 for bad. NULL labels and labels with no matching document are ignored. For duplicate ids,
    the labels are averaged and the first text in byte order is used. If there are no labels,
    every text scores 0.5. Sampling and training depend only on the rows and the seed. Only
    weights are collected to the driver.
    """
    limit_arrow_batches(docs.sparkSession)
    mean_labels = (
        labels.filter(col("quality").isin(0, 1)).groupBy("doc_id").agg(avg("quality"))
    )
    matched_labels = mean_labels.toDF("doc_id", "label").join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    id_hash = xxhash64(lit(seed), "doc_id")
    sampled_labels = matched_labels.orderBy(id_hash, "doc_id").limit(most_documents)
    texts = docs.select("doc_id", bytes_or_empty("text").alias("text"))
    with scratch_scope(docs.sparkSession):
        labelled = texts.join(broadcast(sampled_labels), "doc_id").groupBy(
            "doc_id", "label"
        )
        sample = stage(labelled.agg(F.min("text").alias("text")))
        num_docs, label_sum, total_bytes = sample.agg(
            count("*"), F.sum("label"), F.sum(length("text"))
        ).first()
        model = _init_model(((label_sum or 0) + 1) / (num_docs + 2), seed)
        if not num_docs:
            return model
        num_shards = max(SHARDS, -(-total_bytes // SHARD_BYTES))
        partitioned = sample.withColumn(
            "shard", pmod(id_hash, num_shards)
        ).repartitionByRange(num_shards, "shard")
        shard_docs = sort_array(collect_list(struct("doc_id", "label", "text")))
        shards = stage(partitioned.groupBy("shard").agg(shard_docs.alias("members")))
        for round_number in range(ROUNDS):
            model = _train_round(shards, model, round_number, seed)
    return model


def run_adam_round(
    initial_model: QualityModel,
    texts: RaggedArray,
    labels: np.ndarray,
    round_number: int,
    seed: int,
) -> np.ndarray:
    """Run one round of Adam with weight decay. Across rounds, every text is used at least once."""
    weights = initial_model.flattened()
    model = initial_model.with_weights(weights)
    first_moment = 0 * weights
    second_moment = 0 * weights
    order = np.random.default_rng(seed).permutation(texts.rows)
    steps = max(STEPS_PER_ROUND, -(-texts.rows // (ROUNDS * BATCH_DOCUMENTS)))
    for step, global_step in enumerate(
        range(round_number * steps, (round_number + 1) * steps), 1
    ):
        batch = order.take(
            global_step * BATCH_DOCUMENTS + np.arange(BATCH_DOCUMENTS), mode="wrap"
        )
        gradient = np.concatenate(
            model.gradients(texts.take(batch), labels[batch]), axis=None
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
        )
        learning_rate = LEARNING_RATE * (1 - global_step / (ROUNDS * steps))
        weights -= learning_rate * (update + WEIGHT_DECAY * weights)
    return weights


def _init_model(prior: float, seed: int) -> QualityModel:
    rng = np.random.default_rng(seed)
    return QualityModel(
        rng.normal(0, 0.05, (FILTER_BYTES, 256, FILTERS)).astype(np.float32),
        rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)).astype(np.float32),
        np.full(HIDDEN_UNITS, 0.1, np.float32),
        np.zeros(HIDDEN_UNITS, np.float32),
        np.full(1, np.log(prior / (1 - prior)), np.float32),
    )


def _train_round(
    shards: DataFrame, model: QualityModel, round_number: int, seed: int
) -> QualityModel:
    """Train each shard for one round and average the models, weighted by document count."""

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_id, shard_docs in zip(
                batch["shard"].to_pylist(), batch["members"]
            ):
                _, labels, texts = shard_docs.values.flatten()
                texts = RaggedArray.of_bytes(texts.cast(pa.binary()))
                weights = run_adam_round(
                    model, texts, labels.to_numpy(), round_number, seed
                )
                columns = [shard_id], [texts.rows], [weights.tobytes()]
                yield pa.record_batch(list(columns), ["shard", "documents", "weights"])

    results = shards.mapInArrow(
        train_shards, "shard long, documents long, weights binary"
    )
    _, doc_counts, shard_weights = zip(*sorted(results.collect()))
    mean_weights = np.average(
        [np.frombuffer(buf, np.float32) for buf in shard_weights], 0, doc_counts
    )
    return model.with_weights(mean_weights.astype(np.float32))


def with_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    Every row, including duplicates, is kept and scored independently on its full ``text``; NULL is
    treated as empty. Empty input gives empty output. Columns with these names are overwritten.
    """
    scored = docs.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    scored = docs.select(struct("*").alias("row"), model.score("text").alias("score"))
    return scored.filter(col("score") >= threshold).select("row.*")


def _chunk_texts(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping chunks covering every byte of the texts, and the chunk count per text."""
    chunk_counts = 1 + np.maximum(0, -((CHUNK_BYTES - texts.lengths) // _STRIDE))
    text_idx = np.repeat(np.arange(texts.rows), chunk_counts)
    max_start = np.maximum(texts.lengths - CHUNK_BYTES, 0)[text_idx]
    chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    starts = texts.bounds[text_idx] + chunk_idx * max_start // np.maximum(
        chunk_counts[text_idx] - 1, 1
    )
    padded = np.concatenate([texts.values, np.zeros(CHUNK_BYTES, np.uint8)])
    chunks = np.lib.stride_tricks.sliding_window_view(padded, CHUNK_BYTES)[starts]
    chunks[np.arange(CHUNK_BYTES) >= texts.lengths[text_idx, None]] = _PADDING
    return chunks, chunk_counts


def _batch_chunks(chunks: np.ndarray) -> list[np.ndarray]:
    return np.split(chunks, range(CHUNKS_PER_BATCH, len(chunks), CHUNKS_PER_BATCH))


def _aggregate_chunk_scores(logits: np.ndarray, chunk_counts: np.ndarray) -> np.ndarray:
    return _sigmoid(
        np.add.reduceat(logits, lengths_to_bounds(chunk_counts)[:-1]) / chunk_counts
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
