"""A text classifier on averaged subword embeddings (Joulin et al. 2017), trained by stochastic gradient descent.

A text's words, word bigrams and character n-grams are hashed to rows of an embedding table. The mean of those
rows goes through a linear layer and a softmax. The model is fitted on a bounded sample and scores every row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from txlake.llm.scratch import ScratchSpace
from txlake.llm.tables import text_bytes
from txlake.llm.task_memory import releasing_memory
from txlake.llm.windows import KEY_BASE, iter_rows, word_symbols

_REPEAT_KINDS = word_symbols(b"<doubled-word> <repeated-triple>")
_NO_WORDS = word_symbols(b"<no-words>")


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and sample limits: at most ``max_rows`` untruncated texts and ``max_bytes`` in total."""

    max_rows: int = 6_000
    max_bytes: int = 24 << 20
    bucket_bits: int = 18
    longest_ngram: int = 4
    dimensions: int = 8
    epochs: int = 5
    least_steps: int = 10_000
    learning_rate: float = 1.0
    seed: int = 0


def extract_subword_features(
    content: bytes, bucket_bits: int, max_ngram_length: int
) -> np.ndarray:
    """Return the hash buckets of a text's words, word bigrams and character n-grams, with duplicates. Never empty.

    Averaged embeddings cannot detect repetition of unseen words. Each doubled word and each repeated word trigram
    therefore also counts toward a dedicated bucket for that kind of repetition, weighted like a short word's n-grams.
    """
    base = np.uint64(KEY_BASE)
    shift = np.uint64(64 - bucket_bits)
    words = word_symbols(content)
    if not len(words):
        return (_NO_WORDS >> shift).view(np.int64)
    bigrams = (words[:-1] * base + words[1:]) * base
    trigrams = np.sort(bigrams[:-1] + words[2:])
    repeat_counts = np.count_nonzero(words[1:] == words[:-1]), np.count_nonzero(
        trigrams[1:] == trigrams[:-1]
    )
    repeat_features = np.repeat(
        _REPEAT_KINDS, np.multiply(repeat_counts, 2 * max_ngram_length)
    )

    code_points = np.frombuffer(
        f" {content.decode(errors='replace')} ".encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    hashes = [words, bigrams, repeat_features, (code_points + np.uint64(1)) * base]
    for length in range(1, max_ngram_length):
        hashes.append((hashes[-1][:-1] + code_points[length:]) * base)
    return (np.concatenate(hashes) >> shift).view(np.int64)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


@dataclass(frozen=True)
class QualityModel:
    """Classifier weights: ``embeddings`` has one row per hash bucket, and ``output`` one column per label (0, 1)."""

    embeddings: np.ndarray
    output: np.ndarray
    training: TrainingConfig

    def score(self, text_col: str = "text") -> Column:
        """Return the probability of label 1, computed only from the full text in ``text_col``.

        Null, empty and blank texts all get the same score, which is near 0.5 unless such texts were labelled.
        """
        # The layers are linear, so each bucket's log-odds can be precomputed from its embedding.
        log_odds = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        feature_params = self.training.bucket_bits, self.training.longest_ngram

        @arrow_udf("double")
        @releasing_memory
        def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                texts = iter_rows([pa.record_batch({"content": batch})])
                logits = [
                    log_odds[extract_subword_features(content, *feature_params)].mean(
                        dtype=np.float64
                    )
                    for (content,) in texts
                ]
                yield pa.array(0.5 + 0.5 * np.tanh(np.array(logits) / 2))

        return probability(text_bytes(text_col))


def fit(
    texts: Sequence[bytes],
    labels: Sequence[int],
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Minimise cross-entropy by SGD with a learning rate that decays to zero. With no texts, every score is 0.5."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((1 << config.bucket_bits, config.dimensions), np.float32)
    output = rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2)).astype(
        np.float32
    )
    examples = []
    for text in texts:
        features = extract_subword_features(
            text, config.bucket_bits, config.longest_ngram
        )
        buckets, counts = np.unique(features, return_counts=True)
        examples.append(
            (buckets.astype(np.int32), (counts / len(features)).astype(np.float32))
        )
    if not examples:
        return QualityModel(embeddings, output, config)

    epochs = max(config.epochs, min(ceil(config.least_steps / len(examples)), 50))
    shuffled_indices = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(epochs)]
    )
    for step, index in enumerate(shuffled_indices):
        buckets, weights = examples[index]
        lr = np.float32(config.learning_rate * (1 - step / len(shuffled_indices)))
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        error = _softmax(hidden @ output)
        error[labels[index]] -= 1
        # Normalise both updates so that long and short texts change their own prediction by the same amount.
        embeddings[buckets] = vectors - np.outer(
            weights / (weights @ weights), lr * (output @ error) / (output**2).sum()
        )
        output -= np.outer(hidden / (1 + hidden @ hidden), lr * error / 100)
    return QualityModel(embeddings, output, config)


def sample_training_data(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Sample untruncated labelled texts by id hash, within the limits. Returns ``doc_id``, ``label``, ``content``."""
    valid_labels = labels.where(col("label").isin(0, 1)).select(
        "doc_id", col("label").cast("int")
    )
    sort_keys = xxhash64("doc_id"), "doc_id", "label"
    selected_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    ).distinct()
    selected_labels = broadcast(
        selected_labels.orderBy(*sort_keys).limit(config.max_rows)
    )
    texts = documents.select("doc_id", text_bytes().alias("content")).join(
        selected_labels, "doc_id"
    )
    sample = scratch.store(
        texts.where(F.length("content") <= config.max_bytes).distinct()
    )

    # The unpartitioned window runs in a single task, but only over the sizes of at most max_rows texts.
    sizes = sample.groupBy("doc_id", "label").agg(
        F.sum(F.length("content")).alias("size")
    )
    cumulative_bytes = F.sum("size").over(Window.orderBy(*sort_keys))
    within_budget = sizes.withColumn("so_far", cumulative_bytes).where(
        col("so_far") <= config.max_bytes
    )
    return sample.join(
        broadcast(within_budget), ["doc_id", "label"], "left_semi"
    ).select("doc_id", "label", "content")


def train_classifier(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit a model to ``labels`` (``doc_id``, ``label``) on the ``documents`` selected by ``sample_training_data``.

    Training runs in a single task, and only the weights are collected to the driver. Labels other than 0 and 1, and
    labels with unmatched or null ids, are ignored. Rows are deduplicated, but conflicting labels are both kept. A
    null text is treated as empty. Extra columns are ignored.
    """

    @releasing_memory
    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(iter_rows(batches))
        model = fit(
            [content for _, _, content in rows], [label for _, label, _ in rows], config
        )
        yield pa.record_batch(
            {
                "embeddings": [model.embeddings.tobytes()],
                "output": [model.output.tobytes()],
            }
        )

    with ScratchSpace(documents.sparkSession, "training-sample") as scratch:
        sample = sample_training_data(documents, labels, config, scratch).coalesce(1)
        weight_rows = sample.mapInArrow(
            fit_partition, "embeddings binary, output binary"
        ).collect()
    if not weight_rows:
        return fit([], [], config)
    embeddings, output = (
        np.frombuffer(weights, np.float32) for weights in weight_rows[0]
    )
    return QualityModel(
        embeddings.reshape(-1, config.dimensions), output.reshape(-1, 2), config
    )
