"""Document quality classifier: a factorisation machine (Rendle, 2010) over word, structure and metadata features.

Each feature has a weight and a short latent factor vector, and the interaction of two features is the dot product
of their vectors. This lets the model learn, for example, that a high uppercase ratio is fine in a short text but not
in combination with repeated words, without a separate weight for each feature pair.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.functions.scalars import literal
from geodispatch.llm.batches import (
    lengths_to_offsets,
    to_byte_buffer,
    hash_strings,
    offsets_to_segment_ids,
    segment_sum,
    iter_text_slices,
    split_words,
)
from geodispatch.llm.documents import (
    TEXT,
    VALID_TEXT,
    assign_fold,
    read_corpus,
    sample_training_documents,
)
from geodispatch.workspace import materialize, materialize_with_aggregates

QUALITY_THRESHOLD = 0.3
# The default model's only metadata feature: the log2 bucket of the declared document length.
LENGTH_BUCKET = f"floor(log2(1 + greatest(coalesce(n_chars, length({TEXT})), 0)))"

_N_STATISTICS = 10
_BINS = 12
_BIN_VALUE = 0.5
_STATISTIC_SCALE = 3
_FEATURES_TYPE = pa.struct(
    [("indices", pa.list_(pa.int32())), ("values", pa.list_(pa.float32()))]
)


@dataclass(frozen=True)
class TrainingConfig:
    """Model size, training sample limits and optimizer hyperparameters."""

    hash_buckets: int = 1 << 15
    rank: int = 8
    max_rows: int = 10_000
    max_chars: int = 24_000_000
    epochs: int = 4
    min_steps: int = 200
    batch_rows: int = 64
    learning_rate: float = 0.1
    l2: float = 2e-3
    seed: int = 0


class Features(NamedTuple):
    """Sparse features for a batch of documents in CSR layout, with ``bounds`` as the row offsets."""

    indices: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.StructArray) -> "Features":
        """Build features from an Arrow struct column."""
        indices, values = column.flatten()
        return cls(
            indices.flatten().to_numpy(),
            values.flatten().to_numpy(),
            lengths_to_offsets(indices.value_lengths()),
        )

    def column(self) -> pa.StructArray:
        """Convert to an Arrow struct column. This is the inverse of :meth:`of`."""
        list_arrays = [
            pa.ListArray.from_arrays(self.bounds.astype(np.int32), flat)
            for flat in (self.indices, self.values)
        ]
        return pa.StructArray.from_arrays(list_arrays, fields=list(_FEATURES_TYPE))


@dataclass(frozen=True)
class FactorisationMachine:
    """Model ``parameters`` (one row per feature: weight, then factors) and the metadata expressions used in training."""

    parameters: np.ndarray = field(repr=False)
    hash_buckets: int
    metadata: tuple[str, ...]

    def forward(self, features: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the per-document probabilities, the per-feature terms, and the per-document sums of those terms.

        Pairwise interactions are computed in linear time as ``0.5 * (square of the sum - sum of the squares)``.
        """
        terms = (
            self.parameters.take(features.indices, axis=0) * features.values[:, None]
        )
        sums = segment_sum(terms, features.bounds)
        sum_of_squares = segment_sum(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), features.bounds
        )
        logits = sums[:, 0] + 0.5 * (
            np.square(sums[:, 1:]).sum(axis=1) - sum_of_squares
        )
        return 0.5 + 0.5 * np.tanh(logits / 2), terms, sums


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the quality of every document, training on 80% of the labels and holding out the rest for evaluation."""
    documents = read_corpus(spark, data_dir)
    held_out = assign_fold(5) == 0
    labels = (
        read_corpus(spark, data_dir, "labels")
        .where(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    score = quality_score(fit_quality_model(documents, labels, [LENGTH_BUCKET]))
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def quality_score(model: FactorisationMachine) -> Column:
    """Return each row's probability of label 1, based on its full ``text`` and the model's metadata features.

    Requires no shuffle. Empty texts are scored too, and null metadata is treated as its own category.
    """

    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for chunk in iter_text_slices(texts):
            scores[chunk] = model.forward(
                extract_features(
                    texts[chunk], metadata_hashes[chunk], model.hash_buckets
                )
            )[0]
        return pa.array(scores)

    return predict_quality(F.expr(VALID_TEXT), F.expr(_hash_metadata(model.metadata)))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    config: TrainingConfig = TrainingConfig(),
) -> FactorisationMachine:
    """Fit a model to ``labels`` (``doc_id`` and a binary ``label``). ``metadata`` lists low-cardinality SQL expressions.

    Training uses a random sample of at most ``config.max_rows`` labelled documents and ``config.max_chars`` characters.
    Labels other than 0 and 1 are ignored, and multiple labels for one ``doc_id`` are averaged. With no valid labels,
    the model scores every document 0.5.
    """
    valid_labels = labels.selectExpr("doc_id", "double(label) AS label").where(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    valid_labels, n_labels = materialize_with_aggregates(
        valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label")), "count(*)"
    )
    sample_key = F.pmod(
        F.xxhash64(F.lit(config.seed), "doc_id"), F.lit(max(n_labels, 1))
    )
    sampled_labels = materialize(
        valid_labels.where(sample_key < 2 * config.max_rows)
        .orderBy(sample_key, "doc_id")
        .limit(config.max_rows)
    )
    examples = documents.selectExpr(
        "doc_id", "text", f"{_hash_metadata(metadata)} AS tags"
    ).join(F.broadcast(sampled_labels), "doc_id")
    sample = sample_training_documents(
        materialize(examples), config.max_chars, config.seed
    ).repartition("doc_id")

    @F.arrow_udf("struct<indices: array<int>, values: array<float>>")
    def featurize(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
        feature_chunks = (
            extract_features(texts[chunk], metadata_hashes[chunk], config.hash_buckets)
            for chunk in iter_text_slices(texts)
        )
        return pa.chunked_array(
            [features.column() for features in feature_chunks], _FEATURES_TYPE
        ).combine_chunks()

    sort_key = F.xxhash64("doc_id", "text", "tags").alias("order")
    train_table = sample.select(
        sort_key, "label", featurize("text", "tags").alias("features")
    ).toArrow()
    n_features = config.hash_buckets + _N_STATISTICS * (1 + _BINS)
    model = FactorisationMachine(
        np.zeros((n_features, 1 + config.rank)), config.hash_buckets, tuple(metadata)
    )
    if train_table.num_rows:
        _train_adagrad(model, train_table, config)
    return model


def extract_features(
    texts: pa.Array, metadata_hashes: pa.Array, hash_buckets: int
) -> Features:
    """Extract hashed words weighted by sqrt term frequency, hashed metadata, and raw and binned structure statistics."""
    words, word_offsets = split_words(texts)
    words = words.dictionary_encode()
    text_idx, word_idx, counts = _count_items_per_text(words, word_offsets)
    term_freqs = counts / np.diff(word_offsets)[text_idx]
    statistics = np.minimum(
        _compute_structure_stats(texts, words.dictionary, text_idx, word_idx, counts), 1
    ).ravel()
    stat_indices = np.tile(
        hash_buckets + (1 + _BINS) * np.arange(_N_STATISTICS), len(texts)
    )
    bin_indices = (
        stat_indices + 1 + np.minimum(statistics * _BINS, _BINS - 1).astype(int)
    )
    flat_metadata_hashes = metadata_hashes.flatten().to_numpy().view(np.uint64)
    hashed_indices = np.concatenate(
        [hash_strings(words.dictionary)[word_idx], flat_metadata_hashes]
    ) % np.uint64(hash_buckets)

    rows = np.arange(len(texts))
    metadata_rows = np.repeat(rows, metadata_hashes.value_lengths())
    stat_rows = np.repeat(rows, _N_STATISTICS)
    row_idx = np.concatenate([text_idx, metadata_rows, stat_rows, stat_rows])
    indices = np.concatenate(
        [hashed_indices.astype(int), bin_indices, stat_indices]
    ).astype(np.int32)
    indicator_values = np.full(len(metadata_rows) + len(bin_indices), _BIN_VALUE)
    values = np.concatenate(
        [np.sqrt(term_freqs), indicator_values, _STATISTIC_SCALE * statistics]
    ).astype(np.float32)
    order = np.argsort(row_idx, kind="stable")
    return Features(
        indices[order], values[order], lengths_to_offsets(np.bincount(row_idx))
    )


def _hash_metadata(metadata: Sequence[str]) -> str:
    hashes = ", ".join(
        f"xxhash64({literal(expr)}, string({expr}))" for expr in metadata
    )
    return f"CAST(array({hashes}) AS array<bigint>)"


def _count_items_per_text(
    items: pa.DictionaryArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, item index and count of each distinct (text, item) pair, in order of first occurrence."""
    n_items = max(len(items.dictionary), 1)
    pairs, counts = pc.value_counts(
        pa.array(offsets_to_segment_ids(offsets) * n_items + items.indices.to_numpy())
    ).flatten()
    return *np.divmod(pairs.to_numpy(), n_items), counts.to_numpy()


def _compute_structure_stats(
    texts: pa.Array,
    words: pa.Array,
    text_idx: np.ndarray,
    word_idx: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Compute each text's structure statistics, scaled to roughly [0, 1], from its counts of the distinct ``words``."""

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, values, len(texts))

    data, offsets = to_byte_buffer(words)
    n_words = np.maximum(sum_per_text(counts), 1)
    n_bytes = np.maximum(sum_per_text(counts * np.diff(offsets)[word_idx]), 1)

    def byte_fraction(predicate) -> np.ndarray:
        byte_matches = np.array(
            [byte < 128 and predicate(chr(byte)) for byte in range(256)], np.int32
        )
        return (
            sum_per_text(counts * segment_sum(byte_matches[data], offsets)[word_idx])
            / n_bytes
        )

    lines = pc.split_pattern(texts, "\n")
    n_lines = lines.value_lengths().to_numpy()
    line_text_idx, _, _ = _count_items_per_text(
        lines.flatten().dictionary_encode(), lengths_to_offsets(n_lines)
    )
    return np.column_stack(
        [
            np.log2(n_words) / 16,
            np.log2(1 + n_words / n_lines) / 12,
            n_bytes / n_words / 16,
            sum_per_text(counts * (np.diff(offsets) <= 3)[word_idx]) / n_words,
            sum_per_text(counts > 0) / n_words,
            (sum_per_text(counts * (counts - 1.0)) / n_words**2) ** 0.25,
            1 - np.bincount(line_text_idx, minlength=len(texts)) / n_lines,
            np.sqrt(byte_fraction(str.isupper)),
            np.sqrt(byte_fraction(str.isdigit)),
            np.sqrt(byte_fraction(lambda char: not char.isalnum())),
        ]
    )


def _train_adagrad(
    model: FactorisationMachine, examples: pa.Table, config: TrainingConfig
) -> None:
    """Train the model in place, minimizing log loss on the examples with mini-batch AdaGrad."""
    rng = np.random.default_rng(config.seed)
    parameters = model.parameters
    parameters[:, 1:] = rng.normal(0, 0.01, parameters[:, 1:].shape)
    squared_gradients = np.full(parameters.shape, 1e-4)
    features = examples["features"].combine_chunks()
    labels = examples["label"].to_numpy()
    sorted_idx = np.argsort(examples["order"].to_numpy())
    n_batches = -(-len(sorted_idx) // config.batch_rows)
    for _ in range(max(config.epochs, -(-config.min_steps // n_batches))):
        for batch_idx in np.array_split(rng.permutation(sorted_idx), n_batches):
            batch = Features.of(features.take(batch_idx))
            probabilities, terms, sums = model.forward(batch)
            row_idx = offsets_to_segment_ids(batch.bounds)
            term_gradients = sums[row_idx] - terms
            term_gradients[:, 0] = 1
            term_gradients *= (
                (probabilities - labels[batch_idx])[row_idx]
                * batch.values
                / len(batch_idx)
            )[:, None]
            active_features, inverse_idx = np.unique(batch.indices, return_inverse=True)
            gradient = np.column_stack(
                [np.bincount(inverse_idx, column) for column in term_gradients.T]
            )
            gradient += config.l2 * parameters[active_features]
            squared_gradients[active_features] += gradient**2
            parameters[active_features] -= (
                config.learning_rate
                * gradient
                / np.sqrt(squared_gradients[active_features])
            )
