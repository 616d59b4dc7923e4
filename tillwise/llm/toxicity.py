"""A bag-of-subwords toxicity classifier (Joulin, Grave, Bojanowski and Mikolov, 2017).

Each text is represented by the mean embedding of its words' character n-grams, which a linear softmax layer maps to a
probability. The embeddings and the softmax layer are trained jointly in NumPy. Misspelt or newly coined insults share
n-grams, and therefore embeddings, with known ones.

Only n-grams that are significantly more frequent in toxic texts get an embedding; the rest contribute zeros to the
mean. An insult is a small part of its text, so without this feature selection the model would overfit to the remainder.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    log,
    make_valid_utf8,
    md5,
    unhex,
    when,
    xxhash64,
)

from tillwise.llm.arrays import HASH_MULTIPLIER, find_segment_indices
from tillwise.llm.batches import Batches, text_chunks
from tillwise.llm.characters import normalized_code_points
from tillwise.llm.expressions import text_or_empty
from tillwise.operators.ordering import keep_first
from tillwise.session import materialize

_SUBWORD_LENGTHS = range(3, 7)
_BUCKET_BITS = 22
# Critical value of the G-test of independence between an n-gram and the label, at p = 0.001.
_G_TEST_THRESHOLD = 10.83
# Pad each mean with about 16 words' worth of zero vectors, so one spurious n-gram cannot flag a short text as toxic.
_PADDING_SUBWORDS = 256


class TrainingConfig(NamedTuple):
    """Training settings. At most ``max_examples`` distinct labelled texts are sampled, by a hash of their id.

    Every informative n-gram gets an embedding. If the examples have at most ``local_counts`` nonzero counts of these
    n-grams, they are collected to the driver once; otherwise Spark tasks compute the same gradients. The threshold
    therefore bounds memory use without changing the model.
    """

    max_examples: int = 20_000
    local_counts: int = 2**23
    dimensions: int = 16
    steps: int = 300
    learning_rate: float = 0.1
    penalty: float = 1e-7
    seed: int = 0


class SubwordBags(NamedTuple):
    """A sparse COO matrix of the relative frequency (``share``) of each in-vocabulary ``subword`` in each ``text``."""

    text: np.ndarray
    subword: np.ndarray
    share: np.ndarray


class ToxicityModel(NamedTuple):
    """The vocabulary's hash buckets, an embedding for each, and the softmax parameters for labels 0 and 1."""

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, bags: SubwordBags, n_texts: int) -> np.ndarray:
        """Return the class probabilities for each text."""
        # Averaging is linear, so apply the output layer first and sum only two logits per subword.
        logits = (
            _sparse_dense_matmul(
                bags.text,
                bags.subword,
                bags.share,
                self.vectors @ self.weights,
                n_texts,
            )
            + self.bias
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the full texts of ``docs``, joined on ``doc_id`` to the ``toxic`` label (0 or 1) in ``labels``.

    Null ids and null labels are ignored. Identical texts are deduplicated, conflicting labels resolve to toxic, and
    only one text is used per id. With no examples or only one class, the model predicts the smoothed prior of label 1
    for every text.
    """
    examples = materialize(_sample_examples(docs, labels, config))
    buckets = _select_informative_buckets(examples)
    schema = "doc_id long, toxic boolean, subwords array<int>, shares array<float>"
    bags = materialize(
        examples.mapInArrow(partial(_vectorize_examples, buckets=buckets), schema)
    )
    n_clean, n_toxic, n_nonzero = bags.selectExpr(
        "count_if(NOT toxic)", "count_if(toxic)", "sum(size(shares))"
    ).first()
    if (n_nonzero or 0) <= config.local_counts:
        error_sums = partial(
            _error_sums, *_unpack_examples(bags.toArrow().sort_by("doc_id"))
        )
    else:
        error_sums = partial(_distributed_error_sums, bags)
    return _fit(buckets, error_sums, np.array([n_clean, n_toxic]), config)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a toxicity ``score`` from 0 to 1, based only on its full text.

    Null texts and texts with no in-vocabulary n-grams are scored from the bias alone. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input produces empty output.
    """

    def score_batches(batches: Batches) -> Batches:
        vocabulary = _build_vocabulary(model.buckets)
        for batch in filter(len, batches):
            scores = [
                model.probabilities(
                    _build_bags(chunk["text"].to_pylist(), vocabulary), len(chunk)
                )[:, 1]
                for chunk in text_chunks([batch])
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": np.concatenate(scores)}
            )

    return _select_texts(docs).mapInArrow(score_batches, "doc_id long, score double")


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample ``doc_id, text, toxic`` rows, deduplicating by digest first so duplicates cannot dominate the sample."""
    digest = unhex(md5("text"))
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(col("toxic") != 0).alias("toxic"))
    )
    digests = materialize(_select_texts(docs).select("doc_id", digest.alias("digest")))
    doc_labels = doc_labels.join(
        digests.groupBy("doc_id").agg(F.min("digest").alias("digest")), "doc_id"
    )
    deduplicated = doc_labels.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    sampled = deduplicated.orderBy(xxhash64("doc_id", lit(config.seed))).limit(
        config.max_examples
    )
    labelled = (
        _select_texts(docs)
        .join(broadcast(sampled), "doc_id")
        .filter(digest == col("digest"))
    )
    return keep_first(labelled.drop("digest"), ["doc_id"], ["text"])


def _hash_subwords(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets and per-text offsets for each n-gram length. Word boundaries count as characters."""
    symbols, offsets = normalized_code_points(texts)
    is_word_char = symbols != 0
    hashes = symbols = symbols.astype(np.uint64) + 1
    within_word = np.ones(len(symbols), bool)
    for length in range(2, _SUBWORD_LENGTHS.stop):
        hashes = hashes[:-1] * HASH_MULTIPLIER + symbols[length - 1 :]
        within_word = within_word[:-1] & (length == 2 or is_word_char[length - 2 : -1])
        if length in _SUBWORD_LENGTHS:
            starts = np.flatnonzero(within_word)
            yield (hashes[starts] * HASH_MULTIPLIER >> 64 - _BUCKET_BITS).view(
                np.int64
            ), np.searchsorted(starts, offsets)


def _select_informative_buckets(examples: DataFrame) -> np.ndarray:
    """Select buckets that occur in multiple toxic texts and are overrepresented there, by a G-test on their weights."""
    partial_sums = examples.mapInArrow(
        _compute_bucket_weights, "bucket long, clean long, toxic long, toxic_texts long"
    )
    sums = [F.sum(name).alias(name) for name in ("clean", "toxic", "toxic_texts")]
    weights = materialize(partial_sums.groupBy("bucket").agg(*sums))
    clean_total, toxic_total, _ = weights.agg(*sums).first()
    if not (clean_total and toxic_total):
        return np.empty(0, np.int64)
    pooled_rate = (col("clean") + col("toxic")) / (clean_total + toxic_total)
    g_statistic = sum(
        when(
            col(label) > 0, 2 * col(label) * log(col(label) / (total * pooled_rate))
        ).otherwise(0)
        for label, total in (("clean", clean_total), ("toxic", toxic_total))
    )
    is_informative = (
        (col("toxic_texts") > 1)
        & (col("toxic") > toxic_total * pooled_rate)
        & (g_statistic >= _G_TEST_THRESHOLD)
    )
    selected = (
        weights.filter(is_informative)
        .select("bucket", g_statistic.alias("evidence"))
        .toArrow()
    )
    return selected.sort_by([("evidence", "descending"), ("bucket", "ascending")])[
        "bucket"
    ].to_numpy()


def _compute_bucket_weights(batches: Batches) -> Batches:
    """Sum bucket weights by class, where a bucket's weight in a text is the bit length of its count.

    With this log scaling, a few texts that repeat an insult are enough evidence in a low-resource language, while no
    single long text dominates.
    """
    sums = np.zeros((3, 2**_BUCKET_BITS), np.int32)
    for chunk in text_chunks(batches):
        by_length = list(_hash_subwords(chunk["text"].to_pylist()))
        for i, toxic in enumerate(chunk["toxic"].to_pylist()):
            text_buckets = np.concatenate(
                [buckets[offsets[i] : offsets[i + 1]] for buckets, offsets in by_length]
            )
            unique_buckets, counts = np.unique(text_buckets, return_counts=True)
            sums[int(toxic)][unique_buckets] += np.frexp(counts)[1]
            if toxic:
                sums[2][unique_buckets] += 1
    nonzero = np.flatnonzero(sums[0] | sums[1] != 0)
    yield pa.record_batch(
        [nonzero, *sums[:, nonzero].astype(np.int64)],
        ["bucket", "clean", "toxic", "toxic_texts"],
    )


def _build_vocabulary(buckets: np.ndarray) -> np.ndarray:
    """Build a lookup from bucket to 1-based embedding index, with 0 for out-of-vocabulary buckets."""
    vocabulary = np.zeros(2**_BUCKET_BITS, np.min_scalar_type(len(buckets)))
    vocabulary[buckets] = np.arange(1, len(buckets) + 1)
    return vocabulary


def _build_bags(texts: list[str], vocabulary: np.ndarray) -> SubwordBags:
    n_subwords = np.full(len(texts), _PADDING_SUBWORDS)
    packed_keys = []
    for buckets, offsets in _hash_subwords(texts):
        subword_ids = vocabulary.take(buckets)
        hits = np.flatnonzero(subword_ids != 0)
        packed_keys.append(
            find_segment_indices(offsets, hits) << 32 | subword_ids[hits] - 1
        )
        n_subwords += np.diff(offsets)
    entries, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    return SubwordBags(
        entries >> 32,
        entries.astype(np.int32),
        (counts / n_subwords[entries >> 32]).astype(np.float32),
    )


def _vectorize_examples(batches: Batches, buckets: np.ndarray) -> Batches:
    vocabulary = _build_vocabulary(buckets)
    for chunk in text_chunks(batches):
        bags = _build_bags(chunk["text"].to_pylist(), vocabulary)
        offsets = np.searchsorted(bags.text, np.arange(len(chunk) + 1)).astype(np.int32)
        subwords, shares = (
            pa.ListArray.from_arrays(offsets, values)
            for values in (bags.subword, bags.share)
        )
        yield chunk.select(["doc_id", "toxic"]).append_column(
            "subwords", subwords
        ).append_column("shares", shares)


def _unpack_examples(
    examples: pa.RecordBatch | pa.Table,
) -> tuple[SubwordBags, np.ndarray]:
    """Extract the subword bags and labels from the output of ``_vectorize_examples``."""
    text_indices = np.repeat(
        np.arange(len(examples)), pc.list_value_length(examples["subwords"]).to_numpy()
    )
    subwords, shares = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("subwords", "shares")
    )
    return (
        SubwordBags(text_indices, subwords, shares),
        examples["toxic"].cast(pa.int8()).to_numpy(),
    )


def _sparse_dense_matmul(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    n_rows: int,
) -> np.ndarray:
    """Multiply a sparse COO matrix by a dense matrix with few columns."""
    return np.column_stack(
        [
            np.bincount(rows, values * dense_col.take(columns), n_rows)
            for dense_col in dense.T
        ]
    )


def _error_sums(
    bags: SubwordBags, toxic: np.ndarray, model: ToxicityModel
) -> np.ndarray:
    """Sum the prediction errors per class: a frequency-weighted row per subword, then a row of unweighted totals."""
    errors = model.probabilities(bags, len(toxic)) - np.eye(2)[toxic]
    return np.vstack(
        (
            _sparse_dense_matmul(
                bags.subword, bags.text, bags.share, errors, len(model.buckets)
            ),
            errors.sum(axis=0),
        )
    )


def _distributed_error_sums(bags: DataFrame, model: ToxicityModel) -> np.ndarray:
    """Compute ``_error_sums`` over all rows of ``bags``, with each task holding one batch in memory at a time."""
    broadcast_model = bags.sparkSession.sparkContext.broadcast(model)
    shape = len(model.buckets) + 1, 2

    def sum_partition_errors(batches: Batches) -> Batches:
        sums = sum(
            (
                _error_sums(*_unpack_examples(batch), broadcast_model.value)
                for batch in filter(len, batches)
            ),
            np.zeros(shape),
        )
        nonzero = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            {"row": nonzero, "clean": sums[nonzero, 0], "toxic": sums[nonzero, 1]}
        )

    partial_sums = bags.mapInArrow(
        sum_partition_errors, "row long, clean double, toxic double"
    )
    rows, *class_sums = (
        partial_sums.groupBy("row").sum("clean", "toxic").toArrow().columns
    )
    broadcast_model.destroy()
    totals = np.zeros(shape)
    totals[rows.to_numpy()] = np.column_stack(class_sums)
    return totals


def _fit(
    buckets: np.ndarray,
    error_sums: Callable[[ToxicityModel], np.ndarray],
    class_counts: np.ndarray,
    config: TrainingConfig,
) -> ToxicityModel:
    """Minimise the L2-regularised cross-entropy with Adam, training the embeddings, weights and bias jointly."""
    rng = np.random.default_rng(config.seed)
    model = ToxicityModel(
        buckets,
        vectors=rng.normal(0, 0.1, (len(buckets), config.dimensions)),
        weights=rng.normal(0, 1, (config.dimensions, 2)),
        bias=np.log(class_counts + 1),
    )
    parameters = model[1:]
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, config.steps + 1 if len(buckets) else 0):
        errors = error_sums(model) / class_counts.sum()
        subword_errors = errors[:-1]
        bias_gradient = errors[-1]
        gradients = (
            subword_errors @ model.weights.T,
            model.vectors.T @ subword_errors,
            bias_gradient,
        )
        step_size = (
            config.learning_rate
            * (1 - step / (config.steps + 1))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for parameter, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            gradient = gradient + config.penalty * parameter
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-12)
    return model
