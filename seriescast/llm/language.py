"""Language identification by multinomial logistic regression on TF-IDF character n-grams.

Feature hashing bounds the model size. The model is trained with FTRL-Proximal (McMahan et al.,
2013), whose L1 penalty leaves most weights at exactly zero. Shards are trained in parallel, and
their optimizer states are averaged after each epoch. Finally, probabilities are calibrated by
temperature scaling on held-out examples (Guo et al., 2017).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    lit,
    pmod,
    posexplode,
    row_number,
    when,
    xxhash64,
)

from seriescast.llm.batches import make_text_udf
from seriescast.workspace import repartition_for_compute, temporary

UNDETERMINED = "und"

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Hold out every tenth example of each language for temperature calibration.
_CALIBRATION_STEP = 10


@dataclass(frozen=True)
class LanguageSpec:
    """Hyperparameters for language identification.

    Document frequencies use all examples. Weights are fitted on a hash-based sample of at most
    ``examples_per_language`` distinct texts for each of at most ``max_languages`` languages.

    ``alpha`` and ``beta`` set FTRL's learning rate; ``l1`` and ``l2`` are elastic net penalties.
    """

    order: int = 3
    feature_bits: int = 18
    examples_per_language: int = 4000
    max_languages: int = 256
    shard_examples: int = 2000
    epochs: int = 2
    alpha: float = 0.5
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has one column per language and one row per non-zero feature in ``features``."""

    spec: LanguageSpec
    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0


def fit_language_model(
    examples: DataFrame, spec: LanguageSpec = LanguageSpec()
) -> LanguageModel:
    """Fit a classifier on ``text`` and ``lang``, ignoring rows with no language or no letters."""
    examples = examples.select("text", "lang").where(
        col("lang").isNotNull() & _has_letter()
    )
    examples = examples.withColumn("draw", xxhash64("text"))
    lang_counts = examples.select("lang", "draw").distinct().groupBy("lang").count()
    lang_counts = dict(sorted(lang_counts.limit(spec.max_languages + 1).collect()))
    if len(lang_counts) > spec.max_languages:
        raise ValueError(f"The examples have more than {spec.max_languages} languages.")
    idf = _compute_idf(examples, spec)
    if not lang_counts:
        return LanguageModel(
            spec, [], idf, np.empty(0, int), np.empty((0, 0), np.float32)
        )
    is_calibration = col("turn") % _CALIBRATION_STEP == 0
    with temporary(
        _sample_per_language(examples, lang_counts, spec.examples_per_language)
    ) as sample:
        weights = _train_weights(
            sample.where(~is_calibration), idf, len(lang_counts), spec
        )
        features = np.flatnonzero(weights.any(axis=1))
        model = LanguageModel(spec, list(lang_counts), idf, features, weights[features])
        return replace(
            model, temperature=_fit_temperature(model, sample.where(is_calibration))
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability, ``score``. Ties are broken by name.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    logits_fn = _make_logits_fn(docs.sparkSession, model)
    temperature = model.temperature

    def predict(texts: pa.Array) -> list[tuple[int, float]]:
        probs = _softmax(logits_fn(texts) / temperature)
        return list(zip(probs.argmax(axis=1).tolist(), probs.max(axis=1).tolist()))

    prediction = make_text_udf(predict, "struct<label: int, chance: double>")("text")
    language = get(lit(model.languages), prediction["label"])
    return docs.withColumns(
        {
            "lang_pred": when(_has_letter(), language).otherwise(UNDETERMINED),
            "score": when(_has_letter(), prediction["chance"]).otherwise(0.0),
        }
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _compute_idf(examples: DataFrame, spec: LanguageSpec) -> np.ndarray:
    # The extra last counter holds the total number of documents.
    n_counters = (1 << spec.feature_bits) + 1

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(n_counters, np.int32)
        for batch in batches:
            doc_counts[-1] += len(batch)
            for text in batch["text"]:
                # NumPy fancy indexing increments a repeated index only once.
                doc_counts[_hash_ngrams(text.as_py(), spec).astype(np.intp)] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    partial_counts = examples.select("text").mapInArrow(
        count_doc_freqs, "feature bigint, texts int"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freqs = np.zeros(n_counters)
    doc_freqs[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _sample_per_language(
    examples: DataFrame, lang_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample the ``limit`` distinct texts with the lowest hashes per language, ranked in ``turn``."""
    label = (array_position(lit(list(lang_counts)), col("lang")) - 1).cast("int")
    # Hashes are uniform, so prefiltering leaves little more than the sample to shuffle and rank.
    fractions = lit(
        [(limit + 5 * limit**0.5) / count for count in lang_counts.values()]
    )
    candidates = examples.where(col("draw") / 2.0**64 + 0.5 <= get(fractions, label))
    rank = row_number().over(Window.partitionBy("label").orderBy("draw"))
    ranked = (
        candidates.select("text", label.alias("label"), "draw")
        .distinct()
        .withColumn("turn", rank)
    )
    return ranked.where(col("turn") <= limit)


def _train_weights(
    sample: DataFrame, idf: np.ndarray, n_languages: int, spec: LanguageSpec
) -> np.ndarray:
    n_shards = -(-sample.count() // spec.shard_examples)
    shards = repartition_for_compute(
        sample.withColumn("shard", pmod("draw", lit(n_shards))), "shard"
    )
    # FTRL keeps two accumulators per weight: adjusted gradients (z) and squared gradients (n).
    state = np.zeros((2, len(idf), n_languages), np.float32)
    for epoch in range(spec.epochs):
        broadcast_state = sample.sparkSession.sparkContext.broadcast((idf, state))

        def train(shard: pa.Table) -> pa.Table:
            return _train_shard(shard, *broadcast_state.value, spec, seed=epoch)

        deltas = shards.groupBy("shard").applyInArrow(
            train, "cell bigint, z float, n float"
        )
        indices, *delta_sums = (
            deltas.groupBy("cell").agg(F.sum("z"), F.sum("n")).toArrow().columns
        )
        state.reshape(2, -1)[:, indices.to_numpy()] += np.stack(delta_sums) / n_shards
        broadcast_state.unpersist()
    return _ftrl_weights(*state, spec)


def _train_shard(
    shard: pa.Table,
    idf: np.ndarray,
    initial_state: np.ndarray,
    spec: LanguageSpec,
    seed: int,
) -> pa.Table:
    """Run one FTRL-Proximal pass over ``shard`` and return the sparse state delta."""
    z, n = state = initial_state.copy()
    shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
    # Shuffle because hash order puts common languages first: their samples have only low hashes.
    shard = shard.take(np.random.default_rng(seed).permutation(len(shard)))
    for text, label in zip(shard["text"], shard["label"].to_pylist()):
        features, values = _tf_idf(text.as_py(), idf, spec)
        n_old = n[features]
        weights = _ftrl_weights(z[features], n_old, spec)
        errors = _softmax(values @ weights)
        errors[label] -= 1
        gradient = np.outer(values, errors)
        n[features] = n_new = n_old + gradient**2
        z[features] += (
            gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / spec.alpha * weights
        )
    delta = (state - initial_state).reshape(2, -1)
    indices = np.flatnonzero(delta.any(axis=0))
    return pa.table({"cell": indices, "z": delta[0, indices], "n": delta[1, indices]})


def _ftrl_weights(z: np.ndarray, n: np.ndarray, spec: LanguageSpec) -> np.ndarray:
    return (z.clip(-spec.l1, spec.l1) - z) / (
        (spec.beta + np.sqrt(n)) / spec.alpha + spec.l2
    )


def _fit_temperature(model: LanguageModel, calibration_df: DataFrame) -> float:
    """Grid-search for the temperature that minimizes log loss on ``calibration_df``."""
    logits_fn = _make_logits_fn(calibration_df.sparkSession, model)
    grid = np.geomspace(1 / 16, 16, 161)
    # Smooth labels by one pseudo-count, or perfect predictions would drive the temperature to zero.
    smoothing = 1 / (calibration_df.count() + 2)

    def compute_losses(texts: pa.Array, labels: pa.Array) -> list[list[float]]:
        logits = logits_fn(texts)
        logits -= logits.max(axis=1, keepdims=True)
        target_logits = (1 - smoothing) * logits[
            np.arange(len(logits)), labels
        ] + smoothing * logits.mean(axis=1)
        losses = [
            np.log(np.exp(logits / temp).sum(axis=1)) - target_logits / temp
            for temp in grid
        ]
        return np.stack(losses, axis=1).tolist()

    losses_df = calibration_df.select(
        posexplode(make_text_udf(compute_losses, "array<double>")("text", "label"))
    )
    best = (
        losses_df.groupBy("pos")
        .agg(F.sum("col").alias("loss"))
        .orderBy("loss", "pos")
        .first()
    )
    return float(grid[best["pos"]]) if best else 1.0


def _make_logits_fn(
    spark: SparkSession, model: LanguageModel
) -> Callable[[pa.Array], np.ndarray]:
    """Broadcast the model and return an executor-side function giving one row of logits per text."""
    feature_to_row = np.zeros(len(model.idf), np.int32)
    feature_to_row[model.features] = 1 + np.arange(len(model.features))
    padded_weights = np.pad(model.weights, [(1, 0), (0, 0)])
    broadcast_model = spark.sparkContext.broadcast(
        (model.idf, feature_to_row, padded_weights)
    )
    spec = model.spec

    def compute_logits(texts: pa.Array) -> np.ndarray:
        idf, row_indices, weights = broadcast_model.value
        vectors = (_tf_idf(text, idf, spec) for text in texts.to_pylist())
        logits = [
            values @ weights.take(row_indices[features], axis=0)
            for features, values in vectors
        ]
        return np.array(logits, float)

    return compute_logits


def _hash_ngrams(text: str, spec: LanguageSpec) -> np.ndarray:
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    # Map digits, whitespace and most ASCII punctuation to spaces; they carry little language signal.
    code_points = np.where(code_points < ord("a"), np.uint32(ord(" ")), code_points)
    hashes = [code_points * _HASH_MULTIPLIER]
    for offset in range(1, spec.order):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            ((prefix_hashes ^ (prefix_hashes >> 15)) + code_points[offset:])
            * _HASH_MULTIPLIER
        )
    return np.concatenate(hashes) >> (32 - spec.feature_bits)


def _tf_idf(
    text: str, idf: np.ndarray, spec: LanguageSpec
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature indices of ``text`` and their L2-normalized TF-IDF values."""
    features, counts = np.unique(_hash_ngrams(text, spec), return_counts=True)
    features = features.astype(np.intp)
    values = counts.astype(np.float32) * idf[features]
    return features, values / np.sqrt(values @ values)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
