"""Score toxicity by comparing a toxic and an ordinary (non-toxic) Kneser-Ney language model.

Both models are character-level, so they generalize to inflected and out-of-vocabulary words.
The class is the outermost context of a single backoff chain. Class-specific discounted counts are
kept only for n-grams that are significantly more frequent in toxic texts. All other counts go to
the shared Kneser-Ney model that both classes back off to. Rare or neutral expressions are thus about
equally likely under both models, so even hundreds of them cannot outweigh a few discriminative words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asinh,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    left,
    lit,
    log,
    sequence,
    sha2,
    sinh,
    size,
    sort_array,
    split,
    struct,
    substr,
    tanh,
    transform,
    unhex,
    when,
)

from seriescast.llm.batches import (
    broadcast_per_worker,
    rebatch_by_text_size,
    make_text_udf,
)
from seriescast.llm.example_weights import weighted_examples
from seriescast.llm.frames import materialize
from seriescast.llm.words import to_space_delimited_bytes, split_words
from seriescast.workspace import new_scratch_path, scratch, write_and_reload, temporary

TOXICITY_THRESHOLD = 0.7

_CLASSES = ("ordinary", "toxic")
# Punctuation stripped from both ends of each word.
_PUNCTUATION = string.punctuation + "“”„‘’«»…–—¡¿"
_NUM_CODE_POINTS = 0x110000
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_ROUNDING_TOLERANCE = 1e-10
# Broadcast up to this many labels (about 50 MB as a hash table) to avoid shuffling the texts.
_BROADCAST_LABELS = 1_000_000


@dataclass(frozen=True)
class KneserNeySpec:
    """Hyperparameters of the toxicity model.

    An n-gram of up to ``order`` characters gets class-specific counts if it is at least ``min_ratio``
    times as frequent in toxic texts, with a G statistic of at least ``min_evidence``. A word
    containing it must also occur in at least ``min_texts`` toxic texts; otherwise a single text in
    a rare language would bias the scores of all other texts in that language.

    A model with up to ``max_ngrams`` such n-grams is broadcast. A larger model is stored as a table
    and joined with the texts, which gives the same scores.
    ``length_prior`` is added to every text length, since very short texts are weak evidence.
    """

    order: int = 7
    discount: float = 0.75
    min_ratio: float = 2.0
    min_evidence: float = 25.0
    min_texts: int = 3
    max_ngrams: int = 200_000
    length_prior: int = 200


@dataclass(frozen=True)
class ToxicityModel:
    """The discriminative n-grams, and the logistic calibration from likelihood ratio to score.

    For each ``ngram`` and class, ``ngrams`` holds the conditional probability of the last character
    (``p_<class>``) and the context's backoff weight for the shared model (``backoff_<class>``). If
    it is too large to broadcast, it is stored as a table in the shared folder.
    """

    spec: KneserNeySpec
    ngrams: pa.Table | DataFrame
    slope: float = 0.0
    intercept: float = 0.0


def join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``text`` and ``toxic`` for the labeled documents. Null ids never match.

    Labels are deduplicated, and a document with both labels becomes an example of both classes.
    """
    labels = labels.select("doc_id", "toxic").dropna().distinct()
    if labels.count() <= _BROADCAST_LABELS:
        labels = broadcast(labels)
    return docs.select("doc_id", "text").join(labels, "doc_id").drop("doc_id")


def fit_toxicity_model(
    examples: DataFrame, spec: KneserNeySpec = KneserNeySpec()
) -> ToxicityModel:
    """Fit the model on the ``text`` of all rows whose ``toxic`` label is 0 or 1.

    Exact and near duplicates share the weight of one example, so many copies of a toxic text do not
    make its harmless words look toxic. Unless both classes have examples, every text scores 0.5.
    """
    label = col("toxic").cast("int")
    examples = examples.where(label.isin(0, 1)).select(
        "text", (label == 1).alias("toxic")
    )
    model_path = new_scratch_path(examples.sparkSession, "toxicity-model")
    with (
        scratch(examples.sparkSession),
        weighted_examples(examples, "toxic") as weighted_df,
        temporary(count_ngrams(weighted_df, spec.order)) as counts,
    ):
        probs_df = materialize(class_probabilities(counts, spec), "class-probabilities")
        ngrams = (
            probs_df.toArrow()
            if probs_df.count() <= spec.max_ngrams
            else write_and_reload(probs_df, model_path)
        )
        return _calibrate_model(ToxicityModel(spec, ngrams), weighted_df)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic assuming equal class priors.

    A text that is null or has no words is scored as equally likely under both models.
    """
    logit = model.slope * col("score") + model.intercept
    return with_likelihood_ratio(docs, model, "score").withColumn(
        "score", (1 + tanh(logit / 2)) / 2
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    scored_df = score_toxicity(docs.select("text", struct("*").alias("row")), model)
    return scored_df.where(col("score") < threshold).select("row.*")


def count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Count the within-word character n-grams of up to ``order`` characters for each class.

    Words are padded with a space on both ends. Each word counts once per text, so that no single
    text, such as spam that repeats one word, can make it look typical of a class. Texts are weighted
    by ``weight``, and each word's total is rounded up. ``texts`` is the highest toxic count of any
    word containing the n-gram.
    """
    sums = [F.sum(name).alias(name) for name in _CLASSES]
    rounded_sums = [
        ceil(F.sum(name) * (1 - _ROUNDING_TOLERANCE)).alias(name) for name in _CLASSES
    ]
    words = examples.mapInArrow(
        _count_words, "word string, ordinary double, toxic double"
    )
    ngrams = _explode_ngrams(words.groupBy("word").agg(*rounded_sums), order).groupBy(
        "ngram"
    )
    return ngrams.agg(*sums, F.max("toxic").alias("texts"))


def class_probabilities(counts: DataFrame, spec: KneserNeySpec) -> DataFrame:
    """Compute the ``ngrams`` table of a ``ToxicityModel`` from the output of ``count_ngrams``."""
    discriminative_df = materialize(
        _filter_discriminative_ngrams(counts, spec), "distinctive-ngrams"
    )
    context_totals = counts.groupBy(_ngram_context("ngram")).agg(
        *[F.sum(name).alias(f"all_{name}") for name in _CLASSES]
    )
    joined_df = discriminative_df.join(
        _compute_pooled_probabilities(counts, discriminative_df, spec.discount), "ngram"
    )
    joined_df = joined_df.select("*", _ngram_context("ngram")).join(
        context_totals, "context"
    )
    columns = []
    for name in _CLASSES:
        discounted_count = greatest(col(name) - spec.discount, lit(0))
        discounted_prob = discounted_count / greatest(f"all_{name}", lit(1))
        backoff = 1 - F.sum(discounted_prob).over(Window.partitionBy("context"))
        columns.append((discounted_prob + backoff * col("shared")).alias(f"p_{name}"))
        columns.append(backoff.alias(f"backoff_{name}"))
    return joined_df.select("ngram", *columns)


def with_likelihood_ratio(
    docs: DataFrame, model: ToxicityModel, name: str
) -> DataFrame:
    """Add the ``log_likelihood_ratio`` of ``text`` as column ``name``, for a model of any size."""
    if isinstance(model.ngrams, pa.Table):
        return docs.withColumn(
            name, log_likelihood_ratio(docs.sparkSession, model, "text")
        )
    text = coalesce("text", lit(""))
    digest = _digest(text).alias("digest")
    ratios_path = new_scratch_path(docs.sparkSession, "text-ratios")
    with scratch(docs.sparkSession):
        ratios = write_and_reload(
            _compute_ratios_by_join(docs.select(digest, text.alias("text")), model),
            ratios_path,
        )
    joined_df = docs.select(digest, struct("*").alias("row")).join(
        ratios, "digest", "left"
    )
    row = col("row").withField(f"`{name}`", coalesce("ratio", lit(0.0)))
    return joined_df.select(row.alias("row")).select("row.*")


def log_likelihood_ratio(
    spark: SparkSession, model: ToxicityModel, text: Column | str
) -> Column:
    """Return the toxic minus the ordinary log-likelihood of ``text``, normalized by its length."""
    if not isinstance(model.ngrams, pa.Table):
        raise ValueError(
            "The model is too large to broadcast; use with_likelihood_ratio"
        )
    get_tables = broadcast_per_worker(spark, _build_ratio_tables, model.ngrams)
    spec = model.spec
    return make_text_udf(
        lambda texts: _compute_text_ratios(spec, *get_tables(), texts), "double"
    )(text)


def _compute_ratios_by_join(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """Compute ``ratio`` per ``digest`` for texts with words, scoring each distinct word only once.

    Join inputs are materialized so that Spark can split the skewed partitions of frequent words.
    """

    def log_ratio(prefix: str) -> Column:
        return log(col(f"{prefix}_toxic") / col(f"{prefix}_ordinary"))

    def deterministic_sum(value: Column) -> Column:
        # Decimal addition is order-independent, which keeps results reproducible across runs.
        return F.sum(value.cast("decimal(38, 18)")).cast("double")

    term_freqs = texts.distinct().mapInArrow(
        _count_term_frequencies, "digest binary, word string, times long"
    )
    term_freqs = materialize(term_freqs, "word-uses")
    ngram_ratios = model.ngrams.select("ngram", log_ratio("p").alias("own"))
    context_ratios = model.ngrams.groupBy(_ngram_context("ngram")).agg(
        F.min(log_ratio("backoff")).alias("shared")
    )
    word_ratios = (
        _explode_ngrams(term_freqs.select("word").distinct(), model.spec.order)
        .select(_digest("word").alias("spelling"), "ngram", _ngram_context("ngram"))
        .join(materialize(context_ratios, "context-ratios"), "context")
        .join(ngram_ratios, "ngram", "left")
        .groupBy("spelling")
        .agg(deterministic_sum(coalesce("own", "shared")).alias("ratio"))
    )
    length = F.sum(col("times") * col("size")) + model.spec.length_prior
    ratio = deterministic_sum(col("times") * col("ratio")) / greatest(length, lit(1))
    return (
        term_freqs.withColumns(
            {"spelling": _digest("word"), "size": F.length("word") + 1}
        )
        .join(materialize(word_ratios, "word-ratios"), "spelling", "left")
        .groupBy("digest")
        .agg(ratio.alias("ratio"))
    )


def _explode_ngrams(words: DataFrame, order: int) -> DataFrame:
    """Explode each ``word`` into one ``ngram`` ending at each character and at the end marker."""
    chars_df = words.withColumn(
        "letters", split(concat(lit(" "), "word", lit(" ")), "")
    )
    positions_df = chars_df.withColumn(
        "last", explode(sequence(lit(1), size("letters") - 1))
    )
    ngram_chars = [get("letters", col("last") - lag) for lag in reversed(range(order))]
    return positions_df.select(
        *words.columns, concat_ws("", *ngram_chars).alias("ngram")
    )


def _digest(text: Column | str) -> Column:
    return unhex(sha2(text, 256))


def _filter_discriminative_ngrams(counts: DataFrame, spec: KneserNeySpec) -> DataFrame:
    totals = counts.agg(*[F.sum(name).alias(name) for name in _CLASSES]).first()
    if not all(totals):
        return counts.limit(0)
    rates = {name: col(name) / totals[name] for name in _CLASSES}
    pooled_rate = (col("ordinary") + col("toxic")) / sum(totals)
    g_statistic = 2 * sum(
        when(rate > 0, col(name) * log(rate / pooled_rate)).otherwise(0)
        for name, rate in rates.items()
    )
    is_overrepresented = rates["toxic"] >= spec.min_ratio * rates["ordinary"]
    is_significant = (g_statistic >= spec.min_evidence) & (
        col("texts") >= spec.min_texts
    )
    return counts.where(is_overrepresented & is_significant)


def _compute_pooled_probabilities(
    counts: DataFrame, discriminative_df: DataFrame, discount: float
) -> DataFrame:
    """Compute each discriminative n-gram's probability under the shared interpolated model."""
    # As at every backoff level, use continuation counts: an n-gram with counts at the next higher
    # level counts once per context there (here, once per class).
    n_classes = sum((col(name) > 0).cast("bigint") for name in _CLASSES)
    remaining_df = counts.join(discriminative_df, "ngram", "left_anti")
    raw_counts = remaining_df.select(
        "ngram", (col("ordinary") + col("toxic")).alias("count")
    )
    suffixes = (
        counts.select(_explode_suffixes("ngram"))
        .where(F.length("ending") > 1)
        .distinct()
    )
    continuation_counts = suffixes.groupBy(substr("ending", lit(2))).count()
    shared_df = (
        raw_counts.union(discriminative_df.select("ngram", n_classes))
        .union(continuation_counts)
        .toDF("ending", "count")
    )
    shared_df = materialize(
        shared_df.select("*", _ngram_context("ending")), "shared-counts"
    )
    contexts = shared_df.groupBy("context").agg(
        F.sum("count").alias("all"), count("*").alias("n")
    )
    backoff_chains = (
        discriminative_df.select("ngram", _explode_suffixes("ngram"))
        .join(shared_df, "ending")
        .join(contexts, "context")
    )
    backoff_level = struct(
        F.length("ending").alias("order"),
        ((col("count") - discount) / col("all")).alias("own"),
        (discount * col("n") / col("all")).alias("backoff"),
    )
    probability = aggregate(
        sort_array(collect_list(backoff_level)),
        lit(1 / _NUM_CODE_POINTS),
        lambda acc, level: level["own"] + level["backoff"] * acc,
    )
    return backoff_chains.groupBy("ngram").agg(probability.alias("shared"))


def _ngram_context(ngram: str) -> Column:
    return left(ngram, F.length(ngram) - 1).alias("context")


def _explode_suffixes(ngram: str) -> Column:
    starts = sequence(lit(1), F.length(ngram))
    return explode(transform(starts, lambda start: substr(ngram, start))).alias(
        "ending"
    )


def _calibrate_model(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Apply Platt scaling with balanced class weights, on ratios binned to about 1% precision."""
    scored_df = with_likelihood_ratio(examples, model, "ratio")
    binned_ratio = sinh(F.round(asinh(col("ratio") * 1e4), 2)) / 1e4
    bins = scored_df.select("toxic", binned_ratio.alias("ratio"), "weight").groupBy(
        "toxic", "ratio"
    )
    # Round away floating-point differences from summation order to keep results reproducible.
    bins = bins.agg(F.round(F.sum("weight"), 4))
    bins = bins.toArrow().sort_by([("toxic", "ascending"), ("ratio", "ascending")])
    is_toxic, ratios, counts = (column.to_numpy() for column in bins.columns)
    if is_toxic.all() or not is_toxic.any():
        return model
    class_sizes = np.where(is_toxic, counts[is_toxic].sum(), counts[~is_toxic].sum())
    targets = np.where(is_toxic, class_sizes + 1, 1) / (class_sizes + 2)
    slope, intercept = _fit_logistic(ratios, targets, counts / class_sizes)
    return replace(model, slope=slope, intercept=intercept)


def _fit_logistic(
    values: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Fit a logistic regression's slope and intercept using Newton's method with step halving."""
    design = np.column_stack([values, np.ones(len(values))])

    def loss(coefs: np.ndarray) -> float:
        return weights @ (np.logaddexp(0, design @ coefs) - targets * (design @ coefs))

    coefs, improvement = np.zeros(2), np.inf
    while improvement > 1e-12:
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        hessian = (design.T * weights * probs * (1 - probs)) @ design
        step = np.linalg.lstsq(
            hessian, design.T @ (weights * (targets - probs)), rcond=None
        )[0]
        while (improvement := loss(coefs) - loss(coefs + step)) < 0:
            step /= 2
        coefs += step
    return coefs.tolist()


def _build_vocabulary(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lowercased vocabulary, and the row index and word id of each word in ``texts``."""
    words, text_offsets = split_words(texts)
    raw_words = words.dictionary_encode()
    normalized = pc.utf8_trim(
        pc.utf8_lower(raw_words.dictionary), _PUNCTUATION
    ).dictionary_encode()
    word_ids = normalized.indices.to_numpy().astype(np.int64)[
        raw_words.indices.to_numpy()
    ]
    is_word = pc.binary_length(normalized.dictionary).to_numpy()[word_ids] > 0
    row_indices = np.repeat(np.arange(len(texts)), np.diff(text_offsets))
    return normalized.dictionary, row_indices[is_word], word_ids[is_word]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        words, row_indices, word_ids = _build_vocabulary(batch["text"])
        word_ids, row_indices = np.divmod(
            pd.unique(word_ids * len(batch) + row_indices), len(batch)
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[row_indices]
        weights = batch["weight"].to_numpy()[row_indices]
        ordinary, toxic = (
            np.bincount(word_ids, weights * class_mask, len(words)).astype(float)
            for class_mask in (~is_toxic, is_toxic)
        )
        counts = pa.record_batch({"word": words, "ordinary": ordinary, "toxic": toxic})
        yield counts.filter(ordinary + toxic > 0)


def _count_term_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        words, row_indices, word_ids = _build_vocabulary(batch["text"])
        pair_keys, counts = np.unique(
            word_ids * len(batch) + row_indices, return_counts=True
        )
        word_ids, row_indices = np.divmod(pair_keys, len(batch))
        yield pa.record_batch(
            {
                "digest": batch["digest"].take(row_indices),
                "word": words.take(word_ids),
                "times": counts,
            }
        )


def _build_ratio_tables(ngrams: pa.Table) -> tuple[pd.Series, pd.Series]:
    """Build log-ratio lookup tables keyed by n-gram hash and, as a fallback, by context hash."""

    def polynomial_hash(text: str) -> int:
        return (
            sum(
                ord(char) * _HASH_MULTIPLIER**power
                for power, char in enumerate(text[::-1])
            )
            % 2**64
        )

    def build_lookup(keys: list[str], prefix: str) -> pd.Series:
        ratios = np.log(
            pc.divide(ngrams[f"{prefix}_toxic"], ngrams[f"{prefix}_ordinary"])
        )
        return (
            pd.Series(ratios, np.array([*map(polynomial_hash, keys)], np.uint64))
            .groupby(level=0)
            .first()
        )

    ngram_strings = ngrams["ngram"].to_pylist()
    return build_lookup(ngram_strings, "p"), build_lookup(
        [ngram[:-1] for ngram in ngram_strings], "backoff"
    )


def _compute_text_ratios(
    spec: KneserNeySpec,
    ngram_ratios: pd.Series,
    context_ratios: pd.Series,
    texts: pa.Array,
) -> np.ndarray:
    words, row_indices, word_ids = _build_vocabulary(texts)
    joined_words = " " + to_space_delimited_bytes(words)[0].decode()
    code_points = np.frombuffer(joined_words.encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    multipliers = np.where(
        code_points == ord(" "), np.uint64(0), np.uint64(_HASH_MULTIPLIER)
    )
    context_hashes = code_points.copy()
    for _ in range(spec.order - 2):
        context_hashes[1:] = context_hashes[:-1] * multipliers[1:] + code_points[1:]
    context_hashes = context_hashes[:-1]
    ratios = np.zeros(len(context_hashes))
    for lookup, keys in (
        (context_ratios, context_hashes),
        (ngram_ratios, context_hashes * np.uint64(_HASH_MULTIPLIER) + code_points[1:]),
    ):
        match_indices = lookup.index.get_indexer(keys)
        ratios[match_indices >= 0] = lookup.to_numpy()[
            match_indices[match_indices >= 0]
        ]
    word_lengths = pc.utf8_length(words).to_numpy() + 1
    word_ratios = np.bincount(
        np.repeat(np.arange(len(words)), word_lengths), ratios, len(words)
    )
    text_lengths = (
        np.bincount(row_indices, word_lengths[word_ids], len(texts)) + spec.length_prior
    )
    return np.bincount(row_indices, word_ratios[word_ids], len(texts)) / np.maximum(
        text_lengths, 1
    )
