"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all labelled documents. The weights are fitted on a bounded sample using
FTRL-Proximal with an elastic-net penalty (McMahan et al., "Ad click prediction: a view from the trenches", 2013), and
a held-out part of the sample is used for temperature scaling (Guo et al., "On calibration of modern neural
networks", 2017). Prediction uses the full text and requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.llm.arrays import count_values, iter_slices
from granary.llm.frames import text_or_empty, deterministic_uniform, pack_row

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 18
_N_FEATURES = 1 << _FEATURE_BITS
# Small enough to fit in the CPU cache, and to pack a text index and a feature index into 32 bits.
_SLICE_BYTES = 128 * 1024
_MAX_LANGUAGES = 1000
_CALIBRATION_FOLD = 5
_EXCERPT_CHARS = 40


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `max_examples` caps the sampled documents and is split evenly across languages."""

    max_examples: int = 4000
    epochs: int = 2
    learning_rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.02
    l2: float = 0.05


@dataclass(frozen=True)
class LanguageModel:
    """Fitted classifier. `weights` has a row for each of the `features` left by L1 pruning and a column per language."""

    languages: tuple[str, ...]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float


def fit_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a model on `text` and `lang`, skipping rows with no language or no letters. Empty input gives an empty model."""
    df = labelled_docs.select(
        text_or_empty("text").alias("text"), F.col("lang").cast("string")
    )
    df = df.filter(F.col("lang").isNotNull() & _has_letter(F.col("text")))
    counts = dict(df.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).collect())
    if len(counts) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    languages = tuple(sorted(counts))
    idf = _compute_idf(df, sum(counts.values()))
    if not languages:
        return LanguageModel(
            (), idf, np.empty(0, np.int64), np.empty((0, 0), np.float32), 1.0
        )

    sample = _sample_training_examples(df, counts, config.max_examples, idf)
    labels = [languages.index(name) for name in sample["lang"].to_pylist()]
    full_texts, excerpts = (
        list(zip(*_unpack_vectors(sample[name]), labels))
        for name in ("whole", "excerpt")
    )
    holdout_mask = [
        index % _CALIBRATION_FOLD == _CALIBRATION_FOLD - 1
        for index in _enumerate_within_label(labels)
    ]
    train_set = [
        example
        for *pair, is_holdout in zip(full_texts, excerpts, holdout_mask)
        if not is_holdout
        for example in pair
    ]
    features, weights = _fit_ftrl(train_set, len(languages), config)
    holdout_set = [
        example
        for *pair, is_holdout in zip(full_texts, excerpts, holdout_mask)
        if is_holdout
        for example in pair
    ]
    return LanguageModel(
        languages,
        idf,
        features,
        weights,
        _fit_temperature(holdout_set, features, weights),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred` and its calibrated probability `score`, using only `text`.

    Null texts and texts without letters get `und` and 0, as do all texts if the model is empty. Ties go to
    the language that sorts first.
    """

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        return _predict(model, texts)

    text = text_or_empty("text")
    # Mark the UDF nondeterministic so a filter on its result is not pushed down, which would evaluate it twice.
    prediction = predict.asNondeterministic()(text).alias("guess")
    scored_docs = docs.select(
        pack_row(docs, ("lang_pred", "score")),
        _has_letter(text).alias("has_letter"),
        prediction,
    )
    return scored_docs.select(
        "row.*",
        F.when(F.col("has_letter"), F.col("guess.lang"))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        F.when(F.col("has_letter"), F.col("guess.score")).otherwise(0.0).alias("score"),
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents, unchanged, that are in one of the model's languages with probability at least `min_score`."""
    scored_docs = identify_languages(docs.select(pack_row(docs), "text"), model)
    return scored_docs.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed n-grams per text and return them in CSR layout: row offsets, feature indices and counts."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    characters = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    base_keys = np.arange(len(padded) + 1, dtype=np.uint32) << _FEATURE_BITS
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    char_base_keys = np.repeat(base_keys[:-1], lengths)
    ends = np.cumsum(lengths)
    keys = np.empty((_MAX_NGRAM_LENGTH, len(characters)), np.uint32)
    hashes = np.uint32(1 << 31)
    for shift, ngrams in enumerate(keys):
        hashes = (hashes ^ (hashes >> 15) ^ np.roll(characters, -shift)) * np.uint32(
            0x9E3779B1
        )
        np.bitwise_or(char_base_keys, hashes >> (32 - _FEATURE_BITS), out=ngrams)
        # N-grams that cross a text boundary get a sentinel key past the last text, so they are dropped.
        ngrams[(ends[:, None] - 1 - np.arange(shift)).ravel()] = base_keys[-1]
    entries, counts = count_values(keys.ravel())
    offsets = np.searchsorted(entries, base_keys)
    return (
        offsets,
        (entries[: offsets[-1]] & (_N_FEATURES - 1)).astype(np.int32),
        counts[: offsets[-1]],
    )


def _compute_tfidf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute an L2-normalized TF-IDF vector per text, in the same layout as `_count_ngrams`."""
    offsets, features, counts = _count_ngrams(texts)
    values = (1 + np.log(counts.astype(np.float32))) * idf[features]
    norms = np.sqrt(np.add.reduceat(values * values, offsets[:-1]))
    return offsets, features, values / np.repeat(norms, np.diff(offsets))


def _compute_idf(df: DataFrame, n_documents: int) -> np.ndarray:
    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_N_FEATURES, np.int64)
        for batch in batches:
            for texts in iter_slices(batch["text"], _SLICE_BYTES):
                np.add.at(totals, _count_ngrams(texts)[1], 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_counts = df.select("text").mapInArrow(
        count_document_frequencies, "feature long, n long"
    )
    feature_counts = (
        partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    )
    frequencies = np.zeros(_N_FEATURES)
    frequencies[feature_counts["feature"].to_numpy()] = feature_counts["n"].to_numpy()
    return (1 + np.log((1 + n_documents) / (1 + frequencies))).astype(np.float32)


def _sample_training_examples(
    df: DataFrame, counts: dict[str, int], max_examples: int, idf: np.ndarray
) -> pa.Table:
    """Sample distinct texts by hash and vectorize each along with an excerpt, so the model also trains on short texts."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = {
                name: _pack_vectors(batch[name], idf) for name in ("whole", "excerpt")
            }
            yield pa.record_batch(
                {"lang": batch["lang"], "turn": batch["turn"], **vectors}
            )

    fractions = [max_examples / len(counts) / n for n in counts.values()]
    fraction = F.map_from_arrays(F.lit(list(counts)), F.lit(fractions))[F.col("lang")]
    sampled_df = df.filter(deterministic_uniform("text") < fraction).distinct()
    excerpt_start = (
        F.greatest((F.length("text") - _EXCERPT_CHARS) / 2, F.lit(0)).cast("int") + 1
    )
    texts = sampled_df.select(
        "lang",
        F.xxhash64("lang", "text").alias("turn"),
        F.col("text").alias("whole"),
        F.substring("text", excerpt_start, _EXCERPT_CHARS).alias("excerpt"),
    )
    vector_type = "struct<features:array<int>,values:array<float>>"
    vectors = texts.mapInArrow(
        vectorize, f"lang string, turn long, whole {vector_type}, excerpt {vector_type}"
    )
    return vectors.orderBy("turn").limit(max_examples).toArrow()


def _pack_vectors(texts: pa.Array, idf: np.ndarray) -> pa.Array:
    chunks = []
    for offsets, *entries in map(
        partial(_compute_tfidf, idf=idf), iter_slices(texts, _SLICE_BYTES)
    ):
        lists = [
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
            for values in entries
        ]
        chunks.append(pa.StructArray.from_arrays(lists, ["features", "values"]))
    return pa.concat_arrays(chunks)


def _unpack_vectors(vectors: pa.ChunkedArray) -> list[np.ndarray]:
    return [lists.to_numpy() for lists in vectors.flatten()]


def _enumerate_within_label(labels: list[int]) -> Iterator[int]:
    counts = dict.fromkeys(labels, 0)
    for label in labels:
        yield counts[label]
        counts[label] += 1


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _fit_ftrl(
    examples: list[tuple], n_languages: int, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Train with FTRL-Proximal and return the features with nonzero weights, along with those weights."""
    z_sums, grad_sq_sums = np.zeros((2, _N_FEATURES, n_languages), np.float32)

    def compute_weights(z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -config.l1, config.l1)
        return -soft_thresholded / (
            (config.smoothing + grad_norm) / config.learning_rate + config.l2
        )

    for features, values, label in examples * config.epochs:
        z, grad_sq_sum = z_sums.take(features, axis=0), grad_sq_sums.take(
            features, axis=0
        )
        weights = compute_weights(z, grad_norm := np.sqrt(grad_sq_sum))
        error = _softmax(values @ weights)
        error[label] -= 1
        gradient = np.outer(values, error)
        grad_sq_sums[features] = grad_sq_sum = grad_sq_sum + gradient * gradient
        z_sums[features] = (
            z
            + gradient
            - (np.sqrt(grad_sq_sum) - grad_norm) / config.learning_rate * weights
        )
    active_features = np.flatnonzero((np.abs(z_sums) > config.l1).any(axis=1))
    return active_features, compute_weights(
        z_sums[active_features], np.sqrt(grad_sq_sums[active_features])
    )


def _build_weight_lookup(
    features: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights with a zero row prepended, and the row index of every feature (0 if pruned)."""
    feature_to_row = np.zeros(_N_FEATURES, np.int32)
    feature_to_row[features] = np.arange(1, len(features) + 1)
    return np.pad(weights, ((1, 0), (0, 0))), feature_to_row


def _fit_temperature(
    examples: list[tuple], features: np.ndarray, weights: np.ndarray
) -> float:
    """Find the temperature that minimises log loss. Label smoothing keeps it above zero if all predictions are correct."""
    if not examples:
        return 1.0
    table, feature_to_row = _build_weight_lookup(features, weights)
    logits = np.array(
        [values @ table[feature_to_row[indices]] for indices, values, _ in examples],
        np.float64,
    )
    smoothing = 1 / (len(examples) + 2)
    targets = (
        np.eye(logits.shape[1])[[label for *_, label in examples]] * (1 - smoothing)
        + smoothing / logits.shape[1]
    )

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return -(
            targets * (scaled - np.logaddexp.reduce(scaled, axis=1, keepdims=True))
        ).sum()

    return float(min(np.geomspace(0.05, 20, 121), key=loss))


def _predict(model: LanguageModel, texts: pa.Array) -> pa.Array:
    if not model.languages:
        return pa.repeat(pa.scalar({"lang": UNDETERMINED, "score": 0.0}), len(texts))
    table, feature_to_row = _build_weight_lookup(model.features, model.weights)
    logits = []
    for chunk in iter_slices(texts, _SLICE_BYTES):
        offsets, features, values = _compute_tfidf(chunk, model.idf)
        logits.append(
            np.add.reduceat(
                table.take(feature_to_row[features], axis=0) * values[:, None],
                offsets[:-1],
            )
        )
    probabilities = _softmax(
        np.concatenate(logits).astype(np.float64) / model.temperature
    )
    predicted_languages = pa.array(model.languages).take(probabilities.argmax(axis=1))
    return pa.StructArray.from_arrays(
        [predicted_languages, pa.array(probabilities.max(axis=1))], ["lang", "score"]
    )
