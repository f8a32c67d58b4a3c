"""Document fingerprints using consistent weighted sampling (weighted MinHash).

See Ioffe, "Improved consistent sampling, weighted minhash and L1 sketching", 2010. Terms are words weighted by their
count in the text. The probability that two texts match on a sample equals their generalised Jaccard similarity:
the sum of the per-term minimum weights divided by the sum of the per-term maximum weights.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.llm.arrays import (
    binary_runs,
    count_values,
    run_length_encode,
    mix64,
    iter_slices,
    hash_words,
)
from granary.llm.frames import text_or_empty

N_SAMPLES = 64

# Samples are stored as 16-bit hashes, so two different samples collide with probability 1/65,535.
_BYTES_PER_SAMPLE = 2
_SLICE_BYTES = 2 * 1024 * 1024
_TERM_BATCH_SIZE = 16 * 1024
_UNIFORMS_PER_SAMPLE = 5


def with_fingerprints(
    docs: DataFrame, n_samples: int = N_SAMPLES, seed: int = 0
) -> DataFrame:
    """Add a `fingerprint` column computed from `text`."""
    return docs.withColumn("fingerprint", compute_fingerprint("text", n_samples, seed))


def compute_fingerprint(
    text: Column | str, n_samples: int = N_SAMPLES, seed: int = 0
) -> Column:
    """Compute the signature of the full text, two bytes per sample. It depends only on the text and the arguments.

    Words are split on ASCII whitespace, with A-Z lowercased. Null texts and texts without words get all-zero
    signatures, which match each other but no other signature.
    """

    @F.arrow_udf("binary")
    def signature_udf(texts: pa.Array) -> pa.Array:
        samples = np.concatenate(
            [
                _compute_signatures(chunk, n_samples, seed)
                for chunk in iter_slices(texts, _SLICE_BYTES)
            ]
        )
        return binary_runs(
            samples.astype(">u2").ravel(), np.arange(len(texts) + 1) * n_samples
        )

    return signature_udf(text_or_empty(text))


def estimate_similarity(
    left: Column | str, right: Column | str, n_samples: int = N_SAMPLES
) -> Column:
    """Estimate the similarity of two texts as the fraction of matching samples in their fingerprints."""

    def sample_matches(start: Column) -> Column:
        return F.substring(left, start, _BYTES_PER_SAMPLE) == F.substring(
            right, start, _BYTES_PER_SAMPLE
        )

    starts = F.sequence(
        F.lit(1), F.lit(n_samples * _BYTES_PER_SAMPLE), F.lit(_BYTES_PER_SAMPLE)
    )
    return F.size(F.filter(starts, sample_matches)) / n_samples


def _compute_signatures(texts: pa.Array, n_samples: int, seed: int) -> np.ndarray:
    """Compute one signature per text. Draws depend only on (term, weight), so they are reused across texts."""
    hashes, n_words = hash_words(texts)
    signatures = np.zeros((len(texts), n_samples), np.uint16)
    if not len(hashes):
        return signatures
    words = pa.array(hashes).dictionary_encode()
    entries, weights = count_values(
        np.repeat(np.arange(len(texts)) << 32, n_words) | words.indices.to_numpy()
    )
    weighted_terms = pa.array(weights << 32 | entries & 0xFFFFFFFF).dictionary_encode()
    terms = weighted_terms.dictionary.to_numpy()
    term_indices = weighted_terms.indices.to_numpy().astype(np.intp)
    hashes = words.dictionary.to_numpy()[terms & 0xFFFFFFFF]
    log_weights = np.log(terms >> 32).astype(np.float32)
    text_indices, lengths = run_length_encode(entries >> 32)
    starts = np.cumsum(lengths) - lengths

    counters = np.arange(n_samples * _UNIFORMS_PER_SAMPLE, dtype=np.uint64) + mix64(
        np.array([seed + 1], np.uint64)
    )
    draws = np.empty(len(terms), np.uint64)
    for sample, multipliers in enumerate(
        (mix64(counters) | np.uint64(1)).reshape(n_samples, -1, 1)
    ):
        for start in range(0, len(terms), _TERM_BATCH_SIZE):
            batch = slice(start, start + _TERM_BATCH_SIZE)
            draws[batch] = _sample_weighted_terms(
                hashes[batch], log_weights[batch], multipliers
            )
        min_draws = np.minimum.reduceat(draws.take(term_indices), starts)
        signatures[text_indices, sample] = min_draws.astype(np.uint32) % 0xFFFF + 1
    return signatures


def _sample_weighted_terms(
    hashes: np.ndarray, log_weights: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Draw a uint64 per weighted term: the cost to minimise in the high 32 bits, a (term, level) hash in the low 32."""
    uniforms = (
        (hashes * multipliers >> np.uint64(41)).astype(np.int32).astype(np.float32)
        + 0.5
    ) * 2.0**-23
    # The negative log of a product of two uniforms is Gamma(2, 1) distributed.
    step = -np.log(uniforms[0] * uniforms[1])
    scale = -np.log(uniforms[2] * uniforms[3])
    phase = uniforms[4]
    level = np.floor(log_weights / step + phase)
    cost = scale * np.exp(step * (phase - level - 1))
    sample_hash = (hashes ^ level.view(np.uint32)) * np.uint64(
        0x9E3779B97F4A7C15
    ) >> np.uint64(32)
    # Positive floats sort in the same order as their bit patterns.
    return cost.view(np.uint32).astype(np.uint64) << np.uint64(32) | sample_hash
