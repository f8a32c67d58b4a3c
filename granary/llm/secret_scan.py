"""Secret detection and redaction.

Three regexes detect the simple cases. A conditional random field (CRF) finds secrets that they miss by assigning each
token a BIO (begin, inside, outside) tag based on its shape, the neighbouring words and the kind of file.
Scanning processes whole texts and requires no shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.llm.arrays import iter_slices
from granary.llm.crf import LinearChainCRF, fit_crf
from granary.llm.frames import text_or_empty, deterministic_uniform, pack_row
from granary.llm.secret_examples import generate_example
from granary.llm.secret_features import extract_features, tokenize, build_vocabulary

# Each entry is (kind, regex, minimum length of the `value` group).
PATTERNS = (
    (
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"(?P<value>AKIA[A-Z0-9]{16,})", 20),
    ("hex", r"(?P<value>[0-9a-f]{24,})", 24),
)
TAGGED_KIND = "tagged"
_KINDS = (*(kind for kind, _, _ in PATTERNS), TAGGED_KIND)
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "value_start": pa.int64(),
    }
)

_OUTSIDE, _BEGIN, _INSIDE = range(3)
_SLICE_BYTES = 256 * 1024
_PASSAGE_CHARS = 600
_TOKENS_BEFORE, _TOKENS_AFTER = 12, 16
_MIN_WORD_COUNT = 8


@dataclass(frozen=True)
class SecretTagger:
    vocabulary: np.ndarray
    chain: LinearChainCRF


def fit_secret_tagger(
    docs: DataFrame, max_passages: int = 2000, n_examples: int = 8000, seed: int = 0
) -> SecretTagger:
    """Train a tagger on `n_examples` synthetic values injected into corpus passages, which supply non-secret context.

    Samples at most `max_passages` passages of up to 600 characters by hash. An empty corpus still produces a tagger.
    """
    text = text_or_empty("text")
    max_start = F.greatest(F.length(text) - _PASSAGE_CHARS, F.lit(0))
    passage = F.substring(
        text,
        (deterministic_uniform(F.lit(seed), "text") * max_start).cast("int") + 1,
        _PASSAGE_CHARS,
    ).alias("passage")
    # Filter first, otherwise every task would send its own `max_passages` rows.
    sample_key = deterministic_uniform("doc_id", "text", F.lit(seed))
    sample = docs.filter(sample_key * docs.count() < 2 * max_passages).select(
        passage, sample_key.alias("turn")
    )
    passages = [
        row.passage for row in sample.distinct().orderBy("turn").take(max_passages)
    ] or [""]
    for _, pattern, _ in PATTERNS:
        passages = [
            re.sub(pattern, "", passage_text, flags=re.ASCII)
            for passage_text in passages
        ]
    rng = Random(seed)
    contexts = (
        rng.choice(passages)[: rng.choice((0, 40, 150, _PASSAGE_CHARS))]
        for _ in range(n_examples)
    )
    return _fit_on_examples([generate_example(context, rng) for context in contexts])


def _fit_on_examples(examples: list[tuple[str, str, str, bool]]) -> SecretTagger:
    """Extract features from the full examples, then train only on a token window around each injected value."""
    tokens = tokenize(
        pa.array([before + value + after for before, value, after, _ in examples])
    )
    value_starts = tokens.text_offsets[:-1] + [
        len(before.encode()) for before, *_ in examples
    ]
    value_ends = value_starts + [len(value.encode()) for _, value, *_ in examples]
    start_tokens, stop_tokens = np.searchsorted(
        tokens.starts, [value_starts, value_ends]
    )
    tags = np.full(len(tokens.starts), _OUTSIDE)
    for start, stop, (*_, is_secret) in zip(start_tokens, stop_tokens, examples):
        if is_secret:
            tags[start], tags[start + 1 : stop] = _BEGIN, _INSIDE
    windows = (start_tokens[:, None] + np.arange(-_TOKENS_BEFORE, _TOKENS_AFTER)) % len(
        tags
    )
    vocabulary = build_vocabulary(tokens.words[windows], _MIN_WORD_COUNT)
    features = np.stack(
        [values[windows] for values in extract_features(tokens, vocabulary)]
    )
    return SecretTagger(vocabulary, fit_crf(features, tags[windows], n_tags=3))


def find_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """Add `secrets`, an array of the spans found in `text`, sorted by start and kind. Empty for null or empty text.

    Each span has a `kind` (one of `PATTERNS`, or `tagged`) and the code point offsets `start`, `end` (exclusive) and
    `value_start`. For an assignment, `start` points to the name and `value_start` to the secret itself. Spans of the
    same kind never overlap, but spans of different kinds may.
    """

    @F.arrow_udf("array<struct<kind:string,start:long,end:long,value_start:long>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_find_spans(tagger, batch) for batch in iter_slices(texts, _SLICE_BYTES)]
        )

    # Mark the UDF as nondeterministic so that predicate pushdown does not evaluate it twice.
    return docs.withColumn("secrets", scan.asNondeterministic()(text_or_empty("text")))


def redact_secrets(
    docs: DataFrame, tagger: SecretTagger, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace secrets in `text` with `placeholder`, merging overlaps. Null texts and other columns are unchanged."""
    scanned_docs = find_secrets(docs.select(pack_row(docs), "text"), tagger)
    text = F.make_valid_utf8("text")

    def merge_span(acc: Column, span: Column) -> Column:
        preceding_text = F.substring(
            text, acc["done"] + 1, span["value_start"] - acc["done"]
        )
        segments = F.when(
            span["value_start"] >= acc["done"],
            F.array_append(acc["kept"], preceding_text),
        )
        end_offset = F.greatest(acc["done"], span["end"])
        return F.struct(
            segments.otherwise(acc["kept"]).alias("kept"), end_offset.alias("done")
        )

    def join_segments(acc: Column) -> Column:
        return F.array_join(
            F.array_append(acc["kept"], F.substr(text, acc["done"] + 1)), placeholder
        )

    value_spans = F.arrays_zip("secrets.value_start", "secrets.end")
    sorted_spans = F.sort_array(
        value_spans.cast("array<struct<value_start:int,end:int>>")
    )
    initial_state = F.struct(
        F.array().cast("array<string>").alias("kept"), F.lit(0).alias("done")
    )
    redacted = F.when(
        F.size("secrets") > 0,
        F.aggregate(sorted_spans, initial_state, merge_span, join_segments),
    ).otherwise(F.col("text"))
    return scanned_docs.select(
        F.col("row").withField("text", redacted).alias("row")
    ).select("row.*")


def _find_spans(tagger: SecretTagger, texts: pa.Array) -> pa.Array:
    matches = sorted([*_find_pattern_spans(texts), *_find_tagged_spans(tagger, texts)])
    offsets = np.searchsorted(
        [text_index for text_index, *_ in matches], np.arange(len(texts) + 1)
    )
    spans = pa.array(
        [
            (_KINDS[kind_index], start, end, value_start)
            for _, start, kind_index, end, value_start in matches
        ],
        _SPAN_TYPE,
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)


def _find_pattern_spans(texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (text index, start, kind index, end, value start) for each regex match with a long enough value."""
    for kind_index, (_, pattern, min_length) in enumerate(PATTERNS):
        for text_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            for match in re.finditer(pattern, texts[text_index].as_py(), re.ASCII):
                if len(match["value"]) >= min_length:
                    yield text_index, match.start(), kind_index, match.end(), match.start(
                        "value"
                    )


def _find_tagged_spans(
    tagger: SecretTagger, texts: pa.Array
) -> Iterator[tuple[int, int, int, int, int]]:
    tokens = tokenize(texts)
    is_text_start = np.zeros(len(tokens.starts) + 1, bool)
    is_text_start[tokens.firsts] = True
    tags = tagger.chain.decode(
        tagger.chain.emissions(extract_features(tokens, tagger.vocabulary)),
        is_text_start,
    )
    continues_span = np.zeros_like(is_text_start)
    continues_span[1:-1] = (
        (tags[1:] == _INSIDE) & (tags[:-1] != _OUTSIDE) & ~is_text_start[1:-1]
    )
    first_tokens, last_tokens = (
        np.flatnonzero((tags != _OUTSIDE) & ~is_continuation)
        for is_continuation in (continues_span[:-1], continues_span[1:])
    )
    text_indices = np.searchsorted(tokens.firsts, first_tokens, side="right") - 1
    for text_index in np.unique(text_indices).tolist():
        text_mask = text_indices == text_index
        byte_offsets = (
            np.stack(
                [
                    tokens.starts[first_tokens[text_mask]],
                    tokens.ends[last_tokens[text_mask]],
                ]
            )
            - tokens.text_offsets[text_index]
        )
        character_starts = np.flatnonzero(
            (np.frombuffer(texts[text_index].as_buffer(), np.uint8) & 0xC0) != 0x80
        )
        for start, end in np.searchsorted(character_starts, byte_offsets).T.tolist():
            yield text_index, start, _KINDS.index(TAGGED_KIND), end, start
