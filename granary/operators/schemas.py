"""Infer the member paths and JSON types of arbitrarily nested documents.

Spark expressions cannot recurse to arbitrary depth, so each task traverses its documents in Python, emitting only counts.
"""

import json
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from typing import Any, NoReturn

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Matches a JSON escape sequence; group 1 captures an unpaired surrogate.
_ESCAPE = re.compile(
    r"\\u(?i:d[89ab][0-9a-f]{2})\\u(?i:d[c-f])|\\u((?i:d[89a-f][0-9a-f]{2}))|\\."
)
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]')
_MAX_DEPTH_PER_LAYER = 500
_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "integer",
    float: "decimal",
    bool: "boolean",
    type(None): "null",
}


def infer_member_types(files: DataFrame) -> DataFrame:
    """Return `n_values` and `n_files` per `folder`, `json_type` and `path` (e.g. `field_event.products[].rate`)."""
    counts = _count_member_types(files, "", _extend_text_path, pa.string(), "string")
    return counts.withColumn("path", F.substr("path", F.lit(2))).drop("overflows")


def infer_member_types_by_segments(files: DataFrame) -> DataFrame:
    """Like `infer_member_types`, but `path` is an array of segments in which null denotes an array's elements.

    `overflows` is true if any integer at the path exceeds 64 bits.
    """
    return _count_member_types(
        files, (), _extend_segment_path, pa.list_(pa.string()), "array<string>"
    )


def _extend_text_path(path: str, name: str | None) -> str:
    return f"{path}[]" if name is None else f"{path}.{name}"


def _extend_segment_path(path: tuple, name: str | None) -> tuple:
    return (*path, name)


def _count_member_types(
    files: DataFrame,
    root: Any,
    extend: Callable,
    arrow_type: pa.DataType,
    path_type: str,
) -> DataFrame:
    schema = f"folder string, path {path_type}, json_type string, n_values bigint, n_files bigint, overflows boolean"
    return (
        files.select("folder", "content")
        .mapInArrow(
            partial(
                _count_types_in_batches, root=root, extend=extend, path_type=arrow_type
            ),
            schema,
        )
        .groupBy("folder", "path", "json_type")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.sum("n_files").alias("n_files"),
            F.bool_or("overflows").alias("overflows"),
        )
    )


def _count_types_in_batches(
    batches: Iterator[pa.RecordBatch],
    root: Any,
    extend: Callable,
    path_type: pa.DataType,
) -> Iterator[pa.RecordBatch]:
    decoder = json.JSONDecoder(
        parse_int=_parse_truncated_int, parse_constant=_reject_json_constant
    )
    for batch in batches:
        n_values, n_files, overflow_keys = Counter(), Counter(), set()
        for folder, content in zip(
            batch["folder"].to_pylist(), batch["content"].to_pylist()
        ):
            occurrences = []
            for path, value in _walk(_decode_object(decoder, content), root, extend):
                occurrences.append((folder, path, _TYPE_NAMES[type(value)]))
                if type(value) is int and not -(2**63) <= value < 2**63:
                    overflow_keys.add(occurrences[-1])
            n_values.update(occurrences)
            n_files.update(set(occurrences))
        if n_values:
            folders, paths, types = zip(*n_values)
            yield pa.record_batch(
                {
                    "folder": folders,
                    "path": pa.array(paths, path_type),
                    "json_type": types,
                    "n_values": list(n_values.values()),
                    "n_files": [n_files[key] for key in n_values],
                    "overflows": [key in overflow_keys for key in n_values],
                }
            )


def _reject_json_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not JSON")


def _parse_truncated_int(written: str) -> int:
    """Parse just enough digits to detect 64-bit overflow, since Python rejects strings with thousands of digits."""
    return int(written[:21])


def _decode_object(decoder: json.JSONDecoder, content: str | None) -> dict:
    """Decode `content` as a JSON object; return an empty dict if it is invalid or not an object."""
    text = _ESCAPE.sub(
        lambda escape: f"\uffff{escape[1]}" if escape[1] else escape[0], content or ""
    )
    try:
        try:
            document = decoder.decode(text)
        except RecursionError:
            document = _decode_in_layers(text)
    except ValueError:
        return {}
    return document if isinstance(document, dict) else {}


def _decode_in_layers(text: str) -> Any:
    """Decode deeply nested JSON innermost layer first, using NaN as each decoded layer's placeholder in its parent."""

    def decode(fragments: list[str], child_layers: list) -> Any:
        def resolve_placeholder(constant: str) -> Any:
            return (
                child_layers.pop(0) if child_layers else _reject_json_constant(constant)
            )

        return json.loads(
            "".join(fragments),
            parse_int=_parse_truncated_int,
            parse_constant=resolve_placeholder,
        )

    layers, depth, offset = [([], [])], 0, 0
    for token in _STRING_OR_BRACKET.finditer(text):
        depth += token[0] in "[{"
        if depth > 0 and depth % _MAX_DEPTH_PER_LAYER == 0 and token[0] in "[]{}":
            boundary = token.start() if token[0] in "[{" else token.end()
            layers[-1][0].append(text[offset:boundary])
            offset = boundary
            if token[0] in "[{":
                layers.append(([], []))
            else:
                value = decode(*layers.pop())
                layers[-1][0].append(" NaN")
                layers[-1][1].append(value)
        depth -= token[0] in "]}"
    if len(layers) > 1:
        raise ValueError("a bracket is not closed")
    return decode([*layers[0][0], text[offset:]], layers[0][1])


def _walk(document: dict, root: Any, extend: Callable) -> Iterator[tuple[Any, Any]]:
    stack = [(root, document)]
    while stack:
        path, container = stack.pop()
        children = (
            container.items()
            if isinstance(container, dict)
            else ((None, child) for child in container)
        )
        for name, child in children:
            child_path = extend(path, name)
            yield child_path, child
            if isinstance(child, (dict, list)):
                stack.append((child_path, child))
