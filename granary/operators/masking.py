"""Deterministic PII masking: values become `<label>_for_id_<id>`, so the same id always yields the same token."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.functions import json as J
from granary.functions import keys


def mask_token(label: str, identifier: Column) -> Column:
    return F.concat(F.lit(f"{label}_for_id_"), identifier)


def mask_columns(df: DataFrame, id_column: str, labels: Mapping[str, str]) -> DataFrame:
    """Replace each column in `labels` with its mask token, regardless of its value. A null id is rendered as `None`."""
    identifier = F.coalesce(F.col(id_column).cast("string"), F.lit("None"))
    return df.withColumns(
        {column: mask_token(label, identifier) for column, label in labels.items()}
    )


@dataclass(frozen=True)
class MaskRule:
    """The members to mask in a JSON record, and the id member used to build their tokens.

    A path is a member name or a nested path through objects and arrays, such as `Organizations[].Accounts[].Name`.
    `own_ids` maps path segments, such as `Accounts[]`, to an id member that overrides the inherited id, so an object
    shared by several records is masked identically in each. If that member is missing, the id is rendered as `None`.
    """

    id_member: str
    paths: tuple[str, ...]
    own_ids: Mapping[str, str] = field(default_factory=dict)

    def identifier(self, record: Column | str) -> Column:
        """Return the record's masking id. It must be a JSON string, or the record cannot be masked."""
        return J.string(record, self.id_member)

    def apply(self, record: Column) -> Column:
        """Return the masked record, or null if it has no id. Missing masked members are added; others are unchanged."""
        # Wrap the id in an array so it is evaluated once instead of once per token.
        identifiers = F.array_compact(F.array(self.identifier(record)))
        return F.get(
            F.transform(
                identifiers,
                lambda mask_id: _mask_object(record, self.paths, mask_id, self.own_ids),
            ),
            0,
        )

    def values(self, record: Column) -> Column:
        """Return the values at the masked paths as an array of (`path`, `token`). Paths include array indices."""
        return _flatten_non_null(
            F.array(*[_values_at(record, path, F.lit("")) for path in self.paths])
        )


def apply_folder_rule(
    rules: Mapping[str, MaskRule], apply_rule: Callable[[MaskRule], Column]
) -> Column:
    """Apply the rule for the top-level folder of each row's `object_key`; return null if no rule matches."""
    folder = keys.first_segment("object_key")
    return F.coalesce(
        *[F.when(folder == name, apply_rule(rule)) for name, rule in rules.items()]
    )


def _mask_object(
    value: Column, paths: Sequence[str], identifier: Column, own_ids: Mapping[str, str]
) -> Column:
    leaf_names: list[str] = []
    nested_paths: dict[str, list[str]] = {}
    for path in dict.fromkeys(paths):
        segment, _, subpath = path.partition(".")
        if subpath:
            nested_paths.setdefault(segment, []).append(subpath)
        else:
            leaf_names.append(segment)

    def mask_nested(name: Column, child: Column) -> Column:
        result = child
        for segment, subpaths in nested_paths.items():
            masked = _mask_child(child, segment, subpaths, identifier, own_ids)
            result = F.when(name == segment.removesuffix("[]"), masked).otherwise(
                result
            )
        return result

    members = J.members(value)
    if nested_paths:
        members = F.transform_values(members, mask_nested)
    if leaf_names:
        tokens = F.array(
            *[mask_token(name, identifier).cast("variant") for name in leaf_names]
        )
        other_members = F.map_filter(members, lambda name, _: ~name.isin(leaf_names))
        members = F.map_concat(
            other_members, F.map_from_arrays(F.lit(leaf_names), tokens)
        )
    return F.coalesce(F.to_variant_object(members), value)


def _mask_child(
    value: Column,
    segment: str,
    paths: Sequence[str],
    parent_id: Column,
    own_ids: Mapping[str, str],
) -> Column:
    def mask(obj: Column) -> Column:
        identifier = (
            F.coalesce(J.text(obj, own_ids[segment]), F.lit("None"))
            if segment in own_ids
            else parent_id
        )
        return _mask_object(obj, paths, identifier, own_ids)

    if not segment.endswith("[]"):
        return mask(value)
    return F.coalesce(F.to_variant_object(F.transform(J.elements(value), mask)), value)


def _values_at(value: Column, path: str, prefix: Column) -> Column:
    segment, _, subpath = path.partition(".")
    name = segment.removesuffix("[]")
    full_path = F.concat(prefix, F.lit(name))
    if not subpath:
        return F.when(
            J.is_object(value),
            F.array(
                F.struct(full_path.alias("path"), J.text(value, name).alias("token"))
            ),
        )
    if name == segment:
        return _values_at(
            J.get_path(value, name), subpath, F.concat(full_path, F.lit("."))
        )

    def get_element_values(element: Column, position: Column) -> Column:
        return _values_at(
            element, subpath, F.format_string("%s[%d].", full_path, position)
        )

    return _flatten_non_null(F.transform(J.elements(value, name), get_element_values))


def _flatten_non_null(arrays: Column) -> Column:
    return F.flatten(F.array_compact(arrays))
