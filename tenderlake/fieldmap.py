"""Mapping from source fields to table columns."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql.types import DataType, StringType, StructType, VariantType

from tenderlake.schema import (
    FIELDS,
    LABEL,
    MONTH,
    STORED_TYPES,
    Field,
    FieldKind,
    build_struct,
)

_STORED_PATH_PATTERN = r"[a-z][a-z0-9_]*(\.[a-z][a-z0-9_]*)?"
_SOURCE_PATH_PATTERN = r"[\w-]+(\.[\w-]+)*(\[\](\.[\w-]+)*)?"
_RESERVED_COLUMNS = {
    LABEL,
    MONTH,
    "store_id",
    "record_id",
    "deliveries",
    "merge_action",
    "newly_labelled",
}
_RESERVED_COLUMNS |= {"kept_store_id", "previous_label", "relabelled_in"}


@dataclass(frozen=True)
class FieldMap:
    """Source paths and kinds for the 41 standard notice fields and any custom fields.

    Paths must match exactly. A source path such as `items[].code` extracts a value from each array
    element; the non-null values are stored in order as a comma-separated string.
    """

    fields: tuple[Field, ...] = FIELDS

    def __post_init__(self) -> None:
        for field in self.fields:
            if (
                not re.fullmatch(_STORED_PATH_PATTERN, field.path)
                or field.path.split(".")[0] in _RESERVED_COLUMNS
            ):
                raise ValueError(f"a field cannot be stored as {field.path!r}")
            validate_source_path(field.json_path)
        kinds = {
            field.path: None if field.is_list else field.kind for field in self.fields
        }
        if len(kinds) < len(self.fields) or any(
            kinds.get(f.path) is not f.kind for f in FIELDS
        ):
            raise ValueError(
                "a field map needs each of the 41 fields once, with its usual kind"
            )
        self.table_schema()
        self.json_schema()

    @classmethod
    def with_changes(
        cls,
        overrides: Mapping[str, str | Mapping[str, str]],
        base_fields: Iterable[Field] = FIELDS,
    ) -> "FieldMap":
        """Build a field map by applying `overrides`, keyed by stored path, to `base_fields`.

        Each override is a source path, or {"source": ..., "kind": ...} for a new field.
        """
        fields = {field.path: field for field in base_fields}
        for path, override in overrides.items():
            try:
                if isinstance(override, str):
                    fields[path] = Field(path, override, fields[path].kind)
                else:
                    fields[path] = Field(
                        path, override["source"], FieldKind[override["kind"].upper()]
                    )
            except (KeyError, TypeError):
                kinds = ", ".join(kind.name.lower() for kind in FieldKind)
                raise ValueError(
                    f"{path} needs a source and one of the kinds {kinds}"
                ) from None
        return cls(tuple(fields.values()))

    def table_schema(self) -> StructType:
        """Return the schema of the mapped table columns."""
        return build_nested_schema(
            (field.path, StringType() if field.is_list else STORED_TYPES[field.kind])
            for field in self.fields
        )

    def json_schema(self) -> StructType:
        """Return the JSON read schema. Scalars are read as strings to preserve quoted numbers."""
        return build_nested_schema(
            (
                field.json_path.partition("[]")[0],
                VariantType() if field.is_list else StringType(),
            )
            for field in self.fields
        )


def validate_source_path(path: str) -> None:
    """Raise ValueError unless `path` is a dotted path that traverses at most one array."""
    if not isinstance(path, str) or not re.fullmatch(_SOURCE_PATH_PATTERN, path):
        raise ValueError(f"{path!r} is not a source path")


def build_nested_schema(leaf_fields: Iterable[tuple[str, DataType]]) -> StructType:
    """Build a nested schema from (dotted path, data type) pairs."""
    children_by_name = {}
    for path, data_type in dict.fromkeys(leaf_fields):
        name, _, subpath = path.partition(".")
        children_by_name.setdefault(name, []).append((subpath, data_type))
    if len({name.lower() for name in children_by_name}) < len(children_by_name):
        raise ValueError("the names in a field map must differ by more than their case")
    field_types = {}
    for name, children in children_by_name.items():
        if len(children) > 1 and "" in dict(children):
            raise ValueError(
                f"the field map uses {name} both as a value and as a parent"
            )
        field_types[name] = (
            build_nested_schema(children) if children[0][0] else children[0][1]
        )
    return build_struct(**field_types)
