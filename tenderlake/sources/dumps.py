"""Parse document store dumps: JSON Lines whose values may have Extended JSON type wrappers.

A dump writes `{"$numberLong": "7"}` where plain JSON would lose the type, and the same field may be
wrapped in one document and plain in the next. Values are unwrapped but not normalized. They were
cleaned when they were stored, so strings are not trimmed and empty strings are preserved.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    is_valid_utf8,
    isnull,
    lit,
    make_dt_interval,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    translate,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructType, VariantType

from tenderlake.fieldmap import FieldMap, validate_source_path, build_nested_schema
from tenderlake.operators.normalize import nest_columns, source_field_alias
from tenderlake.operators.pages import STRICT_JSON_OPTIONS
from tenderlake.schema import (
    FIELDS,
    LABEL,
    NOTICE_TABLE,
    Field,
    FieldKind,
    build_struct,
    merge_schemas,
)

_IDENTITY_FIELD_MAP = tuple(
    Field(field.path, field.path, field.kind) for field in FIELDS
)
_TEXT_KINDS = (FieldKind.TEXT, FieldKind.DATE_TEXT)
_WRAPPED_NUMBER_PATTERN = (
    r'\A\{\s*"\$number(?:Int|Long|Double|Decimal)"\s*:\s*"([^"]*)"\s*\}\z'
)
_SENTINEL_KEY = "$seal"


@dataclass(frozen=True)
class DumpMap:
    """Maps each table field and the `label` to its path in a document.

    When documents share a key, the one with the highest value in the table field `newest_by` is
    kept. The default is to order by the store's `_id`, which increases with insertion time.
    """

    field_map: FieldMap = FieldMap(_IDENTITY_FIELD_MAP)
    label: str = LABEL
    newest_by: str | None = None

    def __post_init__(self) -> None:
        validate_source_path(self.label)
        if any(field.is_list for field in self.fields):
            raise ValueError(
                "map a document's array as a text; it is then kept whole, as JSON"
            )
        self.document_schema()

    @classmethod
    def with_changes(
        cls,
        overrides: Mapping[str, str | Mapping[str, str]],
        newest_by: str | None = None,
    ) -> "DumpMap":
        """Create an identity mapping with `overrides` applied, as in `FieldMap.with_changes`."""
        overrides = dict(overrides)
        label_path = overrides.pop(LABEL, LABEL)
        return cls(
            FieldMap.with_changes(overrides, _IDENTITY_FIELD_MAP), label_path, newest_by
        )

    @property
    def fields(self) -> tuple[Field, ...]:
        """The mapped fields, the label, and the deduplication ordering field as `store_id`."""
        fields_by_path = {field.path: field for field in self.field_map.fields}
        order_field = {None: Field("", "_id", FieldKind.TEXT), **fields_by_path}.get(
            self.newest_by
        )
        if order_field is None:
            raise ValueError(
                f"the field map has no {self.newest_by!r} to tell the newest by"
            )
        store_id_field = Field("store_id", order_field.json_path, order_field.kind)
        return (
            *fields_by_path.values(),
            Field(LABEL, self.label, FieldKind.TEXT),
            store_id_field,
        )

    def table_schema(self) -> StructType:
        """Return the schema of the target table."""
        return merge_schemas(NOTICE_TABLE, self.field_map.table_schema())

    def document_schema(self) -> StructType:
        """Return the read schema for a document.

        Text fields are read as variants, the only way to distinguish a type wrapper from a string
        that looks like one.
        """
        return build_nested_schema(
            (
                field.json_path,
                VariantType() if field.kind in _TEXT_KINDS else StringType(),
            )
            for field in self.fields
        )


def decode_documents(lines: DataFrame, dump_map: DumpMap) -> DataFrame:
    """Parse each line in `value` into a table `row`, or report a `problem` with the raw `line`.

    A line is invalid if it is not exactly one UTF-8 JSON object, or if a value does not match its
    field's type and so cannot be stored unchanged. Blank lines are skipped.
    """
    parsed = lines.filter(col("value").rlike(r"\S")).withColumn(
        "element", _parse_document(dump_map)
    )
    values = {field: _extract_value(field) for field in dump_map.fields}
    typed = parsed.select(
        "*", struct(*nest_columns((f.path, values[f]) for f in values)).alias("row")
    )
    invalid_paths = (
        when(
            col(source_field_alias(field)).isNotNull() & isnull(f"row.{field.path}"),
            field.json_path,
        )
        for field in values
        if field.kind not in _TEXT_KINDS
    )
    cast_error = concat(lit("unfit value in "), coalesce(*invalid_paths))
    error = when(isnull("element"), "not a JSON document").otherwise(cast_error)
    raw_line = when(col("problem").isNotNull(), col("value").cast("binary")).alias(
        "line"
    )
    return typed.withColumn("problem", error).select("row", "problem", raw_line)


def _parse_document(dump_map: DumpMap) -> Column:
    """Parse a line as a JSON document, or return null if it is malformed.

    An appended sentinel detects trailing content. It is a hash of the line, so the input cannot
    spoof it.
    """
    sentinel = xxhash64("value").cast("string")
    envelope = concat(
        lit('{"parts":['), "value", lit(f',{{"{_SENTINEL_KEY}":'), sentinel, lit("}]}")
    )
    part_schema = dump_map.document_schema().add(_SENTINEL_KEY, StringType())
    schema = build_struct(parts=ArrayType(part_schema), unreadable=StringType())

    def extract_document(parsed: Column) -> Column:
        is_valid = (get(parsed["parts"], 1)[_SENTINEL_KEY] == sentinel) & parsed[
            "unreadable"
        ].isNull()
        return when(is_valid & is_valid_utf8("value"), get(parsed["parts"], 0))

    # Using `transform` parses the line only once, however often the result is referenced.
    return transform(
        array(from_json(envelope, schema, STRICT_JSON_OPTIONS)), extract_document
    )[0]


def _extract_value(field: Field) -> Column:
    raw = col(source_field_alias(field))
    if field.kind in _TEXT_KINDS:
        return _to_text(raw, field.kind)
    if field.kind is FieldKind.FLAG:
        return when(raw.isin("true", "false"), raw == "true")
    unwrapped = regexp_extract(raw, _WRAPPED_NUMBER_PATTERN, 1)
    number = when(raw.startswith("{"), unwrapped).otherwise(raw)
    if field.kind is FieldKind.AMOUNT:
        return number.try_cast("double")
    # Document stores often represent integers as doubles.
    return regexp_replace(number, r"\.0+\z", "").try_cast("bigint")


def _to_text(raw: Column, kind: FieldKind) -> Column:
    """Convert a variant to text: strings as is, ObjectIds as hex, dates as ISO, others as JSON."""
    candidates = [try_variant_get(raw, "$['$oid']", "string")]
    if kind is FieldKind.DATE_TEXT:
        millis = try_variant_get(raw, "$['$date']['$numberLong']", "decimal(15,0)")
        timestamp = lit("1970-01-01").cast("timestamp_ntz") + make_dt_interval(
            secs=millis / 1000
        )
        iso_string = concat(translate(timestamp.cast("string"), " ", "T"), lit("Z"))
        candidates = [iso_string, try_variant_get(raw, "$['$date']", "string")]
    return coalesce(*candidates, raw.try_cast("string"))
