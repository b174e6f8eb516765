"""From raw records, whose fields are all text, to typed notices."""

from collections.abc import Callable, Iterable
from functools import cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    expr,
    lit,
    nullif,
    schema_of_variant,
    sha2,
    struct,
    to_json,
    transform,
    try_variant_get,
    unhex,
    when,
)

from tenderlake.fieldmap import FieldMap
from tenderlake.functions.numbers import to_amount, to_flag, to_integer
from tenderlake.functions.text import clean_text
from tenderlake.schema import FIELDS, KEY, RAW_COLUMNS, Field, FieldKind

CONVERSIONS = {
    FieldKind.TEXT: clean_text,
    FieldKind.DATE_TEXT: lambda text: text,
    FieldKind.INTEGER: to_integer,
    FieldKind.AMOUNT: to_amount,
    FieldKind.FLAG: to_flag,
}


def _cache_per_jvm(build: Callable) -> Callable:
    """Remember columns, which take many JVM calls to build and are valid only in that JVM."""
    remembered = cache(lambda context, *arguments: build(*arguments))
    return wraps(build)(
        lambda *arguments: remembered(SparkContext.getOrCreate(), *arguments)
    )


@_cache_per_jvm
def normalized(field: Field) -> Column:
    """A field's stored value, computed from a raw record."""
    return CONVERSIONS[field.kind](col(field.raw_path))


def cleaned_key() -> Column:
    """The key of a raw record, for choosing records before their other fields are normalised."""
    return normalized(next(field for field in FIELDS if field.path == KEY))


def nest_columns(leaves: Iterable[tuple[str, Column]]) -> list[Column]:
    """Top-level columns for dotted paths: those under one parent become one struct."""
    parents, columns = {}, []
    for path, value in leaves:
        name, _, member = path.partition(".")
        parents.setdefault(name, {})[member] = value
    for name, members in parents.items():
        if "" in members:
            columns.append(members[""].alias(name))
        else:
            columns.append(
                struct(*(members[each].alias(each) for each in members)).alias(name)
            )
    return columns


@_cache_per_jvm
def _notice_columns() -> list[Column]:
    return nest_columns((field.path, normalized(field)) for field in FIELDS)


def normalize(raw: DataFrame) -> DataFrame:
    """Rename, clean and convert the 41 fields, one row out for each row in.

    Texts are stripped and become null when empty, date texts are copied untouched, and a number
    or flag that cannot be read becomes null. The three structs are never null. Other columns,
    such as the order of arrival, are kept in front.
    """
    kept = [name for name in raw.columns if name not in RAW_COLUMNS]
    return raw.select(*kept, *_notice_columns())


def source_field_alias(field: Field) -> str:
    """The name of what the source sent for a field, in a decoded `element`."""
    names = field.json_path.partition("[]")[0].split(".")
    return ".".join(f"`{name}`" for name in ["element", *names])


def source_presence_flags(fields: Iterable[Field]) -> Column:
    """For each field, whether a decoded `element` has anything at its source path.

    A null counts where the path was read as a variant, and not where it was read as text.
    """

    def is_sent(field: Field) -> str:
        if not field.is_list:
            return f"{source_field_alias(field)} IS NOT NULL"
        items = f"try_variant_get({source_field_alias(field)}, '$', 'array<variant>')"
        member = f"try_variant_get(item, '${field.json_path.partition('[]')[2]}')"
        return f"exists({items}, item -> {member} IS NOT NULL) IS TRUE"

    return expr(f"array({', '.join(map(is_sent, fields))})")


@_cache_per_jvm
def mapped(field: Field) -> Column:
    """A field's stored value, computed from a decoded `element`."""
    sent = col(source_field_alias(field))
    convert = CONVERSIONS[field.kind]
    if not field.is_list:
        return convert(sent)

    def item(element: Column) -> Column:
        value = try_variant_get(
            element, "$" + field.json_path.partition("[]")[2], "variant"
        )
        # A variant would spell 1.0 as 1.
        fraction = lit(field.kind is FieldKind.INTEGER) & schema_of_variant(
            value
        ).startswith("DEC")
        return when(~fraction, convert(value.try_cast("string")).cast("string"))

    items = transform(try_variant_get(sent, "$", "array<variant>"), item)
    return nullif(array_join(items, ","), lit(""))


@_cache_per_jvm
def mapped_columns(field_map: FieldMap) -> list[Column]:
    """All stored columns of a notice, computed from a decoded `element`."""
    return nest_columns((field.path, mapped(field)) for field in field_map.fields)


def project(notices: DataFrame, *paths: str) -> DataFrame:
    """Keep only the given dotted paths, with their nesting intact."""
    return notices.select(*nest_columns((path, col(path)) for path in paths))


def flatten(rows: DataFrame) -> DataFrame:
    """Replace each struct column by one `parent_field` column per member."""
    columns = []
    for parent in rows.schema:
        members = getattr(parent.dataType, "names", ())
        flat = [
            f"`{parent.name}`.`{name}` AS `{parent.name}_{name}`" for name in members
        ]
        columns += flat or [f"`{parent.name}`"]
    return rows.selectExpr(*columns)


@_cache_per_jvm
def fingerprint() -> Column:
    """32 bytes that are equal for notices whose 41 fields are equal, null equalling null.

    Comparing fingerprints keeps the wide rows out of shuffles.
    """
    # Adding zero makes the two floating-point zeros, which are equal, print alike.
    values = [
        col(f.path) + 0.0 if f.kind is FieldKind.AMOUNT else col(f.path) for f in FIELDS
    ]
    return unhex(sha2(to_json(array(*(value.cast("string") for value in values))), 256))
