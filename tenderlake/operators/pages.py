"""Validate individual responses from the paginated source and extract their records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    posexplode_outer,
    schema_of_variant,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from tenderlake.schema import JSON_NOTICE, RAW_NOTICE, build_struct

# Columns that define the arrival order of records extracted from pages.
PAGE_ARRIVAL_ORDER = ("run_id", "page_id", "page_position")

# Columns that identify a page within its run and scan.
PAGE_ID_COLUMNS = ("run_id", "page_id", "scan_id", "attempt", "pagina")

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def _parse_envelope(element_type: DataType) -> Column:
    """Parse `pages_left` and `data`. Null if the body is invalid or mismatches `element_type`."""
    body = when(col("body") != "", col("body")).otherwise("{}")
    # The parser ignores trailing content, so wrap the body in hash sentinels that it cannot forge.
    # They are parsed on either side of the body only if it is exactly one complete JSON value.
    sentinel = xxhash64("body").cast("string")
    wrapped_body = concat(
        lit('{"parts":[{"seal":'),
        sentinel,
        lit("},"),
        body,
        lit(',{"seal":'),
        sentinel,
        lit("}]}"),
    )
    # VariantType distinguishes an explicit null from a missing field.
    part_schema = build_struct(
        data=ArrayType(element_type), paginasRestantes=VariantType(), seal=StringType()
    )
    parsed = from_json(
        wrapped_body,
        build_struct(parts=ArrayType(part_schema), unreadable=StringType()),
        STRICT_JSON_OPTIONS,
    )

    def unwrap(wrapped: Column) -> Column:
        prefix, page, suffix = (get(wrapped["parts"], index) for index in range(3))
        is_well_formed = (
            (prefix["seal"] == sentinel)
            & (suffix["seal"] == sentinel)
            & wrapped["unreadable"].isNull()
        )
        raw_pages_left = page["paginasRestantes"]
        # Beyond 64 bits, only the JSON text distinguishes an integer from other numbers.
        has_integer_format = get_json_object("body", "$.paginasRestantes").rlike(
            r"\A-?[0-9]+\z"
        )
        pages_left_type = schema_of_variant(raw_pages_left)
        is_integer = (pages_left_type == "BIGINT") | (
            pages_left_type != "STRING"
        ) & has_integer_format
        pages_left = coalesce(raw_pages_left.try_cast("bigint"), lit(2**63 - 1))
        envelope = struct(
            when(raw_pages_left.isNull(), 0).otherwise(pages_left).alias("pages_left"),
            page["data"].alias("data"),
        )
        return when(
            is_well_formed & page.isNotNull() & (raw_pages_left.isNull() | is_integer),
            envelope,
        )

    # Binding the result in a lambda parses the body once, however often it is referenced.
    return transform(array(parsed), unwrap)[0]


def _parse_envelope_per_element(object_type: StructType | MapType) -> Column:
    """Parse elements individually, so one schema mismatch does not invalidate the whole array."""

    def decode(text: Column, value: Column) -> Column:
        is_object = text.startswith("{") & ~schema_of_variant(value).eqNullSafe(
            "STRING"
        )
        return when(is_object, from_json(text, object_type, STRICT_JSON_OPTIONS))

    variants = coalesce(
        from_json("body", "data array<variant>", STRICT_JSON_OPTIONS)["data"], array()
    )
    return transform(
        array(_parse_envelope(StringType())),
        lambda envelope: envelope.withField(
            "data", zip_with(envelope["data"], variants, decode)
        ),
    )[0]


def decode_pages(pages: DataFrame, object_type: StructType | MapType) -> DataFrame:
    """Parse each page body once, replacing it with `elements`, status and pagination columns.

    `problem` is null for a valid page, else 'timeout', 'http_error' or 'bad_body'. A valid body is
    empty, or a JSON object whose `data` is an array, null or absent and whose `paginasRestantes`
    is an integer or absent. `pages_left`, `is_last` and `records` apply to valid pages. Elements
    of `data` that are not objects become null.
    """
    status = col("http_status")
    envelope = coalesce(
        _parse_envelope(object_type), _parse_envelope_per_element(object_type)
    )
    error_type = (
        when(status.isNull(), "timeout")
        .when(status >= 400, "http_error")
        .when(col("envelope").isNull(), "bad_body")
    )
    return (
        pages.withColumn("envelope", when(status < 400, envelope))
        .withColumns(
            {
                "problem": error_type,
                "pages_left": col("envelope.pages_left"),
                "is_last": col("envelope.pages_left").eqNullSafe(0),
                "records": coalesce(array_size("envelope.data"), lit(0)),
                "elements": col("envelope.data"),
            }
        )
        .drop("envelope", "body")
    )


def validate_pages(pages: DataFrame) -> DataFrame:
    """Like `decode_pages`, but omit `elements` and skip parsing their fields for speed."""
    return decode_pages(pages, build_struct(skipped=StringType())).drop("elements")


def explode_elements(decoded_pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode decoded pages into one row per `element`, with a 1-based `page_position`.

    Filtering to the pages of complete attempts is handled by `operators.scans`.
    """
    # An inner explode would add a filter on the array, which parses the body a second time.
    exploded_df = decoded_pages.select(
        *PAGE_ID_COLUMNS, *passthrough_cols, posexplode_outer("elements")
    )
    return exploded_df.filter(col("pos").isNotNull()).select(
        *PAGE_ID_COLUMNS,
        *passthrough_cols,
        (col("pos") + 1).alias("page_position"),
        col("col").alias("element")
    )


def page_records(pages: DataFrame) -> DataFrame:
    """Extract raw records from valid pages. Fields whose parent is not an object become null."""
    elements_df = explode_elements(decode_pages(pages, JSON_NOTICE))
    renamed_df = elements_df.withColumn("element", col("element").cast(RAW_NOTICE))
    return renamed_df.select(*PAGE_ID_COLUMNS, "page_position", "element.*")
