"""Key lookups that use predicate pushdown to avoid full table scans for small batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring
from pyspark.sql.types import StringType

from tenderlake.operators.joins import join_null_safe
from tenderlake.schema import KEY

# Limits on the number and length of keys inlined in a query plan.
MAX_LISTED_KEYS = 5_000
_MAX_KEY_BYTES = 256


def bloom_filter_options(column: str) -> dict[str, str]:
    """Return Parquet writer options that let `look_up` skip row groups with no matching key.

    A row group is read if any lookup key passes its filter, hence the low false positive rate.
    Each filter is sized to its row group, at about four bytes per row.
    """
    return {
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.fpp#{column}": "0.00001",
        f"parquet.bloom.filter.candidates.number#{column}": "10",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }


def look_up(df: DataFrame, keys_df: DataFrame, on: Sequence[str] = (KEY,)) -> DataFrame:
    """Return the rows with a null-safe match in `keys_df`, which is evaluated eagerly.

    A small set of string keys is pushed down as a filter, which Parquet checks against each row
    group's statistics and Bloom filter. Other batches use a semi join, with the same result.
    """
    distinct_keys = keys_df.select(*on).distinct()
    hex_keys = _collect_hex_keys(distinct_keys)
    if hex_keys is None:
        return join_null_safe(df, distinct_keys, on, "left_semi")
    # Hex literals need no escaping and can be sent to the JVM in a single call.
    literals = ", ".join(f"X'{key}'::string" for key in hex_keys if key is not None)
    matched_df = df.filter(f"`{on[0]}` IN ({literals})" if literals else "false")
    # Bloom filters do not track nulls, so a combined predicate would prevent row group skipping.
    return (
        matched_df.union(df.filter(col(on[0]).isNull()))
        if None in hex_keys
        else matched_df
    )


def _collect_hex_keys(keys_df: DataFrame) -> list[str | None] | None:
    """Collect hex-encoded keys if they form one string column within the limits, else None."""
    if [column.dataType for column in keys_df.schema] != [StringType()]:
        return None
    key_prefix = substring(keys_df[0].cast("binary"), 1, _MAX_KEY_BYTES + 1)
    hex_keys = [
        key for (key,) in keys_df.select(F.hex(key_prefix)).take(MAX_LISTED_KEYS + 1)
    ]
    within_length_limit = all(len(key or "") <= 2 * _MAX_KEY_BYTES for key in hex_keys)
    return (
        hex_keys if within_length_limit and len(hex_keys) <= MAX_LISTED_KEYS else None
    )
