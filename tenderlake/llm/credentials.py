"""Scan a corpus for secrets and distinguish leaked credentials from copied examples.

A tutorial key appears under many owners, whereas a real key usually appears under one, possibly in
several repositories. Each candidate is therefore hashed map-side, and the distinct repositories
and owners per hash are counted across the corpus. Raw texts and secrets are never shuffled or
written to storage.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tenderlake.arguments import validate_count
from tenderlake.llm import arrays, corpus
from tenderlake.llm.arrays import Batches
from tenderlake.llm.secret_patterns import CANDIDATE_TYPE, RULES, Rule, find_candidates
from tenderlake.operators.slices import shuffle_partitions
from tenderlake.sources.workspace import materialize, staging

EXAMPLE_OWNERS = 3


@dataclass(frozen=True)
class SecretScan:
    """Secret scan results, per document and per candidate value.

    `documents` has one row per input row: `doc_id` and its `spans`, sorted by start offset and then
    by rule order. Each span has `kind`, `start` and `end` (code point offsets, end exclusive), plus
    the `fingerprint`, `owners`, `repositories` and `verdict` of its value. `match_start` is the
    start of the rule's full match, which for an assignment is the variable name.

    `values` has one row per distinct candidate: `fingerprint`, `owners`, `repositories`, `verdict`,
    `occurrences` and `first_owner` (the owner to notify about a live credential).
    """

    documents: DataFrame
    values: DataFrame


def scan_secrets(
    docs: DataFrame,
    owner: Column | str = "source",
    repository: Column | str = "doc_id",
    rules: Sequence[Rule] = RULES,
    example_owners: int = EXAMPLE_OWNERS,
) -> SecretScan:
    """Find candidate secrets matching `rules` and classify each value by its ownership.

    The verdict is 'example' if the value has at least `example_owners` owners. Otherwise it is
    'unlikely' if the value does not look random, 'live' if it has one owner, and 'shared' if it has
    several. Matches of `certain` rules are always reported as spans. Other matches are reported if
    they are live or shared, so a leak that appears in two forks is not missed.

    Null and empty texts have no spans, and long texts are never truncated. Null owners count as one
    owner, and an owner's null repositories count as one repository. Each duplicate row gets its own
    result and adds to the occurrence count but not the owner count. Other columns are not read.
    Empty input produces empty results.
    """
    validate_count("example_owners", example_owners, at_least=2)
    rows = docs.select("doc_id", owner, repository, corpus.text())
    rows = rows.toDF("doc_id", "owner", "repository", "text")

    def scan_batches(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches):
            candidates = find_candidates(batch["text"], rules)
            yield batch.drop_columns("text").append_column("candidates", candidates)

    schema = rows.drop("text").schema.add(
        "candidates", from_arrow_type(pa.list_(CANDIDATE_TYPE))
    )
    with staging() as stage:
        scanned = rows.mapInArrow(scan_batches, schema.toNullable())
        scanned = stage(scanned.withColumn("row", monotonically_increasing_id()))
        # Salt the join to avoid skew. A value's stats are replicated only to the salts it uses.
        salt = pmod(
            xxhash64("row", "start"), lit(4 * shuffle_partitions(docs.sparkSession))
        )
        matches = scanned.select("*", inline("candidates")).withColumn("salt", salt)
        value_stats = materialize(_aggregate_ownership(matches, example_owners))
        salted_stats = value_stats.withColumn("salt", explode("salts"))
        spans = _collect_spans(
            matches.join(salted_stats, ["fingerprint", "salt"]), rules
        )
        clean_docs = scanned.where(size("candidates") == 0).select("doc_id", array())
        return SecretScan(
            materialize(spans.union(clean_docs)), value_stats.drop("salts")
        )


def _aggregate_ownership(matches: DataFrame, example_owners: int) -> DataFrame:
    """Compute each value's stats and verdict, aggregating by repository, then owner, then value."""
    value_keys = ["fingerprint", "looks_random"]
    occurrences = F.sum("occurrences").alias("occurrences")
    verdict = (
        when(col("owners") >= example_owners, "example")
        .when(~col("looks_random"), "unlikely")
        .when(col("owners") == 1, "live")
        .otherwise("shared")
    )
    stats = (
        matches.groupBy(*value_keys, "owner", "repository")
        .agg(count("*").alias("occurrences"))
        .groupBy(*value_keys, "owner")
        .agg(count("*").alias("repositories"), occurrences)
        .groupBy(*value_keys)
        .agg(
            count("*").alias("owners"),
            F.sum("repositories").alias("repositories"),
            occurrences,
            F.min("owner").alias("first_owner"),
        )
    )
    salts = matches.groupBy("fingerprint").agg(collect_set("salt").alias("salts"))
    return (
        stats.withColumn("verdict", verdict)
        .drop("looks_random")
        .join(salts, "fingerprint")
    )


def _collect_spans(classified: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Collect the reportable candidates into a sorted array of spans per input row."""
    kind, is_certain = (
        lit([getattr(rule, name) for rule in rules])[col("rule")]
        for name in ("kind", "certain")
    )
    stat_columns = ("fingerprint", "owners", "repositories", "verdict")
    span = struct(kind.alias("kind"), "start", "end", *stat_columns, "match_start")
    is_reportable = is_certain | col("verdict").isin("live", "shared")
    ordered = sort_array(
        collect_list(when(is_reportable, struct("start", "rule", "span")))
    )
    grouped = classified.withColumn("span", span).groupBy("row", "doc_id")
    return grouped.agg(ordered["span"].alias("spans")).drop("row")
