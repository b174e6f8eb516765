"""Extract discriminative terms per segment and discover topics within a segment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    length,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
)

from tenderlake.functions.numbers import total
from tenderlake.functions.segments import FALLBACK_SEGMENT
from tenderlake.functions.text import words
from tenderlake.operators.joins import broadcast_if_small
from tenderlake.operators.keys import top_per_group
from tenderlake.schema import ESTIMATE, LABEL, TEXT
from tenderlake.sources.workspace import materialize

MIN_TERM_LENGTH = 4
MIN_NOTICES = 2

# Thresholds for a term to be typical of a segment: document frequency within the segment, lift
# relative to all labelled notices, and z-score (standard deviations above the expected count).
MIN_TYPICAL_NOTICES = 3
MIN_LIFT = 3.0
MIN_SIGNIFICANCE = 4.0

# Maximum typical terms listed per topic, and the minimum share of its notices each must appear in.
TERMS_PER_TOPIC = 5
MIN_TERM_SHARE = 0.25


def _extract_terms() -> Column:
    return array_distinct(words(col(TEXT), min_length=MIN_TERM_LENGTH))


def find_key_terms(notices: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each segment's top terms by ratio of in-segment to out-of-segment notice counts."""
    # Each window partition has at most one row per segment.
    term_total = F.sum("in_segment").over(Window.partitionBy("term"))
    scored = (
        notices.dropna(subset=[LABEL, TEXT])
        .select(LABEL, explode(_extract_terms()).alias("term"))
        .groupBy(LABEL, "term")
        .agg(count("*").alias("in_segment"))
        .withColumn("elsewhere", term_total - col("in_segment"))
        .withColumn("score", (col("in_segment") + 1) / (col("elsewhere") + 1))
        .filter(col("in_segment") >= MIN_NOTICES)
    )
    top_terms = top_per_group(
        scored, [LABEL], [desc("score"), "term"], top_n, "term_rank"
    )
    return top_terms.select(
        LABEL, "term_rank", "term", "in_segment", "elsewhere", "score"
    )


def _find_typical_terms(labelled: DataFrame, segment: str) -> DataFrame:
    in_segment = col(LABEL) == segment
    base_rate = labelled.agg(avg(in_segment.cast("double"))).first()[0] or 0.0
    expected = col("everywhere") * base_rate
    z_score = try_divide(col("inside") - expected, sqrt(expected * (1 - base_rate)))
    return (
        labelled.select(LABEL, explode(_extract_terms()).alias("term"))
        .groupBy("term")
        .agg(count_if(in_segment).alias("inside"), count("*").alias("everywhere"))
        .filter(
            col("inside") >= greatest(lit(MIN_TYPICAL_NOTICES), MIN_LIFT * expected)
        )
        .select("term", z_score.alias("significance"))
        .filter(col("significance") >= MIN_SIGNIFICANCE)
    )


def find_segment_topics(
    notices: DataFrame, segment: str = FALLBACK_SEGMENT, id_column: str = "store_id"
) -> DataFrame:
    """Group a segment's notices by topic and summarise each group.

    Most words in a notice are boilerplate shared by all segments, so clustering on them groups by
    phrasing rather than subject. Instead, each notice's `topic` is its typical term with the
    highest z-score for the segment. `top_terms` lists the typical terms that co-occur with it most
    often. Notices with no typical term, which are often mislabelled, get a null topic.
    """
    labelled = notices.dropna(subset=[LABEL, TEXT])
    segment_notices = labelled.filter(col(LABEL) == segment)
    topic_assignments = materialize(
        segment_notices.select(id_column, explode(_extract_terms()).alias("term"))
        .join(broadcast_if_small(_find_typical_terms(labelled, segment)), "term")
        .groupBy(id_column)
        .agg(
            F.max(struct("significance", "term"))["term"].alias("topic"),
            collect_list("term").alias("terms"),
        )
    )
    return (
        segment_notices.join(topic_assignments, id_column, "left")
        .groupBy("topic")
        .agg(
            count("*").alias("notices"),
            total(ESTIMATE).alias("estimated_total"),
            F.min(struct(length(TEXT), TEXT))[TEXT].alias("example_text"),
        )
        .join(_describe_topics(topic_assignments), "topic", "left")
        .select("topic", "top_terms", "notices", "estimated_total", "example_text")
    )


def _describe_topics(topic_assignments: DataFrame) -> DataFrame:
    topic_terms = topic_assignments.select("topic", explode("terms").alias("term"))
    counts = topic_terms.groupBy("topic", "term").count()
    # Every notice in a topic contains the topic term, so the maximum count equals the topic size.
    topic_size = F.max("count").over(Window.partitionBy("topic"))
    sorted_terms = sort_array(collect_list(struct("place", "term")))["term"]
    return (
        top_per_group(
            counts, ["topic"], [desc("count"), "term"], TERMS_PER_TOPIC, "place"
        )
        .withColumn("share", col("count") / topic_size)
        .filter(col("share") >= MIN_TERM_SHARE)
        .groupBy("topic")
        .agg(array_join(sorted_terms, ", ").alias("top_terms"))
    )
