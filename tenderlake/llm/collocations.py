"""Collocation mining with exact n-gram counts over the whole corpus.

Frequent words are ranked, and pairs of their ids are counted in tiles. The frequent pairs are then
ranked and paired again, extending the phrases by one word per level. A phrase is never more
frequent than its parts (the Apriori property), so pruning never drops a potential candidate.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    arrays_zip,
    call_function,
    ceil,
    coalesce,
    col,
    concat_ws,
    desc,
    element_at,
    explode,
    inline,
    left,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    size,
    struct,
    substring_index,
    transform,
    xxhash64,
)

from tenderlake.arguments import validate_count
from tenderlake.functions.numbers import total
from tenderlake.llm import corpus, ranked_ids
from tenderlake.llm.pair_tiles import find_frequent_pairs
from tenderlake.operators.joins import union_by_name
from tenderlake.operators.keys import top_per_group
from tenderlake.operators.slices import shuffle_partitions
from tenderlake.sources.workspace import materialize, session_defaults, staging

UNKNOWN_LANGUAGE = "und"

# Maximum number of words or pairs broadcast per level: 16 MB of pairs, at most 72 MB of words.
MAX_BROADCAST_IDS = 1 << 20


@dataclass(frozen=True)
class Collocations:
    """All candidate `phrases`, and the word count `n` of each `lang` in `totals`.

    Each phrase has a `lang`, a length in `words` and a `count`. `cut` is the number of words before
    its lowest-scoring split, the earliest if tied. `first_count` and `rest_count` are the counts of
    that prefix and suffix, and `score` is their Dice coefficient in millionths, rounded down.
    `longer_count` is the highest count of a longer candidate that contains the phrase, or 0.
    """

    phrases: DataFrame
    totals: DataFrame

    def best(self, per_language: int, fragment_percent: int = 80) -> DataFrame:
        """Return the top-scoring phrases per language, with their 1-based `rank` and `n`.

        A phrase is dropped as a fragment if one longer candidate accounts for `fragment_percent`
        of its occurrences. Ties are broken by descending count, then by the phrase's bytes.
        """
        validate_count("per_language", per_language, at_least=1)
        is_fragment = 100 * _to_decimal(
            "longer_count"
        ) >= fragment_percent * _to_decimal("count")
        order = [desc("score"), desc("count"), "phrase"]
        top = top_per_group(
            self.phrases.filter(~is_fragment), ["lang"], order, per_language, "rank"
        )
        # Push down the window group limit so each task prunes phrases before shuffling by language.
        group_limit_conf = {
            "spark.sql.optimizer.windowGroupLimitThreshold": str(per_language)
        }
        with session_defaults(top.sparkSession, group_limit_conf):
            return materialize(top).join(self.totals, "lang")


def mine_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    max_broadcast: int = MAX_BROADCAST_IDS,
) -> Collocations:
    """Find each language's phrases of 2 to `max_words` words that occur at least `min_count` times.

    `docs` must have `text` and `lang`. A-Z is lower-cased, and phrases never span a line break or
    any of `.,;:!?`. Overlapping occurrences all count. `max_broadcast` only affects the query plan.

    Null text is treated as empty, a null language becomes 'und', and text is never truncated.
    Duplicate rows each count. Other columns are not read. Empty input produces no phrases.
    """
    validate_count("min_count", min_count, at_least=1)
    validate_count("max_words", max_words, at_least=2)
    language = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = docs.select(
        make_valid_utf8(language).alias("group"), corpus.text().alias("text")
    )
    with staging() as stage:
        blocks = stage(ranked_ids.build_word_blocks(texts))
        terms = blocks.select(inline(arrays_zip("terms", "counts"))).toDF(
            "term", "count"
        )
        terms = stage(terms.groupBy("term").agg(F.sum("count").alias("count")))
        totals = materialize(
            terms.groupBy(_extract_language()).agg(F.sum("count").alias("n"))
        )

        ranking = stage(
            ranked_ids.ranked(terms.filter(col("count") >= min_count), "term")
        )
        blocks, entries, levels = (
            blocks.drop("counts"),
            ranked_ids.TERMS,
            [_words(ranking)],
        )
        for _ in range(2, max_words + 1):
            (occurrences,) = ranking.agg(total("count")).first()
            blocks = stage(
                ranked_ids.assign_ranked_ids(blocks, entries, ranking, max_broadcast)
            )
            pairs = find_frequent_pairs(
                blocks, ranked_ids.neighbours, occurrences, min_count
            )
            ranking, entries = (
                stage(ranked_ids.ranked(pairs, "left", "right")),
                ranked_ids.PAIRS,
            )
            levels.append(stage(_extend_phrases(ranking, levels[-1])))
        return Collocations(
            materialize(_score_phrases(union_by_name(*levels[1:]))), totals
        )


def _to_decimal(column: Column | str) -> Column:
    return (col(column) if isinstance(column, str) else column).cast("decimal(20,0)")


def _word() -> Column:
    return substring_index("term", " ", -1)


def _extract_language() -> Column:
    return left("term", length("term") - length(_word()) - 1).alias("lang")


def _words(ranking: DataFrame) -> DataFrame:
    """Build the unigram level. `starts` and `ends` hold prefix and suffix counts by length."""
    counts = array("count")
    return ranking.select(
        "id",
        _extract_language(),
        _word().alias("phrase"),
        counts.alias("starts"),
        counts.alias("ends"),
    )


def _extend_phrases(pairs: DataFrame, prev_level: DataFrame) -> DataFrame:
    """Build the next n-gram level by merging the two overlapping phrases of each pair."""
    prefixes = prev_level.select("id", "lang", "phrase", "starts")
    suffixes = prev_level.select(
        "id", substring_index("phrase", " ", -1).alias("last_word"), "ends"
    )
    return _look_up(_look_up(pairs, "left", prefixes), "right", suffixes).select(
        "id",
        "left",
        "right",
        "lang",
        concat_ws(" ", "phrase", "last_word").alias("phrase"),
        "count",
        *(array_append(name, col("count")).alias(name) for name in ("starts", "ends")),
    )


def _look_up(pairs: DataFrame, join_key: str, subphrases: DataFrame) -> DataFrame:
    """Join each pair to the subphrase whose id is in `join_key`, salting hot keys to avoid skew.

    The subphrase of rank r has at most 1/r of all occurrences, so its id sets the number of salts.
    """
    num_salts = ceil(4 * shuffle_partitions(pairs.sparkSession) / (col(join_key) + 1))
    lookup = subphrases.withColumnRenamed("id", join_key)
    lookup = lookup.withColumn(
        "salt", explode(sequence(lit(0).cast("bigint"), num_salts - 1))
    )
    salted = pairs.withColumn("salt", pmod(xxhash64("id"), num_salts))
    return salted.join(lookup, [join_key, "salt"]).drop("salt")


def _score_phrases(phrases: DataFrame) -> DataFrame:
    """Add each phrase's lowest-scoring split and its `longer_count`.

    Any longer phrase that contains it also contains a one-word extension that is at least as
    frequent, so only one-word extensions need to be checked.
    """
    phrases = phrases.withColumn("words", size("starts"))
    num_words = col("words")
    extension_counts = (
        phrases.select(
            (num_words - 1).alias("words"), explode(array("left", "right")), "count"
        )
        .groupBy("words", col("col").alias("id"))
        .agg(F.max("count").alias("longer_count"))
    )

    def score_split(split: Column) -> Column:
        prefix_count = element_at("starts", split)
        suffix_count = element_at("ends", num_words - split)
        score = call_function(
            "div",
            2_000_000 * _to_decimal("count"),
            _to_decimal(prefix_count) + _to_decimal(suffix_count),
        )
        fields = {
            "score": score,
            "cut": split,
            "first_count": prefix_count,
            "rest_count": suffix_count,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    weakest_split = array_min(transform(sequence(lit(1), num_words - 1), score_split))
    return (
        phrases.join(extension_counts, ["words", "id"], "left")
        .withColumn("weakest", weakest_split)
        .select("lang", "phrase", "words", "count", "weakest.*", "longer_count")
        .fillna({"longer_count": 0})
    )
