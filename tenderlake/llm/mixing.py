"""Mix sources to target weights with proportionate-fair scheduling, using only DataFrame functions.

Block j (zero-based) of a source with weight w is released at slot floor(j / w) and is due before
slot ceil((j + 1) / w). Each slot is assigned to the released block with the earliest deadline.
After any t slots, each source's block count differs from w * t by less than one; see Baruah et al.,
"Proportionate Progress: A Notion of Fairness in Resource Allocation" (1996).

Weights are integer shares of a period, after which the schedule repeats. Only one period is
scheduled, or the whole mix if it is shorter, and later slots are derived arithmetically. No step
requires a sequential scan of the corpus.
"""

import json
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from enum import Enum
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    bround,
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    from_json,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    row_number,
    sequence,
    shiftright,
    struct,
    try_multiply,
    when,
    xxhash64,
    zeroifnull,
)

from tenderlake.llm import corpus
from tenderlake.operators.joins import broadcast_if_small
from tenderlake.operators.slices import shuffle_partitions, with_rank
from tenderlake.sources.workspace import materialize, staged, staging

# Weights that need a longer period are rounded to this many parts. Rounding adds less than a
# thousandth of a block of error per source after a trillion slots.
LONGEST_PERIOD = 2**50

_MAX_BROADCAST_TURNS = 10_000

# Slots per window partition, a power of two. Controls parallelism without affecting results.
_WINDOW_SLOTS = 1 << 15

# Bits of a slot's priority resolved per pass. Does not affect results.
_BITS_PER_PASS = 3


class Pool(Enum):
    """`OTHERS` groups all sources not listed in a mixture into a single source."""

    OTHERS = "others"


Source = str | Pool | None
Weights = Mapping[Source, float] | DataFrame


@dataclass(frozen=True)
class Mixture:
    """Mixture config: relative source `weights` over `slots` blocks of `block_docs` documents.

    The key None matches documents with a null source. Sources with weight 0 are excluded, as are
    unlisted sources unless `Pool.OTHERS` has a weight. An exhausted source starts another epoch
    if `repeat` is set; otherwise its remaining slots stay empty.

    `tempered` provides the weights as a DataFrame of `source` and an integer `share`.
    """

    weights: Weights
    slots: int
    block_docs: int = 1
    repeat: bool = False

    def __post_init__(self) -> None:
        if self.slots < 0 or self.block_docs < 1:
            raise ValueError("slots must not be negative, and blocks not empty")

    def shares(self) -> dict[Source, int]:
        """Return the blocks per period for each listed source, in tie-breaking order."""
        if isinstance(self.weights, DataFrame):
            raise TypeError("this mixture's shares are the table `weights`")
        if min(self.weights.values(), default=0) < 0:
            raise ValueError("weights must not be negative")
        exact = {
            source: Fraction(str(weight))
            for source, weight in self.weights.items()
            if weight
        }
        total = sum(exact.values())
        ratios = {
            source: exact[source] / total
            for source in sorted(exact, key=_get_queue_name)
        }
        period = min(
            math.lcm(*(ratio.denominator for ratio in ratios.values())), LONGEST_PERIOD
        )
        return {
            source: max(round(ratio * period), 1) for source, ratio in ratios.items()
        }

    @classmethod
    def tempered(
        cls,
        docs: DataFrame,
        exponent: float,
        block_docs: int = 1,
        slots: int | None = None,
    ) -> "Mixture":
        """Build a mixture where each source contributes text in proportion to size ** `exponent`.

        The length defaults to that of the corpus unless `slots` is given. An exponent below 1
        downsamples large sources and upsamples small ones; a shorter mix needs less repetition.
        The weights stay in a DataFrame, so any number of sources is supported.
        """
        size = F.sum(octet_length(corpus.text()) + 1)
        weight = (F.count("*") * F.pow(size, exponent - 1)).alias("weight")
        with staged(
            docs.groupBy(_source_column()).agg(F.count("*").alias("docs"), weight)
        ) as sources:
            doc_count, total_weight = sources.agg(
                F.sum("docs"), F.sum("weight")
            ).first()
            # Scaling by a power of two preserves the exact proportions of integer weights.
            scale = math.ldexp(LONGEST_PERIOD, -math.frexp(total_weight or 1)[1])
            share = greatest(bround(col("weight") * scale).cast("bigint"), lit(1))
            shares = materialize(sources.select("source", share.alias("share")))
        slots = -(-(doc_count or 0) // max(block_docs, 1)) if slots is None else slots
        return cls(shares, slots, block_docs, repeat=True)


def build_mixture_schedule(
    docs: DataFrame, mixture: Mixture, seed: int = 0
) -> DataFrame:
    """Assign each document a position in the mix. `docs` must also have a `source` column.

    Each source is shuffled by `seed` and split into blocks. Returns one row per input row, plus one
    for each additional `epoch` (zero-based) that samples it, with columns `doc_id`, `source`, the
    source's target `weight` and `achieved` share of the mix, `epoch`, `block`, the block's
    `release`, `deadline` and `slot`, the document's `position`, `selected` (whether its slot is
    within the mixture) and `row` (the input row as a struct).

    Documents from an unweighted source have null positions and are not selected. Slots past the end
    of the mix may also be null. Deadline ties are broken by source name, nulls first. Duplicate
    rows, and rows that share an id, get adjacent positions within their source.
    """
    queues, period_slots, period = _plan_mixture(docs.sparkSession, mixture)
    block = _integer_divide(col("rank"), mixture.block_docs)
    share = col("share")
    slot = try_multiply(_integer_divide(block, share), lit(period)) + col("time")
    first_position = try_multiply(slot, lit(mixture.block_docs))
    can_broadcast = min(period, mixture.slots) <= _MAX_BROADCAST_TURNS
    return (
        _repeat_for_epochs(
            _rank_within_queue(_assign_hash_buckets(docs, mixture, queues, seed))
        )
        .withColumns({"lane": col("bucket.lane"), "turn": block % share})
        .join(
            broadcast(period_slots) if can_broadcast else period_slots,
            ["lane", "turn"],
            "left",
        )
        .select(
            "doc_id",
            "source",
            zeroifnull(share / period).alias("weight"),
            (col("taken") / max(mixture.slots * mixture.block_docs, 1)).alias(
                "achieved"
            ),
            "epoch",
            block.alias("block"),
            _release_time(block, share, period).alias("release"),
            _deadline(block, share, period).alias("deadline"),
            slot.alias("slot"),
            (first_position + col("rank") % mixture.block_docs).alias("position"),
            (col("rank") < col("taken")).alias("selected"),
            "row",
        )
    )


def mix(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Return the rows of `docs` sampled by the mixture, once for each time they are sampled.

    All rows in a bucket are sampled equally often, unless their source's last epoch ends within it.
    Only one bucket per source therefore needs sorting, and the other texts are not shuffled.
    """
    queues, _, _ = _plan_mixture(docs.sparkSession, mixture)
    bucketed = _assign_hash_buckets(docs, mixture, queues, seed)
    start = col("start")
    is_boundary = (col("taken") % col("size") - start).between(1, col("count") - 1)
    ranked = _repeat_for_epochs(
        bucketed.filter(~is_boundary)
        .withColumn("rank", start)
        .union(_rank_within_queue(bucketed.filter(is_boundary)))
    )
    return ranked.filter(col("rank") < col("taken")).select("row.*")


def interleave(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Return each row's `doc_id`, `text` and a `position` that interleaves sources proportionally.

    Use this to reorder the output of `mix` after it has been stored. Copies of a row are spread
    across their source. Positions are computed from ids alone, so the texts are shuffled only once,
    for the final join.
    """
    copies = docs.groupBy(corpus.build_doc_key().alias("doc"), _source_column()).count()
    copies = copies.withColumn("copy", explode(sequence(lit(1), "count")))
    stubs = copies.withColumns({"doc_id": xxhash64("doc", "copy"), "text": lit("")})
    with staged(stubs) as stubs:
        schedule = build_mixture_schedule(
            stubs, Mixture.tempered(stubs, exponent=1), seed
        )
        positions = materialize(schedule.select("row.doc", "position"))
    # Cast the key to its materialized type so the join reuses the deduplication shuffle.
    texts = corpus.select_keyed_texts(docs).withColumn(
        "doc", col("doc").cast(corpus.DOC_KEY_SCHEMA)
    )
    texts = texts.dropDuplicates(["doc"])
    return texts.join(positions, "doc").select("doc.doc_id", "text", "position")


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _get_queue_name(source: Source) -> str:
    """Return the name (`lane`) of a source's block queue. Null sorts first and the pool last."""
    return "" if source is None else "~" if source is Pool.OTHERS else f"={source}"


def _queue_name_column(weights: Weights) -> Column:
    name = coalesce(concat(lit("="), _source_column()), lit(_get_queue_name(None)))
    if isinstance(weights, DataFrame) or Pool.OTHERS not in weights:
        return name
    return when(name.isin(*map(_get_queue_name, weights)), name).otherwise(
        _get_queue_name(Pool.OTHERS)
    )


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend.cast("bigint"), lit(divisor).cast("bigint"))


def _multiply_divide(
    count: Column | int, factor: Column | int, divisor: Column | int, up: bool
) -> Column:
    """Compute count * factor / divisor, rounded down or up. The product may exceed 64 bits."""
    count, factor, divisor = (
        lit(value).cast("decimal(19,0)") for value in (count, factor, divisor)
    )
    return call_function("div", count * factor + (divisor - 1 if up else 0), divisor)


def _release_time(block: Column, share: Column, period: int) -> Column:
    return _multiply_divide(block, period, share, up=False)


def _deadline(block: Column, share: Column, period: int) -> Column:
    return _multiply_divide(block + 1, period, share, up=True)


def _plan_mixture(
    spark: SparkSession, mixture: Mixture
) -> tuple[DataFrame, DataFrame, int]:
    """Return the queues with their document `quota`, the first period's slots, and the period."""
    queues, period = _build_source_queues(spark, mixture)
    period_slots = _assign_slots(queues, period, min(period, mixture.slots))
    full_periods, remainder = divmod(mixture.slots, period)
    remainder_counts = (
        period_slots.filter(col("time") < remainder).groupBy("lane").count()
    )
    quota = (full_periods * col("share") + zeroifnull("count")) * mixture.block_docs
    queues = queues.join(remainder_counts, "lane", "left").select(
        "lane", "share", quota.alias("quota")
    )
    return queues, period_slots, period


def _build_source_queues(
    spark: SparkSession, mixture: Mixture
) -> tuple[DataFrame, int]:
    """Return each weighted queue (`lane`) with its `share` of a period's slots, and the period."""
    if isinstance(weights := mixture.weights, DataFrame):
        queues = weights.select(_queue_name_column(weights).alias("lane"), "share")
        return queues, queues.agg(F.sum("share")).first()[0] or 1
    shares = mixture.shares()
    shares_json = json.dumps(
        [
            {"lane": _get_queue_name(name), "share": share}
            for name, share in shares.items()
        ]
    )
    rows = from_json(lit(shares_json), "array<struct<lane: string, share: bigint>>")
    return spark.range(1, numPartitions=1).select(inline(rows)), max(
        1, sum(shares.values())
    )


def _generate_blocks(queues: DataFrame, period: int, horizon: int) -> DataFrame:
    """Generate the blocks released before `horizon`.

    Returns `lane`, `turn` (the block's index in its queue), release `time` and zero-based
    `priority`.
    """
    share, chunk_start, block_index, num_released = map(
        col, ("share", "first", "turn", "released")
    )
    chunk_starts = sequence(lit(0), num_released - 1, lit(_WINDOW_SLOTS))
    block_indices = sequence(
        chunk_start, least(chunk_start + _WINDOW_SLOTS, num_released) - 1
    )
    blocks = (
        queues.withColumn(
            "released", _multiply_divide(max(horizon, 1), share, period, up=True)
        )
        .withColumn("first", explode(chunk_starts))
        .repartition(
            min(horizon // _WINDOW_SLOTS + 1, shuffle_partitions(queues.sparkSession))
        )
        .withColumn("turn", explode(block_indices))
        .withColumn("time", _release_time(block_index, share, period))
        .select(
            "lane",
            "turn",
            "time",
            _deadline(block_index, share, period).alias("deadline"),
        )
    )
    ranked = with_rank(blocks, ["deadline", "lane"], "rank")
    return ranked.select("lane", "turn", "time", (col("rank") - 1).alias("priority"))


@dataclass(frozen=True)
class _SplitPass:
    """A pass that splits each priority range into `ways` subranges of `width` priorities."""

    width: int
    ways: int

    def range_number(self) -> Column:
        return _integer_divide(col("priority"), self.width * self.ways).alias("range")

    def is_before(self, cut: int) -> Column:
        return col("priority") % (self.width * self.ways) < cut * self.width

    def per_cut(self, name: str, column_fn: Callable[[int], Column]) -> list[Column]:
        """Build one column per split point, aliased as `name` plus its one-based index."""
        return [column_fn(cut).alias(f"{name}{cut}") for cut in range(1, self.ways)]


def _plan_split_passes(from_bits: int, to_bits: int) -> list[_SplitPass]:
    """Plan the passes that narrow ranges of 2 ** `from_bits` priorities to 2 ** `to_bits`."""
    bounds = [*range(to_bits, from_bits, _BITS_PER_PASS), from_bits]
    return [
        _SplitPass(2**low, 2 ** (high - low))
        for high, low in pairwise(reversed(bounds))
    ]


def _assign_slots(queues: DataFrame, period: int, horizon: int) -> DataFrame:
    """Assign each slot (`time`) before `horizon` a block (`lane`, `turn`), earliest deadline first.

    Blocks still pending at the horizon are assigned the slots after it, so the number of slots
    equals the number of blocks.

    The priority of each slot's block is resolved digit by digit. Consider a priority range, the
    slots known to serve it, and a split point. Blocks before the split never wait for later ones,
    so they take every slot at which one of them is pending. A running count identifies those slots,
    and the rest belong after the split. Until resolved, a slot's `priority` is its range's start.
    """
    with staging() as stage:
        blocks = stage(_generate_blocks(queues, period, horizon))
        num_blocks = blocks.count()
        priority_bits = max(num_blocks - 1, 0).bit_length()
        band_bits = min(priority_bits, (_WINDOW_SLOTS - 1).bit_length())
        slots = queues.sparkSession.range(num_blocks).select(
            col("id").alias("time"),
            lit(0).alias("priority"),
            lit(True).alias("is_slot"),
        )
        releases = blocks.select("time", "priority", lit(False).alias("is_slot"))
        for split in _plan_split_passes(priority_bits, band_bits):
            slots = stage(_split_large_ranges(releases, slots, split))
        # Each remaining range fits within a band, so all further passes share one shuffle.
        events = slots.union(releases).withColumn(
            "band", _integer_divide(col("priority"), _WINDOW_SLOTS)
        )
        events = events.repartition("band")
        for split in _plan_split_passes(band_bits, 0):
            events = _split_small_ranges(events, split)
        assigned = blocks.drop("time").join(events.filter("is_slot"), "priority")
        return materialize(
            assigned.filter(col("time") < horizon).select("lane", "turn", "time")
        )


def _with_running_balances(
    events: DataFrame, split: _SplitPass, partition_col: str
) -> DataFrame:
    """Add the running sum of `step` and its previous minimum (`lowest`) for each split point.

    Both are computed per `partition_col` and priority range.
    """
    window = Window.partitionBy(partition_col, "range").orderBy("time", "is_slot")
    cumulative, preceding = (
        window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    balances = split.per_cut(
        "balance", lambda cut: F.sum(f"step{cut}").over(cumulative)
    )
    min_balances = split.per_cut(
        "lowest", lambda cut: F.min(f"balance{cut}").over(preceding)
    )
    return events.select("*", *balances).select("*", *min_balances)


def _narrow_priority_ranges(
    events: DataFrame, split: _SplitPass, backlog: Callable[[int], Column]
) -> DataFrame:
    """Advance each slot past every split point that has no pending block before it.

    `backlog` gives the initial number of pending blocks for a split point.
    """
    splits_passed = sum(
        (col(f"balance{cut}") < least(f"lowest{cut}", -backlog(cut))).cast("bigint")
        for cut in range(1, split.ways)
    )
    offset = when(col("is_slot"), splits_passed * split.width).otherwise(0)
    return events.withColumn("priority", col("priority") + offset)


def _split_small_ranges(events: DataFrame, split: _SplitPass) -> DataFrame:
    """Run one split pass over ranges that fit in a single window partition."""
    slot_step = when(col("is_slot"), -1)
    steps = split.per_cut(
        "step", lambda cut: slot_step.otherwise(split.is_before(cut).cast("int"))
    )
    with_balances = _with_running_balances(
        events.select("*", split.range_number(), *steps), split, "band"
    )
    return _narrow_priority_ranges(with_balances, split, lambda _: lit(0)).select(
        *events.columns
    )


def _split_large_ranges(
    releases: DataFrame, slots: DataFrame, split: _SplitPass
) -> DataFrame:
    """Run one split pass over ranges too large for a single window partition.

    Aggregates per time interval (`stretch`) carry the backlog across partitions.
    """
    arrivals = releases.groupBy(split.range_number(), "time", "is_slot").agg(
        *split.per_cut("step", lambda cut: count_if(split.is_before(cut)))
    )
    events = (
        slots.select(
            "*", split.range_number(), *split.per_cut("step", lambda _: lit(-1))
        )
        .unionByName(arrivals, allowMissingColumns=True)
        .withColumn("stretch", _integer_divide(col("time"), _WINDOW_SLOTS))
    )
    events = _with_running_balances(events, split, "stretch")
    preceding = Window.partitionBy("range").orderBy("stretch")
    preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)

    def initial_balance(cut: int) -> Column:
        return coalesce(F.sum(f"change{cut}").over(preceding), lit(0))

    def initial_backlog(cut: int) -> Column:
        min_balance = F.min(col(f"start{cut}") + col(f"dip{cut}")).over(preceding)
        return col(f"start{cut}") - least(min_balance, lit(0))

    backlogs = (
        events.groupBy("stretch", "range")
        .agg(
            *split.per_cut("change", lambda cut: F.sum(f"step{cut}")),
            *split.per_cut("dip", lambda cut: F.min(f"balance{cut}")),
        )
        .select("*", *split.per_cut("start", initial_balance))
        .select("stretch", "range", *split.per_cut("waiting", initial_backlog))
    )
    with_backlog = events.filter("is_slot").join(backlogs, ["stretch", "range"])
    return _narrow_priority_ranges(
        with_backlog, split, lambda cut: col(f"waiting{cut}")
    ).select(*slots.columns)


def _assign_hash_buckets(
    docs: DataFrame, mixture: Mixture, queues: DataFrame, seed: int
) -> DataFrame:
    """Bucket each queue by the leading bits of its id hashes to distribute it across tasks.

    Each row gets its bucket's `start` and `count`, its queue's `size` and `share`, and the number
    of documents sampled from that queue (`taken`).
    """
    bucket_bits = (4 * shuffle_partitions(docs.sparkSession)).bit_length()
    doc_key = corpus.build_doc_key()
    seeded_hash = xxhash64(coalesce(doc_key.doc_id, doc_key.text_hash), lit(seed))
    queue_name = _queue_name_column(mixture.weights)
    hash_prefix = shiftright(seeded_hash, 64 - bucket_bits)
    bucketed = docs.select(
        "doc_id",
        _source_column(),
        struct(queue_name.alias("lane"), hash_prefix.alias("leading")).alias("bucket"),
        struct(seeded_hash, doc_key).alias("turn"),
        struct("*").alias("row"),
    )
    queue_window = Window.partitionBy("bucket.lane")
    quota = zeroifnull("quota")
    start = F.sum("count").over(queue_window.orderBy("bucket.leading")) - col("count")
    bucket_stats = (
        bucketed.groupBy("bucket")
        .count()
        .withColumns({"start": start, "size": F.sum("count").over(queue_window)})
        .join(queues, col("bucket.lane") == col("lane"), "left")
        .withColumn("taken", quota if mixture.repeat else least(quota, "size"))
    )
    return bucketed.join(
        broadcast_if_small(bucket_stats.drop("lane", "quota")), "bucket"
    )


def _rank_within_queue(bucketed: DataFrame) -> DataFrame:
    """Add each row's zero-based `rank` within its queue. Requires complete buckets."""
    bucket_rank = row_number().over(Window.partitionBy("bucket").orderBy("turn"))
    return bucketed.withColumn("rank", col("start") + bucket_rank - 1)


def _repeat_for_epochs(ranked: DataFrame) -> DataFrame:
    """Repeat each row for every additional `epoch` that samples it, offsetting its `rank`."""
    last_epoch = greatest(
        _integer_divide(col("taken") - 1 - col("rank"), col("size")), lit(0)
    )
    repeated = ranked.withColumn("epoch", explode(sequence(lit(0), last_epoch)))
    return repeated.withColumn("rank", col("rank") + col("epoch") * col("size"))
