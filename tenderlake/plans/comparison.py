"""Day-over-day comparison of published notices."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    count_if,
    date_add,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from tenderlake.arguments import to_naive_utc
from tenderlake.functions.dates import day_of
from tenderlake.functions.display import format_sample_line
from tenderlake.functions.predicates import has_key, published_on
from tenderlake.operators.joins import cross_join_summaries
from tenderlake.operators.keys import select_keyed_records
from tenderlake.operators.normalize import project
from tenderlake.schema import DEADLINE, ESTIMATE, KEY, PUBLISHED, STATE, TEXT
from tenderlake.sources.tables import NoticeTable

SAMPLE_SIZE = 10
SAMPLE_FIELDS = (KEY, TEXT, ESTIMATE, "modalidade_nome", STATE, DEADLINE)
TREND_DAYS = 7


def _count_aggregates() -> list[Column]:
    today = col("today")
    yesterday = col("yesterday")
    return [
        count_if(yesterday).alias("total_ontem"),
        count_if(today).alias("total_hoje"),
        count_if(today & ~yesterday).alias("novas_oportunidades"),
        count_if(yesterday & ~today).alias("encerradas"),
    ]


@dataclass(frozen=True)
class DayComparison:
    """Comparison of the keys published on `day` and the day before, ignoring notices with no key.

    In the notice table each key has one publication date, so the two sets are disjoint. In delivery
    records a notice can be republished, so the sets can overlap.
    """

    notices: DataFrame
    day: date

    @property
    def presence(self) -> DataFrame:
        """One row per key published on either day, with `today` and `yesterday` flags."""
        today = published_on(self.day)
        yesterday = published_on(self.day - timedelta(days=1))
        return (
            self.notices.filter((today | yesterday) & has_key())
            .groupBy(KEY)
            .agg(bool_or(today).alias("today"), bool_or(yesterday).alias("yesterday"))
        )

    @property
    def movements(self) -> DataFrame:
        """Each key's `movement`: 'new', 'departed' or 'both'."""
        movement = when(~col("yesterday"), "new").when(~col("today"), "departed")
        return self.presence.select(KEY, movement.otherwise("both").alias("movement"))

    @property
    def new_keys(self) -> DataFrame:
        """Keys published today but not yesterday."""
        return self.presence.filter(~col("yesterday")).select(KEY)

    @property
    def departed_keys(self) -> DataFrame:
        """Keys published yesterday but not today. Their deadlines have not necessarily passed."""
        return self.presence.filter(~col("today")).select(KEY)

    @property
    def counts(self) -> DataFrame:
        """A single row with the key counts for each day and for both set differences."""
        return self.presence.agg(*_count_aggregates())

    @property
    def sample_keys(self) -> DataFrame:
        """The first ten new keys in ascending order."""
        return self.new_keys.orderBy(KEY).limit(SAMPLE_SIZE)

    @property
    def sample(self) -> DataFrame:
        """Notices matching the sampled keys, each with a `display_line`."""
        return self._notices_with(self.sample_keys).withColumn(
            "display_line", format_sample_line()
        )

    @property
    def summary(self) -> DataFrame:
        """`counts` plus the comma-separated sample keys in `amostra_novas`."""
        key_csv = array_join(sort_array(collect_list(KEY)), ",")
        return cross_join_summaries(
            self.counts, self.sample_keys.agg(key_csv.alias("amostra_novas"))
        )

    def _notices_with(self, keys: DataFrame) -> DataFrame:
        published_today = self.notices.filter(published_on(self.day))
        return project(published_today, *SAMPLE_FIELDS).join(keys, KEY, "left_semi")


def compare_stored_days(
    table: NoticeTable, as_of: datetime | None = None
) -> DayComparison:
    """Compare days as in `compare_days`, reading only partitions that can contain the two days."""
    today = to_naive_utc(as_of).date()
    return DayComparison(table.published_on([today - timedelta(days=1), today]), today)


def compare_days(notices: DataFrame, as_of: datetime | None = None) -> DayComparison:
    """Compare the UTC day of `as_of` with the day before."""
    return DayComparison(notices, to_naive_utc(as_of).date())


def comparison_history(records: DataFrame) -> DataFrame:
    """Compute day-over-day counts for every publication day, with a seven-day moving average."""
    published = select_keyed_records(
        records, day_of(col(PUBLISHED)).alias("day")
    ).dropna()
    age = col("age")
    daily_counts = (
        published.withColumn("age", explode(lit([0, 1])))
        .groupBy(KEY, date_add("day", age).alias("day"))
        .agg(bool_or(age == 0).alias("today"), bool_or(age == 1).alias("yesterday"))
        .groupBy("day")
        .agg(struct(*_count_aggregates()).alias("counts"))
    )
    return (
        daily_counts.withColumn("age", explode(lit(list(range(TREND_DAYS)))))
        .groupBy(date_add("day", age).alias("publication_day"))
        .agg(
            F.max(when(age == 0, col("counts"))).alias("counts"),
            (F.sum("counts.total_hoje") / TREND_DAYS).alias("week_average"),
        )
        .filter(col("counts").isNotNull())
        .select("publication_day", "counts.*", "week_average")
    )
