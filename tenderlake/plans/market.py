"""Market reports for suppliers: open opportunities, buyers and prices."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    get,
    grouping_id,
    lit,
    map_filter,
    map_from_arrays,
    max_by,
    size,
    struct,
    try_divide,
    when,
)

from tenderlake.arguments import DEFAULT_ALERT_DAYS
from tenderlake.functions.dates import day_of
from tenderlake.functions.numbers import total
from tenderlake.functions.predicates import closes_within, is_open
from tenderlake.functions.text import text_digest, words
from tenderlake.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    with_group_aggregates,
)
from tenderlake.operators.keys import (
    select_keyed_records,
    latest_per_key,
    top_per_group,
)
from tenderlake.operators.medians import exact_medians
from tenderlake.schema import (
    AGENCY,
    AWARD,
    DEADLINE,
    ESTIMATE,
    KEY,
    LABEL,
    METHOD,
    PUBLISHED,
    STATE,
    STATUS,
    TEXT,
)
from tenderlake.sources.workspace import materialize

# Status codes: active means published; cancelled means revoked or annulled.
ACTIVE_STATUS = 1
CANCELLED_STATUSES = (2, 3)

_PEER_GROUP_KEYS = [LABEL, METHOD]


def open_totals(
    notices: DataFrame, as_of: datetime, days: int = DEFAULT_ALERT_DAYS
) -> DataFrame:
    """Aggregate open notices by segment and state, with subtotals for each and a grand total.

    `grain` distinguishes a subtotal from a group whose segment or state is null.
    """
    per_agency = (
        notices.filter(is_open(as_of))
        .groupBy(LABEL, STATE, AGENCY)
        .agg(
            count("*").alias("notices"),
            count_if(closes_within(as_of, days)).alias("closing_soon"),
            total(ESTIMATE).alias("estimated_total"),
        )
    )
    grains = lit(["segment_state", "segment", "state", "all"])
    measures = {
        "notices": F.sum("notices"),
        "closing_soon": F.sum("closing_soon"),
        "agencies": count_distinct("cnpj"),
        "estimated_total": F.sum("estimated_total"),
    }
    return (
        per_agency.cube(LABEL, "uf_sigla")
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("grain", LABEL, "uf_sigla", *measures)
    )


def top_notices_by_estimate(
    notices: DataFrame, as_of: datetime, top_n: int = 10
) -> DataFrame:
    """Return the open notices with the highest estimates in each segment and state."""
    candidates = (
        notices.filter(is_open(as_of) & (col(ESTIMATE) > 0))
        .select(LABEL, STATE, KEY, TEXT, ESTIMATE, DEADLINE)
        .dropna(subset=[LABEL, "uf_sigla"])
    )
    order = [desc(ESTIMATE), DEADLINE, KEY, TEXT]
    top_notices = top_per_group(
        candidates, [LABEL, "uf_sigla"], order, top_n, "value_rank"
    )
    return top_notices.select(
        LABEL, "uf_sigla", "value_rank", KEY, TEXT, ESTIMATE, DEADLINE
    )


def search_open(
    notices: DataFrame, searches: Sequence[str], as_of: datetime
) -> DataFrame:
    """Return open notices containing every term of a saved search, ignoring case and accents.

    `hits` counts occurrences of the search terms in the text. A search with no terms never matches.
    """
    search_texts = lit(list(dict.fromkeys(searches))).cast("array<string>")
    search_terms = array(
        *(words(lit(search), digits=True) for search in dict.fromkeys(searches))
    )
    terms_by_search = map_from_arrays(
        search_texts, search_terms.cast("array<array<string>>")
    )
    matching_searches = map_filter(
        terms_by_search,
        lambda _, terms: (size(terms) > 0)
        & (array_size(array_except(terms, "words")) == 0),
    )
    hits = size(F.filter("words", lambda word: array_contains("terms", word)))
    return (
        notices.filter(is_open(as_of))
        .select(KEY, DEADLINE, words(col(TEXT), digits=True).alias("words"))
        .select("*", explode(matching_searches).alias("search_text", "terms"))
        .select("search_text", KEY, hits.alias("hits"), DEADLINE)
    )


def agency_profiles(records: DataFrame) -> DataFrame:
    """Build one profile per buying agency from the latest record of each of its notices."""
    name_col = "orgao_entidade.razao_social"
    office_col = "unidade_orgao.codigo_unidade"
    keyed_records = select_keyed_records(
        records, "record_id", AGENCY, name_col, office_col, STATE, STATUS, ESTIMATE
    )
    per_office = (
        latest_per_key(keyed_records)
        .dropna(subset="cnpj")
        .groupBy("cnpj", "razao_social", "codigo_unidade", "uf_sigla")
        .agg(
            F.max("record_id").alias("record_id"),
            count("*").alias("notices"),
            count_if(col(STATUS).isin(*CANCELLED_STATUSES)).alias("cancelled"),
            total(ESTIMATE).alias("estimated_total"),
        )
    )
    named_record_id = when(col("razao_social").isNotNull(), col("record_id"))
    profiles = materialize(
        per_office.groupBy("cnpj").agg(
            max_by("razao_social", named_record_id).alias("razao_social"),
            count_distinct("razao_social").alias("name_variants"),
            count_distinct("codigo_unidade").alias("offices"),
            count_distinct("uf_sigla").alias("states"),
            *(
                F.sum(measure).alias(measure)
                for measure in ("notices", "cancelled", "estimated_total")
            ),
        )
    )
    # N notices yield fewer than sqrt(2N) distinct volumes, which bounds the unpartitioned window.
    larger_agency_count = F.sum("count").over(Window.orderBy(desc("notices"))) - col(
        "count"
    )
    ranks = (
        profiles.groupBy("notices")
        .count()
        .select("notices", (larger_agency_count + 1).alias("volume_rank"))
    )
    ranked = profiles.join(broadcast_if_small(ranks), "notices")
    return ranked.select(*profiles.columns, "volume_rank")


def find_republished_notices(notices: DataFrame) -> DataFrame:
    """Match cancelled notices to their agency's latest active republication of the same text.

    Suppliers can reuse a prepared bid for the new notice. Matching ignores case and spacing.
    """
    status, day = col(STATUS), col("day")
    purchases = (
        notices.filter(status.isin(ACTIVE_STATUS, *CANCELLED_STATUSES))
        .select(
            KEY, STATUS, DEADLINE, AGENCY, TEXT, day_of(col(PUBLISHED)).alias("day")
        )
        .dropna(subset=[KEY, "cnpj", TEXT, "day"])
        .withColumn("purchase", struct("cnpj", text_digest(col(TEXT))))
    )
    latest_active = F.max(when(status == ACTIVE_STATUS, struct(day, KEY, DEADLINE)))
    republished = col("relaunch")
    return (
        with_group_aggregates(purchases, "purchase", KEY, relaunch=latest_active)
        .filter(status.isin(*CANCELLED_STATUSES) & (republished["day"] > day))
        .select(
            KEY,
            republished[KEY].alias("relaunched_as"),
            datediff(republished["day"], day).alias("days_later"),
            republished[DEADLINE].alias("new_deadline"),
        )
    )


def time_to_bid(notices: DataFrame, alert_days: int = DEFAULT_ALERT_DAYS) -> DataFrame:
    """Summarise the days between publication and deadline per procurement method.

    `short_notice` counts notices whose bidding period is shorter than `alert_days`.
    Deadlines before publication are data entry errors and are excluded.
    """
    days = datediff(day_of(col(DEADLINE)), day_of(col(PUBLISHED)))
    periods = notices.select(METHOD, days.alias("days")).filter(col("days") >= 0)
    totals = periods.groupBy(METHOD).agg(
        count("*").alias("notices"),
        count_if(col("days") < alert_days).alias("short_notice"),
    )
    return join_null_safe(
        totals, exact_medians(periods, [METHOD], "days", "median_days"), [METHOD]
    )


def savings(notices: DataFrame) -> DataFrame:
    """Compare awarded and estimated values per segment and procurement method."""
    estimate, award = col(ESTIMATE), col(AWARD)
    awarded = notices.filter((estimate > 0) & (award > 0)).withColumn(
        "ratio", try_divide(award, estimate)
    )
    totals = awarded.groupBy(*_PEER_GROUP_KEYS).agg(
        count("*").alias("awards"),
        count_if(award > estimate).alias("above_estimate"),
        F.sum(estimate).alias("estimated_total"),
        F.sum(award).alias("awarded_total"),
    )
    return join_null_safe(
        totals,
        exact_medians(awarded, _PEER_GROUP_KEYS, "ratio", "median_ratio"),
        _PEER_GROUP_KEYS,
    )


def find_estimate_outliers(notices: DataFrame, factor: float = 100) -> DataFrame:
    """Find estimates over `factor` times above or below the median for their segment and method."""
    priced = notices.filter(col(ESTIMATE) > 0).select(KEY, *_PEER_GROUP_KEYS, ESTIMATE)
    medians = broadcast_if_small(
        exact_medians(priced, _PEER_GROUP_KEYS, ESTIMATE, "peer_median")
    )
    return (
        join_null_safe(priced, medians, _PEER_GROUP_KEYS)
        .withColumn("ratio", col(ESTIMATE) / col("peer_median"))
        .filter(~col("ratio").between(1 / factor, factor))
    )
