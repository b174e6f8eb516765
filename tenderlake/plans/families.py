"""Group notices that belong to the same purchase using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from tenderlake.operators.components import connected_components
from tenderlake.operators.joins import with_group_aggregates
from tenderlake.schema import AGENCY, KEY

LINKING_FIELDS = ("processo", "link_processo_eletronico")


def find_families(notices: DataFrame, id_column: str = "store_id") -> DataFrame:
    """Return each notice's `family_id` (the minimum id in its family) and `family_size`.

    Notices from the same agency are linked if they share a process number or process link, and a
    family is a connected component of that graph. `id_column` must be unique and non-null. Notices
    that share a value are linked to the group's minimum id rather than pairwise, so even a
    placeholder shared by millions of rows produces only one edge per notice.
    """
    node_links = (
        notices.withColumns({"node": col(id_column), "scope": col(AGENCY)})
        .unpivot(["node", "scope"], list(LINKING_FIELDS), "field", "value")
        .dropna()
        .select("node", struct("scope", "field", "value").alias("link"))
    )
    edges = with_group_aggregates(node_links, "link", "node", other=F.min("node"))
    components = connected_components(edges)
    families = with_group_aggregates(
        components, "component", "node", component_size=count("*")
    )
    return notices.join(families, col(id_column) == col("node"), "left").select(
        *dict.fromkeys([id_column, KEY]),
        coalesce("component", id_column).alias("family_id"),
        coalesce("component_size", lit(1)).alias("family_size"),
    )
