"""Entity resolution: cluster account keys, company names and persons using connected components."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.text import email_address, lower_trim, has_words, normalize_name
from tieout.operators.components import with_component
from tieout.operators.similar_names import NameSearch
from tieout.operators.skew import lookup_join
from tieout.plans.crm_cleanup import DUPLICATE_NAME_THRESHOLD
from tieout.scratch import stage, stage_if_large
from tieout.sizing import repartition_if_small
from tieout.sources.layouts import CRM, USAGE_LAYOUT


def cluster_account_keys(usage: DataFrame, crm: DataFrame) -> DataFrame:
    """Cluster the account ids and license keys that are linked by rows of either export.

    Returns one row per id or key. The cluster id is the lowest ``key_type:key_value`` in the cluster.
    """
    keys = ["account_id", "license_key"]
    edges = (
        USAGE_LAYOUT.conform(usage)
        .select(*keys)
        .union(CRM.conform(crm).select(*keys))
        .distinct()
    )
    edges = stage(
        edges.selectExpr(*(f"'{key}:' || {key} as {key}" for key in keys)), "key-links"
    )
    nodes = edges.select(F.explode(F.array(*keys)).alias("node")).dropna().distinct()
    return _with_cluster_metrics(
        nodes,
        edges.dropna(),
        F.min("node").alias("cluster_id"),
        F.count_if(F.col("node").startswith("account_id")).alias("cluster_accounts"),
        F.count_if(F.col("node").startswith("license_key")).alias("cluster_licenses"),
    ).selectExpr(
        "substring_index(node, ':', 1) as key_type",
        "substring(node, instr(node, ':') + 1) as key_value",
        "cluster_id",
        "cluster_accounts",
        "cluster_licenses",
    )


def cluster_company_names(
    crm: DataFrame, threshold: int = DUPLICATE_NAME_THRESHOLD
) -> DataFrame:
    """Cluster CRM company names transitively by similarity, labelling each cluster with its lowest name."""
    names = CRM.conform(crm).select("company_name").dropna().distinct()
    names = stage(
        names.withColumn(
            "form", F.when(has_words("company_name"), normalize_name("company_name"))
        ),
        "names",
    )
    # A name without words is used as its own node id; it cannot collide with a normalized name.
    return _with_cluster_metrics(
        names.withColumn("node", F.coalesce("form", "company_name")),
        build_name_edges(names, threshold),
        F.min("company_name").alias("cluster_name"),
        F.count("*").alias("cluster_size"),
    ).select("company_name", "cluster_name", "cluster_size")


def persons(crm: DataFrame) -> DataFrame:
    """Cluster CRM rows that share an email address, or a full name within an account, into persons.

    ``person_id`` is the lowest ``row_id`` in the cluster. Emails and names are the graph's nodes, and each row is an
    edge between its email and its name, which avoids generating pairs of rows that share a value.
    """
    first_name = lower_trim("contact_first_name")
    last_name = lower_trim("contact_last_name")
    has_name_key = F.isnotnull("account_id") & (first_name != "") & (last_name != "")
    person_keys = repartition_if_small(CRM.conform(crm, "row_id")).select(
        "row_id",
        F.concat(F.lit("address:"), email_address("contact_email")).alias("address"),
        F.when(
            has_name_key, F.to_json(F.array("account_id", first_name, last_name))
        ).alias("name"),
    )
    person_keys = stage(person_keys, "person-keys")
    return _with_cluster_metrics(
        person_keys.selectExpr(
            "row_id", "coalesce(address, name, 'row:' || row_id) as node"
        ),
        person_keys.select("address", "name").dropna(),
        F.min("row_id").alias("person_id"),
        F.count("*").alias("person_rows"),
    ).select("row_id", "person_id", "person_rows")


def build_name_edges(
    names: DataFrame, threshold: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return enough edges between similar normalized names to connect every cluster, as :func:`name_node_id` pairs.

    Large groups of near-duplicates are connected at stricter thresholds first, so later passes can skip the pairs
    within a component.
    """
    endpoints = [
        name_node_id(column, within).alias(column)
        for column in ("left_form", "right_form")
    ]
    search = NameSearch(names, within=within)
    nodes = search.names.withColumn("node", name_node_id("form", within))
    current_threshold = search.next_threshold(threshold)
    edges = search.pairs(current_threshold).select(*endpoints)
    while current_threshold > threshold:
        search = NameSearch(
            with_component(nodes, edges), within=within, apart=["component"]
        )
        current_threshold = search.next_threshold(threshold, current_threshold)
        edges = edges.union(search.pairs(current_threshold).select(*endpoints))
    return edges


def name_node_id(name_column: str, within: Sequence[str] = ()) -> Column:
    """Build the graph node id for a normalized name, which never contains the colon used as a separator."""
    return F.concat_ws(":", *within, name_column)


def _with_cluster_metrics(
    df: DataFrame, edges: DataFrame, *metrics: Column
) -> DataFrame:
    """Join each cluster's aggregate ``metrics`` to its rows. A window would put a very large cluster in one task."""
    labelled = stage_if_large(with_component(df, edges), "labelled")
    return lookup_join(
        labelled, labelled.groupBy("component").agg(*metrics), "component"
    )
