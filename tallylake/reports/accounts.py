"""Customer account hierarchies and linked groups. ``customers`` is the current state of the customers table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallylake.functions.json_values import json_string, with_parsed_json
from tallylake.functions.revenue import IS_LIVE
from tallylake.functions.sql import Sql, named_columns, total
from tallylake.operators.graph import connected_components, trace_ancestry
from tallylake.operators.skew import lookup_join, salted_join
from tallylake.storage import stage


def _account_key_expr(id_column: Sql) -> Sql:
    return f"struct({id_column} AS id, entity)"


def _build_parent_edges(customers: DataFrame) -> DataFrame:
    """Return each account with its parent, which is null unless it is a current customer of the same site."""
    parsed = with_parsed_json(
        customers, "relation", "relationship", "struct<parent_id variant>"
    )
    parent_refs = stage(
        parsed.select(
            *named_columns(
                node=_account_key_expr("id"),
                claimed=_account_key_expr(json_string("relation.parent_id")),
            )
        )
    )
    return lookup_join(
        parent_refs,
        parent_refs.selectExpr("node AS claimed", "node AS parent"),
        ["claimed"],
    ).select("node", "parent")


def customer_hierarchy_roots(customers: DataFrame) -> DataFrame:
    """Return each customer's root account and depth. ``unresolved`` flags parent chains that lead into a cycle."""
    return trace_ancestry(_build_parent_edges(customers)).roots.selectExpr(
        "node.entity",
        "node.id",
        "parent.id AS parent_id",
        "root.id AS root_id",
        "depth",
        "root IS NULL AS unresolved",
    )


def hierarchy_arr_rollup(
    customers: DataFrame, subscriptions_eur: DataFrame
) -> DataFrame:
    """Return each resolved account's own live ARR and its total including all descendants, in EUR cents."""
    ancestry = trace_ancestry(_build_parent_edges(customers))
    own_arr = (
        subscriptions_eur.filter(IS_LIVE)
        .groupBy("customer_id", "entity")
        .agg(*named_columns(own_arr_eur=total("arr_eur")))
    )
    own_arr = own_arr.select(
        *named_columns(node=_account_key_expr("customer_id")), "own_arr_eur"
    )
    resolved = ancestry.roots.filter("root IS NOT NULL").select("node", "root")
    accounts = stage(resolved.join(own_arr, "node", "left").fillna(0))
    totals = ancestry.subtree_totals(
        accounts.selectExpr("node", "1L AS accounts", "own_arr_eur AS total_arr_eur")
    )
    return accounts.join(totals, "node").selectExpr(
        "node.entity",
        "node.id",
        "root.id AS root_id",
        "accounts - 1 AS descendants",
        "own_arr_eur",
        "total_arr_eur",
    )


def linked_customer_groups(customers: DataFrame) -> DataFrame:
    """Group accounts across sites into connected components linked by shared VAT numbers and holding ids.

    The graph's nodes are those identifiers, and a customer that has both is an edge between them. An identifier
    shared by many customers is therefore a single node, which avoids a pairwise self-join of customers.
    """

    def identifier_expr(column: str) -> Sql:
        return f"concat(nullif(upper(trim({column})), ''), ':{column}')"

    identifiers = stage(
        customers.select(
            "entity",
            "id",
            *named_columns(
                a=identifier_expr("vat_number"), b=identifier_expr("cf_holding_id")
            ),
        )
    )
    fallback_node = "concat(to_json(array(id, entity)), ':account')"
    nodes = identifiers.select(
        "entity", "id", *named_columns(node=f"coalesce(a, b, {fallback_node})")
    )
    labelled = lookup_join(
        nodes, connected_components(identifiers.select("a", "b")), ["node"]
    )
    memberships = labelled.selectExpr(
        "entity", "id", "coalesce(component, node) AS component"
    )
    site_stats = memberships.groupBy("component", "entity").agg(
        *named_columns(first_id="min(id)", size="count(*)")
    )
    group_stats = site_stats.groupBy("component").agg(
        *named_columns(
            group_entity="min(entity)",
            group_id="min_by(first_id, entity)",
            group_size="sum(size)",
            group_sites="int(count(*))",
        )
    )
    return salted_join(memberships, group_stats, ["component"]).drop("component")
