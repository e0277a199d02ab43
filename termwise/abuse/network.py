"""Graph analysis of customers linked by shared devices and payment instruments.

The graph is bipartite: edges connect customers to the identifiers they used, so an identifier with a
million customers produces a million edges instead of one per pair of customers. IP addresses are
excluded because offices and carriers share them among unrelated users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.abuse.signals import explode_identifiers
from termwise.functions.columns import exprs
from termwise.operators.graph import connected_components, find_nearest_sources
from termwise.operators.joins import join_dimension

LINK_IDENTIFIER_TYPES = ("device", "payment")

# Customer node ids start with this prefix; identifier node ids start with the identifier type.
_CUSTOMER_NODE_PREFIX = "@"
_CUSTOMER_NODE = f"concat('{_CUSTOMER_NODE_PREFIX}', customer_id)"


def links(signups: DataFrame) -> DataFrame:
    """Build edges from customers (`a`) to the identifiers (`b`) they share with another customer."""
    edges = explode_identifiers(signups, LINK_IDENTIFIER_TYPES).selectExpr(
        f"{_CUSTOMER_NODE} AS a", "concat(kind, ':', identifier) AS b"
    )
    shared_identifiers = (
        edges.groupBy("b")
        .agg(F.expr("min(a) != max(a) AS is_shared"))
        .where("is_shared")
        .select("b")
    )
    return join_dimension(edges, shared_identifiers, ["b"], "left_semi").select(
        "a", "b"
    )


def find_abuse_rings(signups: DataFrame) -> DataFrame:
    """Return each linked customer with the id and size of their ring (connected component)."""
    signup_counts = signups.groupBy("customer_id").agg(
        F.expr("count(DISTINCT signup_id) AS signups")
    )
    members = signup_counts.selectExpr("*", f"{_CUSTOMER_NODE} AS node").join(
        connected_components(links(signups)), "node"
    )
    ring_totals = members.groupBy("component").agg(
        *exprs(
            "min(customer_id) AS ring_id",
            "count(*) AS ring_customers",
            "sum(signups) AS ring_signups",
        )
    )
    return join_dimension(
        members.select("component", "customer_id"), ring_totals, ["component"]
    ).drop("component")


def compute_distance_to_abusers(signups: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each customer connected to a confirmed abuser, with the nearest abuser and the distance in `hops`."""
    abusive_signups = join_dimension(
        signups,
        reviews.where("is_abuse").select("signup_id"),
        ["signup_id"],
        "left_semi",
    )
    distances = find_nearest_sources(
        links(signups), abusive_signups.selectExpr(f"{_CUSTOMER_NODE} AS node")
    )
    # One hop is two edges: customer -> identifier -> customer.
    return distances.where(f"startswith(node, '{_CUSTOMER_NODE_PREFIX}')").selectExpr(
        "substring(node, 2) AS customer_id",
        "int(distance DIV 2) AS hops",
        "substring(source, 2) AS nearest_abuser",
    )
