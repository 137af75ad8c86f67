"""Client identity: duplicate registrations and entity resolution.

Two client records are linked when their normalised emails are equal, or
when their normalised names are equal and they live in the same city.
Entities are the connected components of those links, found by iterative
minimum-label propagation over the bipartite graph of clients and link
groups.  Every step is a grouped minimum (partially aggregated, so a huge
group costs one row per partition) and a join on the group key, with the
lineage cut after each round in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snowcart.warehouse import Warehouse

# Leading and trailing white space by Unicode rules.
_EDGES = r"(?U)^\s+|\s+$"


def email_key(email: Column) -> Column:
    """Email with surrounding white space removed, lower-cased; NULL when empty."""
    k = F.lower(F.regexp_replace(email, _EDGES, ""))
    return F.when(k == "", F.lit(None)).otherwise(k)


def name_key(name: Column) -> Column:
    """Name trimmed, inner runs of white space made one space, lower-cased."""
    return F.lower(F.regexp_replace(F.regexp_replace(name, _EDGES, ""), r"(?U)\s+", " "))


def client_email_collisions(wh: Warehouse) -> DataFrame:
    """Normalised emails held by two or more clients, with the client ids in order."""
    keyed = wh["dim_clients"].select("client_id", email_key(F.col("email")).alias("email_key"))
    groups = keyed.where(F.col("email_key").isNotNull()).groupBy("email_key").agg(
        F.count(F.lit(1)).alias("client_count"), F.sort_array(F.collect_list("client_id")).alias("client_ids")
    )
    return groups.where(F.col("client_count") >= 2)


def _memberships(clients: DataFrame) -> DataFrame:
    """(client_id, group) edges: one per client and link group it belongs to."""
    by_email = clients.select("client_id", F.concat(F.lit("e:"), email_key(F.col("email"))).alias("grp"))
    by_name = clients.where(F.col("city_id").isNotNull()).select(
        "client_id",
        F.concat(F.lit("n:"), F.col("city_id").cast("string"), F.lit(":"), name_key(F.col("client_name"))).alias("grp"),
    )
    edges = by_email.unionByName(by_name).where(F.col("grp").isNotNull())
    # A group of one client links nothing.
    sizes = edges.groupBy("grp").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return edges.join(sizes.select("grp"), "grp", "left_semi")


def resolve_entities(wh: Warehouse, max_rounds: int = 200) -> DataFrame:
    """client_id -> entity_id (smallest client id in its component) and entity_size.

    Each round gives every link group the smallest label of its members and
    every client the smallest label of its groups, then the label of that
    label; it stops when no label changes.  With the second hop the number
    of rounds grows with the logarithm of the longest chain of links.
    """
    clients = wh["dim_clients"].select("client_id", "client_name", "email", "city_id")
    edges = _memberships(clients).checkpoint()
    labels = clients.select("client_id", F.col("client_id").alias("label")).checkpoint()
    for _ in range(max_rounds):
        group_min = edges.join(labels, "client_id").groupBy("grp").agg(F.min("label").alias("glabel"))
        offered = edges.join(group_min, "grp").groupBy("client_id").agg(F.min("glabel").alias("offer"))
        step = labels.join(offered, "client_id", "left").select(
            "client_id", F.least(F.col("label"), F.coalesce("offer", F.col("label"))).alias("label")
        )
        # Pointer jumping: also take the label of one's label, so a chain of
        # links settles in about log2(length) rounds instead of its length.
        hop = step.select(F.col("client_id").alias("label"), F.col("label").alias("_hop"))
        nxt = step.join(hop, "label", "left").select(
            "client_id", F.least(F.col("label"), F.coalesce("_hop", F.col("label"))).alias("label")
        ).checkpoint()
        changed = nxt.join(labels.withColumnRenamed("label", "_old"), "client_id").where(
            F.col("label") != F.col("_old")
        )
        labels = nxt
        if changed.limit(1).count() == 0:
            break
    else:
        raise RuntimeError(f"entity labels did not settle in {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("entity_size"))
    return labels.join(sizes, "label").select(
        "client_id", F.col("label").alias("entity_id"), F.col("entity_size").cast("long")
    )
