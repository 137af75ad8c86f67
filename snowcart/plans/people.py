"""Client records: importing sign-ups, merging duplicate registrations, and erasing a person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowcart.operators.transforms import assign_surrogate_keys
from snowcart.plans.identity import email_key
from snowcart.schema import MONEY_SUM
from snowcart.warehouse import Warehouse

CLIENT = ("client_id", "client_name", "email", "city_id")


def _cities_by_place(wh: Warehouse) -> DataFrame:
    """City, region and country names that together name exactly one city, with its id."""
    places = wh["dim_cities"].join(wh["dim_regions"], "region_id").join(wh["dim_countries"], "country_id")
    found = places.groupBy("city_name", "region_name", "country_name").agg(
        F.count(F.lit(1)).alias("_n"), F.min("city_id").alias("city_id")
    )
    return found.where("_n = 1").drop("_n")


def import_signups(wh: Warehouse, signups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clients, refused): the client table with accepted sign-ups added, and the others with their reasons.

    An email goes to the first sign-up that asks for it and is accepted.  Only
    its name decides whether a sign-up with a free email is accepted, so the
    first named one takes the email, and one grouped minimum finds it.  The
    client table remembers which sign-up a client came from, so importing a
    sign-up again adds nothing.
    """
    clients = wh["dim_clients"]
    if "signup_id" not in clients.columns:
        clients = clients.withColumn("signup_id", F.lit(None).cast("long"))
    fresh = signups.dropDuplicates(["signup_id"]).join(clients.where("signup_id is not null"), "signup_id", "left_anti")
    used = clients.where(F.col("email").isNotNull()).select("email").distinct().withColumn("_used", F.lit(True))
    fresh = fresh.join(used, "email", "left")
    named = fresh.where("client_name is not null and email is not null and _used is null")
    takers = named.groupBy("email").agg(F.min("signup_id").alias("_taker"))
    taken = F.col("_used").isNotNull() | (F.col("_taker") < F.col("signup_id"))
    reasons = F.array_compact(
        F.array(F.when(F.col("client_name").isNull(), F.lit("name_missing")), F.when(taken, F.lit("email_taken")))
    )
    judged = fresh.join(takers, "email", "left").withColumn("reasons", reasons)
    accepted = judged.where(F.size("reasons") == 0).join(_cities_by_place(wh), ["city_name", "region_name", "country_name"], "left")
    last = clients.agg(F.max("client_id")).first()[0] or 0
    added = assign_surrogate_keys(accepted, "client_id", ["signup_id"], start_after=last)
    columns = [*CLIENT, "signup_id"]
    refused = judged.where(F.size("reasons") > 0).select(*signups.columns, "reasons")
    return clients.select(columns).unionByName(added.select(columns)), refused


def merge_clients(wh: Warehouse, entities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clients, sales): one client per person of ``entities(client_id, entity_id)``, and the sales moved to it.

    A person keeps the name of the smallest client id and the first email and
    city that one of the records has.  Sales of unknown clients keep their id.
    """
    records = wh["dim_clients"].join(entities.select("client_id", "entity_id"), "client_id")
    merged = records.groupBy("entity_id").agg(
        F.min_by("client_name", "client_id").alias("client_name"),
        F.min_by("email", F.when(email_key(F.col("email")).isNotNull(), F.col("client_id"))).alias("email"),
        F.min_by("city_id", F.when(F.col("city_id").isNotNull(), F.col("client_id"))).alias("city_id"),
        F.count(F.lit(1)).alias("merged_records"),
    )
    # Summed per client first, so that a busy client's sales don't meet in one task.
    spent = wh.sales.groupBy("client_id").agg(F.count(F.lit(1)).alias("n"), F.sum("total_price").alias("spend"))
    spent = spent.join(entities, "client_id").groupBy("entity_id").agg(F.sum("n").alias("n"), F.sum("spend").alias("spend"))
    clients = merged.join(spent, "entity_id", "left").select(
        F.col("entity_id").alias("client_id"),
        "client_name",
        "email",
        "city_id",
        "merged_records",
        F.coalesce("n", F.lit(0)).cast("long").alias("purchase_count"),
        F.coalesce("spend", F.lit(0)).cast(MONEY_SUM).alias("total_spend"),
    )
    moved = entities.where("client_id != entity_id").select("client_id", "entity_id")
    sales = wh.sales.join(moved, "client_id", "left").withColumn("client_id", F.coalesce("entity_id", "client_id"))
    return clients, sales.select(wh.sales.columns)


def erase_person(clients: DataFrame, email: str) -> DataFrame:
    """``clients`` without the name, email and city of those registered with ``email``, marked as ``erased``.

    Case and surrounding white space of the email don't matter.  The name
    becomes empty, since a client must have one; ids stay, so sales keep theirs.
    """
    hit = F.coalesce(email_key(F.col("email")) == email_key(F.lit(email)), F.lit(False))
    return clients.select(
        "client_id",
        F.when(hit, F.lit("")).otherwise(F.col("client_name")).alias("client_name"),
        *[F.when(~hit, F.col(c)).alias(c) for c in ("email", "city_id")],
        hit.alias("erased"),
    )
