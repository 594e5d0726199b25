"""Customers who hold several accounts, found by shared email addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.text import strip
from shoplake.session import reliable_checkpoint


def _to_lowest(links: DataFrame) -> DataFrame:
    """Link every node above a centre, and the centre, to the lowest node around that centre.

    ``links`` has one row (node, other) per direction that counts. Only the
    lowest node of each neighbourhood is joined back, one row per node.
    """
    lowest = links.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
    return links.join(lowest, "node")


def component_of(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (node, other); the root is the component's lowest node.

    Each round hangs the higher neighbours of every node on its lowest one,
    then gathers the lower neighbours there. Chains shorten by half a round, so
    chains of any length end after about log n rounds. Rounds are written to
    the checkpoint folder.
    """
    links = links.where("node <> other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    links = reliable_checkpoint(links.distinct())
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        hung = _to_lowest(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        gathered = _to_lowest(hung.distinct())
        links = gathered.where("other <> low").select(F.col("other").alias("node"), F.col("low").alias("other")).unionByName(
            gathered.select("node", F.col("low").alias("other")))
        links = reliable_checkpoint(links.where("node <> other").distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = links.groupBy("node").agg(F.min("other").alias("root"))
    return roots.unionByName(links.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct())


def linked_accounts(customers: DataFrame) -> DataFrame:
    """(customer_id, person_id, accounts): the person behind every account of the cleaned customers.

    Accounts that share a valid email address, compared without case and outer
    blanks, belong to one person, and so do accounts that are linked over
    others. ``person_id`` is the person's lowest customer id. An address used by
    any number of accounts gives one link per account.
    """
    accounts = customers.where("customer_id IS NOT NULL").select("customer_id").distinct()
    used = customers.where("customer_id IS NOT NULL AND email_valid").select(
        F.lower(strip("email")).alias("email"), F.col("customer_id").alias("node")).distinct()
    owner = used.groupBy("email").agg(F.min("node").alias("other"), F.count("*").alias("users")).where("users > 1")
    roots = component_of(used.join(owner, "email").select("node", "other"))
    people = accounts.join(roots, F.col("customer_id") == F.col("node"), "left").select(
        "customer_id", F.coalesce("root", "customer_id").alias("person_id"))
    sizes = people.groupBy("person_id").agg(F.count("*").alias("accounts"))
    return people.join(sizes, "person_id").select("customer_id", "person_id", "accounts")
