"""Which customer records are the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.operators.graph import components, join_groups
from siftwell.operators.sinks import stored
from siftwell.plans.trends import loadable_rows


def customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person behind each loaded email. Records with the same email or customer id
    belong to one person, and so do those that a chain of such records connects."""
    place = F.struct("_arrived_at", "_file_name", "_line_no")
    pairs = loadable_rows(spark, data_dir, "customers").groupBy("email", "customer_id").agg(F.max(place).alias("last"))
    pairs = stored(pairs, "customer-identities")
    # The first letter keeps ids and emails apart, and puts ids first: a component's root is its smallest id.
    links = pairs.select(F.concat(F.lit("1"), "email").alias("a"), F.concat(F.lit("0"), "customer_id").alias("b"))
    members = stored(components(links, "customer-links"), "customer-persons")

    last = pairs.groupBy("email").agg(F.max("last").alias("last"))
    emails = members.where("node like '1%'").select(F.substr("node", F.lit(2)).alias("email"), "root").join(last, "email")
    persons = members.groupBy("root").agg(F.count_if(F.col("node").startswith("0")).alias("customer_ids"), F.count_if(F.col("node").startswith("1")).alias("emails"))
    # Two records can share a place only as copies of one line, so the email decides nothing but those.
    latest = emails.groupBy("root").agg(F.max(F.struct("last", "email")).alias("latest"))
    persons = persons.join(latest, "root")
    found = join_groups(emails, persons, ["root"], "emails", pairs.count())
    return found.select(
        "email", F.substr("root", F.lit(2)).alias("person_id"), "customer_ids", "emails", (F.col("email") == F.col("latest.email")).alias("is_latest")
    )
