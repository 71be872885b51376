"""Detect duplicate customer accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.text import ascii_lower
from skyledger.operators.graphs import connected_components, add_roots
from skyledger.operators.merge import salted_left_join
from skyledger.session import shuffle_partitions
from skyledger.sources.scratch import materialize

MIN_PHONE_DIGITS = 7


def find_duplicate_groups(customers: DataFrame) -> DataFrame:
    """Return each customer with the lowest ID and the size of their group of linked accounts.

    Accounts are linked if their emails match ignoring padding and case, or if they have the same
    birth date and phone digits.
    """
    roots = connected_components(_build_match_edges(_extract_match_keys(customers)))
    group_sizes = materialize(
        roots.groupBy("root").agg((F.count("*") + 1).alias("size"))
    )
    members = salted_left_join(roots, group_sizes, "root", "node")
    components = members.unionByName(group_sizes.withColumn("node", F.col("root")))
    return add_roots(customers.select("customer_id"), "customer_id", components).select(
        "customer_id",
        F.col("root").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def _extract_match_keys(customers: DataFrame) -> DataFrame:
    email = ascii_lower(F.trim("email"))
    digits = F.regexp_replace("phone", "[^0-9]+", "")
    birth_date = F.col("date_of_birth").cast("string")
    match_keys = F.array(
        F.when(email != "", F.concat(F.lit("email "), email)),
        F.when(
            F.length(digits) >= MIN_PHONE_DIGITS,
            F.concat(birth_date, F.lit(" phone "), digits),
        ),
    )
    return customers.select(
        "customer_id", F.explode(match_keys).alias("trait")
    ).dropna()


def _build_match_edges(match_keys: DataFrame) -> DataFrame:
    """Connect accounts that share a match key, with one edge per account instead of one per pair.

    Match keys can be heavily skewed: a placeholder phone number may appear on millions of accounts.
    Each key is therefore salted into buckets. Accounts link to the lowest ID in their bucket, and
    only those IDs link to the lowest ID for the whole key.
    """
    salt = F.pmod(F.xxhash64("src"), F.lit(shuffle_partitions(match_keys.sparkSession)))
    accounts = match_keys.withColumnRenamed("customer_id", "src")
    bucket_edges = accounts.withColumn(
        "dst", F.min("src").over(Window.partitionBy("trait", salt))
    )
    bucket_roots = bucket_edges.where("src = dst")
    root_edges = bucket_roots.withColumn(
        "dst", F.min("src").over(Window.partitionBy("trait"))
    )
    return bucket_edges.unionByName(root_edges)
