"""Items that the same users bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.topk import top_n


def pair_counts(baskets: DataFrame, item: str) -> DataFrame:
    """(item, other, buyers) for every two items with a user in common, from distinct (user, item); each pair stands both ways."""
    pairs = baskets.withColumnRenamed(item, "low").join(baskets.withColumnRenamed(item, "high"), "user").where("low < high")
    counts = pairs.groupBy("low", "high").agg(F.count("*").alias("buyers"))
    both = F.explode(F.array(F.struct(F.col("low").alias(item), F.col("high").alias("other")), F.struct(F.col("high").alias(item), F.col("low").alias("other"))))
    return counts.select(both.alias("pair"), "buyers").select("pair.*", "buyers")


def bought_with(purchases: DataFrame, user: str, item: str, n: int = 3, many: int = 1000) -> DataFrame:
    """(item, rank, other, buyers): the ``n`` other items that most of an item's buyers bought too, ties by item.

    Only users with at most ``many`` items have all pairs of their items listed.
    The other users, at most one for every ``many`` purchases, would give the
    square of their items. Items bought by the same of them form a class
    instead: a class has the same best partners for all its items, and of each
    other class only the first few items can be among them.
    """
    baskets = purchases.select(F.col(user).alias("user"), item).distinct()
    busy = baskets.groupBy("user").count().where(F.col("count") > many).select("user")
    crowds = baskets.join(busy, "user", "left_semi").groupBy(item).agg(F.array_sort(F.collect_list("user")).alias("crowd"))
    shared = F.size(F.coalesce(F.array_intersect("crowd", "other_crowd"), F.array()))  # users above many with both items
    listed = (pair_counts(baskets.join(busy, "user", "left_anti"), item).join(crowds, item, "left")
              .join(crowds.select(F.col(item).alias("other"), F.col("crowd").alias("other_crowd")), "other", "left")
              .select(item, "other", (F.col("buyers") + shared).alias("buyers")))

    # One more than n, as an item can be among the best of its own class.
    first = crowds.withColumn("k", F.row_number().over(Window.partitionBy("crowd").orderBy(item))).where(F.col("k") <= n + 1)
    classes = first.groupBy("crowd").agg(F.min(item).alias("class"), F.collect_list(item).alias("items"))
    members = classes.select("class", F.explode("crowd").alias("user"))
    alike = members.join(members.withColumnRenamed("class", "near"), "user").groupBy("class", "near").agg(F.count("*").alias("buyers"))
    partners = alike.join(classes.select(F.col("class").alias("near"), F.explode("items").alias("other")), "near")
    best = top_n(partners, "class", "buyers", "other", n + 1).select("class", "other", "buyers")
    unlisted = crowds.join(classes.select("crowd", "class"), "crowd").join(best, "class").where(F.col(item) != F.col("other"))

    counts = listed.unionByName(unlisted.select(item, "other", "buyers")).groupBy(item, "other").agg(F.max("buyers").alias("buyers"))
    return top_n(counts, item, "buyers", "other", n).select(item, "rank", "other", "buyers")
