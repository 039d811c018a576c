"""Connected groups of ids in tables of links too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.session import checkpointed


def connected_groups(links: DataFrame) -> DataFrame:
    """``id`` and ``group``, the smallest id it is linked to over any number of ``links`` (a, b).

    Every id hooks onto its smallest neighbour, hooked ids merge, and the
    links between what is left go on to the next pass, until none are left.
    At least half of the linked ids disappear in each pass.  Ids without
    links have no row.
    """
    passes = []
    links = links.where("a <> b").select("a", "b").transform(checkpointed)
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = both.groupBy("a").agg(F.min("b").alias("low"))
        hooks = hooks.select(F.col("a").alias("id"), F.least("a", "low").alias("up"))
        # Follow the hook of the hook: most chains are that short.
        above = hooks.select(F.col("id").alias("up"), F.col("up").alias("top"))
        hooks = hooks.join(above, "up").select("id", F.col("top").alias("up")).transform(checkpointed)
        passes.append(hooks)
        left = links.join(hooks.select(F.col("id").alias("a"), F.col("up").alias("x")), "a")
        left = left.join(hooks.select(F.col("id").alias("b"), F.col("up").alias("y")), "b")
        # A hooked id that isn't at the top of its chain stays linked to what is above it.
        inner = hooks.join(hooks.select(F.col("id").alias("up"), F.col("up").alias("top")), "up").where("up <> top")
        links = (
            left.where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .unionByName(inner.select(F.col("top").alias("a"), F.col("up").alias("b")))
            .distinct()
            .transform(checkpointed)
        )
    if not passes:
        return links.select(F.col("a").alias("id"), F.col("b").alias("group"))
    groups = passes.pop().withColumnRenamed("up", "group")
    while passes:
        hooks = passes.pop()
        later = groups.select(F.col("id").alias("up"), "group")
        groups = hooks.join(later, "up", "left").select("id", F.coalesce("group", "up").alias("group"))
    return groups
