"""Pairs of similar texts, found without comparing every text with every other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def close_texts(texts: DataFrame, one_in: int = 5) -> DataFrame:
    """Pairs ``a`` < ``b`` of different ``text`` values with at most one edit for every ``one_in`` characters.

    An edit inserts, deletes or replaces one character, and the longer text's
    length counts.  One edit changes at most two pairs of neighbouring
    characters.  So if each text's pairs are sorted by how rare they are, two
    close texts share one of their first few, and only texts that do are
    compared.  Needs ``one_in`` to be 4 or more.
    """
    length = F.length("text")
    pair = F.transform(F.sequence(F.lit(1), length - 1), lambda at: F.substring(F.col("text"), at, F.lit(2)))
    # A pair that occurs again in a text counts as another one.
    before = lambda found, at: F.size(F.filter(F.slice(F.col("pairs"), F.lit(1), at), lambda other: other == found))
    numbered = F.transform("pairs", lambda found, at: F.struct(found.alias("pair"), before(found, at).alias("again")))
    # A text that is at most one edit in one_in away from another one can be shorter than it by as much.
    words = texts.select("text").distinct().where(length >= one_in - 1).select("text", pair.alias("pairs"))
    words = words.select("text", F.explode(numbered).alias("part"))
    rare = words.groupBy("part").agg(F.count("text").alias("texts"))
    order = Window.partitionBy("text").orderBy("texts", "part")
    first = words.join(rare, "part").withColumn("place", F.row_number().over(order))
    first = first.where(F.col("place") <= 2 * F.floor(length / (one_in - 1)) + 1)
    candidates = first.select("part", F.col("text").alias("a")).join(first.select("part", F.col("text").alias("b")), "part")
    longer = F.greatest(F.length("a"), F.length("b"))
    candidates = candidates.where((F.col("a") < F.col("b")) & (one_in * F.abs(F.length("a") - F.length("b")) <= longer))
    return candidates.select("a", "b").distinct().where(one_in * F.levenshtein("a", "b") <= longer)
