"""Spelling variants of names: a similarity join on character pairs, checked by edit distance.

Two texts that ``n`` edits turn into each other share one of their rarest ``2 * n + 1``
character pairs, as an edit changes two pairs at most.  So each text is filed under that
many of its pairs only, rarest first, and meets the texts filed under the same ones.
Digits must agree, which keeps sizes and model numbers apart and the groups small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichkit.functions.codes import digits_only
from enrichkit.functions.text import without_accents
from enrichkit.operators.components import component_labels
from enrichkit.session import stored

#: One edit is allowed for this many characters of the longer text.
CHARACTERS_PER_EDIT = 5


def _edits(length: Column) -> Column:
    return F.floor(length / CHARACTERS_PER_EDIT).cast("int")


def variant_pairs(texts: DataFrame) -> DataFrame:
    """All pairs ``a`` < ``b`` of distinct texts with equal digits and few enough edits between them.

    ``texts`` has the column ``text``, each value once.
    """
    places = F.sequence(F.lit(1), F.greatest(F.length("text") - 1, F.lit(1)))
    pairs = stored(texts.select("text", F.explode(F.transform(places, lambda i: F.substring("text", i, F.lit(2)))).alias("pair")), "character-pairs")
    ranked = pairs.join(pairs.groupBy("pair").agg(F.count("*").alias("uses")), "pair")
    # The longest partner of a text of n characters has n * 5 / 4, and so allows n / 4 edits.
    kept = 2 * F.floor(F.length("text") / (CHARACTERS_PER_EDIT - 1)).cast("int") + 1
    rarest = ranked.groupBy("text").agg(F.array_sort(F.collect_list(F.struct("uses", "pair"))).alias("pairs")).select("text", F.slice("pairs", F.lit(1), kept).alias("pairs"))
    filed = stored(rarest.select("text", digits_only("text").alias("digits"), F.explode(F.array_distinct("pairs")).alias("pair")), "filed-names")

    one, other = filed.withColumnRenamed("text", "a"), filed.withColumnRenamed("text", "b")
    longer = F.greatest(F.length("a"), F.length("b"))
    near = (F.col("a") < F.col("b")) & (F.abs(F.length("a") - F.length("b")) <= _edits(longer))
    met = one.join(other, ["digits", "pair"]).where(near).select("a", "b").distinct()
    return met.where(F.levenshtein("a", "b") <= _edits(longer))


def canonical_names(names: DataFrame) -> DataFrame:
    """Each name with the one of its group that most documents have; of equals, the first in binary order.

    ``names`` has ``name``, each once, and ``documents``.  Accents and the width of white space
    don't count as edits.  Variants of variants belong to one group.
    """
    plain = F.regexp_replace(without_accents("name"), r"(?U)\s+", " ")
    names = stored(names.select("name", "documents", plain.alias("text")), "product-names")
    labels = component_labels(variant_pairs(names.select("text").distinct())).withColumnRenamed("node", "text")
    grouped = stored(names.join(labels, "text", "left").select("name", "documents", F.coalesce("label", "text").alias("label")), "name-groups")
    first = F.min(F.struct(-F.col("documents"), "name"))["name"]
    groups = grouped.groupBy("label").agg(first.alias("canonical"), F.count("*").alias("group_names"))
    return grouped.join(groups, "label").select("name", "documents", "canonical", "group_names")
