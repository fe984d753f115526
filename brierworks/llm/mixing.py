"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the expected number of its copies in the mix. Among all
rates that give each source its target number of words, the balanced ones stay closest
to 1 in relative entropy (each word counting alike); they are exponentials of one dual
value per source. Newton iterations on the convex dual find those values from sums over
cells of documents with equal source and size. The rates are then rounded to whole
copies: many selections of the documents that are rounded up are compared, and each source
takes the one that comes nearest to its target. No document exceeds the largest rate. Only
built-in functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brierworks.llm.text_columns import count_words
from brierworks.session import materialize, release

# Documents of one source and size are numbered in this many parts, so that a cell with
# a third of all documents does not meet in one task.
PARTS = 4096
# Selections that are compared for the smallest deviation from a source's target. Sources
# with fewer sizes than SMALL compare more, as each document weighs more in them.
SELECTIONS = 64
SMALL = 16384


def target_words(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """``(source, source_size, target)`` from ``sizes (source, size)``.

    Sources in code point order, null last, get the ``weights`` in turn and share the
    words of all documents by weight. A target stops at ``most`` times the source's own
    words; what is left over is shared by weight among the others until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # The remaining windows run over one row per source.
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    by_room = Window.orderBy(most * F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    behind = by_room.rowsBetween(0, Window.unboundedFollowing)
    # The share per weight if all sources with less room are at their limit; it grows
    # until the first source that stays below its limit, so the largest one holds.
    share = ((F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
             / F.sum("weight").over(behind))
    return (weighed.withColumn("share", share).withColumn("share", F.max("share").over(everything))
            .select("source", "source_size",
                    F.least(most * F.col("source_size"), F.col("share") * F.col("weight")).alias("target")))


def balanced_rates(cells: DataFrame, targets: DataFrame, most: int = 3, tolerance: float = 1e-9,
                   iterations: int = 60) -> DataFrame:
    """``targets`` with the balanced ``rate`` of each source's documents.

    ``cells (source, size, documents)`` are the documents by source and size. Each
    iteration sums the tilted words of every source and takes one Newton step.
    """
    duals = materialize(targets.where("target > 0").withColumn("dual", F.lit(0.0)), "duals")
    own = F.col("cell_source").eqNullSafe(F.col("source"))
    words = cells.select(F.col("source").alias("cell_source"), "size", "documents")
    for _ in range(iterations):
        tilted = F.sum(F.col("size") * F.col("documents") * F.exp("dual"))
        stepped = materialize(
            duals.join(words, own).groupBy("source", "source_size", "target", "dual").agg(tilted.alias("tilted"))
            .withColumn("error", F.abs(F.col("tilted") / F.col("target") - 1))
            .withColumn("dual", F.col("dual") - (F.col("tilted") - F.col("target")) / F.col("tilted")), "duals")
        release(duals)
        duals = stepped
        if (stepped.agg(F.max("error")).first()[0] or 0) < tolerance:
            break
    return duals.select("source", "source_size", "target", F.least(F.exp("dual"), F.lit(float(most))).alias("rate"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` (words of the source in
    the mix), ``copies`` and ``taken`` (words the mix takes from the document).

    Needs ``doc_id``, ``source`` and either ``text`` or ``size``. Texts without words
    and null texts have size 0 and no copies. A null source is a source of its own.
    Equal input gives equal copies, whatever the partitioning.
    """
    docs = docs.drop("source_size", "target", "copies", "taken")
    if "size" not in docs.columns or "text" in docs.columns:
        docs = docs.withColumn("size", count_words(F.col("text")))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    cells = materialize(docs.groupBy("source", "size", part.alias("part")).agg(F.count("*").alias("documents")), "cells")
    by_size = cells.groupBy("source", "size").agg(F.sum("documents").alias("documents"))
    targets = target_words(by_size.select("source", (F.col("size") * F.col("documents")).alias("size")), weights, most)
    rates = balanced_rates(by_size, materialize(targets, "targets"), most)
    places = _places(cells, by_size, rates)
    same = Window.partitionBy("source", "size", part).orderBy(F.xxhash64("doc_id", "size"), "doc_id")
    placed = docs.withColumn("__part", part).withColumn("__nth", F.row_number().over(same) - 1).join(
        places, F.col("source").eqNullSafe(F.col("place_source")) & (F.col("size") == F.col("place_size"))
        & (F.col("__part") == F.col("place_part")), "left")
    copies = F.coalesce(F.floor("rate") + _selected(F.col("before") + F.col("__nth"), F.lit(1)), F.lit(0))
    return placed.select(
        *[F.col(f"`{c}`") for c in docs.columns], F.coalesce("source_size", F.lit(0)).cast("bigint").alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"), copies.cast("bigint").alias("copies"),
        (copies * F.col("size")).cast("bigint").alias("taken"))


def _selected(before: Column, count: Column) -> Column:
    """How many of ``count`` documents after the first ``before`` get one copy more than
    the whole part of their rate: one in every ``1 / fraction`` documents."""
    fraction = F.col("rate") - F.floor("rate")
    # Each selection starts elsewhere in each size.
    start = F.pmod(F.xxhash64("size", "selection"), F.lit(1 << 20)) / (1 << 20)
    return F.floor((before + count) * fraction + start) - F.floor(before * fraction + start)


def _places(cells: DataFrame, by_size: DataFrame, rates: DataFrame) -> DataFrame:
    """For each cell part: the rate, and how many documents of the source come before."""
    earlier = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    sizes = by_size.withColumn("before", F.coalesce(F.sum("documents").over(earlier), F.lit(0))).select(
        F.col("source").alias("size_source"), "size", "documents", "before")
    rated = materialize(sizes.join(rates, F.col("size_source").eqNullSafe(F.col("source"))).drop("size_source"), "rated")
    selections = rated.groupBy("source").agg((SELECTIONS + F.floor(SMALL / F.count("*"))).alias("selections"))
    starts = (rated.join(selections.withColumnRenamed("source", "own_source"),
                         F.col("source").eqNullSafe(F.col("own_source")))
              .withColumn("selection", F.explode(F.sequence(F.lit(1), F.col("selections"))))
              .groupBy("source", "target", "selection")
              .agg(F.sum(F.col("size") * (F.col("documents") * F.floor("rate")
                                          + _selected(F.col("before"), F.col("documents")))).alias("words"))
              .groupBy("source").agg(F.min_by("selection", F.struct(F.abs(F.col("words") - F.col("target")), "selection"))
                                     .alias("selection")))
    chosen = rated.join(starts.withColumnRenamed("source", "start_source"),
                        F.col("source").eqNullSafe(F.col("start_source"))).drop("start_source", "documents")
    earlier_parts = (Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = cells.withColumn("before_part", F.coalesce(F.sum("documents").over(earlier_parts), F.lit(0))).select(
        F.col("source").alias("place_source"), F.col("size").alias("place_size"), F.col("part").alias("place_part"),
        "before_part")
    return parts.join(chosen, F.col("place_source").eqNullSafe(F.col("source")) & (F.col("place_size") == F.col("size"))
                      ).select("place_source", "place_size", "place_part", "source_size", "target", "rate", "selection",
                               (F.col("before") + F.col("before_part")).alias("before"))
