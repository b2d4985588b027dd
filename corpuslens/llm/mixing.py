"""Mix sources to target weights by Pareto order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.llm.staging import stored

#: Steps of the rank in which words are summed before documents are looked at one by one.
STEPS = 1 << 16


def word_count(text: str) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], most_copies: int) -> DataFrame:
    """Add ``target`` to ``source, words``: each source's share of all words by weight.

    Sources take the weights in turn, in code point order with null last. No
    target exceeds ``most_copies`` times its source's words; the excess goes to
    the others by weight. This is one level for all: every source gets its limit
    or its weight times the level, whichever is less, and ranking the sources by
    limit per weight shows which ones reach their limit. There is one row per
    source here, whatever the number of documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn.cast("int")))
    limited = weighed.withColumn("limit", F.col("words") * F.lit(float(most_copies)))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("words").over(everywhere) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levels = limited.withColumn("level", level)
    reached = F.col("limit") <= F.col("weight") * F.col("level")
    final = F.min(F.when(~reached, F.struct(F.col("limit") / F.col("weight"), F.col("level")))).over(everywhere)["level"]
    return levels.withColumn("target", F.when(reached, F.col("limit")).otherwise(F.col("weight") * final)).select(
        "source", "words", "documents", "target"
    )


def _rank(seed: int) -> Column:
    """A document's random odds divided by its odds of inclusion.

    A source's share of words still to be taken gives the odds of a document of
    mean size; longer documents have odds as many times larger. Null for a
    document without words.
    """
    chance = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    share = F.col("rest") / F.col("words")
    inclusion = share / (1 - share) * F.col("size") * F.col("documents") / F.col("words")
    return F.when((F.col("size") > 0) & (F.col("rest") > 0), chance / (1 - chance) / inclusion)


def _step(rank: Column) -> Column:
    return F.floor(rank / (1 + rank) * STEPS)


def _comes_first() -> Column:
    """Whether a document ranks within its source's sample."""
    here = F.col("step") == F.col("last_step")
    return F.coalesce((F.col("step") < F.col("last_step")) | (here & (F.struct("rank", "doc_id") <= F.col("last"))), F.lit(False))


def _plan(sizes: DataFrame, weights: Sequence[float], most_copies: int, seed: int) -> DataFrame:
    """What each source gives: whole copies of all, and the rank up to which documents give one more."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("documents"))
    whole = F.coalesce(F.try_divide("target", "words"), F.lit(0.0)).cast("long")
    targets = stored(
        source_targets(sources, weights, most_copies)
        .withColumn("whole", whole)
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("words")),
        "mixture-targets",
    )
    ranked = (
        sizes.join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
        .drop("_s")
        .withColumn("rank", _rank(seed))
        .where("rank IS NOT NULL")
        .withColumn("step", _step(F.col("rank")))
    )
    so_far = Window.partitionBy("source").orderBy("step")
    steps = ranked.groupBy("source", "step").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    crossing = stored(
        steps.withColumn("upto", F.sum("words").over(so_far))
        .where("upto >= rest AND upto - words < rest")
        .select(F.col("source").alias("_s"), F.col("step").alias("last_step"), (F.col("rest") - F.col("upto") + F.col("words")).alias("room")),
        "mixture-steps",
    )
    last = ranked.join(crossing, F.col("source").eqNullSafe(F.col("_s")) & (F.col("step") == F.col("last_step")))
    in_order = Window.partitionBy("source").orderBy("rank", "doc_id")
    fitting = (
        last.groupBy("source", "rank", "doc_id").agg(F.sum("size").alias("size"), F.first("room").alias("room"))
        .withColumn("upto", F.sum("size").over(in_order))
        .where("upto <= room")
        .groupBy(F.col("source").alias("_s"))
        .agg(F.max(F.struct("rank", "doc_id")).alias("last"), F.max("upto").alias("filled"))
    )
    by_source = F.col("source").eqNullSafe(F.col("_s"))
    ends = targets.join(crossing, by_source, "left").drop("_s").join(fitting, by_source, "left").drop("_s")
    ends = stored(ends.withColumn("gap", F.col("room") - F.coalesce("filled", F.lit(0))).drop("room", "filled"), "mixture-ends")
    over = ranked.select("source", "doc_id", "size", "rank", "step").join(
        ends.select(F.col("source").alias("_s"), "last_step", "last", "gap"), by_source
    )
    closest = (
        over.where(~_comes_first() & (F.col("size") < 2 * F.col("gap")))
        .groupBy(F.col("source").alias("_s"))
        .agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")).alias("off"), "rank", "doc_id")).alias("best"))
        .select("_s", F.struct("best.rank", "best.doc_id").alias("extra"))
    )
    return stored(ends.join(closest, by_source, "left").drop("_s", "gap"), "mixture")


def assign_copies(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3, seed: int = 17
) -> DataFrame:
    """How often the mixture takes each document, so that sources reach their targets.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Each source's target is its
    weight's share of all words, at most ``most_copies`` times its own. As many
    whole copies as the target holds are certain for every document. For the
    rest, documents are ranked by random odds divided by inclusion odds (a
    Pareto sample), and those that come first give one more copy as long as they
    fit. One further document per source, of the size closest to it, fills the gap.

    Returns ``docs`` with a struct column ``_mix``: ``size``, ``source_size``,
    ``target`` and ``copies``. The draw depends on ids alone, so a rerun agrees;
    rows that share an id share its fate. Texts that are null or have no words
    take part in whole copies only. An empty table gives no rows.
    """
    sizes = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "document-sizes")
    plan = _plan(sizes, weights, most_copies, seed)
    names = ["source", "words", "documents", "target", "whole", "rest", "last_step", "last", "extra"]
    packed = plan.select(F.struct(*names).alias("_plan"))
    rows = docs.select(F.struct(*docs.columns).alias("_doc")).join(packed, F.col("_doc.source").eqNullSafe(F.col("_plan.source")))
    facts = rows.select(
        "_doc", F.col("_doc.doc_id").alias("doc_id"), word_count("_doc.text").alias("size"), *(F.col(f"_plan.{n}") for n in names)
    )
    ranked = facts.withColumn("rank", _rank(seed)).withColumn("step", _step(F.col("rank")))
    more = _comes_first() | F.coalesce(F.struct("rank", "doc_id") == F.col("extra"), F.lit(False))
    copies = (F.col("whole") + more.cast("long")).alias("copies")
    return ranked.select("_doc.*", F.struct("size", F.col("words").alias("source_size"), "target", copies).alias("_mix"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3, seed: int = 17) -> DataFrame:
    """The mixture itself: each document as often as ``assign_copies`` takes it, with all its columns."""
    taken = assign_copies(docs, weights, most_copies, seed)
    return taken.withColumn("_mix", F.explode(F.array_repeat(F.lit(1), F.col("_mix.copies").cast("int")))).select(*docs.columns)
