"""Mix sources to target weights by nested hash thresholds, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.textbytes import WORD
from ledgerline.session import materialize

LEVEL_BITS = 12
LEVELS = 3  # 36 bits of hash tell documents apart at the boundary


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Targets of sources (source, source_size): the total of all sizes shared by weight.

    No target exceeds ``most`` times its source's size; what is above is shared among the
    others by weight.  Sorted by the share at which each source fills up, the sources up to
    some point are full, and the first that is not fixes the share of all the rest.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    place = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place.cast("int")))
    weighed = weighed.withColumn("limit", most * F.col("source_size")).withColumn("full_at", F.col("limit") / F.col("weight"))
    by_share = Window.orderBy("full_at", F.col("source").isNull(), "source")
    before = by_share.rowsBetween(Window.unboundedPreceding, -1)
    after = by_share.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    shared = weighed.withColumn("share", left / F.sum("weight").over(after))
    share = F.min(F.when(F.col("share") < F.col("full_at"), F.struct("full_at", "share"))).over(everything)["share"]
    return shared.withColumn("target", F.coalesce(F.least(F.col("weight") * share, "limit"), "limit").cast("double")).select("source", "source_size", "target")


def _place(doc_id: Column, size: Column) -> Column:
    """A document's place from 0 to 2^36 - 1 among those of its source."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, size), 64 - LEVELS * LEVEL_BITS)


def _crossings(sized: DataFrame, cuts: DataFrame) -> DataFrame:
    """Per source, the place at which the running total of words passes ``rest``, and what is
    short of it there; no row for a source whose documents all fit.

    Counts documents from place ``start`` on, of at most ``rest`` words.  Totals by hash
    bucket show the bucket that crosses, and only that one is looked at again, more finely.
    """
    bits = LEVELS * LEVEL_BITS
    edges = cuts.select("of", F.lit(0).cast("long").alias("bucket"), "start", F.col("rest").alias("fits"), F.col("rest").alias("short"))
    for level in range(1, LEVELS + 1):
        shift = bits - level * LEVEL_BITS
        inside = F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("place", shift + LEVEL_BITS) == F.col("bucket"))
        fits = (F.col("place") >= F.col("start")) & (F.col("size") <= F.col("fits"))
        totals = (sized.join(edges, inside & fits).groupBy("of", F.shiftright("place", shift).alias("next"))
                  .agg(F.sum("size").alias("words"), *(F.first(c).alias(c) for c in ("start", "fits", "short"))))
        before = F.sum("words").over(Window.partitionBy("of").orderBy("next")) - F.col("words")
        crossing = totals.withColumn("short", F.col("short") - before).where("words > short").groupBy("of", "start", "fits").agg(F.min(F.struct("next", "short")).alias("edge"))
        edges = crossing.select("of", F.col("edge.next").alias("bucket"), "start", "fits", F.col("edge.short").alias("short"))
    return edges.select(F.col("of").alias("edge_of"), F.col("bucket").alias("cut"), "short")


def thresholds(sized: DataFrame, weights: tuple[int, ...], most: int, near: float = 0.005) -> DataFrame:
    """Per source of (source, size, place): of, source_size, target, whole and spans.

    A source is taken ``whole`` times, and its documents within one of the ``spans`` (from,
    to, fits) of places once more, if they have at most ``fits`` words.  The first span ends
    where the next document would pass the target; smaller documents behind it fill what is
    left, until the source is as ``near`` to its target as asked or nothing more fits.
    """
    end = 1 << LEVELS * LEVEL_BITS
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    whole = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0)) + 1e-9), F.lit(0)).cast("long")
    rest = F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))
    cuts = targets.withColumnRenamed("source", "of").withColumn("whole", whole).withColumn("rest", F.when(F.col("whole") < most, rest).otherwise(0.0))
    cuts = materialize(cuts.withColumn("start", F.lit(0).cast("long")).withColumn("spans", F.expr("cast(array() as array<struct<from: bigint, to: bigint, fits: double>>)")), "cuts")
    unfilled = (F.col("rest") >= 1) & (F.col("rest") > near * F.col("target")) & (F.col("start") < end)
    while not cuts.where(unfilled).isEmpty():
        found = _crossings(sized, cuts.where(unfilled))
        cut = F.coalesce("cut", F.lit(end))
        span = F.struct(F.col("start").alias("from"), cut.alias("to"), F.col("rest").alias("fits"))
        cuts = materialize(cuts.join(found, F.col("of").eqNullSafe(F.col("edge_of")), "left").select(
            "of", "source_size", "target", "whole", F.when(unfilled, F.coalesce("short", F.lit(0.0))).otherwise(F.col("rest")).alias("rest"),
            F.when(unfilled, cut + 1).otherwise(F.col("start")).alias("start"), F.when(unfilled, F.array_append("spans", span)).otherwise(F.col("spans")).alias("spans")), "cuts")
    return cuts.select("of", "source_size", "target", "whole", "spans")


COPIES = "whole + cast(exists(spans, s -> place >= s.from and place < s.to and size <= s.fits) as bigint)"


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How often each document enters a mix in which every source's words meet its target.

    Sources in code-point order, null last, take the weights in turn.  A source is taken whole
    as often as its target allows, and the rest comes from its documents below a threshold on
    the hash of their id, then from smaller ones behind it.  Thresholds are found from word
    totals by source and hash bucket; only the bucket that crosses the target is refined, so
    no documents are sorted.

    Returns one row per input row: doc_id, source, size (words; null texts have none),
    source_size, target, copies and taken (words times copies).  Null ids are allowed; rows
    that repeat an id and size are taken or left together.  Other columns are ignored.
    """
    sized = documents.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"))
    sized = materialize(sized.withColumn("place", _place(F.col("doc_id"), F.col("size"))), "sizes")
    mixed = sized.join(thresholds(sized, weights, most), F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", F.expr(COPIES))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def repeat_documents(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3,
                     id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The mix itself: each row as often as ``mix_sources`` takes it, with all its columns."""
    size = word_count(F.col(text_column))
    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"), F.col(source_column).alias("source"),
                            size.alias("size"), _place(F.col(id_column), size).alias("place"))
    cuts = thresholds(materialize(rows.select("source", "size", "place"), "sizes"), weights, most)
    taken = rows.join(cuts, F.col("source").eqNullSafe(F.col("of"))).select("row", F.explode(F.expr(f"array_repeat(1, cast({COPIES} as int))")))
    return taken.select("row.*")
