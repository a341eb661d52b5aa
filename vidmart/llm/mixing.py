"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words: its weight's share of all words, but
never more than ``max_copies`` times what it has; what a full source cannot
take is shared among the others by weight.  A source's documents are first
taken whole as often as the target allows (certain copies).  The remaining
words come from one more, partial pass: documents are ranked by their random
odds divided by the odds of their inclusion probability, and the lowest ranks are taken until
the target is reached.  One last document, the one whose size fits the
remaining gap best, closes it.

Each document has an inclusion probability of its own, which grows with its length: of what is
left out or not repeated, more are short texts.  The probabilities of a source are set so that the
expected number of words is the number wanted.

Only (id, source, size, rank) rows are shuffled.  Prefix sums run over bins of the
rank, more of them for larger sources, so no source is ever sorted as a whole, and the decision per document
follows from a few numbers per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from vidmart.llm.storage import written

WORD = r"[^\x20\x09-\x0D]+"
#: Rank bins of a source: at least so many, and one for so many documents.
BINS, BIN_ROWS = 1024, 10_000
#: Words at which a text is half way between the least and the most preferred.
HALF_PREFERRED = 500


def word_count(text: Column) -> Column:
    """Number of words, runs without ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def uniform_draw(key: Column, seed: int) -> Column:
    """A number in (0, 1) that depends on ``key`` and ``seed`` alone."""
    top_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 12).cast("double")
    return (top_bits + 0.5) / float(1 << 52)


def preference(size: Column) -> Column:
    """How much a document of this size is preferred, from 0 to 999; a whole number, so that sums are exact."""
    return F.floor(size * 1000 / (size + HALF_PREFERRED)).cast("long")


def inclusion(size: Column) -> Column:
    """A document's probability of one more copy, from its source's ``share`` and mean ``preferred``.

    It lies between share**2 and share * (2 - share); weighted by size, its mean is the share.
    """
    share = F.col("share")
    own = share + share * (1 - share) * (preference(size) - F.col("preferred")) / 1000
    return F.least(own, F.lit(1 - 1e-12))  # so that its odds stay finite


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_copies: int) -> DataFrame:
    """Per source: ``source_size`` and ``target``.

    ``sizes`` has one row per source.  With sources in the order in which they
    fill up, the common level (words per unit of weight) is what the full ones leave, divided by
    the weight of the rest; the first source that stays below its limit at
    that level fixes it for all.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    limited = weighted.withColumn("limit", F.col("source_size") * float(max_copies))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = limited.withColumn(
        "level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        / F.sum("weight").over(rest))
    open_level = F.when(F.col("limit") / F.col("weight") >= F.col("level"), F.col("level"))
    common = F.first(open_level, ignorenulls=True).over(everything)
    return levels.select("source", "source_size",
                         F.least("limit", F.coalesce(common * F.col("weight"), F.col("limit"))).alias("target"))


def ranked_sizes(docs: DataFrame, seed: int = 7) -> DataFrame:
    """doc_id, source, size and the uniform draw of every document."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       uniform_draw(F.col("doc_id"), seed).alias("draw"))


def source_quotas(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_copies: int = 3) -> DataFrame:
    """What decides each source's documents.

    Columns: source, source_size, target, ``certain`` (whole copies of every
    document), ``share`` (part of the source's words to take once more), ``preferred`` (mean preference of
    its words), ``cut`` (ranks below it are included) and ``last_id`` (the document that closes the gap, or null).
    """
    sums = written(sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents"),
        F.sum(F.col("size") * preference(F.col("size"))).alias("preferences")), "mix-sums")
    bins = F.greatest(F.lit(BINS), F.ceil(F.col("documents") / BIN_ROWS))
    described = sums.select(F.col("source").alias("d"), bins.alias("bins"), F.coalesce(
        F.col("preferences") / F.nullif("source_size", F.lit(0)), F.lit(0.0)).alias("preferred"))
    targets = source_targets(sums.select("source", "source_size"), weights, max_copies)
    targets = targets.join(described, targets.source.eqNullSafe(described.d)).drop("d")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plans = written(targets.withColumn("certain", F.floor(copies + 1e-9))
                    .withColumn("share", F.greatest(copies - F.col("certain"), F.lit(0.0)))
                    .withColumn("wanted", F.greatest(F.col("target") - F.col("certain") * F.col("source_size"),
                                                     F.lit(0.0))), "mix-targets")
    open_docs = with_rank(sized, plans).filter((F.col("size") > 0) & (F.col("share") > 0))
    binned = open_docs.withColumn("bin", F.least(F.floor(F.col("rank") * F.col("bins")), F.col("bins") - 1))

    running = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bins = (binned.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
            .withColumn("upto", F.sum("words").over(running)))
    crossing = (bins.filter((F.col("upto") > F.col("wanted")) & (F.col("upto") - F.col("words") <= F.col("wanted")))
                .select(F.col("source").alias("s"), F.col("bin").alias("b"),
                        (F.col("upto") - F.col("words")).alias("start")))
    inside = Window.partitionBy("source").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding,
                                                                                Window.currentRow)
    in_crossing = (binned.join(crossing, binned.source.eqNullSafe(crossing.s) & (binned.bin == crossing.b))
                   .withColumn("upto", F.col("start") + F.sum("size").over(inside)))
    cuts = (in_crossing.groupBy("source", "start")
            .agg(F.min(F.when(F.col("upto") > F.col("wanted"), F.col("rank"))).alias("cut"),
                 F.max(F.when(F.col("upto") <= F.col("wanted"), F.col("upto"))).alias("inner"))
            .select(F.col("source").alias("s"), "cut", F.coalesce("inner", "start").alias("reached")))
    cuts = written(cuts, "mix-cuts")

    gap = F.col("wanted") - F.col("reached")
    candidates = (open_docs.join(cuts, open_docs.source.eqNullSafe(cuts.s)).filter(F.col("rank") >= F.col("cut"))
                  .withColumn("miss", F.abs(F.col("size") - gap)).filter(F.col("miss") < gap))
    closing = (candidates.groupBy("source").agg(F.min(F.struct("miss", "rank", "doc_id")).alias("best"))
               .select(F.col("source").alias("c"), F.col("best.doc_id").alias("last_id")))
    return written(plans.join(cuts, plans.source.eqNullSafe(cuts.s), "left")
                   .join(closing, plans.source.eqNullSafe(closing.c), "left")
                   .select("source", "source_size", "target", "certain", "share", "preferred",
                           F.coalesce("cut", F.lit(2.0)).alias("cut"), "last_id"), "mix-quotas")


def with_rank(docs: DataFrame, quotas: DataFrame) -> DataFrame:
    """Add the source's quota columns and ``rank``: the odds ratio folded into (0, 1)."""
    quotas = quotas.withColumnRenamed("source", "quota_source")
    joined = docs.join(quotas, docs.source.eqNullSafe(quotas.quota_source), "left").drop("quota_source")
    draw_odds = F.col("draw") / (1 - F.col("draw"))
    chance = F.when(F.col("share") > 0, inclusion(F.col("size")))
    odds = chance / (1 - chance)
    return joined.withColumn("rank", draw_odds / odds / (1 + draw_odds / odds))


def copies_taken(ranked: DataFrame) -> Column:
    extra = (F.col("share") > 0) & ((F.col("rank") < F.col("cut")) | F.col("doc_id").eqNullSafe(F.col("last_id"))
                                        & F.col("last_id").isNotNull())
    return (F.col("certain") + F.coalesce(extra, F.lit(False)).cast("long")).cast("long")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_copies: int = 3,
                seed: int = 7) -> DataFrame:
    """Per document: doc_id, source, size, source_size, target, copies and ``taken`` (size times copies).

    ``docs`` needs doc_id, source and text; other columns are ignored.  A null
    text has size 0 and is never counted; null is a source of its own and comes
    last; an empty table gives no rows.  Repeated rows count one by one.  The same input always gives
    the same mix.
    """
    sized = written(ranked_sizes(docs, seed), "mix-sizes")
    ranked = with_rank(sized, source_quotas(sized, weights, max_copies))
    return (ranked.withColumn("copies", copies_taken(ranked))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_copies: int = 3,
                    seed: int = 7) -> DataFrame:
    """The documents themselves, each as often as the mix takes it, with all their columns.

    Documents without words have no part in the mix and are left out.
    """
    quotas = source_quotas(written(ranked_sizes(docs, seed), "mix-sizes"), weights, max_copies)
    keyed = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "source",
                        uniform_draw(F.col("doc_id"), seed).alias("draw"),
                        word_count(F.col("text")).alias("size"))
    ranked = with_rank(keyed.filter("size > 0"), quotas)
    repeated = ranked.withColumn("copies", copies_taken(ranked)).filter("copies > 0")
    return (repeated.select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("document.*"))
