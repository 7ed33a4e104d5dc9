"""Temperature mixing: bring the sources of a corpus to target weights, in a permuted order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.llm.shared import settled

BLOCKS = 4096
HALVINGS_A_JOB = 4
MOST_SENT = 100_000


def _fraction(*of: Column | str) -> Column:
    """A hash of the columns as an even spread over 0 to 1, 1 excluded."""
    return F.shiftrightunsigned(F.xxhash64(*of), 11) / F.lit(float(2**53))


def find_exponent(sources: DataFrame, target_entropy: float | None, max_passes: float | None) -> float:
    """The exponent from 0 to 1 whose weights, shares raised to it, meet the target.

    ``sources`` has ``share`` of each source. Lower exponents even the weights out. Meets
    an entropy (in nats) as nearly as exponents from 0 to 1 allow, or is the lowest
    that reads no source over ``max_passes`` times as often as the least read one.
    Bisects; each job tries the midpoints of several halvings at once.
    """
    if (target_entropy is None) == (max_passes is None):
        raise ValueError("give either target_entropy or max_passes")
    low, high = 0.0, 1.0
    steps = 2**HALVINGS_A_JOB
    for _ in range(40 // HALVINGS_A_JOB):
        tried = [low + (high - low) * i / steps for i in range(1, steps)]
        raised = [F.pow("share", F.lit(a)) for a in tried]
        if target_entropy is None:
            often = [F.pow("share", F.lit(a - 1)) for a in tried]
            measures = [F.max(x) / F.min(x) for x in often]
        else:
            measures = [
                F.log(F.sum(x)) - F.lit(a) * F.sum(x * F.log("share")) / F.sum(x) for a, x in zip(tried, raised, strict=True)
            ]
        target = max_passes if target_entropy is None else target_entropy
        # Both measures fall as the exponent rises.
        above = sum(m is not None and m > target for m in sources.agg(*measures).first())
        edges = [low, *tried, high]
        low, high = edges[above], edges[above + 1]
    return high


def mixing_plan(
    docs: DataFrame,
    target_entropy: float | None = None,
    max_passes: float | None = None,
    budget: float | None = None,
    tokens: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` with a column ``_mix``: the readings of each document as ``pass`` and ``position``.

    A source's weight is its share of all tokens raised to the exponent of
    :func:`find_exponent`; ``budget`` tokens are dealt out by weight. Without a budget, it
    is the least that reads every document. A source is read in passes, each a new
    permutation: whole passes, and one over the part that its budget still allows,
    never more. Ordered by ``position`` (0 to 1), every stretch of the mixture has the
    target weights. ``tokens`` defaults to the count of space-separated words. Null
    sources are one source, as are empty ones with them; a null or empty text counts as one
    token. Columns of ``docs`` may have any names but ``_mix``.
    """
    length = F.size(F.split(F.coalesce(F.col(text_col), F.lit("")), " ")) if tokens is None else tokens
    # The documents' own columns stay together in one, so that none clashes with those used here.
    marked = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("_row"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("_source"),
        F.xxhash64(F.col(id_col), F.col(text_col)).alias("_key"),
        F.greatest(length, F.lit(1)).cast("double").alias("tokens"),
    ).withColumn("_at", _fraction("_key", F.lit("last pass")))
    sizes = settled(marked.select("_source", "_at", "tokens"))
    blocks = settled(
        sizes.groupBy("_source", F.floor(F.col("_at") * BLOCKS).alias("block")).agg(F.sum("tokens").alias("tokens"))
    )
    sources = blocks.groupBy("_source").agg(F.sum("tokens").alias("all"))
    total = sources.agg(F.sum("all")).first()[0] or 0.0
    sources = settled(sources.withColumn("share", F.col("all") / total))
    exponent = find_exponent(sources, target_entropy, max_passes)
    raised, most, count = sources.agg(
        F.sum(F.pow("share", F.lit(exponent))), F.max(F.pow("share", F.lit(1 - exponent))), F.count("*")
    ).first()
    budget = budget if budget is not None else total * (raised or 0.0) * (most or 0.0)
    # Up to MOST_SENT sources, a few numbers each, are sent to all tasks, so that documents stay where they are.
    # With more, documents are shuffled by source, and Spark divides the large ones.
    sent = F.broadcast if count <= MOST_SENT else lambda few: few
    # Rounding must not turn whole passes into a hair less.
    passes = F.round(F.pow("share", F.lit(exponent)) / (raised or 1.0) * budget / F.col("all"), 9)
    sources = sources.withColumn("passes", passes).withColumn("whole", F.floor("passes"))
    sources = sources.withColumn("rest", (F.col("passes") - F.col("whole")) * F.col("all"))

    # The last pass takes what comes first in its permutation. Only the block in which the
    # budget ends is looked at document by document.
    upto = Window.partitionBy("_source").orderBy("block")
    ending = (
        blocks.withColumn("before", F.sum("tokens").over(upto) - F.col("tokens"))
        .join(sources.select("_source", "rest"), "_source")
        .filter("before <= rest and before + tokens > rest")
    )
    inside = sizes.withColumn("block", F.floor(F.col("_at") * BLOCKS)).withColumnRenamed("tokens", "size")
    inside = inside.join(sent(ending.drop("tokens")), ["_source", "block"])
    read = F.sum("size").over(Window.partitionBy("_source").orderBy("_at").rangeBetween(Window.unboundedPreceding, 0))
    cuts = (
        inside.withColumn("read", read + F.col("before"))
        .filter("read > rest")
        .groupBy("_source")
        .agg(F.min("_at").alias("cut"))
    )
    told = sources.join(cuts, "_source", "left").select("_source", "passes", "whole", F.coalesce("cut", F.lit(0.0)).alias("cut"))
    last = F.when(F.col("_at") < F.col("cut"), F.array(F.col("whole"))).otherwise(F.array().cast("array<bigint>"))
    full = F.when(F.col("whole") > 0, F.sequence(F.lit(0).cast("long"), F.col("whole") - 1)).otherwise(F.array().cast("array<bigint>"))
    within = lambda p: F.when(  # where in its pass a reading stands
        p < F.col("whole"), _fraction("_key", p)
    ).otherwise((F.col("passes") - F.col("whole")) * F.col("_at") / F.col("cut"))
    readings = F.transform(
        F.concat(full, last), lambda p: F.struct(p.alias("pass"), ((p + within(p)) / F.col("passes")).alias("position"))
    )
    return marked.join(sent(told), "_source").select("_row", readings.alias("_mix")).select("_row.*", "_mix")


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs``, each as often as :func:`mixing_plan` reads it, with their own columns."""
    return mixing_plan(docs, **settings).withColumn("_mix", F.explode("_mix")).select(*docs.columns)
