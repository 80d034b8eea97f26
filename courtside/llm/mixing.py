"""Mix the sources of a corpus to target weights.

Every document gets a fixed hash.  Sizes are summed by source and range of hashes; the
range in which a source's budget runs out is split again until it holds one document or
equal ones.
What lies below is taken, so nothing is sorted, and a larger budget takes the same
documents and more.  All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.chunks import read_corpus, stored

WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
HASH_BITS = 60
LEVEL_BITS = 10
# A source whose next document is too large is filled up with smaller ones, in this many steps.
FILLS = 4
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between spaces and ASCII control white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to (source, source_size): shares of the total size by weight.

    Sources in code point order, null last, take the weights in turn.  A target stops at
    ``max_repeats`` times the source's size; the excess is shared again by weight.
    """
    order = F.col("source").asc_nulls_last()
    # Row numbers without one global sort: places within range partitions, then their offsets.
    placed = stored(sizes.repartitionByRange(order).sortWithinPartitions(order)
                    .withColumn("place", F.monotonically_increasing_id()), "mix-sources")
    part = F.shiftright("place", 33)
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).select(
        "part", F.coalesce(before, F.lit(0)).alias("offset"))
    nth = F.pmod(F.col("offset") + F.col("place") % (1 << 33), F.lit(len(weights)))
    weighed = placed.withColumn("part", part).join(offsets, "part").select(
        "source", "source_size", F.element_at(F.array(*map(F.lit, weights)), (nth + 1).cast("int")).alias("weight"))
    most = max_repeats * F.col("source_size")
    total, weight = weighed.agg(F.sum("source_size"), F.sum("weight")).head()
    rate, last = (total or 0) / (weight or 1), None
    while rate != last:
        full = F.col("weight") * rate >= most
        capped, gone = weighed.where(full).agg(F.sum(most), F.sum("weight")).head()
        last, open_weight = rate, (weight or 0) - (gone or 0)
        rate = max(rate, (total - (capped or 0)) / open_weight) if open_weight > 0 else rate
    return weighed.withColumn("target", F.least(F.col("weight") * rate, most.cast("double"))).drop("weight")


def _left_out(cuts: Column) -> Column:
    """Whether a cut stopped at a document's hash: with its equals it was too large for the budget."""
    return F.exists(cuts, lambda c: F.col("hash") == c["below"])


def _taken(cuts: Column) -> Column:
    """Whether a document lies below one of its source's cuts and was not left out."""
    return F.exists(cuts, lambda c: (F.col("size") <= c["limit"]) & (F.col("hash") < c["below"])) & ~_left_out(cuts)


def _next_cut(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Search the next cut of every source; ``plan`` has source, reverse, budget and cuts so far."""
    open_docs = _with_plan(docs, plan).where(
        ~_taken(F.col("cuts")) & ~_left_out(F.col("cuts")) & (F.col("size") <= F.col("budget")) & (F.col("size") > 0)).select(
        "source", "size", "hash")
    # `low` is where the range still to split begins, `left` the budget from there on.
    state = plan.select("source", F.lit(0).cast("long").alias("low"), F.col("budget").alias("left"))
    rows = open_docs
    for shift in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        by_source = Window.partitionBy("source").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
        start = F.shiftleft(F.shiftright("hash", shift), shift).alias("start")
        sums = (rows.groupBy("source", start).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
                .withColumn("upto", F.sum("size").over(by_source)))
        ahead = state.withColumnsRenamed({"source": "of"})
        # The first range that goes over the budget; without one, everything is taken.
        over = (sums.join(ahead, sums["source"].eqNullSafe(ahead["of"])).where("upto > left")
                .groupBy("source").agg(F.min_by(F.struct("start", (F.col("left") - F.col("upto") + F.col("size")).alias("left"), "n"),
                                                "start").alias("r")).select(F.col("source").alias("of"), "r"))
        end = F.lit(1 << HASH_BITS)
        state = stored(state.join(over, state["source"].eqNullSafe(over["of"]), "left").select(
            "source", F.coalesce("r.start", F.when(F.col("low") == 0, end).otherwise(F.col("low"))).alias("low"),
            F.coalesce("r.left", "left").alias("left"), F.coalesce("r.n", F.lit(0)).alias("n")), "mix-cuts")
        if not state.agg(F.max("n") > 1).head()[0]:
            break
        inside = state.where("n > 1").select(F.col("source").alias("of"), "low")
        rows = open_docs.join(inside, open_docs["source"].eqNullSafe(inside["of"])).where(
            F.shiftright("hash", shift) == F.shiftright("low", shift)).select("source", "size", "hash")
        state = state.drop("n")
    found = state.select(F.col("source").alias("of"), "low")
    return plan.join(found, plan["source"].eqNullSafe(found["of"])).select(
        "source", F.concat("cuts", F.array(F.struct(F.col("budget").alias("limit"), F.col("low").alias("below")))).alias("cuts"))


def _measured(docs: DataFrame, id_col: str, source_col: str, size: Column | None, *kept: Column) -> DataFrame:
    """Id, source, size and hash of every document, with other columns in front.

    The text is part of the hash, so null and repeated ids spread as others do.
    """
    named = [F.col(id_col), *[F.col(c) for c in docs.columns if c == "text" != id_col]]
    return docs.select(
        *kept, F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        (word_count(F.col("text")) if size is None else F.coalesce(size, F.lit(0)).cast("long")).alias("size"),
        F.shiftrightunsigned(F.xxhash64(*named), 64 - HASH_BITS).alias("hash"))


def _plan(measured: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """What the mix takes of every source: whole repeats of all documents, and cuts for one more."""
    targets = stored(source_targets(measured.groupBy("source").agg(F.sum("size").alias("source_size")),
                                    weights, max_repeats), "mix-targets")
    # Whole repeats go to every document; what is left of the target is a budget for one more.
    # Where that is most of the source, the search is for what stays out, from the other end
    # of the hashes: small documents then fill the smaller part.
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    extra = F.col("target") - F.col("whole") * F.col("source_size")
    reverse = 2 * extra > F.col("source_size")
    plan = targets.withColumn("whole", whole).select(
        "source", "source_size", "target", "whole", reverse.alias("reverse"),
        F.when(reverse, F.col("source_size") - extra).otherwise(extra).alias("extra"),
        F.expr("cast(array() as array<struct<limit: double, below: bigint>>)").alias("cuts"))
    for _ in range(FILLS):
        used = _with_plan(measured, plan).where(_taken(F.col("cuts"))).groupBy("source").agg(F.sum("size").alias("used"))
        used = used.withColumnRenamed("source", "of")
        open_plan = plan.join(used, plan["source"].eqNullSafe(used["of"]), "left").select(
            "source", "reverse", (F.col("extra") - F.coalesce("used", F.lit(0))).alias("budget"), "cuts")
        cut = _next_cut(measured, stored(open_plan, "mix-budgets")).withColumnsRenamed({"source": "of", "cuts": "more"})
        plan = stored(plan.join(cut, plan["source"].eqNullSafe(cut["of"])).select(
            "source", "source_size", "target", "whole", "reverse", "extra", F.col("more").alias("cuts")), "mix-plan")
    return plan


def _copies() -> Column:
    return (F.col("whole") + (_taken(F.col("cuts")) != F.col("reverse")).cast("int")).cast("int")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                size: Column | None = None, weights: Sequence[float] = WEIGHTS,
                max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row (id, size, source_size, target, copies, taken) per row of ``docs``.

    ``copies`` says how often the mix repeats a document, ``taken`` is that times its size,
    and the sum of ``taken`` over a source comes near the source's ``target``.  ``size``
    defaults to the words of column text.  A null source is a source of its own; rows of
    a source that repeat id and text are taken or left together; an empty table gives an
    empty one.
    """
    measured = stored(_measured(docs, id_col, source_col, size), "mix-sizes")
    return _with_plan(measured, _plan(measured, weights, max_repeats)).withColumn("copies", _copies()).select(
        F.col("id").alias(id_col), "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                    size: Column | None = None, weights: Sequence[float] = WEIGHTS,
                    max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The rows of ``docs`` that the mix takes, with ``copies`` in place of any column of that name.

    Every document is judged by its source's cuts where it stands, so texts are not shuffled.
    """
    plan = _plan(stored(_measured(docs, id_col, source_col, size), "mix-sizes"), weights, max_repeats)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "copies"]).alias("row")
    return (_with_plan(_measured(docs, id_col, source_col, size, row), plan).withColumn("copies", _copies())
            .where("copies > 0").select("row.*", "copies"))


def _with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Documents with their source's plan, and hashes counted from the end it searches from."""
    plan = plan.withColumnRenamed("source", "of")
    flipped = F.when(F.col("reverse"), (1 << HASH_BITS) - 1 - F.col("hash")).otherwise(F.col("hash"))
    return docs.join(plan, docs["source"].eqNullSafe(plan["of"])).drop("of").withColumn("hash", flipped)


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    return mix_sources(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")
