"""Mix sources to target weights by pivotal rounding, in DataFrame functions only.

Every document of a source is wanted ``target / source size`` times, a whole number of copies
plus a fraction. The fractions are rounded by the pivotal method: two documents meet, one passes
probability mass to the other until one of them holds 0 or 1, and the other goes on. Documents
meet in small cells of one source and similar size; the one undecided document of each cell moves
to the next level, where up to ``fan_in`` cells meet, until one is left for each source. All
randomness comes from hashes of ids, so reruns and recomputed tasks agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.store import stored

WORDS = r"[^\x20\x09-\x0D]+"
#: Size classes: four for each doubling, up to 2**40 words.
CLASSES_PER_DOUBLING, CLASSES = 4, 161


def _uniform(*keys) -> Column:
    """A number in [0, 1) that depends on nothing but ``keys``."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 52)) / float(1 << 52)


def source_targets(sized: DataFrame, weights: tuple[float, ...], share: float,
                   most: float) -> DataFrame:
    """Target words for each source from rows (``source``, ``size``).

    Sources in code-point order, null last, take ``weights`` in turn and share ``share`` times all
    words. A target stops at ``most`` times its source's words; the excess goes to the others by
    weight. That is the level L with sum(min(L * weight, limit)) = total, found from running sums
    over the sources in the order in which they reach their limit. The windows run over one row a
    source.
    """
    per = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").cast("binary").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    per = per.withColumn("weight", F.get(turn, (F.row_number().over(order) - 1) % len(weights)))
    per = per.withColumn("limit", F.col("source_size") * float(most))
    everyone = Window.partitionBy()
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = (F.sum("weight").over(everyone)
                   - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    total = F.sum("source_size").over(everyone) * float(share)
    per = per.withColumn("level", (total - full) / open_weight)
    reached = F.col("level") * F.col("weight") <= F.col("limit")
    per = per.withColumn("level", F.max(F.when(reached, F.col("level"))).over(everyone))
    target = F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return per.select("source", "source_size", target.alias("target"))


def _meet(items: Column) -> Column:
    """Let the documents of one cell meet in turn: who got a copy, and who is still undecided."""
    undecided = "struct<id:bigint,p:double>"

    def step(state, item):
        old, p, q = state["left"], state["left"]["p"], item["p"]
        both, luck = p + q, _uniform(old["id"], item["id"], F.lit("meet"))
        one = both >= 1.0
        old_wins = F.when(one, luck * (2.0 - both) < 1.0 - q).otherwise(luck * both < p)
        winner, loser = (F.when(old_wins, old["id"]).otherwise(item["id"]),
                         F.when(old_wins, item["id"]).otherwise(old["id"]))
        left = F.when(one, F.struct(loser.alias("id"), (both - 1.0).alias("p"))).otherwise(
            F.struct(winner.alias("id"), both.alias("p")))
        got = F.when(one, F.concat(state["got"], F.array(winner))).otherwise(state["got"])
        return F.struct(left.cast(undecided).alias("left"), got.alias("got"))

    start = F.struct(F.get(items, F.lit(0)).cast(undecided).alias("left"),
                     F.array().cast("array<bigint>").alias("got"))
    return F.aggregate(F.slice(items, 2, F.size(items)), start, step)


def round_copies(units: DataFrame, fan_in: int = 64) -> DataFrame:
    """Ids (``id``) that get one copy, from rows (``id``, ``source``, ``size``, ``p``), 0 <= p < 1."""
    size_class = F.least(F.lit(CLASSES - 1), F.floor(
        F.log2(F.greatest(F.col("size"), F.lit(1)).cast("double")) * CLASSES_PER_DOUBLING))
    units = units.where("p > 0").withColumn("class", size_class)
    largest = (units.groupBy("source", "class").count().agg(F.max("count")).first()[0] or 0)
    width = max(1, math.ceil(largest / fan_in))
    level = units.select("source", "id", "p", (
        F.col("class") * width + F.pmod(F.xxhash64("id", F.lit("cell")), F.lit(width))
    ).cast("long").alias("cell"))
    chosen, span = [], CLASSES * width
    while True:
        items = F.sort_array(F.collect_list(F.struct("id", "p")))
        met = level.groupBy("source", "cell").agg(_meet(items).alias("met"))
        met = stored(met.select("source", "cell", "met.left", "met.got"), "mixing-level")
        chosen.append(met.select(F.explode("got").alias("id")))
        if span == 1:
            last = met.where(_uniform(F.col("left.id"), F.lit("last")) < F.col("left.p"))
            chosen.append(last.select(F.col("left.id").alias("id")))
            break
        level = met.select("source", "left.id", "left.p",
                           F.expr(f"cell div {fan_in}").alias("cell"))
        span = math.ceil(span / fan_in)
    out = chosen[0]
    for more in chosen[1:]:
        out = out.unionByName(more)
    return out


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
             most: float = 2.0) -> DataFrame:
    """How often the mix takes each document: one row for each distinct ``doc_id`` and source.

    Returns ``doc_id``, ``source``, ``size`` (words; null text: 0), ``source_size``, ``target``
    (words wanted from the source) and ``copies``. Copies differ by at most one within a source and
    never exceed ``most`` (a whole number). Rows that repeat an id in one source are one unit: all
    of them get the same number of copies. A null id is a unit like any other; a null source is a
    source of its own. An empty table gives an empty result.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    rows = stored(docs.select("doc_id", "source", size.alias("size")), "mixing-sizes")
    targets = stored(source_targets(rows, weights, share, most), "mixing-targets")
    units = (rows.groupBy("doc_id", "source").agg(F.max("size").alias("size"))
             .withColumn("id", F.xxhash64("doc_id", "source")))
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = (units.alias("u").join(targets.alias("t"),
                                   F.col("u.source").eqNullSafe(F.col("t.source")))
             .select("u.*", "source_size", "target", F.round(wanted, 9).alias("wanted")))
    units = units.withColumn("whole", F.floor("wanted"))
    extra = round_copies(units.select("id", "source", "size",
                                      (F.col("wanted") - F.col("whole")).alias("p")))
    extra = extra.select(F.col("id"), F.lit(1).alias("extra"))
    copies = F.col("whole") + F.coalesce("extra", F.lit(0))
    return units.join(extra, "id", "left").select(
        "doc_id", "source", "size", "source_size", "target", copies.cast("int").alias("copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every row repeated as often as :func:`plan_mix` says; columns of any name stay."""
    plan = plan_mix(docs, **options).where("copies > 0").select(
        F.col("doc_id").alias("mix_doc_id"), F.col("source").alias("mix_source"), "copies")
    same = (F.col("row.doc_id").eqNullSafe(F.col("mix_doc_id"))
            & F.col("row.source").eqNullSafe(F.col("mix_source")))
    repeated = docs.select(F.struct("*").alias("row")).join(plan, same).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select("row.*")
