"""Mix sources to target weights by copying or leaving out whole documents.

Each source gets a target number of words. A document's expected number of
copies is its source's target over the source's size; the whole part is taken
for certain, and the fraction is settled by pivotal rounding. Two documents of a
source trade probability, weighed by their words, until one of them is certain
to be taken or left. The sum of expected words stays the same, each document
keeps its chance, and the undecided one goes on to the next pair. Groups of
documents do this side by side; what each group leaves undecided meets in a
group of the next level, so that a source misses its target by less than one
document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepath.llm.shared import stored
from carepath.llm.words import words

GROUP = 128


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Weights are dealt to the sources in code-point order, null last, and repeat.
    The targets share ``share`` times the total size by weight; none exceeds
    ``most`` times its source, and what it can't take goes to the others by
    weight. All targets below their limit are then one level times their weight.
    The windows run over one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    dealt = sizes.withColumn("w", F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod(place, F.lit(len(weights))) + 1)) \
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_limit = Window.orderBy(F.col("limit") / F.col("w"), F.asc_nulls_last("source"))
    below = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    wanted = F.least(F.lit(float(share)), F.lit(float(most))) * F.sum("source_size").over(everything)
    level = (wanted - F.coalesce(F.sum("limit").over(below), F.lit(0.0))) / F.sum("w").over(rest)
    return dealt.withColumn("level", level).withColumn("level", F.max("level").over(everything)).select(
        "source", "source_size", F.least("limit", F.col("level") * F.col("w")).alias("target"))


def part_number(order: Column, parts: int) -> Column:
    """Which of so many even parts of the range of hashes a hash lies in, for up to 2^40 parts."""
    return F.floor(F.pmod(order, F.lit(1 << 40)) / F.lit(float(1 << 40)) * F.lit(float(parts)))


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _trade(state: Column, b: Column, seed: int) -> Column:
    """One pivotal step between the undecided document and the next one.

    A document's ``due`` is its words times its chance. Either ``a`` gains and
    ``b`` loses or the reverse, each as far as one of them allows, with the odds
    that keep both chances on average.
    """
    a = state["rest"]
    gain = F.least(a["size"] - a["due"], b["due"])
    lose = F.least(a["due"], b["size"] - b["due"])
    luck = F.pmod(F.xxhash64(F.lit(seed), a["order"], b["order"]), F.lit(1 << 30)) / float(1 << 30)
    moves = F.struct(gain.alias("gain"), lose.alias("lose"), (luck * (gain + lose) < lose).alias("up"))

    def settle(m: Column) -> Column:
        a_settled = F.when(m["up"], a["size"] - a["due"] <= b["due"]).otherwise(a["due"] <= b["size"] - b["due"])
        by = F.when(m["up"], m["gain"]).otherwise(-m["lose"])
        settled = F.when(a_settled, a).otherwise(b).withField("taken", m["up"] == a_settled)
        rest = F.when(a_settled, b.withField("due", b["due"] - by)).otherwise(a.withField("due", a["due"] + by))
        return F.struct(rest.alias("rest"), F.concat(state["settled"], F.array(settled)).alias("settled"))

    return _let(moves, settle)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: list[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 11) -> DataFrame:
    """How often the mix takes each document: id, ``size`` in words, ``source_size``, ``target``, ``copies``, ``taken``.

    ``taken`` is copies times size. No document is taken more than ``most``
    times, rounded up. A null source is a source of its own; null and blank texts
    have size 0 and are never taken. Reruns give the same mix. Rows repeating an
    id are documents of their own. An empty table gives no rows.
    """
    sized = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.size(words(text_col)).cast("long").alias("size")))
    targets = stored(source_targets(sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_n")).select("source", "source_size"), list(weights), share, most))
    rate = F.when(F.col("source_size") > 0, F.least(F.lit(float(most)), F.col("target") / F.col("source_size"))).otherwise(0.0)
    known = targets.withColumnRenamed("source", "s")
    rated = sized.join(known, F.col("source").eqNullSafe(F.col("s"))).drop("s").withColumn("rate", rate) \
        .withColumn("whole", F.when(F.col("size") > 0, F.floor("rate")).otherwise(0)).withColumn("due", (F.col("rate") - F.floor("rate")) * F.col("size"))
    columns = ["source", "source_size", "target", "whole"]
    result = [rated.where("due <= 0").select("id", "size", *columns, F.lit(False).alias("taken"))]

    counts = rated.where("due > 0").groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    most_rows = counts.agg(F.max("n")).first()[0] or 0
    item = F.struct(F.xxhash64(F.lit(seed), "id", "size").alias("order"), "id", F.col("size").cast("double").alias("size"), "due")
    # Every level cuts the range of hashes into fewer parts, so the groups of one level fill those of the next.
    parts = max(1, -(-most_rows // GROUP))
    level = rated.where("due > 0").select(*columns, item.alias("item"))
    while True:
        part = part_number(F.col("item.order"), parts)
        first = F.array_sort(F.collect_list("item"))
        grouped = level.groupBy(*columns, part.alias("part")).agg(first.alias("items"))
        none = F.array().cast(f"array<struct<order:bigint,id:{docs.schema[id_col].dataType.simpleString()},size:double,due:double,taken:boolean>>")
        state = F.aggregate(
            F.expr("slice(items, 2, size(items))"), F.struct(F.col("items")[0].alias("rest"), none.alias("settled")),
            lambda s, b: _trade(s, b, seed))
        settled = stored(grouped.select(*columns, state.alias("state")))
        result.append(settled.select(*columns, F.explode("state.settled").alias("d")).select(
            "d.id", F.col("d.size").cast("long").alias("size"), *columns, "d.taken"))
        level = settled.select(*columns, F.col("state.rest").alias("item"))
        if parts == 1:
            break
        parts = max(1, -(-parts // GROUP))
    luck = F.pmod(F.xxhash64(F.lit(seed + 1), "item.order"), F.lit(1 << 30)) / float(1 << 30)
    result.append(level.select("item.id", F.col("item.size").cast("long").alias("size"), *columns,
                               (luck * F.col("item.size") < F.col("item.due")).alias("taken")))
    out = result[0]
    for more in result[1:]:
        out = out.unionByName(more)
    copies = F.col("whole") + F.col("taken").cast("long")
    return out.select(F.col("id").alias(id_col), "size", F.col("source").alias(source_col), "source_size", "target",
                      copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents of the mix, each as many times as it is taken. Rows repeating an id are taken equally often."""
    taken = mix_sources(docs, id_col, **options).where("copies > 0").groupBy(F.col(id_col).alias("_id")).agg(
        F.max("copies").cast("int").alias("_copies"))
    return docs.join(taken, docs[id_col].eqNullSafe(F.col("_id"))).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*(docs[c] for c in docs.columns))
