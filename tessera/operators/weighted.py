"""Weighted links ``(src BIGINT, dst BIGINT, weight BIGINT)``: cheapest routes, spanning forests and bridges."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tessera.operators.joins import fits_broadcast
from tessera.operators.ranges import SLICE, in_slices, with_carry
from tessera.session import RoundKeeper, cut_lineage


def is_usable_link() -> Column:
    """True for links with a weight of zero or more."""
    return F.coalesce(F.col("weight") >= 0, F.lit(False))


# -- cheapest routes ------------------------------------------------------------------


def cheapest_routes(links: DataFrame, hubs: list[int], bucket: int | None = None) -> DataFrame:
    """``(vid, distance, hub)`` of every vertex with a way along the links to one of ``hubs``.

    ``distance`` is the lowest total weight, and ``hub`` the hub reached at
    that cost, the smallest id on a tie.  Hubs without any link give no row.
    Negative weights are refused.

    Distances grow outwards from the hubs in buckets ``bucket`` wide: a vertex
    passes its distance on only once no pending one is a whole bucket lower, so
    few vertices pass on a distance that is still to fall.  Narrow buckets
    need more rounds, wide ones repeat more work; the default is sixteen mean
    weights.
    """
    spark = links.sparkSession
    lowest, mean = links.agg(F.min("weight"), F.avg("weight")).first()
    if lowest is not None and lowest < 0:
        raise ValueError("negative weights have no cheapest route")
    width = bucket or max(1, int(16 * (mean or 0)))
    back = cut_lineage(links.where("src <> dst").groupBy("dst", "src").agg(F.min("weight").alias("weight")))
    ends = links.select(F.explode(F.array("src", "dst")).alias("vid"))
    best = F.struct(F.lit(0).cast("bigint").alias("distance"), F.col("vid").alias("hub"))
    keeper = RoundKeeper()
    state = keeper.keep(ends.where(F.col("vid").isin([int(h) for h in hubs])).distinct()
                        .select("vid", best.alias("best"), F.lit(True).alias("pending")))
    while True:
        pending = state.where("pending")
        nearest, senders = pending.agg(F.min("best.distance"), F.count(F.lit(1))).first()
        if not senders:
            return state.select("vid", "best.distance", "best.hub")
        sends = F.col("pending") & (F.col("best.distance") < nearest + width)
        sending = state.where(sends).select(F.col("vid").alias("dst"), "best")
        if fits_broadcast(sending, senders):
            sending = F.broadcast(sending)
        longer = F.struct((F.col("best.distance") + F.col("weight")).alias("distance"), F.col("best.hub").alias("hub"))
        offers = back.join(sending, "dst").select(F.col("src").alias("vid"), longer.alias("best"))
        held = state.select("vid", "best", F.col("best").alias("own"), (F.col("pending") & ~sends).alias("waits"))
        merged = (held.unionByName(offers, allowMissingColumns=True).groupBy("vid")
                  .agg(F.min("best").alias("best"), F.min("own").alias("own"), F.max("waits").alias("waits")))
        improved = F.col("own").isNull() | (F.col("best") < F.col("own"))
        state = keeper.keep(merged.select("vid", "best", (F.coalesce("waits", F.lit(False)) | improved).alias("pending")))


# -- spanning forests -----------------------------------------------------------------


@dataclass
class SpanningForest:
    """``links`` ``(a, b, weight)`` with ``a < b``, and per linked vertex ``groups`` ``(vid, label)``.

    ``label`` is the id of some vertex of the group, the same for all of it.
    """

    links: DataFrame
    groups: DataFrame


def _roots(picks: DataFrame) -> DataFrame:
    """``(part, root)`` for parts that each point to another; only pairs point to each other.

    The smaller part of such a pair becomes the root of all that lead to it.
    Every step doubles how far a part sees.
    """
    back = picks.select(F.col("part").alias("to"), F.col("to").alias("onwards"))
    is_root = (F.col("onwards") == F.col("part")) & (F.col("part") < F.col("to"))
    keeper = RoundKeeper()
    state = keeper.keep(picks.join(back, "to").select("part", F.when(is_root, F.col("part")).otherwise(F.col("to")).alias("root"),
                                                      F.lit(True).alias("moved")))
    while not state.where("moved").isEmpty():
        ahead = state.select(F.col("part").alias("root"), F.col("root").alias("further"))
        state = keeper.keep(state.join(ahead, "root").select("part", F.col("further").alias("root"),
                                                             (F.col("further") != F.col("root")).alias("moved")))
    return state.select("part", "root")


def spanning_forest(links: DataFrame) -> SpanningForest:
    """The links of lowest total weight that connect all that ``links`` connect, with direction ignored.

    In every round each part picks its cheapest link to another part (by weight,
    then by the ids of its ends), and the parts so linked become one.  Their
    number at least halves, and of the links between two parts only the
    cheapest goes on.  Self-loops and dearer copies change nothing.
    """
    order = F.struct("weight", "a", "b")
    open_ = cut_lineage(
        links.where("src <> dst").groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .agg(F.min("weight").alias("weight")).select(F.col("a").alias("x"), F.col("b").alias("y"), order.alias("link")))
    groups = cut_lineage(open_.select(F.explode(F.array("x", "y")).alias("vid")).distinct().withColumn("label", F.col("vid")))
    chosen = [open_.select("link").where(F.lit(False))]
    while not open_.isEmpty():
        offers = open_.select("link", F.explode(F.array(F.struct(F.col("x").alias("part"), F.col("y").alias("to")),
                                                        F.struct(F.col("y").alias("part"), F.col("x").alias("to")))).alias("side"))
        picks = cut_lineage(offers.groupBy("side.part").agg(F.min(F.struct("link", "side.to")).alias("pick"))
                            .select("part", "pick.link", "pick.to"))
        chosen.append(picks.select("link").distinct())
        roots = _roots(picks.select("part", "to"))
        root_of = lambda end: roots.select(F.col("part").alias(end), F.col("root").alias(f"{end}_root"))
        moved = open_.join(root_of("x"), "x").join(root_of("y"), "y").where("x_root <> y_root")
        open_ = cut_lineage(moved.groupBy(F.least("x_root", "y_root").alias("x"), F.greatest("x_root", "y_root").alias("y"))
                            .agg(F.min("link").alias("link")))
        groups = cut_lineage(groups.join(root_of("label"), "label", "left")
                             .select("vid", F.coalesce("label_root", "label").alias("label")))
    return SpanningForest(reduce(DataFrame.unionByName, chosen).select("link.a", "link.b", "link.weight"), groups)


# -- bridges ----------------------------------------------------------------------------


#: One step of a walk in so many is a stop, on average.
STEPS_PER_STOP = 8


def _is_stop(src: str, dst: str) -> Column:
    return F.pmod(F.xxhash64(src, dst), F.lit(STEPS_PER_STOP)) == 0


def _followed(steps: DataFrame, to_stops: bool) -> DataFrame:
    """``steps`` that each point to the next stop, or nowhere if the walk ends before; ``left`` is how many steps lead there.

    Every join doubles how far a step sees.  Without ``to_stops`` all steps
    are followed to the end of their walk.
    """
    passes = F.col("next_src").isNotNull() & (~_is_stop("next_src", "next_dst") if to_stops else F.lit(True))
    ahead_of = lambda state: state.where(~_is_stop("src", "dst")) if to_stops else state
    keeper, going = RoundKeeper(), Observation()
    state = keeper.keep(steps.observe(going, F.count_if(passes).alias("steps")))
    while going.get["steps"]:
        ahead = ahead_of(state).toDF("next_src", "next_dst", "further_src", "further_dst", "more")
        onward = lambda end: F.when(F.col("more").isNull(), F.col(f"next_{end}")).otherwise(F.col(f"further_{end}")).alias(f"next_{end}")
        going = Observation()
        state = keeper.keep(state.join(ahead, ["next_src", "next_dst"], "left")
                            .select("src", "dst", onward("src"), onward("dst"), (F.col("left") + F.coalesce("more", F.lit(0))).alias("left"))
                            .observe(going, F.count_if(passes).alias("steps")))
    return state


def _tour(tree: DataFrame, groups: DataFrame) -> DataFrame:
    """Walks round every tree: ``(src, dst, left)`` for both directions of each link.

    ``left`` is how many steps of the walk, which starts at the vertex that
    labels the group, follow.  From the link into a vertex the walk takes the
    next link out of it in the order of ids.  Steps are first counted to the
    next of some stops, which the hash of a link picks, and only the stops are
    followed to the end, so most joins see a small part of the walk.
    """
    both = tree.select("a", "b").unionByName(tree.select(F.col("b").alias("a"), F.col("a").alias("b"))).toDF("src", "dst")
    low = F.min("dst")
    around = with_carry(in_slices(both, "src", "dst"), "src", {"lowest": low, "next": low},
                        earlier={"lowest": F.min("lowest")}, later={"next": F.min("next")})
    here = Window.partitionBy("src", SLICE)
    # The link that comes in from dst goes on to the next one; at the root, the last one ends the walk.
    goes_on = F.col("following").isNotNull() | F.col("is_root").isNull()
    steps = (around.withColumn("following", F.coalesce(F.lead("dst").over(here.orderBy("dst")), "next"))
             .withColumn("first", F.coalesce("lowest", low.over(here)))
             .join(groups.where("vid = label").select(F.col("vid").alias("src"), F.lit(True).alias("is_root")), "src", "left")
             .select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.when(goes_on, F.col("src")).alias("next_src"),
                     F.when(goes_on, F.coalesce("following", "first")).alias("next_dst"), goes_on.cast("bigint").alias("left")))
    near = _followed(steps, to_stops=True)
    stops = _followed(near.where(_is_stop("src", "dst")), to_stops=False)
    rest = stops.select(F.col("src").alias("next_src"), F.col("dst").alias("next_dst"), F.col("left").alias("rest"))
    return (near.join(rest, ["next_src", "next_dst"], "left")
            .select("src", "dst", (F.col("left") + F.coalesce("rest", F.lit(0))).alias("left")))


def bridge_edges(links: DataFrame) -> DataFrame:
    """``(a, b, cut_off)`` of every link that lies on no cycle, with direction ignored.

    ``cut_off`` counts the vertices of the smaller part that its loss leaves.

    Only links of a spanning forest can be bridges.  Every other link adds a
    random number at one end and takes it away at the other, so below a link
    of a tree these numbers sum to zero exactly if no other link leads out.
    Sums and sizes below a link come from a walk round the tree.  A link on a
    cycle is taken for a bridge with a chance of about 2 to the power of -63.
    """
    pairs = cut_lineage(links.where("src <> dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
                        .distinct().withColumn("weight", F.lit(1).cast("bigint")))
    forest = spanning_forest(pairs)
    tree = cut_lineage(forest.links.select("a", "b"))
    others = pairs.select(F.col("src").alias("a"), F.col("dst").alias("b")).join(tree, ["a", "b"], "left_anti")
    drawn = F.xxhash64("a", "b").cast("decimal(38,0)")
    ends = F.explode(F.array(F.struct(F.col("a").alias("vid"), drawn.alias("n")), F.struct(F.col("b").alias("vid"), (-drawn).alias("n"))))
    marks = others.select(ends.alias("e")).select("e.*").groupBy("vid").agg(F.sum("n").cast("decimal(38,0)").alias("mark"))

    tour = cut_lineage(_tour(tree, forest.groups))
    way_back = tour.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.col("left").alias("left_back"))
    # A link leads down, away from the root, where the walk takes it first.
    down = F.col("left") > F.col("left_back")
    steps = (tour.join(way_back, ["src", "dst"]).join(forest.groups.withColumnRenamed("vid", "src"), "src")
             .join(marks.withColumnRenamed("vid", "dst"), "dst", "left")
             .select("label", "src", "dst", "left", "left_back", down.alias("down"),
                     F.when(down, F.coalesce("mark", F.lit(0))).otherwise(0).cast("decimal(38,0)").alias("mark")))
    total = F.sum("mark")
    carried = with_carry(in_slices(steps, "label", "left"), "label", {"behind": total}, earlier={"behind": F.sum("behind")})
    so_far = Window.partitionBy("label", SLICE).orderBy("left").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = cut_lineage(carried.withColumn("from_end", total.over(so_far) + F.coalesce("behind", F.lit(0)))
                         .select("label", "src", "dst", "left", "left_back", "down", "mark", "from_end"))

    sizes = forest.groups.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    up = summed.where("not down").select(F.col("src").alias("dst"), F.col("dst").alias("src"), F.col("from_end").alias("after"))
    below = ((F.col("left") - F.col("left_back") + 1) / 2).cast("bigint")
    return (summed.where("down").join(up, ["src", "dst"]).where("from_end = after").join(sizes, "label")
            .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"),
                    F.least(below, F.col("size") - below).alias("cut_off")))
