"""Mix sources by weights that change in the course of training, in built-in functions alone.

A schedule gives a source's weight at points of training time, from 0 to 1, with straight lines
between them. Its integral is the source's overall weight, which decides how many words the source
contributes. Its integral up to a time is the share of those words that is demanded by then. The
documents of a source are shuffled into a stream, and each is placed at the time at which demand
reaches its middle word.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from adtally.llm.joins import salted_left_join, row_key, to_keyed_rows, text_or_empty
from adtally.llm.words import WORD_PATTERN
from adtally.workspace import materialize

# Each pass over a source is summed in so many slices, so that no task sees a whole source.
_SLICES = 4096


class MixPlan(NamedTuple):
    """What a mix takes, without the texts.

    ``sizes`` has the ``key``, ``source`` and ``size`` of each document. ``targets`` has each
    ``source`` with its ``source_size`` and ``target``. ``draws`` has one row for each time that a
    document is taken: its ``key``, ``size``, ``epoch`` and ``position`` in training time.
    """

    sizes: DataFrame
    targets: DataFrame
    draws: DataFrame

    def report(self) -> DataFrame:
        """Per document, its source's figures, the words ``taken`` and their ``positions``."""
        taken = self.draws.groupBy("key").agg(
            F.sum("size").alias("taken"),
            sort_array(collect_list("position")).alias("positions"),
        )
        figures = self.targets.select("source", "source_size", "target")
        return (
            salted_left_join(self.sizes, figures, "source", spread_by="key")
            .join(taken, "key", "left")
            .select(
                "key.doc_id",
                "size",
                "source_size",
                "target",
                coalesce("taken", lit(0)).alias("taken"),
                col("source.name").alias("source"),
                coalesce("positions", array()).alias("positions"),
            )
        )

    def arrange(self, docs: DataFrame) -> DataFrame:
        """The whole rows of ``docs``, once for each draw, range-sorted by position."""
        rows = to_keyed_rows(docs, row_key("source")).dropDuplicates(["key"])
        return rows.join(self.draws, "key").orderBy("position", "key").select("row.*")


def schedule(*knots: tuple[float, float]) -> Column:
    """A schedule through (time, weight) points. Two points at one time make a step."""
    times, weights = zip(*knots, strict=True)
    if (
        list(times) != sorted(times)
        or times[0] < 0
        or times[-1] > 1
        or min(weights) < 0
    ):
        raise ValueError(
            "Times must ascend within 0 to 1, and weights must not be negative"
        )
    points = array(*(struct(lit(time), lit(weight)) for time, weight in knots))
    return points.cast("array<struct<time: double, weight: double>>")


def assign_schedules_round_robin(docs: DataFrame, cycle: Sequence[Column]) -> DataFrame:
    """Deal the schedules of ``cycle`` out to the sources in code point order, null last."""
    rank = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    dealt = array(*cycle)[rank % len(cycle)]
    return docs.select("source").distinct().select("source", dealt.alias("schedule"))


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Share ``budget_share`` of all words out by ``schedules`` (``source``, ``schedule``).

    No source gives over ``max_epochs`` times its size; the excess goes to the others by weight.
    Documents are taken whole, so a source misses its target by at most half a document. The result
    depends on the rows and ``seed`` only.

    Null is a source like any other. A source without schedule or weight and a document without
    words are not taken. Rows equal in ``doc_id``, ``source`` and ``text`` are one document; apart
    from that, ids may be null or repeat.
    """
    source = struct(col("source").cast("string").alias("name")).alias("source")
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size")
    sizes = materialize(
        docs.select(row_key("source").alias("key"), source, size).distinct()
    )
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(
            schedules.select(source, _schedule_segments().alias("segments")),
            "source",
            "left",
        )
        .withColumn("weight", coalesce(array_max("segments.area_after"), lit(0.0)))
    )
    targets = materialize(_with_targets(sources, budget_share, max_epochs))
    stream = _shuffle_epochs(
        salted_left_join(sizes, targets, "source", spread_by="key"), seed
    )
    demand = col("middle") / col("target") * col("weight")
    draws = stream.filter(col("middle") <= col("target")).select(
        "key", "size", "epoch", _invert_schedule_integral(demand).alias("position")
    )
    return MixPlan(sizes, targets, materialize(draws))


def _schedule_segments() -> Column:
    """The straight pieces of a ``schedule``, each with the integral before and after it."""
    knots = col("schedule")
    numbers = transform(F.slice(knots, 2, F.size(knots)), lambda _, number: number)

    def duration(number: Column) -> Column:
        return knots[number + 1]["time"] - knots[number]["time"]

    def add_area(total: Column, number: Column) -> Column:
        heights = knots[number]["weight"] + knots[number + 1]["weight"]
        return total + duration(number) * heights / 2

    def segment(number: Column) -> Column:
        rise = knots[number + 1]["weight"] - knots[number]["weight"]
        return struct(
            knots[number]["time"].alias("start"),
            knots[number]["weight"].alias("height"),
            try_divide(rise, duration(number)).alias("slope"),
            aggregate(F.slice(numbers, 1, number), lit(0.0), add_area).alias(
                "area_before"
            ),
            aggregate(F.slice(numbers, 1, number + 1), lit(0.0), add_area).alias(
                "area_after"
            ),
        )

    return transform(numbers, segment)


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Fill the budget by weight up to each source's limit, without iterating.

    Sources run full in the order of limit per weight. Supposing that all before one are full gives
    the words per weight that remain for the rest, and the largest of these rates is the true one.
    """
    weight = col("weight")
    everything = Window.partitionBy()
    limit = when(weight > 0, col("source_size") * max_epochs).otherwise(0)
    filling = Window.orderBy(try_divide(limit, weight), "source")
    budget = F.sum("source_size").over(everything) * budget_share
    spent = F.sum(limit).over(filling) - limit
    open_weight = F.sum(weight).over(
        Window.orderBy(try_divide(limit, weight).desc(), desc("source"))
    )
    rated = sources.withColumn("rate", try_divide(budget - spent, open_weight))
    rate = coalesce(F.max("rate").over(everything), lit(0.0))
    return rated.withColumn("target", least(limit, rate * weight)).drop("rate")


def _shuffle_epochs(docs: DataFrame, seed: int) -> DataFrame:
    """Shuffle each source anew for each ``epoch``; ``middle`` counts the words up to a row's."""
    n_epochs = ceil(col("target") / col("source_size")).cast("int")
    passes = materialize(
        docs.filter((col("size") > 0) & (col("target") > 0))
        .withColumn("epoch", explode(sequence(lit(0), n_epochs - 1)))
        .withColumn("lot", xxhash64("key", "epoch", lit(seed)))
        .withColumn("slice", col("epoch") * _SLICES + pmod("lot", lit(_SLICES)))
    )
    in_source = Window.partitionBy("source").orderBy("slice")
    slices = (
        passes.groupBy("source", "slice")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(in_source) - col("words"))
    )
    in_slice = Window.partitionBy("source", "slice").orderBy("lot", "key")
    middle = col("before") + F.sum("size").over(in_slice) - col("size") / 2
    return passes.join(slices, ["source", "slice"]).withColumn("middle", middle)


def _invert_schedule_integral(area: Column) -> Column:
    """Invert a schedule's integral, by the quadratic formula in the form that suits slope 0."""
    segment = F.filter("segments", lambda piece: piece["area_after"] >= area)[0]
    rest = area - segment["area_before"]
    height = segment["height"]
    height_there = sqrt(
        greatest(height * height + 2 * segment["slope"] * rest, lit(0.0))
    )
    return segment["start"] + 2 * rest / (height + height_there)
