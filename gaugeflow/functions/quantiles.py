"""Exact grouped medians that never gather a large group in one task.

Spark's ``median`` merges, per group, every distinct value with its count in a
single task. That is fine while groups are small, but a group holding a large
share of all rows (one hot metric) would put all of its distinct values in one
task. :func:`grouped_median` bounds that:

* groups with at most ``max_exact`` values use Spark's exact ``median``,
  whose per-group state is then bounded by ``max_exact`` values;
* for larger groups the middle rank is narrowed down by *brackets*: an
  approximate quantile sketch over the current bracket (bounded memory per
  group) gives two values that surely enclose the wanted rank, the values
  below the new bracket are counted exactly, and the next pass looks only at
  values inside it. Each pass keeps about ``5 / GRID`` of the bracket's
  values, so a few passes bring any group under ``max_exact``. Ties can keep a
  bracket from shrinking, but then it holds few distinct values, and a
  bracket with at most ``max_exact / 2`` distinct values (by a HyperLogLog
  estimate) is finished from its ``(value, count)`` pairs; a bracket whose
  ends are equal holds one repeated value, which is then the answer.

The result is exact: the middle value, or the mean of the two middle values
for an even count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.session import checkpoint_dir

MAX_EXACT = 200_000
GRID = 1000
# Sketch ranks are off by at most m / ACCURACY = m / (4 GRID), so grid points
# two steps below and three above the target position enclose it.
ACCURACY = 4 * GRID
MAX_PASSES = 16


def _x() -> Column:
    return F.col("_x")


def _inside(lo: str, hi: str) -> Column:
    return (_x() >= F.col(lo)) & (_x() <= F.col(hi))


def _as_is(df: DataFrame) -> DataFrame:
    return df


def _pick_sorted(values: DataFrame, keys: list[str], wanted: DataFrame, small=_as_is) -> DataFrame:
    """Exact values at ranks ``_r`` (offset by ``_below``) inside ``[_lo, _hi]`` brackets.

    Values are first counted per distinct value (ties collapse in the partial
    aggregate), then each bracket's sorted ``(value, count)`` pairs are walked
    until the cumulative count passes the wanted rank.
    """
    groups = wanted.select(*keys, "_lo", "_hi").distinct()
    pairs = (
        values.join(small(groups), keys)
        .where(_inside("_lo", "_hi"))
        .groupBy(*keys, "_lo", "_hi", "_x")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    sorted_pairs = pairs.groupBy(*keys, "_lo", "_hi").agg(
        F.sort_array(F.collect_list(F.struct("_x", "_c"))).alias("_sorted")
    )
    target = F.col("_r") - F.col("_below")
    walk = F.aggregate(
        "_sorted",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(None).cast("double").alias("v")),
        lambda acc, e: F.struct(
            (acc["n"] + e["_c"]).alias("n"),
            F.when(acc["v"].isNull() & (acc["n"] + e["_c"] > target), e["_x"]).otherwise(acc["v"]).alias("v"),
        ),
    )
    return wanted.join(sorted_pairs, [*keys, "_lo", "_hi"]).select(*keys, "_r", walk["v"].alias("_v"))


def _select_ranks(
    values: DataFrame, keys: list[str], targets: DataFrame, max_exact: int, small=_as_is
) -> DataFrame:
    """``keys, _r, _v``: the value at 0-based rank ``_r`` of each group in ``targets``."""
    open_bounds = {
        "_lo": F.lit(float("-inf")).cast("double"),
        "_hi": F.lit(float("inf")).cast("double"),
        "_below": F.lit(0).cast("long"),
    }
    out = _pick_sorted(values, keys, targets.where(F.col("_n") <= max_exact).withColumns(open_bounds), small)
    state = targets.where(F.col("_n") > max_exact).withColumns(open_bounds).withColumnRenamed("_n", "_m")
    grid = [i / GRID for i in range(GRID + 1)]
    for _ in range(MAX_PASSES):
        if state.isEmpty():
            return out
        sketch = (
            values.join(small(state), keys)
            .where(_inside("_lo", "_hi"))
            .groupBy(*keys, "_r", "_lo", "_hi", "_below", "_m")
            .agg(F.percentile_approx(_x(), grid, ACCURACY).alias("_q"))
        )
        pos = F.floor((F.col("_r") - F.col("_below")) * F.lit(GRID) / F.col("_m"))
        lo_i = F.greatest(pos - 2, F.lit(0)).cast("int")
        hi_i = F.least(pos + 3, F.lit(GRID)).cast("int")
        narrowed = sketch.select(
            *keys,
            "_r",
            "_lo",
            "_hi",
            "_below",
            F.when(lo_i == 0, F.col("_lo")).otherwise(F.element_at("_q", lo_i + 1)).alias("_new_lo"),
            F.when(hi_i == GRID, F.col("_hi")).otherwise(F.element_at("_q", hi_i + 1)).alias("_new_hi"),
        )
        in_new = _inside("_new_lo", "_new_hi")
        state = (
            values.join(small(narrowed), keys)
            .where(_inside("_lo", "_hi"))
            .groupBy(*keys, "_r", "_below", "_new_lo", "_new_hi")
            .agg(
                F.count_if(_x() < F.col("_new_lo")).alias("_extra"),
                F.count_if(in_new).alias("_m"),
                F.min(F.when(in_new, _x())).alias("_min"),
                F.max(F.when(in_new, _x())).alias("_max"),
                F.approx_count_distinct(F.when(in_new, _x())).alias("_d"),
            )
            .select(
                *keys,
                "_r",
                F.col("_new_lo").alias("_lo"),
                F.col("_new_hi").alias("_hi"),
                (F.col("_below") + F.col("_extra")).alias("_below"),
                "_m",
                "_min",
                "_max",
                "_d",
            )
            .checkpoint(eager=True)
        )
        constant = state.where(F.col("_min") == F.col("_max"))
        out = out.unionByName(constant.select(*keys, "_r", F.col("_min").alias("_v")))
        # Few values, or few distinct ones (ties that keep a bracket from
        # shrinking), can be sorted as (value, count) pairs within bounds.
        few = (F.col("_m") <= max_exact) | (F.col("_d") <= max_exact // 2)
        ready = state.where((F.col("_min") != F.col("_max")) & few)
        out = out.unionByName(_pick_sorted(values, keys, ready, small))
        state = state.where((F.col("_min") != F.col("_max")) & ~few).select(
            *keys, "_r", "_lo", "_hi", "_below", "_m"
        )
    raise RuntimeError("median selection did not converge")


def largest_group(df: DataFrame, keys: list[str], value: str) -> int:
    """Number of non-null ``value`` rows in the largest group of ``keys`` (0 if none)."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.max("_n")).first()[0] or 0


def grouped_median(
    df: DataFrame, keys: list[str], value: str, max_exact: int = MAX_EXACT, few_groups: bool = False
) -> DataFrame:
    """Exact median of ``value`` per group of ``keys``: ``keys..., median``.

    Null values are ignored; groups without values are absent. Groups with at
    most ``max_exact`` values use Spark's exact ``median`` aggregate, whose
    per-group state is then bounded by ``max_exact``; larger groups are found
    by rank selection with brackets. Set ``few_groups`` where the keys have few
    possible values (such as the hours of a day): tables with a row per group are
    then broadcast, so rows are never moved to one task per group.
    """
    small = F.broadcast if few_groups else _as_is
    values = df.select(*keys, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    if largest_group(values, keys, "_x") <= max_exact:
        return values.groupBy(*keys).agg(F.median("_x").alias("median"))
    checkpoint_dir(df.sparkSession)
    counts = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).checkpoint(eager=True)
    large = counts.where(F.col("_n") > max_exact)
    light = values.join(small(counts.where(F.col("_n") <= max_exact).select(*keys)), keys)
    small_medians = light.groupBy(*keys).agg(F.median("_x").alias("median"))
    lower = F.floor((F.col("_n") - 1) / 2).cast("long")
    upper = F.floor(F.col("_n") / 2).cast("long")
    targets = large.select(*keys, "_n", F.explode(F.array_distinct(F.array(lower, upper))).alias("_r"))
    chosen = _select_ranks(values.join(small(large.select(*keys)), keys), keys, targets, max_exact, small)
    a = large.select(*keys, lower.alias("_r")).join(chosen, [*keys, "_r"]).select(*keys, F.col("_v").alias("_a"))
    b = large.select(*keys, upper.alias("_r")).join(chosen, [*keys, "_r"]).select(*keys, F.col("_v").alias("_b"))
    large_medians = a.join(b, keys).select(*keys, ((F.col("_a") + F.col("_b")) / F.lit(2.0)).alias("median"))
    return small_medians.unionByName(large_medians)
