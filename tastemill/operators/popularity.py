"""Incrementally maintain the top items by distinct users over sliding 7-day windows.

A window starts at every UTC midnight, so each visit falls in seven. To avoid seven rows per visit,
a user-item pair's windows are stored as one bitmask per ``block`` of consecutive windows, and an
item's distinct user counts (``audiences``) as one array per block.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.times import DAY, period_number
from tastemill.operators.ordering import top_per_group
from tastemill.operators.ratings import PAIR_KEY, has_ids

WINDOW_DAYS = 7
BLOCK_WINDOWS = 32

VISIT_KEY = ["block", *PAIR_KEY]
AUDIENCE_KEY = ["block", "item_id"]


def visited_windows(interactions: DataFrame) -> DataFrame:
    """Return a bitmask of the ``windows`` containing a visit for each ``VISIT_KEY``."""
    first_window = period_number("ts", DAY) - (WINDOW_DAYS - 1)
    bit_offset = f"int(pmod(first_window, {BLOCK_WINDOWS}))"
    current_block = f"block, bits & {2**BLOCK_WINDOWS - 1}"
    next_block = f"block + 1, shiftright(bits, {BLOCK_WINDOWS})"
    return (
        interactions.where(has_ids() & F.isnotnull("ts"))
        .withColumn("first_window", first_window)
        .selectExpr(
            *PAIR_KEY,
            f"int((first_window - {bit_offset}) div {BLOCK_WINDOWS}) AS block",
            f"shiftleft({2**WINDOW_DAYS - 1}L, {bit_offset}) AS bits",
        )
        .selectExpr(
            *PAIR_KEY, f"stack(2, {current_block}, {next_block}) AS (block, windows)"
        )
        .where("windows != 0")
        .groupBy(VISIT_KEY)
        .agg(F.bit_or("windows").alias("windows"))
    )


def find_uncounted_windows(incoming: DataFrame, counted: DataFrame) -> DataFrame:
    """Return the ``incoming`` window bits that are not already set in ``counted``."""
    counted_masks = counted.groupBy(VISIT_KEY).agg(F.bit_or("windows").alias("earlier"))
    return (
        incoming.join(counted_masks, VISIT_KEY, "left")
        .selectExpr(*VISIT_KEY, "windows & ~coalesce(earlier, 0) AS windows")
        .where("windows != 0")
    )


def update_audience_counts(uncounted: DataFrame, stored: DataFrame) -> DataFrame:
    """Return updated per-window user counts for each ``AUDIENCE_KEY`` with new users."""
    increments = ", ".join(
        f"sum(getbit(windows, {bit}))" for bit in range(BLOCK_WINDOWS)
    )
    totals = "coalesce(zip_with(audiences, gains, (held, gain) -> held + gain), gains) AS audiences"
    return (
        uncounted.groupBy(AUDIENCE_KEY)
        .agg(F.expr(f"array({increments}) AS gains"))
        .join(stored, AUDIENCE_KEY, "left")
        .selectExpr(*AUDIENCE_KEY, totals)
    )


def update_top_items(
    previous_top: DataFrame, updated_counts: DataFrame, k: int
) -> DataFrame:
    """Recompute each window's top ``k`` items from ``previous_top`` and ``updated_counts``.

    Counts never decrease, so an unchanged item outside the previous top ``k`` cannot enter it.
    """
    window_start = (
        f"date_from_unix_date(block * {BLOCK_WINDOWS} + place) AS window_start"
    )
    counts = (
        updated_counts.selectExpr(
            *AUDIENCE_KEY, "posexplode(audiences) AS (place, n_users)"
        )
        .where("n_users > 0")
        .selectExpr(window_start, "item_id", "n_users")
    )
    order = [F.desc("n_users"), "item_id"]
    candidates = (
        top_per_group(counts, "window_start", order, k)
        .unionByName(previous_top)
        .groupBy("window_start", "item_id")
        .agg(F.max("n_users").alias("n_users"))
    )
    return top_per_group(candidates, "window_start", order, k)
