"""Operators for mostly identical snapshots that process each distinct row once instead of once per snapshot.

A *condensed* table stores each distinct row once, with a bitmask of the snapshots that contain it: ``block`` identifies
a group of consecutive snapshots, and bit *n* of ``seen`` is set if the block's *n*-th snapshot contains the row. An
index that was renamed after three of five nightly snapshots has two rows::

    block  index_id  index_name  seen
    0      2         IX_old      0b00111
    0      2         IX_new      0b11000

Each operator is equivalent to applying its standard counterpart to every snapshot separately. All of them work within
a block, so a key has at most ``BLOCK_SIZE`` versions to process, regardless of the length of the history.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetgauge.operators.joins import join_large

# Snapshots per block. The top bits of a bigint stay clear, so arithmetic on ``seen`` cannot overflow.
BLOCK_SIZE = 60

_ALL_SNAPSHOTS_MASK = 2**BLOCK_SIZE - 1


def condense(df: DataFrame, without: Sequence[str] = ()) -> DataFrame:
    """Drop the columns in ``without`` and merge the rows that then differ only in ``seen``.

    This is a plain aggregate, so partial aggregation collapses duplicate and repeated rows before the shuffle.
    """
    return df.groupBy(
        [name for name in df.columns if name not in (*without, "seen")]
    ).agg(F.expr("bit_or(seen) AS seen"))


def join_per_snapshot(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join condensed rows for the snapshots in which both are present.

    A ``left`` join also keeps left rows that have no match in any of their snapshots. It therefore preserves every
    snapshot if each right-side key covers all of them, as after ``collect_per_snapshot`` and
    ``first_or_null_per_snapshot``.
    """
    join_key = [*on, "block"]
    right_names = {name: f"_right_{name}" for name in [*join_key, "seen"]}
    condition = F.expr(
        " AND ".join(
            [
                *(f"{name} = {right_names[name]}" for name in join_key),
                "(seen & _right_seen) != 0",
            ]
        )
    )
    joined = left.join(
        right.withColumnsRenamed(right_names).hint("merge"), condition, how
    )
    return joined.withColumn("seen", F.expr("seen & coalesce(_right_seen, seen)")).drop(
        *right_names.values()
    )


def anti_join_per_snapshot(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Keep each left row for the snapshots in which its key is absent from ``right``, a condensed table of keys."""
    joined = join_large(
        left, right.withColumnRenamed("seen", "_partner_seen"), [*on, "block"], "left"
    )
    unmatched = joined.withColumn("seen", F.expr("seen & ~zeroifnull(_partner_seen)"))
    return unmatched.where("seen != 0").drop("_partner_seen")


def collect_per_snapshot(df: DataFrame, key: Sequence[str], name: str) -> DataFrame:
    """Collect each key's rows in each snapshot into the sorted array column ``name``.

    Returns one row per key and distinct set, including the empty set. All rows of a key must fit in a single row.
    """
    group_cols = [*key, "block"]
    fields_sql = ", ".join(
        column for column in df.columns if column not in [*group_cols, "seen"]
    )
    # Each row's bitmask splits the snapshots into those that contain the row and those that do not.
    masks_sql = f"""aggregate(array_distinct({name}.seen), array({_ALL_SNAPSHOTS_MASK}L), (pieces, cut) ->
        array_remove(flatten(transform(pieces, piece -> array(piece & cut, piece & ~cut))), 0L))"""
    return (
        df.groupBy(group_cols)
        .agg(F.expr(f"sort_array(collect_list(struct({fields_sql}, seen))) AS {name}"))
        .selectExpr("*", f"explode({masks_sql}) AS seen")
        .selectExpr(
            *group_cols,
            "seen",
            f"filter({name}, part -> (part.seen & seen) != 0) AS {name}",
        )
    )


def first_per_snapshot(df: DataFrame, key: Sequence[str], *order: str) -> DataFrame:
    """Return each key's first row in each snapshot. A row keeps only the snapshots that no preceding row covers."""
    return df.withColumn(
        "seen",
        _remaining_snapshots_mask(Window.partitionBy(*key, "block").orderBy(*order)),
    ).where("seen != 0")


def first_or_null_per_snapshot(
    df: DataFrame, key: Sequence[str], order: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return ``value_cols`` from each key's first row in each snapshot, or nulls where the key is absent."""
    window = Window.partitionBy(*key, "block").orderBy(*order)
    absent_mask = F.when(
        F.lead("seen").over(window).isNull(),
        F.bitwise_not(F.bit_or("seen").over(window)),
    )
    exploded = (
        df.withColumn(
            "pieces",
            F.array(
                _remaining_snapshots_mask(window),
                absent_mask.bitwiseAND(_ALL_SNAPSHOTS_MASK),
            ),
        )
        .selectExpr(*key, "block", *value_cols, "posexplode(pieces) AS (place, seen)")
        .where("seen != 0")
    )
    value_exprs = [f"if(place = 0, {name}, NULL) AS {name}" for name in value_cols]
    return condense(exploded.selectExpr(*key, "block", *value_exprs, "seen"))


def _remaining_snapshots_mask(window: WindowSpec) -> Column:
    preceding_mask = F.bit_or("seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.col("seen").bitwiseAND(F.bitwise_not(F.zeroifnull(preceding_mask)))


def split_consecutive_runs(df: DataFrame) -> DataFrame:
    """Split each row into its runs of consecutive snapshots, so that a key's rows can be ordered by time."""
    run_starts_sql = f"filter(sequence(0, {BLOCK_SIZE - 1}), n -> getbit(seen & ~shiftleft(seen, 1), n) = 1)"
    # Adding the lowest bit of a run carries through the run and clears exactly its bits.
    run_masks_sql = (
        f"transform({run_starts_sql}, n -> seen & ~(seen + shiftleft(1L, n)))"
    )
    return df.withColumn("seen", F.expr(f"explode({run_masks_sql})"))


def explode_snapshots(df: DataFrame) -> DataFrame:
    """Explode to one row per snapshot, so that a ``left`` join preserves every snapshot for any right side."""
    masks_sql = f"array_remove(transform(sequence(0, {BLOCK_SIZE - 1}), n -> seen & shiftleft(1L, n)), 0L)"
    return df.withColumn(
        "seen", F.expr(f"explode(if(bit_count(seen) = 1, array(seen), {masks_sql}))")
    )
