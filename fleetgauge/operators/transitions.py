"""Append-only change log built from snapshots that may arrive out of order.

Each *entry* records that a key's state was ``before`` at ``previous_capture`` and ``after`` at ``captured_at``. A null
state means that the key was absent. Late-arriving data cannot invalidate either value, so entries are immutable. The
log has an entry for every key and every pair of adjacent captures between which its state differs. A late capture
creates new adjacent pairs and appends their entries; any existing entry that spans it just becomes redundant::

    existing:  A . A        entries:  (-, 1: A)
    late:      A B A        added:    (1: A, 2: B)  (2: B, 3: A)

The state at a capture is the ``after`` of the last entry at or before it. Equivalently, it is the ``before`` of the
first entry after it or, if there is none, the key's latest state. Loads use the second rule, so they never read entries
older than the captures being added.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.keys import CAPTURE_KEY
from fleetgauge.operators.joins import join_lookup
from fleetgauge.operators.series import time_ordered_window


def get_adjacent_captures(
    new_captures: DataFrame, existing_captures: DataFrame
) -> DataFrame:
    """Return the new captures and adjacent existing ones, each with ``previous_capture`` and ``next_capture``.

    ``new_before`` and ``new_after`` flag whether the transition on that side still needs to be logged. ``is_late``
    flags a new capture that precedes an existing one.
    """
    window = time_ordered_window(["server_id"])
    captures = new_captures.select(*CAPTURE_KEY, F.lit(True).alias("is_new")).union(
        existing_captures.select(*CAPTURE_KEY, F.lit(False))
    )
    latest_existing = F.expr(
        "max(if(is_new, NULL, captured_at)) OVER (PARTITION BY server_id)"
    )
    return captures.select(
        "*",
        F.lag("captured_at").over(window).alias("previous_capture"),
        F.lead("captured_at").over(window).alias("next_capture"),
        (F.col("is_new") | F.lag("is_new", default=False).over(window)).alias(
            "new_before"
        ),
        (F.col("is_new") | F.lead("is_new", default=False).over(window)).alias(
            "new_after"
        ),
        (
            F.col("is_new") & (F.col("captured_at") < latest_existing).eqNullSafe(True)
        ).alias("is_late"),
    ).where("new_before OR new_after")


def recall(
    latest_entries: DataFrame,
    entries: DataFrame,
    adjacent_captures: DataFrame,
    max_captures: int,
    key_columns: Sequence[str],
) -> DataFrame:
    """Reconstruct each key's ``state`` at the existing captures (``seen_at``) in ``adjacent_captures``.

    ``adjacent_captures`` comes from ``get_adjacent_captures`` and has at most ``max_captures`` rows. ``latest_entries``
    holds each key's latest entry, and ``entries`` must include all entries that follow a late capture.
    """
    target_captures = (
        adjacent_captures.where("NOT is_new")
        .groupBy("server_id")
        .agg(F.collect_list("captured_at").alias("wanted"))
    )
    past_states = entries.selectExpr(
        *key_columns, "previous_capture AS until", "before AS state"
    ).where("until IS NOT NULL")
    states = past_states.union(latest_entries.selectExpr(*key_columns, "NULL", "after"))
    window = time_ordered_window(key_columns, F.asc_nulls_last("until"))
    is_in_interval = "(time <= since) IS NOT TRUE AND (time > until) IS NOT TRUE"
    return (
        join_lookup(states, target_captures, max_captures, ["server_id"])
        .where("(until < array_min(wanted)) IS NOT TRUE")
        .repartition(*key_columns)
        .withColumn("since", F.lag("until").over(window))
        .selectExpr(
            *key_columns,
            "state",
            f"filter(wanted, time -> {is_in_interval}) AS seen_at",
        )
        .where("state IS NOT NULL")
    )


def build_transition_entries(
    observations: DataFrame,
    adjacent_captures: DataFrame,
    max_captures: int,
    key_columns: Sequence[str],
) -> DataFrame:
    """Build log entries for the new transitions in ``adjacent_captures`` from each key's ``state`` and ``seen_at``.

    A state is shuffled only at its start and end, regardless of how many captures it appears in.
    """
    is_start = "new_before AND array_contains(seen_at, previous_capture) IS NOT TRUE"
    is_end = "new_after AND NOT array_contains(seen_at, next_capture)"
    boundaries = f"""array_compact(array(
        if({is_start}, struct(previous_capture, captured_at, true AS is_after), NULL),
        if({is_end}, struct(captured_at AS previous_capture, next_capture AS captured_at, false AS is_after), NULL)))"""
    return (
        join_lookup(
            observations.withColumn("captured_at", F.explode("seen_at")),
            adjacent_captures,
            max_captures,
            CAPTURE_KEY,
        )
        .selectExpr(*key_columns, "state", f"inline({boundaries})")
        .groupBy(*key_columns, "previous_capture", "captured_at")
        .agg(
            F.expr("max(if(is_after, NULL, state)) AS before"),
            F.expr("max(if(is_after, state, NULL)) AS after"),
        )
        .where("before IS DISTINCT FROM after")
    )


def compute_state_spans(
    states: DataFrame,
    numbered_captures: DataFrame,
    max_captures: int,
    key_columns: Sequence[str],
) -> DataFrame:
    """Return the maximal capture spans, ``first_n`` to ``last_n``, in which each key existed with the same ``state``.

    Each row of ``states`` is effective from its ``captured_at`` and may repeat the previous state.
    ``numbered_captures`` holds the sequence number ``n`` of each capture and has at most ``max_captures`` rows.
    """
    captures = numbered_captures.selectExpr(
        *CAPTURE_KEY, "n AS first_n", "max(n) OVER (PARTITION BY server_id) AS final_n"
    )
    window = time_ordered_window(key_columns, "first_n")
    return (
        join_lookup(states, captures, max_captures, CAPTURE_KEY)
        .withColumn(
            "is_change", ~F.col("state").eqNullSafe(F.lag("state").over(window))
        )
        .where("is_change")
        .withColumn("last_n", F.coalesce(F.lead("first_n").over(window) - 1, "final_n"))
        .where("state IS NOT NULL")
        .select(*key_columns, "first_n", "last_n", "state.*")
    )
