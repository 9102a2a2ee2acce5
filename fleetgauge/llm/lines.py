"""Corpus-wide line deduplication (menus, footers, licence notices) using only built-in Spark functions.

1. Each line is mapped to a narrow row: a 128-bit hash of its key, its document id and its position.
2. The rows are range-partitioned by hash and sorted by document and position. A single pass finds each key's first
   occurrence and document frequency.
3. The result is one run-length encoded keep bitmap per document. The text itself is never part of the sort.

Skewed keys are salted by document, and their partial counts and first occurrences are then merged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.frames import (
    CountedFrame,
    deduplicate_by_key,
    get_shuffle_partitions,
    deterministic_uniform,
    unpack_row_struct,
)
from fleetgauge.llm.letters import lower_ascii, strip_ascii_whitespace
from fleetgauge.operators.joins import fits_broadcast, join_large
from fleetgauge.sources.scratch import materialize

# Lines sampled per task to detect skewed keys, and sampled occurrences of a key per salt bucket.
SAMPLES_PER_TASK = 400
SAMPLES_PER_SALT = 50

_KEY = ["key_high", "key_low"]


def remove_repeated_lines(
    documents: DataFrame,
    min_documents: int = 1,
    keep_first: bool = True,
    min_length: int = 1,
) -> DataFrame:
    """Drop from each ``text`` the lines whose key occurs in at least ``min_documents`` documents.

    Texts are split on line feeds. A line's key is the line with leading and trailing ASCII whitespace stripped and A-Z
    lower-cased; keys shorter than ``min_length`` code points are always kept. With ``keep_first``, each key's first
    occurrence is kept too, ordered by ``doc_id`` and then line position, which breaks all ties.

    Adds ``n_lines`` (before dropping) and ``n_dropped``, replacing existing columns of those names; other columns
    pass through. A null or empty text counts as one empty line, a null text stays null, and a text with all its lines
    dropped becomes empty. Time and memory are linear in text length. Rows with a null id are dropped, duplicate ids
    are deduplicated by keeping the greatest text, and empty input gives empty output.
    """
    documents = deduplicate_by_key(documents, "doc_id", "text")
    return apply_bitmaps(
        documents, build_keep_bitmaps(documents, min_documents, keep_first, min_length)
    )


def build_keep_bitmaps(
    documents: DataFrame,
    min_documents: int = 1,
    keep_first: bool = True,
    min_length: int = 1,
) -> DataFrame:
    """Return ``doc_id``, ``n_dropped`` and the bitmap ``keep_runs`` for each document with lines to drop.

    Ids must be unique. The bitmap lists the lengths of alternating runs of kept and dropped lines, and any remaining
    lines are kept. For example, ``[0, 2, 5, 1]`` drops the first two lines and the eighth. Bitmaps can be stored and
    applied at read time.
    """
    lines = CountedFrame.of(_hash_lines(documents, min_length))
    partial_stats = _with_partial_line_stats(_salt_skewed_keys(lines))
    candidates = materialize(
        partial_stats.where(
            F.col("part").isNotNull() | _is_dropped(min_documents, keep_first)
        )
    )
    dropped = _merge_salted_stats(candidates).where(
        _is_dropped(min_documents, keep_first)
    )
    positions = dropped.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("position")).alias("positions")
    )
    boundaries = positions.select(
        "doc_id",
        F.size("positions").cast("long").alias("n_dropped"),
        _run_boundaries().alias("flips"),
    )
    return boundaries.selectExpr(
        "doc_id",
        "n_dropped",
        "transform(flips, (flip, n) -> flip - zeroifnull(get(flips, n - 1))) AS keep_runs",
    )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter lines using ``build_keep_bitmaps`` output. Texts are shuffled only if it is too large to broadcast."""
    bitmaps = materialize(bitmaps)
    (run_count,) = bitmaps.selectExpr("zeroifnull(sum(size(keep_runs)))").first()
    packed = documents.select("doc_id", F.struct("*").alias("row"))
    if fits_broadcast(run_count):
        joined = packed.join(F.broadcast(bitmaps), "doc_id", "left")
    else:
        joined = join_large(packed, bitmaps, ["doc_id"], "left")

    text = F.col("row.text").cast("string")
    keep_mask = F.expr(
        "flatten(transform(keep_runs, (length, n) -> array_repeat(n % 2 = 0, length)))"
    )
    kept_lines = F.zip_with(
        _split_lines(text),
        keep_mask,
        lambda line, keep: F.when(~keep.eqNullSafe(False), line),
    )
    return unpack_row_struct(
        joined,
        documents.columns,
        text=F.when(F.col("keep_runs").isNull() | text.isNull(), text).otherwise(
            F.array_join(kept_lines, "\n")
        ),
        n_lines=F.size(_split_lines(text)).cast("long"),
        n_dropped=F.zeroifnull("n_dropped"),
    )


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    lines = documents.select(
        "doc_id",
        F.posexplode(_split_lines(F.col("text").cast("string"))).alias(
            "position", "line"
        ),
    )
    key = lower_ascii(strip_ascii_whitespace("line"))
    hash_cols = (
        F.xxhash64(F.lit(seed), key).alias(name) for seed, name in enumerate(_KEY)
    )
    is_long_enough = (
        F.length(F.substring(strip_ascii_whitespace("line"), 1, min_length))
        >= min_length
    )
    return lines.where(is_long_enough).select(*hash_cols, "doc_id", "position")


def _salt_skewed_keys(lines: CountedFrame) -> DataFrame:
    """Add the salt column ``part``, null unless the key is skewed. The sample fits about eight skewed keys per task."""
    sample_fraction = (
        SAMPLES_PER_TASK * get_shuffle_partitions(lines.rows) / max(lines.count, 1)
    )
    sample_counts = (
        lines.rows.where(deterministic_uniform("doc_id", "position") < sample_fraction)
        .groupBy(_KEY)
        .count()
    )
    skewed_keys = sample_counts.selectExpr(
        *_KEY, f"ceil(count / {SAMPLES_PER_SALT}) AS parts"
    ).where("parts > 1")
    salt = F.pmod(F.xxhash64("doc_id"), "parts").alias("part")
    return lines.rows.join(F.broadcast(materialize(skewed_keys)), _KEY, "left").select(
        *lines.rows.columns, salt
    )


def _with_partial_line_stats(lines: DataFrame) -> DataFrame:
    """Add the first-occurrence flag ``is_first`` and the document count ``documents`` per key and salt."""
    ordered_window = Window.partitionBy(*_KEY, "part").orderBy("doc_id", "position")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_previous = lines.repartitionByRange(*_KEY, "part").withColumn(
        "previous", F.lag("doc_id").over(ordered_window)
    )
    document_count = (
        F.count_if(F.expr("previous IS DISTINCT FROM doc_id"))
        .over(unbounded_window)
        .alias("documents")
    )
    return with_previous.select(
        *lines.columns, F.isnull("previous").alias("is_first"), document_count
    )


def _merge_salted_stats(lines: DataFrame) -> DataFrame:
    """Merge ``is_first`` and ``documents`` across each skewed key's salts. A document has only one salt per key."""
    location = F.struct("doc_id", "position")
    first_per_salt = lines.where("part IS NOT NULL AND is_first")
    totals = first_per_salt.groupBy(_KEY).agg(
        F.sum("documents").alias("all_documents"), F.min(location).alias("first_place")
    )
    return lines.join(F.broadcast(totals), _KEY, "left").withColumns(
        {
            "is_first": F.coalesce(location == F.col("first_place"), "is_first"),
            "documents": F.coalesce("all_documents", "documents"),
        }
    )


def _is_dropped(min_documents: int, keep_first: bool) -> Column:
    return (F.col("documents") >= min_documents) & ~(
        F.col("is_first") & F.lit(keep_first)
    )


def _run_boundaries() -> Column:
    """Return the start and exclusive end of each consecutive run in the sorted ``positions``."""
    boundaries_sql = "array(if(get(positions, n - 1) = at - 1, NULL, at), if(get(positions, n + 1) = at + 1, NULL, at + 1))"
    return F.expr(
        f"array_compact(flatten(transform(positions, (at, n) -> {boundaries_sql})))"
    )
