"""Grouping the spelling variants of a corpus: each rare word points to a far more common one that is one edit away.

Only the counting reads the corpus. It is aggregated within each task, and all later steps work on the vocabulary.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.frames import CountedFrame
from fleetgauge.llm.letters import lower_ascii
from fleetgauge.llm.trie import find_one_edit_pairs
from fleetgauge.operators.joins import join_skewed, join_large

# ASCII letters plus the Latin-1 range U+00C0 to U+00FF.
LATIN_LETTER = r"[A-Za-z\xC0-\xFF]"


def extract_word_occurrences(
    documents: DataFrame, min_length: int = 1, letter_regex: str = LATIN_LETTER
) -> DataFrame:
    """Return one row (``doc_id``, ``word``) per maximal run of at least ``min_length`` letters, lowercasing A to Z.

    Texts are never truncated. Null and empty texts produce no rows. Duplicate rows and rows with a null id are
    included, and other columns are ignored.
    """
    words = F.regexp_extract_all(
        F.col("text").cast("string"),
        F.lit(f"{letter_regex}{{{max(min_length, 1)},}}"),
        0,
    )
    return documents.select("doc_id", F.explode(words).alias("word")).withColumn(
        "word", lower_ascii("word")
    )


def build_vocabulary(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Return each ``word`` with at least ``min_length`` code points and a count ``n`` of at least ``min_count``."""
    # Check the length in the aggregate: a filter would be pushed down and evaluate the word expression twice.
    word_counts = occurrences.groupBy("word").agg(
        F.count_if(F.length("word") >= min_length).alias("n")
    )
    return word_counts.where(F.col("n") >= max(min_count, 1))


def group_variants(vocabulary: DataFrame, min_ratio: float = 5) -> DataFrame:
    """Group the output of ``build_vocabulary`` into spelling variants.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every word. ``n_near`` counts its
    neighbours at edit distance 1 (one code point inserted, deleted or substituted). ``form`` is the preferred spelling:
    the most frequent neighbour, with ties broken by ascending code point order. Its count, ``form_n``, must be at least
    ``min_ratio`` times the word's count; otherwise both are null. ``root`` is the last word in the chain of forms and
    identifies the group.

    Words may have any length. Other columns are ignored, and empty input gives an empty result.
    """
    if min_ratio <= 1:
        raise ValueError(
            f"forms could lead in a circle unless min_ratio is above 1, not {min_ratio}"
        )
    words = CountedFrame.of(vocabulary.select("word", "n"))
    neighbours = join_large(
        find_one_edit_pairs(words.rows),
        words.rows.toDF("neighbour", "neighbour_n"),
        ["neighbour"],
    )
    top_neighbours = neighbours.groupBy("word").agg(
        F.count("*").alias("n_near"),
        F.expr("min(struct(-neighbour_n AS minus_n, neighbour)) AS best"),
    )
    has_form = -F.col("best.minus_n") >= F.col("n") * min_ratio
    word_forms = join_large(words.rows, top_neighbours, ["word"], "left").select(
        "word",
        F.when(has_form, F.col("best.neighbour")).alias("form"),
        "n",
        F.zeroifnull("n_near").alias("n_near"),
        F.when(has_form, -F.col("best.minus_n")).alias("form_n"),
    )
    word_forms = CountedFrame.of(word_forms, made_from=words.count)
    return join_large(
        word_forms.rows, _resolve_roots(word_forms), ["word"], "left"
    ).select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _resolve_roots(word_forms: CountedFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form by pointer jumping, doubling the hops in each iteration.

    Word counts grow geometrically along a chain, so a few iterations suffice for any corpus.
    """
    pointers = word_forms.rows.where("form IS NOT NULL").selectExpr(
        "word", "form AS root"
    )
    while True:
        joined = join_skewed(
            pointers, pointers.toDF("root", "further"), ["root"], "left"
        )
        next_hops = CountedFrame.of(joined, made_from=word_forms.count).rows
        pointers = next_hops.select("word", F.coalesce("further", "root").alias("root"))
        if next_hops.where("further IS NOT NULL").isEmpty():
            return pointers
