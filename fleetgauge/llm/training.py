"""Size-bounded stratified sampling of training data for the classifiers."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.frames import create_broadcast_table, deterministic_uniform
from fleetgauge.operators.joins import join_skewed, join_large
from fleetgauge.sources.scratch import materialize


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample up to ``max_rows`` untruncated texts within ``max_bytes`` in total, given labels (``doc_id``, ``label``).

    Returns ``text``, ``label``, ``weight`` and ``place``, a pseudo-random sort key. Sampling is stratified by label so
    rare classes are represented; the weights average 1 and restore the true class proportions. Texts are deduplicated
    per label. Rows with a null id, text or label are skipped. The sample depends only on the labelled texts.
    """
    join_keys = ["doc_id", "lot"]
    texts = documents.where("text IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("lot"), "text"
    )
    text_sizes = texts.select(
        *join_keys, F.octet_length("text").alias("bytes")
    ).distinct()
    valid_labels = labels.select("doc_id", "label").dropna().distinct()
    labelled = join_large(text_sizes, valid_labels, ["doc_id"])
    deduplicated = materialize(
        labelled.groupBy("label", "lot", "bytes").agg(F.min("doc_id").alias("doc_id"))
    )
    # Use each text's expected rank within its label to avoid a per-label sort.
    with_counts = join_skewed(
        deduplicated,
        deduplicated.groupBy("label").agg(F.count("*").alias("texts")),
        ["label"],
    )
    rank = deterministic_uniform("lot") * F.col("texts")
    # Ranks far beyond the limit are never selected. Filtering them first keeps tasks from sending many surplus rows.
    candidates = (
        with_counts.where(rank < 2 * max_rows + 100)
        .orderBy(rank, "label", "lot")
        .limit(max_rows)
    )

    rows, remaining_bytes = [], max_bytes
    for row in candidates.collect():
        if row.bytes <= remaining_bytes:
            rows.append(row)
            remaining_bytes -= row.bytes
    sample_counts = Counter(row.label for row in rows)
    label_totals = {row.label: row.texts for row in rows}
    scale = len(rows) / max(sum(label_totals[label] for label in sample_counts), 1)
    selected = create_broadcast_table(
        documents.sparkSession,
        [
            (
                row.doc_id,
                row.lot,
                row.label,
                scale * label_totals[row.label] / sample_counts[row.label],
            )
            for row in rows
        ],
        deduplicated.select(
            *join_keys, "label", F.lit(1.0).alias("weight")
        ).schema.toDDL(),
    )
    sample = texts.join(selected, join_keys)
    return sample.select(
        "text", "label", "weight", F.xxhash64("lot", "label").alias("place")
    ).distinct()
