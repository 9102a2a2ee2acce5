"""Corpus preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All stages except the last
preserve their input columns. Every stage handles null, empty and very long texts, returns empty output for empty input,
and passes extra columns through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm import jaccard, mixing, packing, queries, repeats, toxicity
from fleetgauge.llm.frames import deduplicate_by_key
from fleetgauge.sources.scratch import materialize, create_scratch_folder, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows predicted to be toxic by a classifier trained on the labelled documents in the corpus directory.

    Each row is scored on its text alone, including duplicates and rows with a null id.
    """
    training_docs = queries.read_table(spark, sf_dir, "documents")
    model = toxicity.fit_toxicity_model(
        training_docs, queries.read_training_labels(spark, sf_dir, "toxic")
    )
    return _unpack_extra_columns(
        toxicity.score_toxicity(_pack_extra_columns(docs, "text"), model).where(
            "predicted = 0"
        ),
        docs,
        "text",
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Also drop rows without their own id."""
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur earlier in the corpus, update ``n_chars``, and drop documents emptied as a result.

    Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    deduplicated = repeats.remove_repeated_passages(
        _pack_extra_columns(docs, "doc_id", "text", "n_chars")
    )
    is_unchanged = F.col("removed_words") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered_docs = deduplicated.where(is_unchanged | (F.col("text") != "")).withColumn(
        "n_chars", n_chars
    )
    return _unpack_extra_columns(filtered_docs, docs, "doc_id", "text", "n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document is sampled up to three times and keeps its original id.

    Output is ordered by shard and shuffled within each. Input is deduplicated by id, and null ids are dropped.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text")
    doc_sizes = materialize(
        queries.with_word_count(docs).select("doc_id", "source", "size")
    )
    plan = mixing.plan_mix(
        doc_sizes, queries.compute_mix_targets(mixing.compute_source_sizes(doc_sizes))
    )
    return _unpack_extra_columns(
        mixing.apply_mix_plan(plan, _pack_extra_columns(docs, "doc_id", "text")),
        docs,
        "doc_id",
        "text",
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into chunks of token ``ids`` and assign them to sequences, separating duplicate samples."""
    packed = packing.pack_separating_duplicates(
        queries.tokenize_documents(docs),
        queries.SEQUENCE_LENGTH,
        ["doc_id", "piece", "ids_crc32"],
    )
    return packed.selectExpr("* EXCEPT (ids)", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, sequence_folder: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage writes its output to shared scratch space for the next stage, and its temporary tables are cleaned up
    when it finishes. If ``sequence_folder`` (a new path) is given, full sequences are also assembled and written there.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    staging_dir = create_scratch_folder(spark, "stages")
    for name, stage in STAGES:
        with scratch_scope():
            stage_output = stage(spark, docs, sf_dir)
            stage_output.write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.schema(stage_output.schema).parquet(f"{staging_dir}/{name}")
    if sequence_folder:
        packing.assemble_sequences(docs).write.parquet(sequence_folder)
    return docs


def _pack_extra_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select the required columns and nest the rest in a struct so an operator's output cannot overwrite them."""
    return docs.select(
        *required_columns, F.struct("*").withField("text", F.lit(0)).alias("carried")
    )


def _unpack_extra_columns(
    df: DataFrame, docs: DataFrame, *required_columns: str
) -> DataFrame:
    return df.select(
        [
            (
                F.col(name)
                if name in required_columns
                else F.col("carried")[name].alias(name)
            )
            for name in docs.columns
        ]
    )
