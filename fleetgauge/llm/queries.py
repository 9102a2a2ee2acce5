"""Queries that run the corpus operators with production parameters on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url, html). The classifiers train on a subset of the
labels and flag the remaining documents as ``held_out``, so each result can also be used to evaluate accuracy.
"""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm import (
    embedding_dedup,
    jaccard,
    language,
    mixing,
    neighbours,
    quality,
    repeats,
    toxicity,
    warc,
)
from fleetgauge.llm.frames import deduplicate_by_key, create_broadcast_table
from fleetgauge.llm.lines import remove_repeated_lines
from fleetgauge.llm.merkle import build_manifest, row_digest
from fleetgauge.llm.packing import pack_sequences
from fleetgauge.llm.spelling import (
    group_variants,
    build_vocabulary,
    extract_word_occurrences,
)
from fleetgauge.llm.tokens import tokenize_into_pieces
from fleetgauge.llm.words import WORD_PATTERN
from fleetgauge.operators.joins import join_large
from fleetgauge.sources.scratch import materialize, create_scratch_folder

# Weights are assigned round-robin to sources sorted by name. MAX_PASSES caps the number of epochs per source.
SOURCE_WEIGHTS = (5, 2, 1)
MAX_PASSES = 3

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_LENGTH = 4096

# A line that appears in at least this many documents is treated as boilerplate.
BOILERPLATE_MIN_DOCUMENTS = 10

# Shorter words are too often one edit from an unrelated word, and rarer ones are noise.
MIN_VARIANT_LENGTH = 6
MIN_VARIANT_COUNT = 5

MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(1, folds=3)
    predictions = language.identify_languages(
        documents, language.fit_language_model(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard.jaccard_join(read_table(spark, sf_dir, "documents"))


def embedding_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's connected component and link count, using a cosine threshold of 0.93 within its label."""
    return embedding_dedup.cluster_embeddings(
        read_table(spark, sf_dir, "embeddings"), threshold=0.93
    )


def source_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix, with its source's target."""
    doc_sizes = with_word_count(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "source", "size"
    )
    doc_sizes = deduplicate_by_key(materialize(doc_sizes), "doc_id", "size")
    source_sizes = mixing.compute_source_sizes(doc_sizes)
    targets = compute_mix_targets(source_sizes)
    draws_by_doc = mixing.plan_mix(doc_sizes, targets, exact=True).groupBy("doc_id")
    first_position = F.min(F.struct("shard", "position")).alias("first")
    draw_stats = draws_by_doc.agg(
        F.sum("taken").alias("taken"), F.count("*").alias("draws"), first_position
    )
    source_rows = [
        (source, size, targets[source]) for source, size in source_sizes.items()
    ]
    sources = create_broadcast_table(
        spark, source_rows, "name string, source_size long, target double"
    )
    return (
        join_large(doc_sizes, draw_stats, ["doc_id"], "left")
        .join(sources, F.col("source").eqNullSafe(F.col("name")))
        .fillna(0, ["taken", "draws"])
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "draws",
            "first.*",
        )
        .withColumnsRenamed({"shard": "first_shard", "position": "first_position"})
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 20, search for the top 20 other embeddings by inner product."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    index = neighbours.build_index(embeddings, neighbours=20)
    return neighbours.search(index, embeddings.where("vec_id % 20 = 0"), neighbours=20)


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack tokenized documents into 4096-token sequences and return the position of each piece."""
    return pack_sequences(
        tokenize_documents(read_table(spark, sf_dir, "documents")).drop("ids"),
        SEQUENCE_LENGTH,
    )


def quality_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's expected grade and probability of grade 1 or higher, training on 80% of the labels."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(0, folds=5)
    model = quality.fit_quality_model(
        documents, read_training_labels(spark, sf_dir, "quality")
    )
    graded = quality.grade_quality(documents, model, min_grade=1)
    return graded.select(
        "doc_id",
        held_out.alias("held_out"),
        "expected_grade",
        "tail_probability",
        "selected",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, training on 80% of the labels."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(0, folds=5)
    model = toxicity.fit_toxicity_model(
        documents, read_training_labels(spark, sf_dir, "toxic")
    )
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words from each document if they also occur earlier in the corpus."""
    return repeats.remove_repeated_passages(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in scratch space and read back each page's record metadata."""
    archive_dir = create_scratch_folder(spark, "archive")
    warc.write_archive(read_table(spark, sf_dir, "pages"), archive_dir)
    return warc.read_archive(
        spark,
        archive_dir,
        ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and return each document's total and dropped line counts and cleaned text digest."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    cleaned = remove_repeated_lines(
        documents, BOILERPLATE_MIN_DOCUMENTS, keep_first=False
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the preferred spelling (``form``) and group ``root`` of each word in the corpus vocabulary."""
    return find_spelling_variants(
        extract_word_occurrences(
            read_table(spark, sf_dir, "documents"), MIN_VARIANT_LENGTH
        )
    )


def dataset_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's digest and Merkle proof, its language's subtree root and the corpus root."""
    return build_document_manifest(read_table(spark, sf_dir, "documents"))


def find_spelling_variants(occurrences: DataFrame) -> DataFrame:
    """Group words into spelling variants. A preferred spelling is at least five times as frequent as its variants."""
    return group_variants(
        build_vocabulary(occurrences, MIN_VARIANT_LENGTH, MIN_VARIANT_COUNT),
        min_ratio=5,
    )


def build_document_manifest(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Build a Merkle manifest grouped by language with a fan-out of eight, passing through any ``extra_columns``."""
    leaves = documents.select(
        "doc_id", "lang", row_digest(*MANIFEST_FIELDS).alias("leaf"), *extra_columns
    )
    return build_manifest(leaves, group="lang", order="doc_id", fan_out=8)


def read_training_labels(
    spark: SparkSession, corpus_dir: str, label_column: str
) -> DataFrame:
    """Read ``label_column`` from the labels table as ``label``, excluding the held-out 20% of documents."""
    labels = read_table(spark, corpus_dir, "labels")
    return labels.where(~_in_fold(0, folds=5)).select(
        "doc_id", F.col(label_column).alias("label")
    )


def with_word_count(documents: DataFrame) -> DataFrame:
    """Add ``size``, the number of words in the text."""
    return documents.withColumn(
        "size",
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long"),
    )


def compute_mix_targets(sizes: dict[mixing.Source, int]) -> dict[mixing.Source, float]:
    """Allocate the total word count across sources by production weight. ``sizes`` must be ordered by source name."""
    return mixing.allocate_by_weight(
        sizes, dict(zip(sizes, cycle(SOURCE_WEIGHTS))), sum(sizes.values()), MAX_PASSES
    )


def tokenize_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces and checksum each piece's ids. The directory defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenize_into_pieces(
        documents, path, END_ID, SEQUENCE_LENGTH, word_by_word=True
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def _in_fold(fold: int, folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold
