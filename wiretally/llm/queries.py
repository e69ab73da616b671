"""Corpus operators applied with their production settings to the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wiretally.llm import (
    compression_bands,
    mixing,
    packing,
    quality,
    simhash,
    toxicity,
    warc,
)
from wiretally.llm.nn_descent import cluster_embeddings
from wiretally.llm.session import prepare_session
from wiretally.llm.training import in_fold
from wiretally.sources.datasets import load
from wiretally.workspace import allocate_folder

SOURCE_WEIGHTS = (1, 2, 3)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's token ID checksum and position in a 2048-token sequence."""
    chunks = packing.tokenize_and_split(_load_table(spark, data_dir, "documents"))
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def compression_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, compression ratios and quality filter result."""
    documents = _load_table(spark, data_dir, "documents").select("doc_id", "text")
    return compression_bands.with_quality_verdicts(documents).drop("text")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges and cluster at a cosine similarity threshold of 0.95."""
    return cluster_embeddings(_load_table(spark, data_dir, "embeddings"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and cluster at a maximum Hamming distance of 4."""
    clusters = simhash.cluster_by_simhash(_load_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC files, which are deleted when the application exits."""
    archive_dir = allocate_folder(spark, "warc")
    warc.write_archives(_load_table(spark, data_dir, "pages"), archive_dir.path)
    archive_dir.remove_at_exit()
    records = warc.read_archives(spark, archive_dir.path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, holding out 20% of labels."""
    documents = _load_table(spark, data_dir, "documents")
    scored = toxicity.with_toxicity(documents, toxicity_model(documents, data_dir))
    return scored.select(
        *_prediction_columns(_is_toxicity_holdout(), 0.5), "n_sentences", "offending"
    )


def toxicity_model(documents: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the holdout set."""
    labels = _load_table(documents.sparkSession, data_dir, "labels")
    return toxicity.train_toxicity(documents, labels.filter(~_is_toxicity_holdout()))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words ``taken`` from each document for a corpus-sized mix."""
    document_sizes = mixing.measure_documents(_load_table(spark, data_dir, "documents"))
    plan = mixing.plan_mix(
        document_sizes,
        mixing.assign_round_robin_weights(document_sizes, SOURCE_WEIGHTS),
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    mixed = mixing.with_copy_counts(document_sizes, plan, F.col("draw"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, holding out 25% of labels."""
    documents = _load_table(spark, data_dir, "documents")
    is_holdout = in_fold("doc_id", 4, 2)
    model = quality.train_quality_model(
        documents, _load_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return quality.with_quality_score(documents, model).select(
        *_prediction_columns(is_holdout, 0.7)
    )


def _is_toxicity_holdout() -> Column:
    return in_fold("doc_id", 5, 0)


def _prediction_columns(is_holdout: Column, threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def _load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    prepare_session(spark)
    return load(spark, data_dir, table)
