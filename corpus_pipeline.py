"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Its result is checkpointed as Parquet on shared
storage and read back, so losing an executor never recomputes an earlier stage.

Every stage reads untruncated text, treats null text as empty, handles null or duplicate ids like
any other, and returns no rows for empty input. All stages except the last pass every column
through unchanged, regardless of its name.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wiretally.llm import compression_bands, mixing, packing, simhash, toxicity
from wiretally.llm.queries import SOURCE_WEIGHTS, toxicity_model
from wiretally.llm.session import prepare_session
from wiretally.session import cluster_session, local_session
from wiretally.sources.datasets import load
from wiretally.sources.files import Folder
from wiretally.workspace import spool


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Keep empty ones."""
    return toxicity.drop_toxic(docs, toxicity_model(docs, sf_dir), threshold=0.5)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty, too short, repetitive or incompressible."""
    return compression_bands.drop_rejected(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each cluster of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its weight. Copies keep their id."""
    weights = mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, budget=1.0, max_epochs=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's token ids and its placement in a sequence of at most 2048 tokens."""
    return packing.pack_pieces(
        packing.tokenize_and_split(docs, capacity=2048), capacity=2048
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also hold ``labels``."""
    prepare_session(spark)
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = spool(stage(spark, docs, sf_dir))
    return docs


def write_sequences(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Run all stages and write one Parquet row per sequence to a new ``output_dir``."""
    if Folder(spark, output_dir).exists():
        raise FileExistsError(f"{output_dir} exists already")
    packing.assemble_sequences(run(spark, data_dir)).write.parquet(output_dir)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "--data-dir", required=True, help="holds the documents and their labels"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args(argv)
    cores = args.local
    with (
        local_session(cores) if cores else cluster_session("wiretally corpus")
    ) as spark:
        write_sequences(spark, args.data_dir, args.output)


if __name__ == "__main__":
    main()
