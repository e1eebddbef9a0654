"""Convert raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA OUT

The pipeline runs language filtering, exact deduplication, near deduplication and benchmark
decontamination, then packs the remaining documents. Each stage writes its output as Parquet to the shared
work directory for the next stage to read, so losing an executor only recomputes part of one stage.

The filtering stages preserve all columns, including extra ones. The first stage drops texts that are null
or contain no letters, and the second removes duplicate rows. Null ids and texts of any length are
supported, and every stage accepts an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from lotwatch.cluster import written
from lotwatch.llm.corpus import read_table
from lotwatch.llm.decontamination import drop_contaminated
from lotwatch.llm.exact_dedup import drop_exact_duplicates
from lotwatch.llm.jaccard import drop_near_duplicates
from lotwatch.llm.language import fit_language_model, filter_by_language_score
from lotwatch.llm.packing import pack_documents
from lotwatch.llm.queries import TOKENIZER_FILE
from lotwatch.llm.shingles import Similarity
from lotwatch.llm.tokens import Encoder, vocabulary_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and keep the texts it classifies confidently."""
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each connected component of near duplicates (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, Similarity(width=5, threshold=0.8))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table with up to 20% of its words changed."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning each chunk's token ids, checksum and position."""
    chunks = pack_documents(
        docs, Encoder(vocabulary_path(TOKENIZER_FILE), end_id=0), capacity=2048
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "out_dir", help="a new folder for the packed pieces, as Parquet"
    )
    args = parser.parse_args()
    run_pipeline(
        SparkSession.builder.appName("corpus_pipeline").getOrCreate(), args.data_dir
    ).write.parquet(args.out_dir)
