"""Jobs that run the corpus operators on a data directory with production settings.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``) and, for the jobs that need them,
``labels.parquet`` (``doc_id``, ``quality``, ``toxic``) and ``benchmark.parquet`` (``item_id``, ``text``).
Jobs that train on the corpus hold out one fold and flag it in the output for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit

from lotwatch.cluster import new_work_dir
from lotwatch.llm.corpus import (
    doc_id,
    read_table,
    downsample_labels,
    text_or_empty,
    with_labels,
)
from lotwatch.llm.decontamination import find_contamination
from lotwatch.llm.exact_dedup import exact_copies
from lotwatch.llm.importance import resample
from lotwatch.llm.jaccard import find_near_duplicates
from lotwatch.llm.language import fit_language_model
from lotwatch.llm.lattice import Vocabulary
from lotwatch.llm.likelihood import fit_likelihood, score_likelihood
from lotwatch.llm.packing import pack_documents
from lotwatch.llm.records import read_records, write_records
from lotwatch.llm.sharding import shard_evenly
from lotwatch.llm.shingles import Similarity
from lotwatch.llm.tokens import Encoder, vocabulary_path
from lotwatch.llm.toxicity import fit_toxicity

TOKENIZER_FILE = "word_bpe_49k.json"
PIECES_FILE = "piece_bpe_32k.model"


def quality_selection(
    spark: SparkSession, data_dir: str, share: float = 0.8, seed: int = 0
) -> DataFrame:
    """Weight documents by similarity to those labelled high quality, and sample a fraction by weight."""
    docs = _read_documents(spark, data_dir)
    high_quality_docs = with_labels(
        docs, read_table(spark, data_dir, "labels"), "quality"
    ).filter("label = 1")
    return resample(docs, high_quality_docs, share, seed).drop("doc_key")


def token_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as binary token id records, then read them back and summarise each record."""
    records_dir = out_dir or new_work_dir(spark, "records")
    encoder = Encoder(vocabulary_path(TOKENIZER_FILE, tokenizer_dir), end_id=2)
    write_records(_read_documents(spark, data_dir), records_dir, encoder)
    return read_records(spark, records_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, shard_count: int = 16
) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating identical texts.

    ``law`` is the balancing metric. Adding a shard requires a full repack, so ``grown_shard`` is always null.
    """
    return shard_evenly(_read_documents(spark, data_dir), shard_count).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def near_copy_components(
    spark: SparkSession, data_dir: str, width: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to its connected component of near-duplicates."""
    components = find_near_duplicates(
        _read_documents(spark, data_dir), Similarity(width, threshold)
    )
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into training sequences and return each piece's sequence id and offset."""
    encoder = Encoder(vocabulary_path(TOKENIZER_FILE, tokenizer_dir), end_id=0)
    pieces = pack_documents(_read_documents(spark, data_dir), encoder, capacity)
    return pieces.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.3,
    labels_per_class: int = 200_000,
) -> DataFrame:
    """Train a toxicity classifier on three of four folds of the labelled documents, and score all documents.

    Training labels are capped at ``labels_per_class`` per class, so joining them to their texts needs no shuffle.
    Class priors are computed from all labels outside the held-out fold.
    """
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, folds=4)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    examples = with_labels(
        docs, downsample_labels(labels, "toxic", labels_per_class), "toxic"
    )
    model = fit_toxicity(examples, population=with_labels(docs, labels, "toxic"))
    scored = docs.select(
        doc_id(),
        held_out.alias("held_out"),
        model.score(text_or_empty()).alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def likelihood_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Fit the subword model and its baseline on six of seven folds, and score all documents."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, folds=7)
    vocabulary = Vocabulary.from_sentencepiece(
        vocabulary_path(PIECES_FILE, tokenizer_dir)
    )
    model = fit_likelihood(docs.filter(~held_out), vocabulary)
    extra_columns = {
        "held_out": held_out,
        "train_tokens": lit(model.tokens).cast("bigint"),
    }
    scores = score_likelihood(docs, model).withColumns(extra_columns)
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on four of five folds, and predict every document's language."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(0, folds=5)
    prediction = fit_language_model(docs.filter(~held_out)).predict(text_or_empty())
    predicted = docs.select(
        doc_id(), held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predicted.select("doc_id", "held_out", "prediction.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the match count and the closest match's item and span."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    closest_match = expr(
        "array_min(transform(matches, match -> struct(match.distance, match))).match"
    )
    return contamination.withColumn("closest", closest_match).selectExpr(
        "doc_id",
        "contaminated",
        "size(matches) AS n_matches",
        "closest.item_id",
        "closest.distance",
        "closest.start AS span_start",
        "closest.end AS span_end",
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return exact_copies(_read_documents(spark, data_dir)).drop("doc_key")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _in_fold(fold: int, folds: int) -> Column:
    """Test fold membership by the CRC-32 of the id string, which any tool can reproduce. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
