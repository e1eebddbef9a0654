"""Exact deduplication using only built-in DataFrame functions.

Texts are grouped by a 128-bit hash and then by their bytes, so a hash collision never merges
distinct texts. Map-side partial aggregation limits skew: even a text that makes up a third of the
corpus is shuffled only once per task. Only ids and hashes are joined afterwards.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, md5, regexp_replace, sha2, unhex

from lotwatch.cluster import written
from lotwatch.llm.corpus import doc_key, filter_by_doc_keys, text_or_empty
from lotwatch.operators.joins import skew_join

# Matches any run of ASCII whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def _md5(text: Column) -> Column:
    return unhex(md5(text))


def exact_copies(
    docs: DataFrame, content_hash: Callable[[Column], Column] = _md5
) -> DataFrame:
    """Group documents whose texts are identical after collapsing each run of ASCII whitespace to one space.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the smallest id in the group),
    ``group_size``, ``kept``, ``text_sha256`` (of the normalised text) and ``doc_key``.

    Null and empty texts form one group. A null id is kept only if its group has no other id.
    Duplicate rows are all counted and get the same result. Empty input returns no rows.
    """
    texts = docs.select(
        doc_key(),
        regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " ").alias(
            "text"
        ),
    )
    texts = texts.withColumn("hash", content_hash(col("text")))
    groups = written(_group_identical_texts(texts).drop("text"))
    doc_hashes = written(texts.drop("text"))

    collisions = groups.groupBy("hash").count().filter("count > 1").select("hash")
    if collisions.isEmpty():
        joined = skew_join(doc_hashes, groups, ["hash"], "group_size")
    else:
        # On a hash collision, add the text to the join key so that each row matches only its own group.
        colliding_texts = texts.join(collisions, "hash", "left_semi")
        joined_on_text = colliding_texts.join(
            _group_identical_texts(colliding_texts), ["hash", "text"]
        ).drop("text")
        joined_on_hash = skew_join(
            doc_hashes.join(collisions, "hash", "left_anti"),
            groups,
            ["hash"],
            "group_size",
        )
        joined = joined_on_hash.unionByName(joined_on_text)

    is_kept = col("doc_key.doc_id").eqNullSafe(col("keep_id"))
    return joined.select(
        "doc_key.doc_id",
        "keep_id",
        "group_size",
        is_kept.alias("kept"),
        "text_sha256",
        "doc_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep exactly one row per :func:`exact_copies` group, preserving all columns."""
    canonical = exact_copies(docs).filter("kept")
    return filter_by_doc_keys(
        docs,
        canonical.groupBy("text_sha256", "keep_id").agg(
            F.min("doc_key").alias("doc_key")
        ),
    )


def _group_identical_texts(texts: DataFrame) -> DataFrame:
    aggregates = F.min("doc_key.doc_id").alias("keep_id"), count("*").alias(
        "group_size"
    )
    return (
        texts.groupBy("hash", "text")
        .agg(*aggregates)
        .withColumn("text_sha256", sha2("text", 256))
    )
