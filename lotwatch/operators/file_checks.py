"""Schema-agnostic data quality checks for input files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    get,
    isnotnull,
    lit,
    min_by,
    nullif,
    posexplode_outer,
    sha2,
    size,
    transform,
    when,
)

from lotwatch.cluster import checkpointed
from lotwatch.functions import text
from lotwatch.functions.records import (
    split_by_feed_delimiter,
    parse_field,
    split_fields,
    split_records,
)
from lotwatch.operators.joins import skew_join

# Candidate types for schema inference. The three numeric types are ordered from narrowest to widest.
TYPES = ("int", "bigint", "double", "timestamp", "string")
_INT, _BIGINT, _DOUBLE, _TIMESTAMP, _STRING = range(len(TYPES))


def audit_files(raw_files: DataFrame) -> DataFrame:
    """Report each file's record count, field count mismatches against its header, and the file it duplicates.

    Each ``body`` is read once and never shuffled; duplicates are detected by the SHA-256 digest of the full content.
    """
    count_exprs = {
        "record_count": "greatest(size(records) - 1, 0)",
        "short_records": "size(filter(widths, width -> width < widths[0]))",
        "long_records": "size(filter(widths, width -> width > widths[0]))",
        "multiline_records": "size(filter(records, (record, i) -> i > 0 AND contains(record, '\\n')))",
    }
    file_stats = checkpointed(
        raw_files.withColumns(
            {
                "digest": sha2("body", 256),
                "records": split_by_feed_delimiter(split_records, "body"),
            }
        )
        .withColumn(
            "widths",
            transform(
                "records",
                lambda record: size(split_by_feed_delimiter(split_fields, record)),
            ),
        )
        .selectExpr(
            "file_id",
            "feed",
            "digest",
            *(f"bigint({expr}) AS {name}" for name, expr in count_exprs.items()),
        )
    )
    join_keys = ["feed", "digest"]
    originals = file_stats.groupBy(join_keys).agg(
        F.min("file_id").alias("original"), count("*").alias("copies")
    )
    joined = skew_join(
        file_stats, originals.filter("copies > 1"), join_keys, weight="copies"
    )
    return joined.select(
        "file_id", "feed", *count_exprs, nullif("original", "file_id").alias("copy_of")
    )


def infer_schemas(records: DataFrame) -> DataFrame:
    """Infer each feed's schema, using the earliest header's names and the narrowest type that fits each column."""
    fields = (
        # Every record has a field. With plain posexplode, Catalyst would split it twice to check that it is non-empty.
        records.select(
            "file_id",
            "feed",
            "record_no",
            posexplode_outer("fields").alias("position", "field"),
        )
        .withColumn("value", parse_field("field"))
        .withColumn("name", F.expr("if(record_no = 0, coalesce(value, ''), NULL)"))
        .withColumn(
            "kind",
            when(
                F.expr("record_no > 0 AND value IS NOT NULL"), _narrowest_type("value")
            ),
        )
    )
    # With the name as a grouping key, the pass over all fields aggregates only numeric values and avoids a sort.
    type_bounds = fields.groupBy("feed", "position", "name").agg(
        F.expr("min(if(record_no = 0, file_id, NULL)) AS named_in"),
        F.min("kind").alias("narrowest"),
        F.max("kind").alias("widest"),
    )
    columns = type_bounds.groupBy("feed", "position").agg(
        F.min("named_in").alias("named_in"),
        min_by("name", "named_in").alias("column_name"),
        F.expr(
            f"if(max(widest) <= {_DOUBLE} OR min(narrowest) = max(widest), max(widest), {_STRING}) AS kind"
        ),
    )
    return (
        columns.withColumn(
            "earliest_header", F.min("named_in").over(Window.partitionBy("feed"))
        )
        .filter("named_in = earliest_header")
        .withColumn("column_type", get(lit(list(TYPES)), "kind"))
        .selectExpr("feed", "position + 1 AS column_no", "column_name", "column_type")
    )


def _narrowest_type(value_col: str) -> Column:
    def can_cast(data_type: str) -> Column:
        return isnotnull(text.cast_field(value_col, data_type))

    numeric_type = (
        when(can_cast("int"), _INT).when(can_cast("bigint"), _BIGINT).otherwise(_DOUBLE)
    )
    is_numeric = text.matches(
        value_col,
        f"{text.PADDING_PATTERN}(?:{text.DECIMAL_PATTERN}|NaN){text.PADDING_PATTERN}",
    )
    return (
        when(is_numeric, numeric_type)
        .when(can_cast("timestamp_ntz"), _TIMESTAMP)
        .otherwise(_STRING)
    )
