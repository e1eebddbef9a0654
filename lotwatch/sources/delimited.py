"""Readers for delimited files with a header, where quoted fields may span lines.

Folders, streams and archives of any size share one code path: Spark's text source loads a file's whole
``body``, which is split into *records* and their ``fields`` inside the JVM. Record boundaries depend on
all preceding quotes, so each file is read by a single task and large feeds should be delivered as many
files. Convert a file that does not fit in memory once, with :func:`read_large_by_header`.

Fields map to columns by position. Fields that are empty, missing or cannot be cast to their type are null;
extra fields are ignored, and empty lines are skipped.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from lotwatch.feeds import Feed
from lotwatch.functions import text
from lotwatch.functions.records import (
    split_by_feed_delimiter,
    parse_field,
    split_fields,
    split_records,
    value_at,
)
from lotwatch.operators.frames import create_small_df, with_columns_no_pushdown


def read_texts(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the ``file_id`` and ``body`` of each non-empty file. Filtering on the ID avoids opening other files."""
    return reader.text(path, wholetext=True).select(
        _file_id("_metadata.file_name"), col("value").alias("body")
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file_id`` of each non-empty file without opening it."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(_file_id("_metadata.file_name"))
    )


def list_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file_id`` of each zero-byte file. Spark lists these files, but its readers emit no rows for them."""
    file_rows = [
        {"name": file.rpartition("/")[2]} for file in spark.read.text(path).inputFiles()
    ]
    files = create_small_df(spark, file_rows, "name string").select(_file_id("name"))
    return files.join(list_files(spark, path), "file_id", "left_anti")


def split_texts(texts: DataFrame, delimiter: str | None = None) -> DataFrame:
    """Explode each ``body`` into one row per record, with ``record_no`` (0 for the header) and ``fields``.

    If ``delimiter`` is omitted, each file is split using the delimiter of its ``feed``.
    """
    if delimiter is None:
        records = split_by_feed_delimiter(split_records, "body")
        fields = split_by_feed_delimiter(split_fields, "record")
    else:
        records = split_records("body", delimiter)
        fields = split_fields("record", delimiter)
    passthrough_columns = [name for name in texts.columns if name != "body"]
    exploded = texts.select(
        *passthrough_columns, posexplode(records).alias("record_no", "record")
    )
    return exploded.select(
        *passthrough_columns, col("record_no").cast("bigint"), fields.alias("fields")
    )


def parse_feed_records(
    records: DataFrame, feed: Feed, *extra_columns: str
) -> DataFrame:
    """Parse non-header records into ``file_id``, ``extra_columns`` and the feed's declared columns."""
    columns = (
        value_at(position).alias(name) for position, name in enumerate(feed.columns)
    )
    return _with_declared_types(
        records.filter("record_no > 0").select("file_id", *extra_columns, *columns),
        feed,
    )


def read_feed_files(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    feed: Feed,
    *extra_columns: str,
) -> DataFrame:
    """Read a feed's file or folder as a batch or stream, and parse it with :func:`parse_feed_records`."""
    return parse_feed_records(
        split_texts(read_texts(reader, path), feed.delimiter), feed, *extra_columns
    )


def read_by_header(
    spark: SparkSession, path: str, feed: Feed, headings: Mapping[str, str]
) -> DataFrame:
    """Read a feed's records, mapping columns by header name. All files must have the same layout.

    Each column is looked up by its entry in ``headings``, defaulting to its own name. Missing columns are null.
    """
    records = split_texts(read_texts(spark.read, path), feed.delimiter)
    first_header = (
        records.filter("record_no = 0")
        .limit(1)
        .selectExpr("explode(fields) AS heading")
    )
    header = [
        heading for (heading,) in first_header.select(parse_field("heading")).collect()
    ]
    return _map_columns_by_header(
        records.filter("record_no > 0"), header, value_at, feed, headings
    )


def read_large_by_header(
    spark: SparkSession, path: str, feed: Feed, headings: Mapping[str, str]
) -> DataFrame:
    """Like :func:`read_by_header`, but use Spark's CSV reader, which buffers one record instead of a whole file.

    A trailing CR in a record's last non-empty field is treated as part of the line ending, even if quoted.
    Unescaped quotes follow Spark's rules, and a record with more than 20,480 fields raises an error.
    """
    # Set lineSep explicitly, because auto-detection would alter line endings inside fields.
    options = {"sep": feed.delimiter, "escape": '"', "multiLine": True, "lineSep": "\n"}
    num_columns = len(spark.read.csv(path, **options).columns)
    # Read one extra column to detect records with more fields than the header.
    names = [f"_c{position}" for position in range(num_columns + 1)]
    reader = spark.read.schema(", ".join(f"{name} string" for name in names)).options(
        **options
    )

    def is_last_field(position: int) -> Column:
        return coalesce(*names[position + 1 :], lit(None)).isNull()

    def get_value(position: int) -> Column:
        field = col(names[position])
        return nullif(
            when(is_last_field(position), regexp_replace(field, r"\r\z", "")).otherwise(
                field
            ),
            lit(""),
        )

    is_not_blank = ~(col(names[0]).eqNullSafe("\r") & is_last_field(0))
    header = list(
        reader.csv(path, header=False)
        .select(*map(get_value, range(num_columns)))
        .first()
        or ()
    )
    if header == [None]:
        raise ValueError(f"{path} must begin with its header.")
    return _map_columns_by_header(
        reader.csv(path, header=True).filter(is_not_blank),
        header,
        get_value,
        feed,
        headings,
    )


def _map_columns_by_header(
    records: DataFrame,
    header: list[str],
    get_value: Callable[[int], Column],
    feed: Feed,
    headings: Mapping[str, str],
) -> DataFrame:
    if unknown := (set(headings) - set(feed.columns)) | (
        set(headings.values()) - set(header)
    ):
        raise ValueError(
            f"No such columns: {sorted(unknown)}. The files have {header}."
        )

    def resolve_column(heading: str) -> Column:
        return (
            get_value(header.index(heading))
            if heading in header
            else lit(None).cast("string")
        )

    columns = (
        resolve_column(headings.get(name, name)).alias(name) for name in feed.columns
    )
    return _with_declared_types(records.select(*columns), feed)


def _file_id(file_name: str) -> Column:
    """Derive ``file_id`` from a numeric file name such as ``17.csv``, falling back to a hash of the name."""
    numeric_stem = (
        f"nullif(regexp_extract({file_name}, '^(0|-?[1-9][0-9]*)[.][ct]sv$', 1), '')"
    )
    return expr(
        f"coalesce(try_cast({numeric_stem} AS BIGINT), xxhash64({file_name})) AS file_id"
    )


def _with_declared_types(df: DataFrame, feed: Feed) -> DataFrame:
    casts = {
        name: text.cast_field(name, dtype)
        for name, dtype in feed.columns.items()
        if dtype != "string"
    }
    coordinate_casts = {
        name: casts.pop(name) for name in feed.coordinates or () if name in casts
    }
    if coordinate_casts:
        df = with_columns_no_pushdown(df, coordinate_casts).select(df.columns)
    return df.withColumns(casts)
