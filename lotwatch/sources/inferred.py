"""Load delimited files with schema inference: column names come from the header, types from all records."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from lotwatch.functions.records import value_at
from lotwatch.operators.file_checks import infer_schemas
from lotwatch.sources.delimited import read_texts, split_texts

# The types of the long-format value columns, followed by the value column used for each inferred type.
_VALUE_TYPES = {
    "whole_value": "bigint",
    "double_value": "double",
    "time_value": "timestamp_ntz",
    "text_value": "string",
}
_VALUE_COLUMNS = {
    "int": "whole_value",
    "bigint": "whole_value",
    "double": "double_value",
    "timestamp": "time_value",
    "string": "text_value",
}
_CELL = {
    "column_no": "int",
    "column_name": "string",
    "column_type": "string",
    **_VALUE_TYPES,
}


@dataclass(frozen=True)
class InferredTable:
    """Typed ``records`` together with the name and inferred type of each column.

    Header names may be empty or duplicated, so ``records`` uses ``file_id``, ``record_no``, ``column_1`` and so on.
    """

    columns: Sequence[tuple[str, str]]
    records: DataFrame

    def rows(self) -> DataFrame:
        """Return one row per record, with column names taken from the header."""
        return self.records.drop("file_id", "record_no").toDF(
            *(name for name, _ in self.columns)
        )

    def cells(self) -> DataFrame:
        """Unpivot to one row per record and column, using the same schema for all files."""

        def build_cell(column_no: int, name: str, dtype: str) -> Column:
            values = (
                f"column_{column_no}" if field == _VALUE_COLUMNS[dtype] else lit(None)
                for field in _VALUE_TYPES
            )
            return struct(lit(column_no), lit(name), lit(dtype), *values).cast(
                cell_type
            )

        cell_type = (
            f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in _CELL.items())}>"
        )
        cells = array(
            *(
                build_cell(column_no, *column)
                for column_no, column in enumerate(self.columns, 1)
            )
        )
        return self.records.select(
            "file_id", "record_no", inline(cells.cast(f"array<{cell_type}>"))
        )


def read_delimited(
    spark: SparkSession, path: str, delimiter: str = ","
) -> InferredTable:
    """Load a file or folder of files. Types are inferred in one pass over all records, so no value is lost."""
    records = split_texts(read_texts(spark.read, path), delimiter)
    schema = sorted(infer_schemas(records.withColumn("feed", lit(path))).collect())
    columns = (
        value_at(column_no - 1)
        .try_cast(dtype.replace("timestamp", "timestamp_ntz"))
        .alias(f"column_{column_no}")
        for _, column_no, _, dtype in schema
    )
    typed_df = records.filter("record_no > 0").select("file_id", "record_no", *columns)
    return InferredTable([(name, dtype) for _, _, name, dtype in schema], typed_df)
