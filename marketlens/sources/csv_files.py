"""Read and write RFC 4180 CSV: a header row, doubled quotes and multiline quoted fields.

Spark's defaults escape with backslashes and trim surrounding whitespace, which alters free text.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from marketlens.functions.text import non_empty

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": True, "enforceSchema": False}

# Multiline CSV files are not splittable (one task reads each file), so cap the rows per file.
ROWS_PER_FILE = 500_000


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV to a new directory.

    Nulls are written as empty fields, empty strings as a pair of quotes, and arrays as JSON.
    """
    json_cols = {
        name: to_json(name) for name, dtype in df.dtypes if dtype.startswith("array")
    }
    writer = df.withColumns(json_cols).write
    writer.options(**_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE).csv(
        path
    )


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`export_csv` losslessly."""
    # Use a random nullValue: the default (empty string) would also read quoted empty strings as null.
    options = {
        **_CSV_READ_OPTIONS,
        "lineSep": "\n",
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).csv(path)


def load_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    defaults: Mapping[str, object] | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """Read CSV files whose header matches ``schema`` and validate every row.

    Each file's line ending (LF or CRLF) is detected from its header. Empty fields, quoted or not,
    are read as null and filled with the column's default. Returns the typed columns plus
    ``delivered``, a struct of the raw string values, and ``rejection``, the row's validation errors
    or null if it is valid.
    """
    defaults = defaults or {}
    typed_cols = []
    errors = [when(col("_broken").isNotNull(), "wrong number of fields")]
    for field in schema:
        raw = col(field.name)
        parsed = raw.try_cast(field.dataType)
        default = lit(defaults.get(field.name)).cast(field.dataType)
        typed_cols.append(
            when(raw.isNull(), default).otherwise(parsed).alias(field.name)
        )
        cast_error = f"{field.name} is no {field.dataType.simpleString()}"
        errors.append(when(raw.isNotNull() & parsed.isNull(), cast_error))
        if field.name in required:
            errors.append(
                when(raw.isNull() & default.isNull(), f"{field.name} is missing")
            )
    return _read_csv_as_strings(spark, path, schema.names).select(
        *typed_cols,
        struct(*schema.names).alias("delivered"),
        non_empty(concat_ws("; ", *errors)).alias("rejection"),
    )


def _read_csv_as_strings(
    spark: SparkSession, path: str, names: Sequence[str]
) -> DataFrame:
    """Read all columns as strings, using each file's own line separator.

    ``lineSep`` is set explicitly because auto-detection rewrites line breaks in quoted fields.
    """
    string_schema = StructType(
        [StructField(name, StringType()) for name in [*names, "_broken"]]
    )
    file_path = col("_metadata.file_path")

    def read_with_line_sep(line_sep: str) -> DataFrame:
        options = {
            **_CSV_READ_OPTIONS,
            "lineSep": line_sep,
            "columnNameOfCorruptRecord": "_broken",
        }
        return spark.read.schema(string_schema).options(**options).csv(path)

    header_has_cr = min_by(col("value").endswith("\r"), "line")
    headers = (
        spark.read.text(path, lineSep="\n")
        .where(col("_metadata.file_block_start") == 0)
        .select(
            file_path.alias("file"),
            "value",
            monotonically_increasing_id().alias("line"),
        )
        .groupBy("file")
        .agg(header_has_cr)
    )
    is_crlf_file = file_path.isin(
        [name for name, has_cr in headers.collect() if has_cr]
    )
    return (
        read_with_line_sep("\n")
        .where(~is_crlf_file)
        .union(read_with_line_sep("\r\n").where(is_crlf_file))
    )
