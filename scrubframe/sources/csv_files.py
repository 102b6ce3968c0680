"""CSV sinks and sources: exporting cleaned tables and parsing raw store export lines.

Exports quote fields holding a comma, quote or line break (inner quotes doubled), write NULL as an
empty unquoted field and empty text as `""`, and keep leading and trailing spaces, so reading the
folder back with the same schema gives the same rows. Raw store exports arrive as one table row per
physical line; `parse_csv_lines` maps their columns by each file's header with native string
functions, so a file is never parsed by one task as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reader token for NULL that cannot occur in data, so an empty quoted field reads back as ''.
_NULL_TOKEN = "\u0000null\u0000"

# A comma followed by an even number of double quotes up to the end of the line lies outside quotes.
FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*\z)'


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a CSV folder with a header line; fails if `path` exists unless `mode` says otherwise."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by `write_csv` (records may span lines) with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NULL_TOKEN)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def strip_line(line: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, r"^\x{FEFF}", ""), r"\r\z", "")


def unquote(field: Column) -> Column:
    """A field enclosed in double quotes loses them and '""' becomes '"'; other text is kept as is."""
    inner = field.substr(F.lit(2), F.length(field) - F.lit(2))
    return F.when(field.rlike(r'(?s)^".*"\z'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(line: Column) -> Column:
    """Fields of a CSV line; the quote-aware pattern only runs on lines that contain a quote."""
    return F.when(line.contains('"'), F.split(line, FIELD_SEPARATOR, -1)).otherwise(F.split(line, ",", -1))


def header_key(name: Column) -> Column:
    """Header names compare ignoring case, spaces and underscores."""
    return F.lower(F.regexp_replace(name, "[ _]", ""))


def parse_csv_lines(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse lines `(file_name, line_number, line)` of CSV files; adds `well_formed` and a column per field.

    The first line of each file is its header; columns are placed by header position. Empty lines,
    lines starting with '#' and repeats of the header are skipped. Lines with another number of fields
    than `fields` are not well-formed, and their fields are NULL.
    """
    stripped = lines.withColumn("_text", strip_line(F.col("line")))
    headers = stripped.groupBy("file_name").agg(F.min_by("_text", "line_number").alias("_header"))
    header_names = F.transform(split_fields(F.col("_header")), lambda f: header_key(unquote(f)))
    positions = headers.select(
        "file_name",
        "_header",
        *[F.array_position(header_names, F.lit(f.replace("_", "").replace(" ", "").lower())).alias(f"_pos_{i}") for i, f in enumerate(fields)],
    )
    body = stripped.join(positions, "file_name").filter(
        (F.col("_text") != F.lit("")) & ~F.col("_text").startswith("#") & (F.col("_text") != F.col("_header"))
    )
    body = body.withColumn("_fields", split_fields(F.col("_text")))
    good = F.size("_fields") == F.lit(len(fields))
    return body.select(
        "file_name",
        "line_number",
        "line",
        good.alias("well_formed"),
        *[
            F.when(good & (F.col(f"_pos_{i}") > 0), unquote(F.element_at("_fields", F.col(f"_pos_{i}").cast("int")))).alias(f)
            for i, f in enumerate(fields)
        ],
    )


def store_csv_lines(lines: DataFrame, fields: Sequence[str], path: str) -> tuple[DataFrame, DataFrame]:
    """Parse CSV lines once, store them under `path` (which must not exist yet), and return what is stored.

    The first table holds the rows of `fields` with their file name and line number, the second, the
    quarantine, the lines with a wrong number of fields as they came.
    """
    parsed = parse_csv_lines(lines, fields)
    kept_line = F.when(~F.col("well_formed"), F.col("line"))
    parsed.withColumn("line", kept_line).write.mode("errorifexists").partitionBy("well_formed").parquet(path)
    stored = lines.sparkSession.read.schema(parsed.schema).parquet(path)
    rows = stored.filter("well_formed").select("file_name", "line_number", *fields)
    return rows, stored.filter("not well_formed").select("file_name", "line_number", "line")
