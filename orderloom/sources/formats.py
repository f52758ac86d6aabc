"""Schema-enforced loading and lossless export for Parquet, CSV and JSON Lines."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions.records import (
    flat_json_pattern,
    parse_json_record,
    fast_path_csv_pattern,
    fast_path_json_pattern,
)

FILE_FORMATS = ("csv", "json", "parquet")

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_RFC_4180_OPTIONS = {
    "header": True,
    "escape": '"',
    # This would default to the NUL character, which would then be dropped from quoted text.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "csv": {**_RFC_4180_OPTIONS, **_TIMESTAMP_OPTIONS},
    "json": _TIMESTAMP_OPTIONS,
    "parquet": {},
}
_READ_OPTIONS = {
    "csv": {
        **_RFC_4180_OPTIONS,
        "mode": "FAILFAST",
        "multiLine": True,
        "enforceSchema": False,
        "unescapedQuoteHandling": "RAISE_ERROR",
        # Use a null sentinel that never occurs in the data, so only an unquoted empty field is
        # read as null and a quoted one stays an empty string.
        "nullValue": uuid4().hex,
    },
    "json": {"mode": "FAILFAST", "allowSingleQuotes": False},
    "parquet": {},
}


def load_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    *,
    verify: bool = True,
) -> DataFrame:
    """Read a file or folder with a declared schema, failing on any malformed record.

    Spark parses only the columns that a query uses, so a bad value elsewhere would go unnoticed.
    It also tolerates some malformed records. CSV and JSON are therefore validated eagerly as raw
    text. Unless every line matches the fast-path pattern for the schema, they are also parsed in
    full; `verify=False` skips both passes. A large CSV file is split across tasks if validation
    finds no multiline records, and is otherwise read by a single task.
    """
    _validate_format(file_format)
    reader = spark.read.schema(schema).options(**_READ_OPTIONS[file_format])
    if not verify or file_format == "parquet":
        return reader.load(path, file_format)
    text_df = spark.read.text(path)
    raw_df = text_df.selectExpr(
        "value", "_metadata.file_path AS file", "_metadata.file_block_start"
    )
    if file_format == "csv":
        full_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        # Partition columns are encoded in the paths, not stored in the files.
        file_schema = StructType(
            [f for f in full_schema if f.name not in text_df.columns[1:]]
        )
        profile = _profile_csv(raw_df, file_schema)
        df = reader.option("multiLine", not _is_csv_splittable(profile)).load(
            path, file_format
        )
    else:
        df = reader.load(path, file_format)
        profile = _profile_json(raw_df, df)
    if profile.unusual:
        df.write.save(format="noop", mode="append")
    if file_format == "json" and profile.stray:
        snippet = F.min(F.left("value", F.lit(200))).alias("problem")
        bad_record = (
            raw_df.filter(_is_malformed_json(df)).groupBy("file").agg(snippet).first()
        )
        raise ValueError(f"MALFORMED json in {bad_record.file}: {bad_record.problem}")
    return df


def export_table(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write `df` to a new folder so that it round-trips losslessly through `load_table`."""
    _validate_format(file_format)
    df.write.save(path, file_format, **_WRITE_OPTIONS[file_format])


def _profile_csv(raw_df: DataFrame, schema: StructType) -> Row:
    """Find a file with an `unclosed` quote, and count `irregular` lines and `unusual` files.

    A file is unusual unless it has the expected header and all other lines match the fast path.
    """
    flagged_df = raw_df.withColumn(
        "fits", F.col("value").rlike(fast_path_csv_pattern(schema))
    )
    # Fast-path lines always have balanced quotes, so only unmatched lines need further checks.
    unmatched = F.when(~F.col("fits"), F.col("value"))
    quote_count = F.octet_length(unmatched) - F.octet_length(
        F.replace(unmatched, F.lit('"'))
    )
    # With multiLine disabled, Spark would silently skip whitespace-only lines.
    is_irregular = (quote_count % 2 == 1) | unmatched.rlike(r"\A[\x00- ]+\z")
    is_header = F.col("value") == ",".join(schema.names)
    has_header = F.first(
        F.when(F.col("file_block_start") == 0, is_header), ignorenulls=True
    )
    file_stats = flagged_df.groupBy("file").agg(
        (F.sum(quote_count) % 2 == 1).alias("unclosed"),
        F.count_if(is_irregular).alias("irregular"),
        (has_header & (F.count_if(is_header | ~F.col("fits")) == 1)).alias("usual"),
    )
    return file_stats.agg(
        F.min(F.when(F.col("unclosed"), F.col("file"))).alias("unclosed"),
        F.sum("irregular").alias("irregular"),
        (F.count("*") - F.count_if("usual")).alias("unusual"),
    ).first()


def _is_csv_splittable(profile: Row) -> bool:
    """Return whether the CSV files can be split at any line break. Raises on an unclosed quote."""
    if profile.unclosed:
        raise ValueError(f"MALFORMED csv in {profile.unclosed}: unclosed quote")
    return not profile.irregular


def _profile_json(raw_df: DataFrame, parsed_df: DataFrame) -> Row:
    """Count lines that miss the fast path (`unusual`) and those that are malformed (`stray`)."""
    unmatched_df = raw_df.filter(
        ~F.col("value").rlike(fast_path_json_pattern(parsed_df.schema))
    )
    malformed_count = F.count_if(_is_malformed_json(parsed_df))
    return unmatched_df.agg(
        F.count("*").alias("unusual"), malformed_count.alias("stray")
    ).first()


def _is_malformed_json(df: DataFrame) -> Column:
    """Flag lines that are not exactly one JSON object with strings or nulls in string columns."""
    line = F.col("value")
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    is_flat = line.rlike(
        flat_json_pattern([name for name in df.columns if name not in string_cols])
    )
    return F.when(
        ~is_flat & line.rlike(r"\S"), parse_json_record(line, string_cols).isNull()
    )


def _validate_format(file_format: str) -> None:
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"unknown file format {file_format!r}; expected one of {FILE_FORMATS}"
        )
