"""Parallel reading of large CSV files whose values may contain line breaks.

Spark reads a multiline CSV file in a single task, because a split could start inside a quoted
value. In RFC 4180 text, however, a line starts inside a value if and only if an odd number of
quotes precede it. The file is therefore read as plain text in ordinary splits, a running quote
count is computed across splits, and the few multiline records are reassembled before all records
are parsed in parallel.
"""

import csv
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_csv
from pyspark.sql.types import StringType, StructField, StructType

from tallymill.functions.keys import quoted
from tallymill.operators.frames import aggregate, union_by_name
from tallymill.operators.joins import broadcast_if_small
from tallymill.operators.ordered import with_running_total
from tallymill.operators.sizing import estimate_input_bytes
from tallymill.session import materialize
from tallymill.sources.landed import FileSelection

# Counting quotes requires a shuffle, which only pays off for files of at least this many splits.
_MIN_SPLITS_FOR_CHUNKING = 4

# An RFC 4180 record: each field is either quoted, with inner quotes doubled, or has no quotes.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"


def has_oversized_file(files_df: DataFrame) -> bool:
    """Return whether any listed file is several times larger than Spark's split size."""
    spark = files_df.sparkSession
    total_bytes = estimate_input_bytes(files_df)
    conf = spark._jsparkSession.sessionState().conf()
    bytes_per_core = max(
        total_bytes // spark.sparkContext.defaultParallelism,
        conf.filesOpenCostInBytes(),
    )
    threshold = _MIN_SPLITS_FOR_CHUNKING * min(
        bytes_per_core, conf.filesMaxPartitionBytes()
    )
    return (
        total_bytes > threshold
        and not files_df.filter(col("length") > threshold).isEmpty()
    )


def get_partition_columns(
    spark: SparkSession, location: str, schema: StructType
) -> list[StructField]:
    """Return the declared columns that come from ``name=value`` partition directories."""
    partition_names = {name.lower() for name in spark.read.text(location).columns[1:]}
    return [field for field in schema if field.name.lower() in partition_names]


def read_csv_in_splits(
    spark: SparkSession,
    location: str,
    schema: StructType,
    options: Mapping[str, str],
    selection: FileSelection,
) -> DataFrame | None:
    """Read the declared columns present in the CSV files, parsing each file by its own header.

    Returns None if any quoting violates RFC 4180, which would make the quote count unreliable.
    """
    partition_fields = get_partition_columns(spark, location, schema)
    partition_cols = [quoted(field.name) for field in partition_fields]
    reader = spark.read.schema(
        StructType([StructField("value", StringType()), *partition_fields])
    )
    lines_df = _add_running_quote_count(
        reader.text(location, lineSep="\n"), selection, partition_cols
    )
    headers_df = aggregate(
        lines_df.filter("_split = 0 AND _text NOT IN ('', '\\r')"),
        ["_file"],
        _header="min_by(_text, _line)",
    )
    headers_df = materialize(headers_df, "csv-headers")
    headers = sorted(
        header for (header,) in headers_df.select("_header").distinct().collect()
    )
    if (
        any(header.count('"') % 2 for header in headers)
        or not _find_malformed_lines(lines_df).isEmpty()
    ):
        return None

    records_df = _assemble_records(
        lines_df.join(broadcast_if_small(headers_df), "_file"), partition_cols
    )
    parsed_dfs = [spark.range(0).select()]
    for header in headers:
        data_df = records_df.filter(
            (col("_header") == header) & (col("_text") != header.rstrip("\r"))
        )
        parsed = from_csv(
            "_text", _schema_from_header(header, schema).toDDL(), dict(options)
        )
        parsed_dfs.append(
            data_df.select(parsed.alias("_row"), *partition_cols).select(
                "_row.*", *partition_cols
            )
        )
    return union_by_name(parsed_dfs)


def _add_running_quote_count(
    text_df: DataFrame, selection: FileSelection, partition_cols: list[str]
) -> DataFrame:
    """Add a per-file running count of the lines that open or close a multiline quoted value."""
    lines_df = selection.pick(
        text_df,
        *partition_cols,
        "xxhash64(_metadata.file_path) AS _file",
        "_metadata.file_block_start AS _split",
        "monotonically_increasing_id() AS _line",
        "value AS _text",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS _odd""",
    )
    return with_running_total(
        lines_df, ["_file"], ["_split", "_line"], "_odd", "_odd_lines"
    ).selectExpr(
        "*",
        "(_odd_lines - _odd) % 2 = 1 AS _starts_inside",
        "_odd_lines % 2 = 1 AS _ends_inside",
    )


def _find_malformed_lines(lines_df: DataFrame) -> DataFrame:
    balanced_text = expr(
        """concat(if(_starts_inside, '"', ''), _text, if(_ends_inside, '"', ''))"""
    )
    candidates_df = lines_df.filter("""contains(_text, '"') OR _text LIKE '%\\r_%'""")
    return candidates_df.filter(~balanced_text.rlike(_RECORD_PATTERN))


def _assemble_records(lines_df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Merge lines into one ``_text`` per record. As in Spark, a file's line endings become LF."""
    is_crlf = "endswith(_header, '\\r') AND endswith(_text, '\\r')"
    lines_df = lines_df.withColumn(
        "_text", expr(f"if({is_crlf}, left(_text, length(_text) - 1), _text)")
    )
    multiline_df = aggregate(
        lines_df.filter("_starts_inside OR _ends_inside"),
        ["_file", "(_odd_lines + 1) DIV 2 AS _record", "_header", *partition_cols],
        _text="array_join(sort_array(collect_list(struct(_split, _line, _text)))._text, '\\n')",
    )
    return union_by_name(
        [
            lines_df.filter("NOT (_starts_inside OR _ends_inside) AND _text <> ''"),
            multiline_df,
        ]
    )


def _schema_from_header(header: str, schema: StructType) -> StructType:
    fields_by_name = {field.name.lower(): field for field in schema}
    return StructType(
        [
            fields_by_name.pop(name.lower(), None)
            or StructField(f"_undeclared_{index}", StringType())
            for index, name in enumerate(next(csv.reader([header])))
        ]
    )
