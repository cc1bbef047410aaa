"""SQL that maps CSV columns by each file's own header, for views over files with mixed headers.

A view cannot inspect the headers before it is planned. The files are therefore registered with
positional string columns (cells), and the query joins each row to its file's header to map cells to
column names. A file with a new column layout requires no change to the view.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tallymill.functions.keys import listed, quoted, text_literal

# Records have fewer fields than the cell schema, so PERMISSIVE mode pads them with nulls.
CELL_OPTIONS = {"header": "false", "mode": "PERMISSIVE"}

# The query fails if a file has more columns than this.
MAX_COLUMNS = 150

_CELLS = [f"_cell_{index}" for index in range(MAX_COLUMNS + 1)]


def build_cell_schema(partition_fields: Sequence[StructField]) -> StructType:
    """Build a schema of positional string columns followed by the partition columns."""
    return StructType(
        [*(StructField(name, StringType()) for name in _CELLS), *partition_fields]
    )


def build_header_mapping_sql(
    table: str,
    schema: StructType,
    partition_fields: Sequence[StructField],
    options: Mapping[str, str],
) -> str:
    """Build a subquery that selects the declared columns from a :func:`build_cell_schema` table.

    Columns missing from a file are null for its rows. The query fails if a value cannot be parsed
    as its type or has no matching header column. Short records are padded with nulls.
    """
    partition_sql = "".join(f", {quoted(field.name)}" for field in partition_fields)
    data_fields = [
        f
        for f in schema
        if f not in partition_fields and not isinstance(f.dataType, ArrayType)
    ]
    records_sql = f"""SELECT xxhash64(_metadata.file_path) AS _file,
        _metadata.file_block_start AS _split, array({listed(_CELLS)}) AS _cells{partition_sql}
        FROM {table}"""
    select_exprs = (
        f"{_build_cell_cast_sql(f'get(_cells, _places[{index}])', field, options)} AS {quoted(field.name)}"
        for index, field in enumerate(data_fields)
    )
    error_message = text_literal(f"{table} has a record that is longer than its header")
    return f"""(SELECT {", ".join(select_exprs)}{partition_sql}
        FROM ({records_sql}) JOIN ({_build_header_layout_sql(table, records_sql, data_fields)}) USING (_file)
        WHERE if(get(_cells, _width) IS NULL, _cells <> _header, raise_error({error_message})))"""


def _build_header_layout_sql(
    table: str, records_sql: str, fields: Sequence[StructField]
) -> str:
    """Build a query that returns each file's ``_header``, ``_width`` and ``_places``.

    ``_places`` holds the header index of each given field, or -1 if the field is missing.
    """
    name_literals = ", ".join(text_literal(field.name.lower()) for field in fields)
    header_expr = "transform(_header, name -> lower(replace(name, '\\uFEFF')))"
    width_expr = (
        "array_max(transform(_header, (name, place) -> if(name IS NULL, 0, place + 1)))"
    )
    error_message = text_literal(
        f"{table} has over {MAX_COLUMNS} columns; load it before viewing it"
    )
    numbered_sql = f"SELECT *, monotonically_increasing_id() AS _line FROM ({records_sql}) WHERE _split = 0"
    return f"""SELECT _file, _header,
        if(_header[{MAX_COLUMNS}] IS NULL, {width_expr}, raise_error({error_message})) AS _width,
        transform(array({name_literals}), wanted -> int(array_position({header_expr}, wanted)) - 1) AS _places
        FROM (SELECT _file, min_by(_cells, _line) AS _header FROM ({numbered_sql}) GROUP BY _file)"""


def _build_cell_cast_sql(
    cell_expr: str, field: StructField, options: Mapping[str, str]
) -> str:
    """Build SQL that parses a cell like the CSV reader; a cast would differ in another time zone."""
    if isinstance(field.dataType, StringType):
        return cell_expr
    options_sql = ", ".join(
        text_literal(text) for option in options.items() for text in option
    )
    return f"from_csv({cell_expr}, 'value {field.dataType.simpleString()}', map({options_sql})).value"
