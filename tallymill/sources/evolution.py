"""Schema evolution for tables whose columns were added, dropped or widened over time."""

from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    NumericType,
    ShortType,
    StructField,
    StructType,
)

_NARROW_INTEGER_TYPES = (ByteType(), ShortType(), IntegerType())

# Maps a declared type to the stored types that Spark's Parquet reader widens to it automatically.
_PARQUET_TYPE_WIDENING = {
    LongType(): _NARROW_INTEGER_TYPES,
    DoubleType(): (*_NARROW_INTEGER_TYPES, FloatType()),
}


def has_missing_columns(actual_schema: StructType, declared_schema: StructType) -> bool:
    """Return whether any declared column is missing from the actual schema, ignoring case."""
    return not {name.lower() for name in declared_schema.names} <= {
        name.lower() for name in actual_schema.names
    }


def build_read_schema(
    actual_schema: StructType, declared_schema: StructType, file_format: str
) -> StructType:
    """Build a Parquet or ORC read schema containing exactly the declared columns.

    The readers resolve columns by name and return null for files that lack one, so a column is
    included even if no file contains it yet. The declared type is used wherever the reader can
    convert to it, which lets files from before and after a type widening be read together. Other
    columns are read in their stored type and cast afterwards.
    """
    fields_by_name = {field.name.lower(): field for field in actual_schema}
    read_fields = []
    for declared_field in declared_schema:
        field = fields_by_name.get(declared_field.name.lower(), declared_field)
        can_convert = _reader_can_convert(
            field.dataType, declared_field.dataType, file_format
        )
        read_fields.append(
            StructField(field.name, (declared_field if can_convert else field).dataType)
        )
    return StructType(read_fields)


def _reader_can_convert(
    stored_type: DataType, declared_type: DataType, file_format: str
) -> bool:
    if file_format == "orc":
        return isinstance(stored_type, NumericType) and isinstance(
            declared_type, NumericType
        )
    return stored_type in (NullType(), *_PARQUET_TYPE_WIDENING.get(declared_type, ()))
