"""Warehouse type names used in schema files, type hints and error messages."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Scalar warehouse types. When several names map to one Spark type, the first is reported.
SCALAR_TYPES: dict[str, DataType] = {
    "STRING": StringType(),
    "INT64": LongType(),
    "INTEGER": LongType(),
    "FLOAT64": DoubleType(),
    "FLOAT": DoubleType(),
    "BOOLEAN": BooleanType(),
    "BOOL": BooleanType(),
    "TIMESTAMP": TimestampType(),
    "DATE": DateType(),
    "TIME": StringType(),
    "DATETIME": TimestampNTZType(),
    "BYTES": BinaryType(),
    "NUMERIC": DecimalType(38, 9),
}

DECLARED_TYPE_KEY = "warehouse_type"
"""Column metadata key that overrides the Spark type, e.g. for a RECORD stored as a JSON string."""

SOURCE_FIELD_KEY = "field"
"""Column metadata key for the source field name. The value is None if there is no source field."""


def to_spark_type(name: str) -> DataType:
    """Return the Spark type for a scalar warehouse type."""
    if name.upper() not in SCALAR_TYPES:
        raise ValueError(
            f"Unknown column type {name}; expected one of {', '.join(SCALAR_TYPES)}"
        )
    return SCALAR_TYPES[name.upper()]


def get_warehouse_type(column: StructField) -> str:
    """Return the warehouse type of a DataFrame column."""
    if DECLARED_TYPE_KEY in column.metadata:
        return column.metadata[DECLARED_TYPE_KEY]
    match column.dataType:
        case IntegralType():
            return "INT64"
        case DecimalType():
            return "NUMERIC"
        case FractionalType():
            return "FLOAT64"
        case StructType() | MapType():
            return "RECORD"
    names = (
        name for name, data_type in SCALAR_TYPES.items() if data_type == column.dataType
    )
    return next(names, column.dataType.typeName().upper())


def field_name(column: StructField) -> str | None:
    """Return the exact name of a column's source record field, or None if it has none."""
    return column.metadata.get(SOURCE_FIELD_KEY, column.name)
