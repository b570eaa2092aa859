"""Shared column types and helpers for declaring schemas."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

PRICE = DecimalType(7, 2)
LINE_REVENUE = DecimalType(9, 2)
WIDE_LINE_REVENUE = DecimalType(18, 2)
TOTAL = DecimalType(19, 2)
WIDE_TOTAL = DecimalType(28, 2)
AVERAGE = DecimalType(23, 6)


def nullable_fields(**columns: DataType) -> list[StructField]:
    """Build nullable schema fields."""
    return [StructField(name, data_type) for name, data_type in columns.items()]


def required_fields(**columns: DataType) -> list[StructField]:
    """Build NOT NULL schema fields."""
    return [
        StructField(name, data_type, nullable=False)
        for name, data_type in columns.items()
    ]
