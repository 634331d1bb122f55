"""Read plain or gzipped CSV extracts with a header row, quotes escaped by doubling and multiline fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from wardlens.functions.numeric import pushdown_barrier, quoted
from wardlens.sources.results import work_table
from wardlens.sources.schemas import SchemaError, require_columns

# Values that are read as null, regardless of column type.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null")

_INTEGER = "[+-]?[0-9]+"
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DATE = "[+-]?[0-9]{4,6}-[0-9]{2}-[0-9]{2}"
_TIME = r"[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
# Validation regex and example value per type. A cast alone would accept 98.6F as a number and 1430 as a year,
# and would drop time zones. Exports write integer columns that contain nulls as 1.0, 2.0 and so on.
_TYPE_PATTERNS = {
    **dict.fromkeys(
        ("byte", "short", "integer", "long"), (rf"{_INTEGER}(\.0+)?", "-12")
    ),
    **dict.fromkeys(
        ("float", "double"), (f"{_DECIMAL}|[+-]?(?i:inf|infinity)", "-1.5e3")
    ),
    "decimal": (_DECIMAL, "-1.5"),
    "boolean": ("(?i:true|false)|0|1", "true"),
    "date": (_DATE, "2030-12-31"),
    "timestamp_ntz": (f"{_DATE}({_TIME})?", "2030-12-31 23:59:59"),
    "timestamp": (
        f"{_DATE}({_TIME}(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)?)?",
        "2030-12-31 23:59:59+01:00",
    ),
}
_READ_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    record_number: str | None = None,
    keep_further: bool = False,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, and apply ``schema``.

    Columns match in any order and case. Extra columns are dropped unless ``keep_further`` is set, which keeps them
    as strings with lowercase names. Missing columns, mismatched headers and malformed values (other than
    missing-value markers) fail the job instead of producing nulls. Only the ``record_number`` column may be absent;
    it is then filled with increasing, non-consecutive IDs. Without a schema, names come from the header and types
    from ``infer_schema``. Files that are compressed or may contain string columns are not splittable, so large
    extracts should be supplied as multiple files.
    """
    raw_df = _read_string_columns(spark, str(path), schema or StructType())
    if schema is None:
        raw_df = work_table(raw_df)
        return _apply_schema(raw_df, infer_schema(raw_df))
    raw_df = raw_df.toDF(*map(str.lower, raw_df.columns))
    if record_number and record_number not in raw_df.columns:
        raw_df = raw_df.withColumn(
            record_number, F.monotonically_increasing_id().cast("string")
        )
    require_columns(raw_df.columns, schema.names, path)
    declared = {name.lower() for name in schema.names}
    extra_fields = [
        StructField(name, StringType())
        for name in raw_df.columns
        if keep_further and name not in declared
    ]
    return _apply_schema(raw_df, StructType([*schema, *extra_fields]))


def infer_schema(raw_df: DataFrame) -> StructType:
    """Infer the type of each string column from all of its non-missing values.

    A column is long if all values are 64-bit integers, double if all are decimal numbers, and string otherwise.
    Columns with no values default to double.
    """

    def infer_type_code(value: Column) -> Column:
        is_long = _matches(value, _INTEGER) & value.try_cast("long").isNotNull()
        return F.max(
            F.when(
                _is_present(value),
                F.when(is_long, 0).when(_matches(value, _DECIMAL), 1).otherwise(2),
            )
        )

    types_by_code = {
        0: LongType(),
        1: DoubleType(),
        2: StringType(),
        None: DoubleType(),
    }
    type_codes = raw_df.agg(
        *(infer_type_code(F.col(quoted(name))) for name in raw_df.columns)
    ).first()
    return StructType(
        [
            StructField(name, types_by_code[code])
            for name, code in zip(raw_df.columns, type_codes)
        ]
    )


def _read_string_columns(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read all columns as strings. Unnamed columns are called ``_cN``, where N is the column index."""
    # Without an explicit line separator, the parser normalises line breaks inside quoted fields.
    first_line = spark.read.text(path, lineSep="\n").first()
    line_sep = "\r\n" if first_line and first_line.value.endswith("\r") else "\n"
    reader = spark.read.options(**_READ_OPTIONS, lineSep=line_sep, multiLine=True)
    names = reader.csv(path).columns

    # A file can be split at any line break only if every column is declared with a non-string type.
    non_string_names = {
        field.name.lower()
        for field in schema
        if not isinstance(field.dataType, StringType)
    }
    reader = reader.option(
        "multiLine",
        path.endswith(".gz") or not non_string_names.issuperset(map(str.lower, names)),
    )
    header_fields = [
        StructField("" if name == f"_c{i}" else name, StringType())
        for i, name in enumerate(names)
    ]
    return reader.schema(StructType(header_fields)).csv(path).toDF(*names)


def _apply_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    return raw_df.select(
        pushdown_barrier(**{field.name: _cast_field(field) for field in schema})
    )


def _cast_field(field: StructField) -> Column:
    """Cast a string column to its declared type. The regex validates the format and the cast validates the range."""
    text = F.col(quoted(field.name))
    dtype = field.dataType
    if isinstance(dtype, StringType):
        return F.when(_is_present(text), text)
    if dtype.typeName() not in _TYPE_PATTERNS:
        raise SchemaError(
            f"{field.name} is declared as {dtype.simpleString()}, which CSV cannot hold"
        )
    pattern, example = _TYPE_PATTERNS[dtype.typeName()]
    value = F.substring_index(text, ".", 1) if isinstance(dtype, IntegralType) else text
    # Omit the value from the error message to avoid leaking patient data into logs.
    error = F.raise_error(
        f"{field.name} must be {dtype.simpleString()}, such as {example}, or a missing-value marker"
    )
    return F.when(
        _is_present(text),
        F.coalesce(F.when(_matches(text, pattern), value.try_cast(dtype)), error),
    )


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A({pattern})\z")


def _is_present(text: Column) -> Column:
    return ~text.isin(*MISSING_MARKERS)
