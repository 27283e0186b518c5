"""Parse the lines of history CSV files into typed, validated rows.

The input has one row per line: file_id, line_no and line_text. Spark's CSV reader applies an
explicit schema by position and does not expose line numbers, but column order varies between these
files and every rejected line must be traceable. Lines are therefore split and cast here, using
built-in expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    get,
    isnull,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from tillwatch.functions.columns import any_of, with_pushdown_barrier, finite_or_null
from tillwatch.functions.quality import FRAUD, is_labelled
from tillwatch.operators.joins import lookup_join
from tillwatch.schemas import HISTORY_COLUMNS, INT, STRING

# Maps history file header names to the library's column names.
SOURCE_COLUMN_MAP = {
    "step": "step",
    "type": "type",
    "amount": "amount",
    "nameOrig": "name_orig",
    "oldbalanceOrg": "oldbalance_org",
    "newbalanceOrig": "newbalance_orig",
    "nameDest": "name_dest",
    "oldbalanceDest": "oldbalance_dest",
    "newbalanceDest": "newbalance_dest",
    "isFraud": "is_fraud",
    "isFlaggedFraud": "is_flagged_fraud",
}

LINE_ID_COLUMNS = ("file_id", "line_no")
HEADER = "header"
BLANK = "blank"
ACCEPTED = "accepted"
BAD_HEADER, BAD_SHAPE, BAD_NUMBER = REJECTIONS = (
    "bad_header",
    "bad_shape",
    "bad_number",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf',((?:"{_QUOTED_TEXT}"?)?[^,]*+)'
_INTEGER = r"[+-]?\d++"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

_NUMERIC_COLUMNS = {
    name: dtype for name, dtype in HISTORY_COLUMNS.items() if dtype != STRING
}


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename a history file's columns to snake case. Other columns pass through."""
    return df.withColumnsRenamed(SOURCE_COLUMN_MAP)


def _split_fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        stripped = regexp_replace(field, rf'\A"({_QUOTED_TEXT})"?', "$1")
        return when(
            field.startswith('"'), replace(stripped, lit('""'), lit('"'))
        ).otherwise(field)

    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD))
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, ",")
    )


def _parse_numbers() -> Column:
    """Parse a line's numeric fields into a struct, or return null if any is malformed.

    A cast alone would also accept surrounding whitespace, NaN and Java's numeric suffixes.
    """
    pattern = ",".join(
        f"(?:{_INTEGER if dtype == INT else _DECIMAL})?"
        for dtype in _NUMERIC_COLUMNS.values()
    )
    numbers = [
        _null_if_empty(name).try_cast(dtype).alias(name)
        for name, dtype in _NUMERIC_COLUMNS.items()
    ]
    return when(
        concat_ws(",", *_NUMERIC_COLUMNS).rlike(rf"\A{pattern}\z"), struct(*numbers)
    )


def _null_if_empty(name: str) -> Column:
    return nullif(name, lit(""))


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's field count and the 1-based position of each source column (0 if missing)."""
    header_names = col("names")
    return (
        lines.filter(col("line_no") == 1)
        .select("file_id", _split_fields(col("line_text")).alias("names"))
        .select(
            "file_id",
            size(header_names).alias("width"),
            array(*(array_position(header_names, name) for name in SOURCE_COLUMN_MAP))
            .cast("array<int>")
            .alias("places"),
        )
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add a status and the typed history columns to every line.

    The status is the first match among header, blank, bad_header, bad_shape, bad_number and
    accepted. The typed columns are only valid for accepted lines.
    """
    raw_fields = {
        name: get("fields", col("places")[i] - 1)
        for i, name in enumerate(SOURCE_COLUMN_MAP)
    }
    split_lines = normalize_columns(
        lookup_join(
            lines, _parse_headers(lines), "file_id", spread_by=["line_no"], how="left"
        )
        .withColumn("fields", _split_fields(col("line_text")))
        .withColumns(raw_fields)
    )

    values = {
        name: (
            col(f"numbers.{name}") if name in _NUMERIC_COLUMNS else _null_if_empty(name)
        )
        for name in HISTORY_COLUMNS
    }
    invalid = [
        (col(name) != "") & isnull(finite_or_null(values[name].cast("double")))
        for name in _NUMERIC_COLUMNS
    ]
    status = (
        when(col("line_no") == 1, HEADER)
        .when(col("line_text") == "", BLANK)
        .when(isnull("places") | array_contains("places", 0), BAD_HEADER)
        .when(size("fields") != col("width"), BAD_SHAPE)
        .when(any_of(invalid), BAD_NUMBER)
        .otherwise(ACCEPTED)
    )
    return (
        split_lines.withColumn("numbers", with_pushdown_barrier(_parse_numbers()))
        .withColumns({"status": status, **values})
        .select(*lines.columns, "status", *HISTORY_COLUMNS)
    )


def reject_unless(classified: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set the status to `reason` for accepted lines that do not satisfy `condition`."""
    status = col("status")
    return classified.withColumn(
        "status", when((status != ACCEPTED) | condition, status).otherwise(reason)
    )


def filter_accepted_rows(classified: DataFrame) -> DataFrame:
    """Return the accepted lines as typed rows."""
    return classified.filter(col("status") == ACCEPTED).select(
        *LINE_ID_COLUMNS, *HISTORY_COLUMNS
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their source location, raw text and reject reason."""
    rejected = classified.filter(~col("status").isin(HEADER, BLANK, ACCEPTED))
    return rejected.drop(*HISTORY_COLUMNS).withColumnRenamed("status", "reason")


def audit_history_files(lines: DataFrame) -> DataFrame:
    """Report each file's line counts by status, fraud and unlabelled counts, and missing columns."""
    status = col("status")
    is_accepted = status == ACCEPTED
    labelled_count = count_if(is_accepted & is_labelled("is_fraud"))
    counts = (
        classify_lines(lines)
        .groupBy("file_id")
        .agg(
            count_if(status != HEADER).alias("data_lines"),
            *(
                count_if(status == name).alias(f"{name}_lines")
                for name in (BLANK, *REJECTIONS, ACCEPTED)
            ),
            count_if(is_accepted & (col("is_fraud") == FRAUD)).alias("fraud_lines"),
            (count_if(is_accepted) - labelled_count).alias("unlabelled_lines"),
        )
    )
    missing_columns = F.filter(
        lit(list(SOURCE_COLUMN_MAP)),
        lambda _, i: coalesce(get("places", i), lit(0)) == 0,
    )
    with_header = counts.join(_parse_headers(lines), "file_id", "left")
    return with_header.select(*counts.columns, missing_columns.alias("missing_columns"))
