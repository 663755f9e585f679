"""Parse delimited text files into typed rows.

The files have no header, comments or quoting, and a malformed line must never fail a job. Spark's CSV
reader is not used because it accepts 'NaN', '1e3' or '4,5' as numbers and cannot report why a line is malformed.
"""

import re

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    decode,
    explode,
    expr,
    lit,
    make_valid_utf8,
    replace,
    split,
)

from tastemap.functions.genres import (
    GENRES,
    genre_bits_from_text,
    genre_flags_from_bits,
)
from tastemap.functions.numbers import finite_or_null
from tastemap.sources.layouts import UTF_8, FileLayout
from tastemap.sources.tables import table_path
from tastemap.storage.paths import SharedPath

# An optional sign and ASCII digits, optionally padded with spaces; decimals may have a fractional part.
_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"^ *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
# Index n holds the smallest n-digit number. An n-byte field with at least that value contains only digits.
_MIN_VALUE_BY_DIGIT_COUNT = (
    f"array(NULL, {', '.join(f'{10**exponent}L' for exponent in range(19))})"
)

# The cheap comparison short-circuits the check for lines that start with a visible character.
_IS_BLANK = "(line < '!' AND btrim(line, ' \t') = '')"

# Genre lists only name real genres, so the word 'unknown' is ignored.
_LISTED_GENRES = tuple(genre for genre in GENRES if genre != "unknown")


def resolve_source_path(
    spark: SparkSession, data_dir: str, layout: FileLayout
) -> SharedPath:
    """Return the path of the text file, falling back to a Parquet table of its raw lines."""
    candidates = (
        SharedPath(spark, str(data_dir)) / layout.file_name,
        table_path(spark, data_dir, layout.source),
    )
    for path in candidates:
        if path.exists():
            return path
    raise FileNotFoundError(
        f"Found neither {candidates[0].uri} nor {candidates[1].uri}"
    )


def decode_lines(raw_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Decode a single-column batch or streaming DataFrame of raw lines into the string column ``line``."""
    value = col(raw_df.columns[0])
    if layout.encoding == UTF_8:
        return raw_df.select(make_valid_utf8(value).alias("line"))
    return raw_df.select(decode(value.cast("binary"), layout.encoding).alias("line"))


def read_lines(spark: SparkSession, data_dir: str, layout: FileLayout) -> DataFrame:
    """Read and decode every line of the file, including blank lines, into the column ``line``."""
    uri = resolve_source_path(spark, data_dir, layout).uri
    if uri.endswith(".parquet"):
        schema = "raw_line STRING" if layout.encoding == UTF_8 else "raw_bytes BINARY"
        return decode_lines(spark.read.schema(schema).parquet(uri), layout)
    return decode_lines(spark.read.text(uri), layout)


def is_blank() -> Column:
    """Return a predicate that is true when ``line`` is empty or contains only spaces and tabs."""
    return expr(_IS_BLANK)


def parse_lines(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse each line into a row with ``line``, the layout's typed fields, and ``fault``.

    Missing, empty and unparseable fields are null and extra fields are ignored. ``fault`` is null for
    a valid line, otherwise the first that applies of blank, too_few_fields, too_many_fields and bad_number.
    """
    # The generator blocks predicate pushdown, so downstream filters reuse this split instead of recomputing it.
    split_df = lines.select(
        "line", explode(array(_split_line(layout.separator))).alias("pieces")
    )
    typed_df = split_df.selectExpr(
        "*",
        *(
            f"{_parse_field_sql(index, dtype)} AS {name}"
            for index, (name, dtype) in enumerate(layout.fields.items())
        ),
    )
    finite_columns = {
        name: finite_or_null(name)
        for name, dtype in layout.fields.items()
        if dtype == "DOUBLE"
    }
    return (
        typed_df.withColumns(finite_columns)
        .withColumn("fault", _detect_fault(layout))
        .drop("pieces")
    )


def parse_rows(
    lines: DataFrame, layout: FileLayout, observation: Observation | str | None = None
) -> DataFrame:
    """Parse each non-blank line into a typed row, expanding genre lists into the 19 flag columns.

    If ``observation`` is given, the total (``n_rows``) and malformed (``n_malformed``) row counts are
    collected during the action that consumes the result; see ``DataFrame.observe``.
    """
    df = parse_lines(lines.where(~is_blank()), layout)
    if observation is not None:
        df = df.observe(
            observation, count("*").alias("n_rows"), count("fault").alias("n_malformed")
        )
    df = df.drop("line", "fault")
    if "genre_list" in layout.fields:
        df = df.withColumn(
            "genre_bits", genre_bits_from_text("genre_list", _LISTED_GENRES)
        )
        df = df.select("*", *genre_flags_from_bits()).drop("genre_list", "genre_bits")
    return df


def read_rows(
    spark: SparkSession,
    data_dir: str,
    layout: FileLayout,
    observation: Observation | str | None = None,
) -> DataFrame:
    """Read a file from the data directory into typed rows; see ``parse_rows``."""
    return parse_rows(read_lines(spark, data_dir, layout), layout, observation)


def _split_line(separator: str) -> Column:
    """Split ``line`` into fields, always on a single character to avoid regex matching.

    Longer separators are first replaced with a line feed, which cannot occur within a line.
    """
    if len(separator) == 1:
        return split("line", re.escape(separator))
    return split(replace("line", lit(separator), lit("\n")), "\n")


def _parse_field_sql(index: int, dtype: str) -> str:
    """Build the SQL expression that parses the field at ``index`` as ``dtype``.

    Numbers are validated by regex because Spark's cast is too lenient. The common digits-only cases skip the regex.
    """
    raw_field = f"get(pieces, {index})"
    if dtype == "STRING":
        return f"nullif({raw_field}, '')"
    number = f"try_cast({raw_field} AS {dtype})"
    n_bytes = f"octet_length({raw_field})"
    digits_only = (
        f"{number} >= get({_MIN_VALUE_BY_DIGIT_COUNT}, {n_bytes})"
        if dtype == "BIGINT"
        else f"{n_bytes} = 1"
    )
    pattern = _DECIMAL_PATTERN if dtype == "DOUBLE" else _INTEGER_PATTERN
    return f"if({digits_only} OR {raw_field} RLIKE r'{pattern}', {number}, NULL)"


def _detect_fault(layout: FileLayout) -> Column:
    has_bad_number = " OR ".join(
        f"({name} IS NULL AND get(pieces, {index}) != '')"
        for index, (name, dtype) in enumerate(layout.fields.items())
        if dtype != "STRING"
    )
    return expr(f"""
        CASE WHEN {_IS_BLANK} THEN 'blank'
             WHEN size(pieces) < {len(layout.fields)} THEN 'too_few_fields'
             WHEN size(pieces) > {len(layout.fields)} THEN 'too_many_fields'
             WHEN {has_bad_number} THEN 'bad_number'
        END""")
