r"""Column expressions for parsing delimited text whose delimiter varies by row.

Spark's CSV reader supports one delimiter and one column order per read. Treating both as data lets a single query
plan read any mix of files.

Lines end in LF, CRLF or CR, and multiline fields are not supported. Lines of only spaces and tabs are skipped; the
first non-blank line is the header. A field that starts with a quote extends to the closing quote and may contain the
delimiter and ``\"``. Quotes anywhere else are literal characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Candidate delimiters in tie-break order, and the number of leading bytes sampled for delimiter detection.
DELIMITERS = {"commas": ",", "semicolons": ";", "pipes": "|", "tabs": "\t"}
SAMPLE_BYTES = 4096

_LINE_END = r"\r\n|\r|\n"
_HEADER_PATTERN = rf"\A\uFEFF?+((?:[ \t]*+(?:{_LINE_END}))*+)([ \t]*+[^\r\n]++)?"
_QUOTED_FIELD_PATTERN = r'"(?:[^"\\]++|\\"?+)*+"'


def has_text(line: Column) -> Column:
    return line.rlike(r"[^ \t]")


def split_lines(content: Column) -> Column:
    """Split a file into lines. Two literal replacements and a literal split are several times faster than a regex."""
    line_feed = F.lit("\n")
    return F.split(
        F.replace(F.replace(content, F.lit("\r\n"), line_feed), F.lit("\r"), line_feed),
        "\n",
    )


def extract_header(content: Column) -> Column:
    """Return a file's header without the byte order mark, or an empty string if there is no header."""
    return F.regexp_extract(content, _HEADER_PATTERN, 2)


def count_lines_before_header(content: Column) -> Column:
    return F.regexp_count(
        F.regexp_extract(content, _HEADER_PATTERN, 1), F.lit(_LINE_END)
    )


def count_records(content: Column) -> Column:
    body = F.regexp_replace(content, _HEADER_PATTERN, "")
    return F.size(F.filter(split_lines(body), has_text))


def count_delimiters(text: Column) -> dict[str, Column]:
    """Count the occurrences of each candidate delimiter in the text's first ``SAMPLE_BYTES`` bytes."""
    sample = F.decode(text.cast("binary").substr(1, SAMPLE_BYTES), "ISO-8859-1")
    size = F.octet_length(sample)
    return {
        name: size - F.octet_length(F.replace(sample, F.lit(delimiter)))
        for name, delimiter in DELIMITERS.items()
    }


def most_frequent_delimiter(counts: dict[str, Column]) -> Column:
    """Return the delimiter with the highest count, breaking ties by ``DELIMITERS`` order."""
    count_array = F.array(*[counts[name] for name in DELIMITERS])
    return F.substring(
        F.lit("".join(DELIMITERS.values())),
        F.array_position(count_array, F.array_max(count_array)).cast("int"),
        1,
    )


def split_raw_fields(line: Column, delimiter: Column) -> Column:
    """Split a line into raw fields, keeping enclosing quotes. Only lines with a quote use the slower regex path."""
    escaped_delimiter = F.concat(F.lit("\\"), delimiter)
    field_pattern = F.concat(
        F.lit(f"({_QUOTED_FIELD_PATTERN}|[^"),
        escaped_delimiter,
        F.lit("]*+)"),
        escaped_delimiter,
    )
    quote_aware_fields = F.regexp_extract_all(F.concat(line, delimiter), field_pattern)
    return F.when(line.contains('"'), quote_aware_fields).otherwise(
        F.split(line, escaped_delimiter)
    )


def unquote_field_sql(field_expr: str) -> str:
    """Build SQL that unquotes the raw field given by the SQL expression ``field_expr``. Empty fields become null."""
    return rf"""
        CASE WHEN {field_expr} IN ('', '""') THEN NULL
             WHEN startswith({field_expr}, '"') AND endswith({field_expr}, '"') AND {field_expr} != '"'
             THEN replace(substr({field_expr}, 2, length({field_expr}) - 2), r'\"', '"')
             ELSE {field_expr} END"""
