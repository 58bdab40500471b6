"""Split CSV text stored in a column into records and fields.

`from_csv` parses one record against a known schema, and silently repairs malformed quoting.
Uploads have many records, each file has its own header, and malformed quoting must be reported.
The patterns are possessive, so matching takes linear time and no stack, regardless of field length.

A `delimiter` is a single non-alphanumeric character. Pass a column if it varies by file.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_like,
    regexp_substr,
    replace,
    split,
    substr,
    transform,
    when,
)

from tallyloom.functions.text import strip

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# In these patterns a comma is a placeholder for the delimiter.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|(?!")[^,]*+)'
_WELL_QUOTED = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_LENIENT_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_LENIENT_FIELD}(?:,{_LENIENT_FIELD})*+"


def strip_byte_order_mark(text: Column) -> Column:
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def extract_first_record(content: Column, delimiter: Column | str = ",") -> Column:
    return regexp_substr(
        strip_byte_order_mark(content), _pattern_for_delimiter(_RECORD, delimiter)
    )


def split_records(content: Column, delimiter: Column | str = ",") -> Column:
    """Split CSV text into raw records, header first. Empty lines outside quotes are skipped."""
    return regexp_extract_all(
        strip_byte_order_mark(content), _pattern_for_delimiter(_RECORD, delimiter), 0
    )


def is_well_quoted(record: Column, delimiter: Column | str = ",") -> Column:
    """Check that every quoted field is closed, with no text after its closing quote."""
    return ~record.contains('"') | regexp_like(
        record, _pattern_for_delimiter(_WELL_QUOTED, delimiter)
    )


def can_close_quote(line: Column) -> Column:
    """Check whether a line would end its record if it began inside a quoted field."""
    return line.contains('"') & is_well_quoted(concat(lit('"'), line))


def split_fields(record: Column, delimiter: Column | str = ",") -> Column:
    """Split a record into unquoted values, or return null if its quoting is malformed."""
    plain_fields = split(record, _pattern_for_delimiter(",", delimiter), -1)
    terminated = concat(record, lit(delimiter))
    parsed_fields = transform(
        regexp_extract_all(
            terminated, _pattern_for_delimiter(f"({_FIELD}),", delimiter)
        ),
        _unquote,
    )
    return when(~record.contains('"'), plain_fields).when(
        is_well_quoted(record, delimiter), parsed_fields
    )


def field_count(record: Column) -> Column:
    """Count a record's comma-separated fields, or return null if its quoting is malformed."""
    num_commas = octet_length(record) - octet_length(replace(record, lit(",")))
    num_fields = regexp_count(concat(record, lit(",")), lit(f"{_FIELD},"))
    return when(~record.contains('"'), num_commas + 1).when(
        is_well_quoted(record), num_fields
    )


def parse_header(header: Column, delimiter: Column | str = ",") -> Column:
    """Return the stripped, lowercase column names, or null if the quoting is malformed."""
    return transform(split_fields(header, delimiter), lambda name: lower(strip(name)))


def _pattern_for_delimiter(template: str, delimiter: Column | str) -> Column:
    if isinstance(delimiter, str):
        return lit(template.replace(",", "\\" + delimiter))
    return replace(lit(template), lit(","), concat(lit("\\"), delimiter))


def _unquote(cell: Column) -> Column:
    inner = substr(cell, lit(2), length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )
