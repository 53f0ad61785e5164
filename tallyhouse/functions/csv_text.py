"""Column expressions for parsing CSV records stored as strings.

``from_csv`` returns null for both empty and missing fields and cannot count extra fields. These
expressions distinguish all three cases. A field that starts with a double quote extends to its
closing quote, and a doubled quote inside it is an escaped quote. Any other quote is a literal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    get,
    inline,
    lit,
    regexp_extract_all,
    replace,
    split,
    struct,
    when,
)

# Every quantifier is possessive, so matching is linear and uses no stack on very long fields.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^,]*+'
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'


def split_raw_fields(record: Column) -> Column:
    """Split a record into an array of fields, preserving any enclosing quotes."""
    fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(record.contains('"'), fields).otherwise(split(record, ","))


def unquote(raw_field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape it. Whitespace is not trimmed."""
    length = F.length(raw_field)
    is_quoted = raw_field.startswith('"') & raw_field.endswith('"') & (length >= 2)
    unescaped = replace(raw_field.substr(lit(2), length - 2), lit('""'), lit('"'))
    return when(is_quoted, unescaped).otherwise(raw_field)


def field_at(fields: Column | str, index: int) -> Column:
    """Return the unquoted field at a zero-based index, or null if the record is too short.

    ``fields`` is the output of ``split_raw_fields``.
    """
    return unquote(get(fields, index))


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Check whether a CSV line ends inside a quoted field, indicating a multiline record."""
    text = concat(lit('"'), line) if starts_in_quotes else line
    return when(line.contains('"'), text.rlike(_UNCLOSED_QUOTE_PATTERN)).otherwise(
        starts_in_quotes
    )


def evaluate_once(**columns: Column) -> Column:
    """Select expensive expressions under the given aliases, evaluating each once per row.

    With a plain alias, predicate pushdown duplicates the expression for every reference in a
    filter. Wrapping it in a generator blocks the pushdown.
    """
    return inline(array(struct(*(expr.alias(name) for name, expr in columns.items()))))
