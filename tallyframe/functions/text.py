"""String functions with Unicode case rules. Lengths and positions are measured in code points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    greatest,
    instr,
    left,
    length,
    lit,
    lower,
    lpad,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substr,
    transform,
    trim,
    upper,
    when,
)

from tallyframe.columns import ColumnOrName, any_of, as_column

# Whitespace found in user input: space, tab, CR, LF and non-breaking space.
_SPACE = r"[ \t\r\n\u00a0]"
# A non-breaking space is not a word delimiter.
_WORD = r"[^ \t\r\n]++"
_BETWEEN_WORDS = r"[ \t\r\n]*+"


def empty_to_null(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return regexp_replace(text, rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z", "")


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Trim the string and collapse consecutive whitespace into a single space."""
    return trim(regexp_replace(text, f"{_SPACE}+", " "))


def title_case(text: ColumnOrName) -> Column:
    """Capitalise each run of letters. Unlike `initcap`, hyphens and apostrophes end a run."""

    def capitalise(token: Column) -> Column:
        rest = substr(token, lit(2))
        capitalised = concat(upper(left(token, lit(1))), lower(rest))
        return when(token.rlike(r"\A\p{L}"), capitalised).otherwise(token)

    tokens = regexp_extract_all(text, lit(r"\p{L}++|\P{L}++"), 0)
    return array_join(transform(tokens, capitalise), "")


def digits_only(text: ColumnOrName) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


def zero_fill(text: ColumnOrName, width: int) -> Column:
    """Left-pad with zeros. Unlike `lpad`, this never truncates longer strings."""
    return lpad(text, greatest(length(text), lit(width)), "0")


def concat_non_empty(separator: str, *columns: ColumnOrName) -> Column:
    """Concatenate the non-null, non-empty values, or return null if there are none."""
    return empty_to_null(concat_ws(separator, *map(empty_to_null, columns)))


def extract(text: ColumnOrName, pattern: str) -> Column:
    """Extract capture group 1 from the first match of `pattern`, or null if absent or empty."""
    return empty_to_null(regexp_extract(text, pattern, 1))


def word_count(text: ColumnOrName) -> Column:
    return regexp_count(text, lit(_WORD))


def word_at(text: ColumnOrName, index: int) -> Column:
    """Return the word at the zero-based `index`, or null if it is out of range."""
    return extract(
        text, rf"\A{_BETWEEN_WORDS}(?:{_WORD}{_BETWEEN_WORDS}){{{index}}}({_WORD})"
    )


def find(text: ColumnOrName, substring: str) -> Column:
    """Return the zero-based position of the first occurrence of `substring`, or -1 if not found."""
    return instr(text, substring) - 1


def contains_any(text: ColumnOrName, *terms: str) -> Column:
    """Check whether the text contains any of the terms, ignoring case."""
    lowered = lower(as_column(text))
    return any_of(lowered.contains(term.lower()) for term in terms)
