"""Column expressions for lines, file names and tokens.

Every helper returns a built-in Spark ``Column`` so that it runs inside
whole-stage code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"

# Line terminators accepted inside a stored body: CRLF, lone CR or LF.
LINE_BREAK_REGEX = r"\r\n|\r|\n"

# A run of Unicode white space (Java's \s with UNICODE_CHARACTER_CLASS).
WHITE_SPACE_RUN = r"(?U)\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_dropping_trailing(s: Column | str, chars: str, regex: str) -> Column:
    """Split like Java's one-argument ``String.split``.

    Leading and inner empty pieces are kept, trailing empty pieces are
    dropped, and the empty string splits into one empty piece.  ``chars``
    are the characters the separator ``regex`` can match, used to trim the
    trailing separators before a plain Spark ``split``.

    ========  ==============
    input     pieces
    ========  ==============
    "a  b"    a, "", b
    "a b  "   a, b
    ""        ""
    "   "     (none)
    ========  ==============
    """
    s = _col(s)
    trimmed = F.rtrim(s, F.lit(chars))
    return (
        F.when(s == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, regex))
    )


def split_on_spaces(line: Column | str) -> Column:
    """Terms of a line: pieces between single U+0020 characters."""
    return split_dropping_trailing(line, " ", " ")


def split_on_commas(line: Column | str) -> Column:
    """Fields of a course record line."""
    return split_dropping_trailing(line, ",", ",")


def split_on_parentheses(entry: Column | str) -> Column:
    """Pieces of a ``name(mark)`` entry, split on runs of ``(`` or ``)``."""
    return split_dropping_trailing(entry, "()", "[()]+")


def base_name(path: Column | str) -> Column:
    """Text after the last ``/`` of a path."""
    return F.substring_index(_col(path), "/", -1)


def is_hidden(path: Column | str) -> Column:
    """True for files whose base name starts with ``_`` or ``.``."""
    name = base_name(path)
    return name.startswith("_") | name.startswith(".")


def strip_bom(line: Column | str, byte_offset: Column | str | None = None) -> Column:
    """Drop one leading U+FEFF; only on the first line when an offset is given."""
    line = _col(line)
    stripped = F.regexp_replace(line, "^" + BOM, "")
    if byte_offset is None:
        return stripped
    return F.when(_col(byte_offset) == 0, stripped).otherwise(line)


def body_lines(body: Column | str) -> Column:
    """Lines of a stored body.

    One leading U+FEFF and one final terminator are dropped, then the text
    splits at CRLF, lone CR or LF.  Empty pieces are kept, so an empty line
    in the middle of a body is a line.
    """
    text = F.regexp_replace(strip_bom(body), r"(\r\n|\r|\n)\z", "")
    return F.split(text, LINE_BREAK_REGEX)


def normalize_line_ends(body: Column | str) -> Column:
    """Body with one leading U+FEFF dropped, every CRLF or CR made LF and one final LF dropped."""
    text = F.regexp_replace(strip_bom(body), r"\r\n?", "\n")
    return F.regexp_replace(text, r"\n\z", "")


def fold_case(line: Column | str) -> Column:
    """Full, locale-independent Unicode lower-case mapping (İ becomes i + U+0307)."""
    return F.lower(_col(line))


def url_decoded_file_name(name: Column | str) -> Column:
    """Undo the percent-encoding of Spark's ``_metadata.file_name``."""
    return F.url_decode(F.replace(_col(name), F.lit("+"), F.lit("%2B")))


def query_words(text: Column | str) -> Column:
    """Lower-cased words of a typed search in order, repeated ones included.

    One pair of enclosing double quotes is removed, the text is lower-cased,
    split on U+0020 and empty pieces are dropped.  Null text gives null.
    """
    text = _col(text)
    quoted = (F.length(text) >= 2) & text.startswith('"') & text.endswith('"')
    inner = F.when(quoted, text.substr(F.lit(2), F.length(text) - 2)).otherwise(text)
    pieces = F.split(fold_case(inner), " ")
    return F.filter(pieces, lambda p: p != "")


def query_terms(text: Column | str) -> Column:
    """Distinct lower-cased terms of a typed search in order of first occurrence; null text gives null."""
    return F.array_distinct(query_words(text))


def phrase_terms(text: Column | str) -> Column:
    """Ordered lower-cased terms inside a quoted search, or null when not quoted."""
    text = _col(text)
    quoted = (F.length(text) >= 2) & text.startswith('"') & text.endswith('"')
    inner = text.substr(F.lit(2), F.length(text) - 2)
    terms = F.filter(F.split(fold_case(inner), " "), lambda p: p != "")
    return F.when(quoted, terms)


def collapse_white_space(s: Column | str) -> Column:
    """Trim surrounding white space and collapse inner runs to one U+0020."""
    s = F.regexp_replace(_col(s), WHITE_SPACE_RUN, " ")
    return F.regexp_replace(s, r"^ | $", "")


def white_space_tokens(text: Column | str) -> Column:
    """Pieces between runs of Unicode white space, empty pieces dropped."""
    return F.filter(F.split(_col(text), WHITE_SPACE_RUN), lambda p: p != "")
