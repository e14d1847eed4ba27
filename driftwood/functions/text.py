"""Column expressions for raw text: blank messages, labels and word tokens.

All of these are built-in expressions, so they run inside whole-stage code
generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's whitespace (Character.isWhitespace): U+0009-U+000D, U+001C-U+001F,
# U+0020, U+1680, U+2000-U+2006, U+2008-U+200A, U+2028, U+2029, U+205F, U+3000.
# Spark's regular expressions are Java's, which name this class directly.
_HAS_NON_BLANK = r"\P{javaWhitespace}"

# Word separators of the word count: space, tab, LF, VT, FF and CR.
SEPARATOR_CLASS = r"[ \t\n\x0B\f\r]"

# The label printed in front of every raw message when the stream is echoed.
RAW_MESSAGE_LABEL = "Stream Value ========== "


def is_not_blank(value: Column) -> Column:
    """True when the text has a character that is not Java whitespace.

    Null for a null value, so ``where(is_not_blank(c))`` drops nulls too.
    U+00A0, U+2007 and U+202F are not whitespace in Java and count as text.
    """
    return value.rlike(_HAS_NON_BLANK)


def is_blank(value: Column) -> Column:
    """True for null, empty and whitespace-only text."""
    return F.coalesce(~is_not_blank(value), F.lit(True))


def label_raw(value: Column, label: str = RAW_MESSAGE_LABEL) -> Column:
    """Prefix a raw message with a constant label; null stays null."""
    return F.concat(F.lit(label), value)


def split_words(line: Column) -> Column:
    """The words of a line, as the word count splits them.

    The trailing run of separators is dropped and the rest is split at every
    single separator, so a leading or doubled separator gives an empty word.
    An empty line gives one empty word and a separators-only line none.
    Case, punctuation and other Unicode spaces stay inside the words.
    """
    trimmed = F.regexp_replace(line, SEPARATOR_CLASS + r"+\z", "")
    only_separators = line.rlike(r"\A" + SEPARATOR_CLASS + r"+\z")
    return (F.when(only_separators, F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, SEPARATOR_CLASS, -1)))
