"""Column expressions for text cleanup, tokens and lexicon hits.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the task.  Word lists arrive as Python
collections of bounded size (see ``sources.lexicon``) and become ``InSet``
hash lookups, even inside the array lambdas.
"""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters kept by normalization: space, tab, LF,
# VT, FF, CR.
ASCII_WHITESPACE = " \t\n\x0b\f\r"

_NOT_LETTER_OR_SPACE = r"[^a-zA-Z \t\n\x0B\f\r]"
_LOWER_WORD = re.compile(r"[a-z]+")


def normalize(text: Column) -> Column:
    """Keep ASCII letters and whitespace, strip whitespace at both ends, lowercase.

    Characters are deleted, not replaced: "don't" becomes "dont".
    """
    kept = F.regexp_replace(text, _NOT_LETTER_OR_SPACE, "")
    return F.lower(F.btrim(kept, F.lit(ASCII_WHITESPACE)))


def sql_string(s: str) -> str:
    """A Spark SQL string literal for ``s``, exact for any character."""
    out = []
    for ch in s:
        if ch in "\\'":
            out.append("\\" + ch)
        elif ord(ch) < 0x20 or ord(ch) == 0x7F:
            out.append("\\u%04x" % ord(ch))
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def _set_sql(words: Collection[str]) -> str:
    return ", ".join(sql_string(w) for w in sorted(set(words)))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def in_set(name: str, words: Collection[str]) -> Column:
    """Column ``name`` is one of ``words`` (a hash lookup); false when empty."""
    if not words:
        return F.lit(False)
    return F.expr(f"{_quoted(name)} IN ({_set_sql(words)})")


def whole_word(patterns: Collection[str]) -> str:
    """A regular expression for lowercase words that one of ``patterns`` matches as a whole."""
    return r"\A(?=[a-z]+\z)(?:" + "|".join(f"(?:{p})" for p in patterns) + r")\z"


def remove_stop_words(clean_text: str, stop: Collection[str], patterns: Collection[str] = ()) -> Column:
    """Replace each maximal letter run of column ``clean_text`` that equals a
    stop entry, or that a regular expression of ``patterns`` matches as a
    whole, by ''.

    Splitting on word boundaries gives letter runs and whitespace runs; only
    letter runs can equal an entry that is made of lowercase letters, and the
    whitespace around a removed word stays where it was.  The list becomes
    one ``IN`` set, which Spark evaluates as a hash lookup.
    """
    # Only entries made of lowercase letters can equal a letter run.
    stop = [w for w in set(stop) if _LOWER_WORD.fullmatch(w)]
    tests = [f"w IN ({_set_sql(stop)})"] if stop else []
    if patterns:
        tests.append(f"w RLIKE {sql_string(whole_word(patterns))}")
    if not tests:
        return F.col(clean_text)
    return F.expr(
        f"array_join(transform(split({_quoted(clean_text)}, '\\\\b', -1), "
        f"w -> CASE WHEN {' OR '.join(tests)} THEN '' ELSE w END), '')"
    )


def tokens(keywords: Column) -> Column:
    """Split on U+0020 and drop empty pieces at the end; '' is one empty token."""
    trimmed = F.rtrim(keywords)
    return (
        F.when(keywords == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def hits(toks: str, words: Collection[str]) -> Column:
    """Number of elements of array column ``toks`` equal to some entry; each
    occurrence counts."""
    words = set(words)
    if not words:
        return F.lit(0)
    return F.expr(f"size(filter({_quoted(toks)}, t -> t IN ({_set_sql(words)})))")


def share(hit_count: Column, token_count: Column) -> Column:
    """hits / tokens as FLOAT, null when there are no tokens."""
    return F.try_divide(hit_count.cast("double"), token_count.cast("double")).cast("float")


def label(pos_hits: Column, neg_hits: Column, token_count: Column) -> Column:
    """'positive' when there are tokens and pos >= neg, else 'negative'."""
    return F.when((token_count > 0) & (pos_hits >= neg_hits), F.lit("positive")).otherwise(
        F.lit("negative")
    )


def unicode_words(text: Column) -> Column:
    """Maximal runs of Unicode letters and digits, lowercased."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)
