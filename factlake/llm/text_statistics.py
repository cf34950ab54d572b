"""Counts that tell prose from junk, computed within each row by built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from factlake.llm.columns import let, safe_divide

_WHITESPACE_CHARACTERS = r"\x20\x09-\x0D"
_SYMBOLS = "#*$%&|<>"
_SENTENCE_END_PATTERN = r"""[.!?…。！？؟।]["'”’»)]?\s*+\z"""


def text_statistics(text: Column) -> Column:
    """A struct of counts for a text that is not null. Words are parted by ASCII white space.

    ``n_words``, ``n_distinct_words``  words, with and without repeats
    ``word_chars``                     code points in words
    ``n_symbols``                      characters of ``# * $ % & | < >``
    ``n_capitals``, ``n_digits``       upper-case letters and digits
    ``n_punctuation``                  characters in words that are neither letters nor digits
    ``n_lines``, ``n_sentence_lines``  lines with a word, and those that end like a sentence
    ``n_dup_lines``                    lines with a word that equal an earlier line
    ``n_repeat_words``                 words in a window of three that occurs twice or more
    """
    pieces = F.struct(
        F.array_remove(F.split(text, f"[{_WHITESPACE_CHARACTERS}]+"), "").alias(
            "words"
        ),
        F.filter(
            F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARACTERS}]")
        ).alias("lines"),
        # Most of a text is plain letters and blanks; the classes are counted in what remains.
        F.regexp_replace(
            text, rf"[\p{{Ll}}{_WHITESPACE_CHARACTERS}\p{{Lo}}\p{{Lm}}\p{{M}}]+", ""
        ).alias("rest"),
    )

    def counts(of: Column) -> Column:
        words = of["words"]
        lines = of["lines"]
        rest = of["rest"]
        named = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": _count_characters(rest, _SYMBOLS),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_capitals": _count_characters(rest, r"\p{L}"),
            "n_digits": _count_characters(rest, r"\p{N}"),
            "n_punctuation": F.length(rest) - _count_characters(rest, r"\p{L}\p{N}"),
            "n_lines": F.size(lines),
            "n_sentence_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_SENTENCE_END_PATTERN))
            ),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in named.items())
        )

    return let(pieces, counts)


def quality_measures() -> dict[str, Column]:
    """What rules may test, in terms of the columns of ``text_statistics``."""
    words = F.col("n_words")
    characters = F.col("word_chars")
    lines = F.col("n_lines")
    return {
        "words": words.cast("double"),
        "mean_word_length": safe_divide(characters, words),
        "symbol_share": safe_divide(F.col("n_symbols"), characters),
        "capital_share": safe_divide(F.col("n_capitals"), characters),
        "digit_share": safe_divide(F.col("n_digits"), characters),
        "punctuation_share": safe_divide(F.col("n_punctuation"), characters),
        "repeated_word_share": safe_divide(F.col("n_repeat_words"), words),
        "distinct_word_share": safe_divide(F.col("n_distinct_words"), words),
        "repeated_line_share": safe_divide(F.col("n_dup_lines"), lines),
        "sentence_line_share": safe_divide(F.col("n_sentence_lines"), lines),
        "words_per_line": safe_divide(words, lines),
    }


def _count_characters(text: Column, character_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{character_class}]+", ""))


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Sorting the windows brings equal ones together; each keeps the place where it starts."""
    count = F.size(words) - 2
    shifted = [F.slice(words, first, count) for first in (1, 2, 3)]
    windows = F.arrays_zip(*shifted, F.sequence(F.lit(1), count))

    def covered(ordered: Column) -> Column:
        def equals_next(index: Column) -> Column:
            this = ordered[index]
            following = ordered[index + 1]
            same = [this[word] == following[word] for word in ("2", "1", "0")]
            return same[0] & same[1] & same[2]

        def places(index: Column) -> Column:
            starts = (ordered[index]["3"], ordered[index + 1]["3"])
            return F.array(*(start + step for start in starts for step in range(3)))

        repeats = F.filter(F.sequence(F.lit(0), count - 2), equals_next)
        return F.size(F.array_distinct(F.flatten(F.transform(repeats, places))))

    return F.when(count > 1, let(F.sort_array(windows), covered)).otherwise(0)
