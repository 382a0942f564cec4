"""Counts that describe a text. They are computed inside each row with built-in functions, so nothing is shuffled."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.llm.columns import (
    coalesce_empty,
    restore_passthrough_columns,
    alias_passthrough_columns,
    words,
)

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

_NGRAM_SIZE = 3


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add these counts over the whole of each ``text``. All are 0 for a null or empty one.

    ``n_words``, ``word_chars``
        Runs of characters other than ASCII white space, and the code points in them.
    ``n_symbols``, ``n_capitals``
        Characters among ``#*$%&|<>``, and among A-Z.
    ``n_lines``, ``n_dup_lines``
        Lines that hold a word, and those of them that equal an earlier line.
    ``n_repeat_words``
        Words inside a three-word window that occurs more than once, its first occurrence included.

    Input columns with these names are replaced; the others pass through.
    """
    lines = F.filter(
        F.split(coalesce_empty(), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    rows = _with_repeated_ngrams(
        alias_passthrough_columns(docs, "text").withColumns(
            {"words": words(), "lines": lines}
        )
    )
    covered = F.flatten(
        F.transform(
            "repeated.start", lambda start: F.sequence(start, start + _NGRAM_SIZE - 1)
        )
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": _count_characters("#*$%&|<>"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.size(F.array_distinct(covered)),
        "n_lines": F.size("lines"),
        "n_capitals": _count_characters("A-Z"),
    }
    # As the output of a generator, the counts aren't computed again for every filter that mentions them.
    record = F.struct(*(counts[name].cast("bigint").alias(name) for name in STATISTICS))
    return restore_passthrough_columns(
        rows.select("*", F.inline(F.array(record))), docs, *STATISTICS
    )


def _count_characters(characters: str) -> Column:
    """How often the members of a class of ASCII characters occur in the text."""
    return F.octet_length(coalesce_empty()) - F.octet_length(
        F.regexp_replace(coalesce_empty(), f"[{characters}]", "")
    )


def _with_repeated_ngrams(rows: DataFrame) -> DataFrame:
    """Add ``repeated``, the windows of ``words`` that occur more than once, each with its ``start``.

    Sorting brings equal windows together. Numbers sort far faster than texts, so all windows are first sorted
    as a hash with the start in its low bits. Only the few that share a hash are then compared word for word.
    Windows that reach past the end are shorter than any other, so they never repeat.
    """

    def window_at(start: Column) -> Column:
        return F.concat_ws(
            " ", *(F.get("words", start + step) for step in range(_NGRAM_SIZE))
        )

    def hashed(word: Column, start: Column) -> Column:
        following = (F.get("words", start + step) for step in range(1, _NGRAM_SIZE))
        return F.shiftleft(F.xxhash64(word, *following), 32).bitwiseOR(start)

    def spelled_out(entry: Column) -> Column:
        start = entry.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(window_at(start).alias("window"), start.alias("start"))

    suspects = _filter_adjacent_duplicates(
        "hashed", lambda entry: F.shiftright(entry, 32)
    )
    return (
        rows.withColumn("hashed", F.sort_array(F.transform("words", hashed)))
        .withColumn("suspects", F.sort_array(F.transform(suspects, spelled_out)))
        .withColumn(
            "repeated",
            _filter_adjacent_duplicates("suspects", lambda entry: entry["window"]),
        )
    )


def _filter_adjacent_duplicates(
    entries: str, key: Callable[[Column], Column]
) -> Column:
    """The entries of an array whose key equals that of the entry before or after."""

    def matches(entry: Column, place: Column) -> Column:
        return (key(entry) == key(F.get(entries, place - 1))) | (
            key(entry) == key(F.get(entries, place + 1))
        )

    return F.filter(entries, matches)
