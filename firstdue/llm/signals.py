"""Counts and ratios that tell prose from junk, computed with built-in functions alone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firstdue.llm.frames import bind_once
from firstdue.llm.words import WORD_PATTERN, extract_words

WINDOW_WORDS = 5

# The characters that are counted, by the name of their count.
_CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\x20\x09-\x0D\p{M}]",
}


def text_counts(column: Column | str) -> Column:
    """A generator of one row of counts per text, all 0 for a null or blank one.

    * `n_words`, `n_distinct_words`, and `word_chars`, the code points in words.
    * `n_symbols`, `n_capitals` and `n_non_letters`.
    * `n_lines` that have a word, and `n_dup_lines`, those of them that equal an earlier line.
    * `n_repeat_words`, the words inside any five-word window that occurs more than once.

    Being a generator, it is computed once however many filters and columns read it.
    """
    text = F.coalesce(column, F.lit(""))
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def counts(words: Column, lines: Column) -> Column:
        named = {
            "n_words": F.size(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "word_chars": F.length(F.array_join(words, "")),
            **{
                name: F.regexp_count(text, F.lit(c))
                for name, c in _CHARACTER_CLASSES.items()
            },
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in named.items())
        )

    parts = F.struct(extract_words(text).alias("words"), all_lines.alias("lines"))
    return F.inline(
        F.transform(F.array(parts), lambda part: counts(part["words"], part["lines"]))
    )


def text_ratios() -> dict[str, Column]:
    """Ratios of the `text_counts` that hardly depend on a text's length. None is ever null."""

    def per(count: str, unit: str) -> Column:
        return F.col(count) / F.greatest(unit, F.lit(1))

    return {
        "word_length": per("word_chars", "n_words"),
        "symbols": per("n_symbols", "n_words"),
        "capitals": per("n_capitals", "word_chars"),
        "non_letters": per("n_non_letters", "word_chars"),
        "duplicate_lines": per("n_dup_lines", "n_lines"),
        "repetition": per("n_repeat_words", "n_words"),
        "variety": F.log(F.col("n_distinct_words") + 2) / F.log(F.col("n_words") + 2),
    }


def _count_repeated_words(words: Column) -> Column:
    """Hashes prove that most texts repeat no window; only the others have their windows sorted."""
    windows = F.size(words) - (WINDOW_WORDS - 1)
    starts = F.sequence(F.lit(0), windows - 1)

    def window(start: Column) -> list[Column]:
        return [words[start + step] for step in range(WINDOW_WORDS)]

    def spelled_out(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            before = F.get(ordered, at - 1)["words"]
            after = F.get(ordered, at + 1)["words"]
            return (entry["words"] == before) | (entry["words"] == after)

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(found: Column) -> Column:
        gains = F.transform(
            found,
            lambda start, at: F.least(
                start - F.get(found, at - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)

    hashes = F.transform(starts, lambda start: F.xxhash64(*window(start)))
    repeated = bind_once(
        F.sort_array(F.transform(starts, spelled_out)), repeated_starts
    )
    return (
        F.when(windows < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == windows, 0)
        .otherwise(bind_once(repeated, covered))
    )
