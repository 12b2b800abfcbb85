"""Statistics of whole texts for quality rules, in built-in functions and without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.frames import WORD, let, words

WINDOW_WORDS = 3
# Each ratio as its numerator and denominator.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def _count_repeated_words(all_words: Column) -> Column:
    """How many words lie in a window that occurs twice or more. Sorting puts equal windows side by side."""
    n_windows = F.size(all_words) - WINDOW_WORDS + 1

    def window(start: Column) -> Column:
        phrase = F.concat_ws(
            " ", *(all_words[start + step] for step in range(WINDOW_WORDS))
        )
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def covered(ordered: Column) -> Column:
        def places(at: Column) -> Column:
            return F.array(
                *(
                    ordered[at - back]["start"] + step
                    for back in (0, 1)
                    for step in range(WINDOW_WORDS)
                )
            )

        later = F.sequence(F.lit(1), n_windows - 1)
        repeats = F.filter(
            later, lambda at: ordered[at]["phrase"] == ordered[at - 1]["phrase"]
        )
        return F.size(F.array_distinct(F.flatten(F.transform(repeats, places))))

    windows = F.sort_array(F.transform(F.sequence(F.lit(0), n_windows - 1), window))
    return F.when(n_windows > 1, let(windows, covered)).otherwise(0)


def _counts(text: Column, all_words: Column, lines: Column) -> Column:
    counts = {
        "n_words": F.size(all_words),
        "word_chars": F.length(F.array_join(all_words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(all_words),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def text_statistics(documents: DataFrame) -> DataFrame:
    """For every row, repeated or not: `doc_id`, the counts below and the `RATIOS`. Other columns are ignored.

    `word_chars` are the code points in words. `n_lines` counts the lines that have a word, and
    `n_dup_lines` those equal to an earlier one. `n_repeat_words` counts the words in three-word windows that
    occur more than once, the first occurrence included. A null text is empty, and a ratio over 0 is 0.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = let(
        words(text),
        lambda all_words: let(lines, lambda worded: _counts(text, all_words, worded)),
    )
    ratios = {
        name: F.coalesce(F.try_divide(*parts), F.lit(0.0))
        for name, parts in RATIOS.items()
    }
    return documents.select("doc_id", F.inline(F.array(counts))).withColumns(ratios)
