"""Rule-based quality filtering: threshold rules compiled into a single Spark expression without UDFs."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.llm.batches import with_struct_fields
from cardsift.llm.words import NON_SPACE_PATTERN

SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦▪]\s"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*+$"
REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    """the of and to a in is that for it was on with be as by are this at from have
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine
    de la le et les des en un une du que est pour qui dans par pas au sur avec
    de la que el en y los se del las por un no con una su es para al lo""".split()
)

# Maps each ratio to the names of its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "echo_share": ("n_echo_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Rule:
    """A check that a count or one of ``RATIOS`` is between ``low`` and ``high``, inclusive.

    A ratio is checked only if its denominator is at least ``evidence``, since it is unreliable for few words or lines.
    """

    name: str
    measure: str
    low: float = float("-inf")
    high: float = float("inf")
    evidence: int = 1

    def is_broken(self, counts: Column) -> Column:
        if self.measure not in RATIOS:
            return ~counts[self.measure].between(self.low, self.high)
        numerator, denominator = (counts[name] for name in RATIOS[self.measure])
        return (denominator >= self.evidence) & ~F.try_divide(
            numerator, denominator
        ).between(self.low, self.high)


BASE_RULES = (
    Rule("too_short", "n_words", low=10),
    Rule("repeated_phrases", "repeat_word_share", high=0.2),
)
RULES = (
    *BASE_RULES,
    Rule("odd_word_length", "mean_word_length", low=2, high=15),
    Rule("symbols", "symbols_per_word", high=0.1, evidence=20),
    Rule("mostly_symbols", "symbols_per_word", high=0.3),
    Rule("no_stop_words", "stop_word_share", low=0.02, evidence=50),
    Rule("shouting", "capital_share", high=0.4),
    Rule("stutter", "echo_share", high=0.3),
    Rule("repeated_lines", "duplicate_line_share", high=0.4, evidence=5),
    Rule("bullet_list", "bullet_line_share", high=0.9, evidence=5),
    Rule("teasers", "ellipsis_line_share", high=0.3, evidence=5),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; Spark does not eliminate common subexpressions in lambdas."""
    return F.transform(F.array(value), body)[0]


def _count_if(items: Column, condition: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(items, condition))


def _count_words_in_duplicate_windows(words: Column, starts: Column) -> Column:
    """Sort the n-grams, keep those equal to an adjacent one, and count the distinct word positions they cover."""

    def build_ngram(start: Column) -> Column:
        ngram_text = F.array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ")
        return F.struct(ngram_text.alias("words"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["words"].isin(
                F.get(ngrams, index - 1)["words"], F.get(ngrams, index + 1)["words"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(offsets: Column) -> Column:
        lengths = F.transform(
            offsets,
            lambda start, i: F.least(
                F.get(offsets, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    return _let(
        _let(F.sort_array(F.transform(starts, build_ngram)), find_duplicate_starts),
        count_covered_words,
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in duplicate n-grams. The sort is skipped if all n-gram hashes are distinct, as in most texts."""
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)

    def hash_ngrams(hashes: Column) -> Column:
        return F.transform(
            starts,
            lambda start: F.xxhash64(
                *(hashes[start + i] for i in range(REPEAT_WINDOW))
            ),
        )

    n_distinct = F.size(
        F.array_distinct(
            _let(F.transform(words, lambda word: F.xxhash64(word)), hash_ngrams)
        )
    )
    n_ngrams = F.size(words) - (REPEAT_WINDOW - 1)
    return (
        F.when(n_ngrams < 2, 0)
        .when(n_distinct == n_ngrams, 0)
        .otherwise(_count_words_in_duplicate_windows(words, starts))
    )


def _compute_text_stats(text: Column, stop_words: Collection[str]) -> Column:
    stop_word_forms = sorted(
        {
            form
            for word in stop_words
            for form in (word.lower(), word.capitalize(), word.upper())
        }
    )

    def compute_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stop_words": _count_if(words, lambda word: word.isin(stop_word_forms)),
            "n_repeat_words": _count_repeated_words(words),
            "n_echo_words": F.size(
                F.filter(words, lambda word, index: word == F.get(words, index - 1))
            ),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": _count_if(
                lines, lambda line: line.rlike(BULLET_LINE_PATTERN)
            ),
            "n_ellipsis_lines": _count_if(
                lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN)
            ),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(NON_SPACE_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(NON_SPACE_PATTERN)
    )
    return _let(
        all_words,
        lambda words: _let(non_blank_lines, lambda lines: compute_counts(words, lines)),
    )


def _evaluate_rules(rules: Sequence[Rule], stop_words: Collection[str]) -> Column:
    def apply_rules(counts: Column) -> Column:
        failed = F.array_compact(
            F.array(*(F.when(rule.is_broken(counts), rule.name) for rule in rules))
        )
        return counts.withField("failed_rules", failed.cast("array<string>")).withField(
            "kept", F.size(failed) == 0
        )

    return _let(
        _compute_text_stats(F.coalesce(F.col("text"), F.lit("")), stop_words),
        apply_rules,
    )


def with_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add text statistics, ``failed_rules`` (names, in the order of ``rules``) and ``kept`` (true if no rule failed).

    Words are delimited by ASCII whitespace, and blank lines are ignored. ``n_repeat_words`` counts the words in
    5-grams that occur more than once in the text, and ``n_echo_words`` counts words equal to the preceding word.

    Each row is evaluated independently, on its full text and without a shuffle, so duplicate rows get identical
    results and empty input gives empty output. Null is treated as empty text: all counts are 0. Only ``text`` is read.
    Existing columns with the same names as the outputs are overwritten; other columns are preserved.
    """
    return with_struct_fields(docs, _evaluate_rules(rules, stop_words))


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``with_quality`` would flag as ``kept``, with their columns unchanged."""
    return docs.filter(_evaluate_rules(rules, stop_words)["kept"])
