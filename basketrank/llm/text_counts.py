"""Per-row text statistics, computed with built-in functions only."""

from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketrank.llm.documents import TEXT, text_or_empty

# Java regexes match an enumerated character class faster than one with ranges.
_WHITE_SPACE = r"\x20\t\n\x0B\f\r"
_WINDOW_FIELDS = ("first", "second", "third")


def compute_text_counts(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return ``passthrough_cols`` and the counts below for each row, without a shuffle.

    Words are split on ASCII whitespace. Lines are split on line feeds, and blank lines are
    ignored. All counts are 0 for a null or empty text.

    - ``n_words``, ``n_distinct_words``, and ``word_chars``, the code points in words
    - ``n_symbols`` (any of ``#*$%&|<>``), ``n_capitals``, and ``n_marks``, the characters that are
      not letters, digits or whitespace
    - ``n_lines``, and ``n_dup_lines``, the lines that duplicate an earlier line
    - ``n_repeat_words``, the words in a trigram that occurs more than once
    """
    passthrough_names = docs.select(*passthrough_cols).columns
    words = F.col("_words")
    lines = F.col("_lines")
    special_chars = F.col("_unusual")
    # Give each array its own column so that lambdas do not recompute it for every element.
    tokenized = (
        docs.select(*passthrough_cols, text_or_empty())
        .withColumns(
            {
                "_words": F.array_remove(F.split(TEXT, f"[{_WHITE_SPACE}]"), ""),
                "_lines": F.filter(F.split(TEXT, "\n"), _has_word),
                "_unusual": F.regexp_replace(
                    TEXT, f"[{ascii_lowercase}{_WHITE_SPACE}]+", ""
                ),
            }
        )
        .withColumn("_hashed", _hash_windows(words))
        .withColumn("_windows", _find_repeat_candidates(words, F.col("_hashed")))
    )
    counts = {
        "n_words": F.size(words),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(special_chars, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(special_chars, F.lit(r"\p{Lu}")),
        "n_marks": F.regexp_count(special_chars, F.lit(r"[^\p{L}\p{M}\p{N}]")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeats(F.col("_windows")),
    }
    return tokenized.select(
        *passthrough_names, *(n.cast("long").alias(name) for name, n in counts.items())
    )


def ratio_or_zero(numerator: str, denominator: str) -> Column:
    """Divide one count column by another, returning 0 when both are 0."""
    return F.col(numerator) / F.greatest(denominator, F.lit(1))


def _has_word(line: Column) -> Column:
    return line.rlike(f"[^{_WHITE_SPACE}]")


def _hash_windows(words: Column) -> Column:
    """Return sorted longs that pack each trigram's hash (high 32 bits) and position (low 32)."""
    n_trigrams = F.greatest(F.size(words) - len(_WINDOW_FIELDS) + 1, F.lit(0))
    trigrams = F.arrays_zip(
        *(F.slice(words, i + 1, n_trigrams) for i in range(len(_WINDOW_FIELDS)))
    )
    return F.sort_array(
        F.transform(trigrams, lambda t, pos: F.shiftleft(F.xxhash64(t), 32) + pos)
    )


def _find_repeat_candidates(words: Column, packed_hashes: Column) -> Column:
    """Return trigrams with a duplicate hash and their positions, sorted so equal ones are adjacent.

    Sorting hashes is far cheaper than sorting words, and leaves few words to compare.
    """

    def has_duplicate_hash(packed: Column, i: Column) -> Column:
        prev_hash, next_hash = (
            F.shiftright(F.get(packed_hashes, i + step), 32) for step in (-1, 1)
        )
        return F.shiftright(packed, 32).isin(prev_hash, next_hash)

    def get_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**32 - 1).cast("int")
        fields = [
            F.get(words, pos + i).alias(name) for i, name in enumerate(_WINDOW_FIELDS)
        ]
        return F.struct(*fields, pos.alias("position"))

    return F.sort_array(
        F.transform(F.filter(packed_hashes, has_duplicate_hash), get_trigram)
    )


def _count_words_in_repeats(trigrams: Column) -> Column:
    def is_equal(a: Column, b: Column) -> Column:
        first, second, third = (a[name].eqNullSafe(b[name]) for name in _WINDOW_FIELDS)
        return third & second & first

    repeats = F.filter(
        trigrams,
        lambda t, i: is_equal(t, F.get(trigrams, i - 1))
        | is_equal(t, F.get(trigrams, i + 1)),
    )
    word_positions = F.transform(
        repeats["position"], lambda pos: F.sequence(pos, pos + len(_WINDOW_FIELDS) - 1)
    )
    return F.size(F.array_distinct(F.flatten(word_positions)))
