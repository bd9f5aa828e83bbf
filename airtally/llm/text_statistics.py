"""Per-document text statistics and the derived metrics used by quality rules."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit

from airtally.llm.arrays import (
    coverage_mask,
    find_duplicates,
    splitmix64,
    rolling_hashes,
    struct_array,
)
from airtally.llm.texts import Spans, TextBatch, make_text_udf

REPEAT_WINDOW = 5
SHORT_WORD_BYTES = 3

COUNT_DESCRIPTIONS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters out of # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in five-word windows that occur twice or more",
    "n_lines": "lines with a word",
    "n_short_words": "words of at most three bytes",
    "n_upper": "letters A to Z",
    "n_digits": "digits 0 to 9",
    "n_punctuation": "characters out of . , ; : ! ?",
}

# Metric name -> (numerator, denominator).
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "upper_case_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_per_word": ("n_punctuation", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def text_statistics(text: Column) -> Column:
    """Return a struct of every count in `COUNT_DESCRIPTIONS` for the whole text. Null text yields zeros."""
    return make_text_udf(
        _compute_counts,
        f"struct<{', '.join(f'{name}: long' for name in COUNT_DESCRIPTIONS)}>",
    )(text)


def compute_quality_metrics(statistics: Column) -> dict[str, Column]:
    """Return the `RATIOS` and the word count from a struct of counts. A ratio is 0 when its denominator is 0."""
    ratios = {
        name: statistics[numerator] / greatest(statistics[denominator], lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return ratios | {"n_words": statistics["n_words"].cast("double")}


def repeated_word_mask(words: Spans, width: int) -> np.ndarray:
    """Return a mask of the words covered by an n-gram of `width` words that occurs more than once in the same text."""
    ngram_starts = words.windows(width)
    is_duplicate, _ = find_duplicates(
        rolling_hashes(words.hashes, width)[ngram_starts]
        + splitmix64(words.owners[ngram_starts])
    )
    return coverage_mask(
        len(words.starts),
        ngram_starts[is_duplicate],
        ngram_starts[is_duplicate] + width,
    )


def get_nonblank_lines(texts: TextBatch, words: Spans) -> Spans:
    """Return the lines that contain at least one word."""
    lines = texts.lines()
    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    starts = lines.starts[has_word]
    return Spans(
        texts.data, starts, lines.ends[has_word], np.searchsorted(starts, texts.offsets)
    )


def _compute_counts(texts: TextBatch) -> pa.Array:
    words = texts.words()
    lines = get_nonblank_lines(texts, words)
    class_counts = texts.class_counts(texts.offsets[:-1], texts.offsets[1:])
    _, distinct_line_mask = find_duplicates(lines.hashes + splitmix64(lines.owners))
    return struct_array(
        n_words=words.counts,
        word_chars=np.diff(texts.offsets)
        - class_counts["space"]
        - class_counts["continuation"],
        n_symbols=class_counts["symbol"],
        n_dup_lines=lines.total(~distinct_line_mask),
        n_repeat_words=words.total(repeated_word_mask(words, REPEAT_WINDOW)),
        n_lines=lines.counts,
        n_short_words=words.total(words.ends - words.starts <= SHORT_WORD_BYTES),
        n_upper=class_counts["upper"],
        n_digits=class_counts["digit"],
        n_punctuation=class_counts["punctuation"],
    )
