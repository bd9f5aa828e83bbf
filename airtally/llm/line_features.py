"""Language-independent structural features of text lines for the quality classifier."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from airtally.llm.arrays import (
    find_duplicates,
    splitmix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_start_mask,
)
from airtally.llm.text_statistics import (
    SHORT_WORD_BYTES,
    repeated_word_mask,
    get_nonblank_lines,
)
from airtally.llm.texts import TextBatch

FEATURES = (
    "log_length",
    "word_length",
    "upper_case_share",
    "digit_share",
    "symbol_share",
    "punctuation_share",
    "other_share",
    "short_word_share",
    "stutter_share",
    "repeated_word_share",
    "is_duplicate",
    "ends_sentence",
)
_REPEAT_WINDOW = 4
_SENTENCE_ENDS = list(b".!?\"')")


@dataclass(frozen=True)
class LineFeatures:
    """Features of the non-blank lines in a batch: line `counts` per document, and `lengths` and `features` per line.

    A line's length is its number of non-whitespace code points.
    """

    counts: np.ndarray
    lengths: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch) -> Self:
        """Compute features for every non-blank line in a batch of complete documents."""
        words = texts.words()
        lines = get_nonblank_lines(texts, words)
        class_counts = texts.class_counts(lines.starts, lines.ends)
        n_bytes = lines.ends - lines.starts
        lengths = n_bytes - class_counts["space"] - class_counts["continuation"]
        n_words = np.diff(
            np.searchsorted(words.starts, lines.starts), append=len(words.starts)
        )
        word_line_ids = lengths_to_segment_ids(n_words)

        def word_fraction(mask: np.ndarray) -> np.ndarray:
            return np.bincount(word_line_ids[mask], minlength=len(n_words)) / n_words

        features = {
            "log_length": np.log(lengths) / 5 - 1,
            "word_length": np.minimum(lengths / n_words, 15) / 5 - 1,
            "upper_case_share": class_counts["upper"] / lengths,
            "digit_share": class_counts["digit"] / lengths,
            "symbol_share": np.minimum(class_counts["symbol"] / n_words, 1),
            "punctuation_share": np.minimum(class_counts["punctuation"] / n_words, 1),
            "other_share": (n_bytes - sum(class_counts.values())) / lengths,
            "short_word_share": word_fraction(
                words.ends - words.starts <= SHORT_WORD_BYTES
            ),
            "stutter_share": word_fraction(~run_start_mask(words.hashes, words.owners)),
            "repeated_word_share": word_fraction(
                repeated_word_mask(words, _REPEAT_WINDOW)
            ),
            "is_duplicate": find_duplicates(lines.hashes + splitmix64(lines.owners))[0],
            "ends_sentence": np.isin(
                texts.data[words.ends[lengths_to_offsets(n_words)[1:] - 1] - 1],
                _SENTENCE_ENDS,
            ),
        }
        return cls(
            lines.counts,
            lengths,
            np.column_stack([features[name] for name in FEATURES]),
        )

    @cached_property
    def owners(self) -> np.ndarray:
        """The document index of each line."""
        return lengths_to_segment_ids(self.counts)

    @cached_property
    def shares(self) -> np.ndarray:
        """Each line's length as a fraction of its document's length."""
        return self.lengths / np.bincount(self.owners, self.lengths)[self.owners]

    def with_neighbours(self) -> np.ndarray:
        """Return each line's bias term and features, then a presence flag and features for the previous and next."""
        has_previous = ~run_start_mask(self.owners)
        current = np.column_stack([np.ones(len(self.features)), self.features])
        previous = np.roll(current, 1, axis=0) * has_previous[:, None]
        following = np.roll(current * has_previous[:, None], -1, axis=0)
        return np.hstack([current, previous, following])
