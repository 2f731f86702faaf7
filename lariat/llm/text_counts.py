"""Word, line, repetition and character-class counts used by the quality rules and the classifier."""

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from lariat.llm.texts import as_bytes, map_chunks, starts_character, text_or_empty

Counts = Mapping[str, np.ndarray]

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
SHORT_WORD_BYTES = 3

_ALL_BYTES = np.arange(256)
_BYTE_MASKS = {
    "word_chars": starts_character(_ALL_BYTES)
    & ~np.isin(_ALL_BYTES, list(string.whitespace.encode())),
    "n_symbols": np.isin(_ALL_BYTES, list(SYMBOLS.encode())),
    "n_capitals": np.isin(_ALL_BYTES, list(string.ascii_uppercase.encode())),
    "n_digits": np.isin(_ALL_BYTES, list(string.digits.encode())),
    "n_punctuation": np.isin(_ALL_BYTES, list(string.punctuation.encode())),
    "n_sentence_marks": np.isin(_ALL_BYTES, list(b".!?")),
}
_WORD_COUNTS = (
    "n_words",
    "n_short_words",
    "n_distinct_words",
    "n_top_word",
    "n_repeat_words",
)
_LINE_COUNTS = ("n_lines", "n_dup_lines", "n_closed_lines")

COUNT_NAMES = (*_WORD_COUNTS, *_BYTE_MASKS, *_LINE_COUNTS)
COUNT_SCHEMA = ", ".join(f"{name} long" for name in COUNT_NAMES)

# Length-normalized metrics, each defined as a (numerator, denominator) pair of counts.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "sentence_marks_per_word": ("n_sentence_marks", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "closed_line_share": ("n_closed_lines", "n_lines"),
}


def text_counts(text: str | Column) -> Column:
    """Return a struct column of the `COUNT_NAMES` counts for each full text. All counts are 0 for null text."""
    return map_chunks(
        text_or_empty(text), lambda texts: as_struct(count_texts(texts)), COUNT_SCHEMA
    )


def count_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the `COUNT_NAMES` counts for a chunk of texts.

    `word_chars` counts code points in words, and `n_top_word` counts occurrences of the most frequent word.
    `n_repeat_words` counts the words covered by any word trigram that occurs at least twice in the text.
    Lines are split on line feeds, and blank lines are ignored. A duplicate line equals an earlier line,
    and a closed line ends with terminal punctuation or a double quote.
    """
    encoded = as_bytes(texts)
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in encoded]
    )
    char_counts = {
        name: histograms[:, mask].sum(axis=1) for name, mask in _BYTE_MASKS.items()
    }
    line_counts = dict(
        zip(
            _LINE_COUNTS,
            np.array([_count_lines(text) for text in encoded]).T,
            strict=True,
        )
    )
    return _count_words(texts) | char_counts | line_counts


def compute_ratios(counts: Counts, names: tuple[str, ...]) -> np.ndarray:
    """Return a matrix with one row per text and one column per named ratio, treating 0/0 as 0."""
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator in map(RATIOS.get, names)
        ]
    )


def as_struct(columns: Mapping[str, np.ndarray]) -> pa.StructArray:
    """Combine named arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in columns.values()], list(columns)
    )


def _count_lines(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_terminated = sum(
        line.rstrip().endswith((b".", b"!", b"?", b'"')) for line in lines
    )
    return len(lines), len(lines) - len(set(lines)), n_terminated


def _count_words(texts: pa.Array) -> dict[str, np.ndarray]:
    tokens = pc.ascii_split_whitespace(texts)
    encoded_tokens = tokens.flatten().dictionary_encode()
    token_ids = encoded_tokens.indices.to_numpy()
    token_lengths = pc.binary_length(encoded_tokens.dictionary).to_numpy()[token_ids]
    is_word = token_lengths > 0
    text_ids = pc.list_parent_indices(tokens).to_numpy()[is_word]

    # A term is a distinct (text, token) pair.
    terms = pa.array(
        text_ids * len(encoded_tokens.dictionary) + token_ids[is_word]
    ).dictionary_encode()
    term_ids = terms.indices.to_numpy().astype(np.int64)
    term_counts = np.bincount(term_ids)
    term_text_ids = terms.dictionary.to_numpy() // len(encoded_tokens.dictionary)
    max_term_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_counts, term_text_ids, term_counts)

    return {
        "n_words": np.bincount(text_ids, minlength=len(texts)),
        "n_short_words": np.bincount(
            text_ids[token_lengths[is_word] <= SHORT_WORD_BYTES], minlength=len(texts)
        ),
        "n_distinct_words": np.bincount(term_text_ids, minlength=len(texts)),
        "n_top_word": max_term_counts,
        "n_repeat_words": np.bincount(
            text_ids[_in_repeated_window(term_ids, term_counts)], minlength=len(texts)
        ),
    }


def _in_repeated_window(term_ids: np.ndarray, term_counts: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a repeated n-gram.

    Term IDs are not shared between texts, so an n-gram that spans two texts is always unique.
    """
    is_repeated = term_counts[term_ids] > 1
    starts = np.flatnonzero(is_repeated[: max(len(term_ids) - REPEAT_WINDOW + 1, 0)])
    for offset in range(1, REPEAT_WINDOW):
        starts = starts[is_repeated[starts + offset]]
    ngram_ids = term_ids[starts]
    for offset in range(1, REPEAT_WINDOW):
        ngram_ids = np.unique(
            ngram_ids * len(term_counts) + term_ids[starts + offset],
            return_inverse=True,
        )[1]
    is_covered = np.zeros(len(term_ids), bool)
    is_covered[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(REPEAT_WINDOW)
    ] = True
    return is_covered
