r"""Pre-tokenize text into words for byte-level BPE using vectorized operations on character classes.

The words are the successive matches of this pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import sys

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from lariat.llm.texts import code_points, starts_character

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_UNSEEN, _LETTER, _NUMBER, _SPACE, _OTHER = range(5)
_CLASS_EXAMPLES = {"a": _LETTER, "1": _NUMBER, "\t": _SPACE}

_code_point_class_cache = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)


def find_word_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word starts in concatenated UTF-8 texts delimited by `text_offsets`."""
    byte_offsets = np.flatnonzero(starts_character(data))
    points = code_points(data)
    classes = _classify_code_points(points)
    is_boundary = np.zeros(len(points) + 1, bool)
    is_boundary[[*np.searchsorted(byte_offsets, text_offsets), 0, -1]] = True

    # Each run of one class is a word. The last whitespace character before a word is split from its run and,
    # if it is a space, becomes that word's prefix.
    is_start = is_boundary.copy()
    is_start[1:-1] |= (classes[1:] != classes[:-1]) & (points[:-1] != ord(" "))
    is_start[:-2] |= (
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:-1]
    )

    apostrophes = np.flatnonzero((points == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return byte_offsets[is_start[:-1]]


def _classify_code_points(points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point.

    The set of letters depends on the Unicode version. To match the tokenizers library, each unseen character
    is assigned the class of the example character that the library groups into one word with it.
    """
    classes = _code_point_class_cache[points]
    if classes.all():
        return classes
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for point in np.unique(points[classes == _UNSEEN]).tolist():
        matches = (
            class_id
            for example, class_id in _CLASS_EXAMPLES.items()
            if len(split(example + chr(point))) == 1
        )
        _code_point_class_cache[point] = next(matches, _OTHER)
    return _code_point_class_cache[points]
