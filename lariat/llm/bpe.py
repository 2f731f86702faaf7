"""Byte-level BPE encoding and decoding with the vocabulary of a `tokenizer.json` file.

The distinct words in a chunk of texts are stored as one flat array of symbols. In each round, every word merges
its lowest-ranked pair; ranks are looked up by binary search over the sorted pair keys. Words are split at
boundaries that no merge can cross, so even very long words need few rounds.
"""

import json
import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lariat.functions.numeric import as_column
from lariat.llm.pretokenizer import find_word_starts
from lariat.llm.texts import split_bytes, flatten_bytes, map_chunks, text_or_empty

# Sentinel ranks: _NO_MERGE for a pair with no merge rule, _NEVER for a boundary that no merge can ever cross.
_NO_MERGE, _NEVER = 2**30, 2**30 + 1
_CHUNK_BYTES = 2**21

# Vocabulary files map these bytes to the same code point, and all other bytes to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}


@dataclass(frozen=True)
class BytePairCodec:
    """A byte-level BPE encoder and decoder with an array-backed vocabulary.

    Attributes:
        spellings: the bytes of each token, indexed by token id.
        byte_ids: the token id of each single byte.
        pair_keys: sorted keys (`left id * vocabulary size + right id`) of all pairs that a merge may eventually
            span, followed by a sentinel larger than any other key.
        pair_ranks: the merge rank for each key, or `_NO_MERGE` if the pair has no merge rule.
        merged_ids: the token id produced by each merge, indexed by rank.
        added_ids: ids of the added tokens, which are matched verbatim before a text is split into words.
    """

    spellings: pa.LargeBinaryArray
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    added_ids: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str) -> "BytePairCodec":
        """Load a local `tokenizers` JSON file, ignoring its truncation, padding and post-processor settings."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        _require_plain_byte_level(config)
        vocab = config["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        added_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }

        tokens = [b""] * (max(*vocab.values(), *added_ids.values()) + 1)
        for token, token_id in vocab.items():
            tokens[token_id] = (
                bytes(map(_BYTE_OF.get, token))
                if _BYTE_OF.keys() >= set(token)
                else token.encode()
            )
        for content, token_id in added_ids.items():
            tokens[token_id] = content
        merge_rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in merges
        ]
        ranks = dict.fromkeys(
            [*_merge_boundary_keys(merge_rules, tokens), len(tokens) ** 2], _NO_MERGE
        )
        ranks |= {
            left * len(tokens) + right: rank
            for rank, (left, right, _) in enumerate(merge_rules)
        }
        keys = np.array(list(ranks))
        return cls(
            spellings=pa.array(tokens, pa.large_binary()),
            byte_ids=np.array(
                [vocab[character] for character in sorted(_BYTE_OF, key=_BYTE_OF.get)],
                np.int32,
            ),
            pair_keys=np.sort(keys),
            pair_ranks=np.array(list(ranks.values()), np.int32)[np.argsort(keys)],
            merged_ids=np.array([merged for _, _, merged in merge_rules], np.int32),
            added_ids=added_ids,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, offsets = flatten_bytes(texts)
        word_offsets = self._word_cuts(data, offsets)
        words = split_bytes(data, word_offsets).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, offsets)), ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids to text. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        flat = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(self.spellings))),
            flat,
            None,
        )
        data, offsets = flatten_bytes(self.spellings.take(valid_ids))
        texts = split_bytes(
            data,
            offsets[
                np.cumsum([0, *pc.list_value_length(ids).fill_null(0).to_pylist()])
            ],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _word_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return word boundary offsets. An added token is one word; the text on each side is split separately."""
        spans = []
        if self.added_ids:
            pattern = re.compile(
                b"|".join(map(re.escape, sorted(self.added_ids, key=len, reverse=True)))
            )
            spans = [
                match.span()
                for bounds in pairwise(offsets.tolist())
                for match in pattern.finditer(data, *bounds)
            ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[find_word_starts(data, np.concatenate([offsets, *spans]))] = (
            is_boundary[-1]
        ) = True
        for start, end in spans:
            is_boundary[start + 1 : end] = False
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        data, offsets = flatten_bytes(words)
        symbols = self._merge(self.byte_ids[data], np.diff(offsets))
        added_token_indices = pc.index_in(
            words, pa.array(self.added_ids, pa.large_binary())
        )
        for word_idx in np.flatnonzero(added_token_indices.is_valid()):
            symbols[offsets[word_idx] : offsets[word_idx + 1]] = -1
            symbols[offsets[word_idx]] = self.added_ids[words[word_idx].as_py()]
        token_starts = np.flatnonzero(symbols >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_starts, offsets).astype(np.int32),
            symbols[token_starts],
        )

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply BPE merges to concatenated words. Each final token replaces its first symbol; the rest become -1."""
        result = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        is_last = np.zeros(len(symbols), bool)
        is_last[np.cumsum(lengths) - 1] = True
        ranks = np.full(len(symbols), _NO_MERGE, np.int32)
        stale = np.flatnonzero(~is_last)
        while len(symbols):
            ranks[stale] = self._ranks(symbols[stale], symbols[stale + 1])
            is_last |= ranks == _NEVER
            bounds = np.concatenate([[0], np.flatnonzero(is_last) + 1])
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, bounds[:-1]), np.diff(bounds)
            )
            is_active = min_ranks < _NO_MERGE
            finished = np.flatnonzero(~is_active)
            result[positions[finished]] = symbols[finished]

            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[pair_starts], is_last[pair_starts] = (
                self.merged_ids[ranks[pair_starts]],
                is_last[pair_starts + 1],
            )
            ranks[pair_starts], is_active[pair_starts + 1] = -1, False
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            ranks = ranks[active]
            is_last = is_last[active]
            positions = positions[active]

            # Only the pairs on either side of a newly merged symbol have to be looked up again.
            merged = np.flatnonzero(ranks < 0)
            ranks[merged], stale = _NO_MERGE, np.concatenate([merged - 1, merged])
            stale = stale[~is_last[stale]]
        return result

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = pa.array(
            left.astype(np.int64) * len(self.spellings) + right
        ).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        indices = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], _NEVER
        )[pairs.indices.to_numpy()]


def encode(text: str | Column, codec: BytePairCodec) -> Column:
    """Encode the full text as token ids without adding special tokens. Null or empty text gives an empty array."""
    return map_chunks(text_or_empty(text), codec.encode, "array<int>", _CHUNK_BYTES)


def decode(ids: str | Column, codec: BytePairCodec) -> Column:
    """Decode token ids to text, including special tokens. A null array gives an empty string."""
    return map_chunks(as_column(ids), codec.decode, "string")


def with_tokens(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add `token_ids` and `n_tokens` for each `text`, in one pass without a shuffle."""
    return docs.withColumn("token_ids", encode("text", codec)).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


def with_round_trip(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add `token_ids` and their `decoded` text in a single Python UDF pass."""

    def encode_decode(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.decode(ids)], ["token_ids", "decoded"]
        )

    result = map_chunks(
        text_or_empty("text"),
        encode_decode,
        "token_ids array<int>, decoded string",
        _CHUNK_BYTES,
    )
    return docs.withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )


def _merge_boundary_keys(
    merges: list[tuple[int, int, int]], tokens: list[bytes]
) -> set[int]:
    """Return the keys of all symbol pairs that can be adjacent across a merge's boundary before it is applied."""
    size = len(tokens)
    prefixes, suffixes = ([(token_id,) for token_id in range(size)] for _ in range(2))
    for left, right, merged in sorted(merges, key=lambda merge: len(tokens[merge[2]])):
        prefixes[merged] = tuple({*prefixes[merged], *prefixes[left]})
        suffixes[merged] = tuple({*suffixes[merged], *suffixes[right]})
    return {
        suffix * size + prefix
        for left, right, _ in merges
        for suffix in suffixes[left]
        for prefix in prefixes[right]
    }


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, in each run of overlapping pairs such as `aaaa`."""
    is_run_start = np.diff(pair_starts, prepend=-2) > 1
    return pair_starts[
        (pair_starts - np.maximum.accumulate(pair_starts * is_run_start)) % 2 == 0
    ]


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        config["normalizer"] or pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported):
        raise ValueError(
            "only byte-level BPE without a normalizer, a prefix space or word markers is supported"
        )
