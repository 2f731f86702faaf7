"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lariat.llm import bpe, queries
from lariat.workspace import create_small_dataframe

CODEC = queries.load_corpus_codec()
TOKENIZER = Tokenizer.from_file(
    os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
)

EDGE_CASE_FRAGMENTS = [
    *"'stlredvm a1.\n\t\r\x1c\x85\xa0　é٣½日🙂",
    "  ",
    "'ll",
    "aaa",
    "<|endoftext|>",
    "<|endoftext|",
]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_encode_matches_reference_and_round_trips(texts):
    ids = CODEC.encode(pa.array(texts))
    assert ids.to_pylist() == [
        TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert CODEC.decode(ids).to_pylist() == texts


def test_decode_matches_reference_for_arbitrary_ids(spark):
    rng = random.Random(0)
    id_ranges = [range(300), range(50_300), [50_256]]
    sequences = [
        [rng.choice(rng.choice(id_ranges)) for _ in range(20)] for _ in range(200)
    ]
    df = create_small_dataframe(
        spark,
        [(ids,) for ids in [*sequences, [], None, [None, -1, 64]]],
        "ids array<int>",
    )
    decoded = [text for (text,) in df.select(bpe.decode("ids", CODEC)).collect()]
    assert decoded == [
        *(TOKENIZER.decode(ids, skip_special_tokens=False) for ids in sequences),
        "",
        "",
        "a",
    ]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCodec.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
