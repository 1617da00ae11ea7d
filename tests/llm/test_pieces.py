from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabforge.llm.piece_lattice import Lattice, viterbi_states, max_plus
from tabforge.llm.pieces import PieceCodec
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, vocabulary
from tests.support import get_physical_plan

TEXT_FRAGMENTS = [
    "a",
    "an",
    "the",
    "inter",
    "ation",
    " ",
    "    ",
    "-",
    "====",
    "\n",
    "漢",
    "🎲",
    "12",
    "é",
]


@pytest.fixture(scope="module")
def lattice():
    return Lattice(vocabulary("piece_bpe_32k.model").read_bytes())


@settings(max_examples=60)
@given(
    st.lists(
        st.tuples(st.sampled_from(TEXT_FRAGMENTS), st.sampled_from([1, 1, 2, 19])),
        min_size=8,
    )
)
def test_chunked_encoding_matches_full_text_encoding(lattice, runs):
    raw_text = "".join(fragment * repeats for fragment, repeats in runs)
    text = lattice.original.normalize(raw_text)
    chunks = list(pairwise([*range(0, len(text), 32), len(text)]))
    states = viterbi_states([lattice.transfer(text, *chunk) for chunk in chunks])
    parts = [
        lattice.stretch(text, *chunk, *ends)
        for chunk, ends in zip(chunks, pairwise(states))
    ]
    assert lattice.trace(parts).flatten().to_pylist() == lattice.original.encode(
        raw_text
    )


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    state_counts = [1, 3, 2, 4, 3, 2, 3, 1]
    matrices = [rng.normal(size=shape) for shape in pairwise(state_counts)]
    best_path = max(
        product(*map(range, state_counts)),
        key=lambda path: sum(
            matrix[step] for matrix, step in zip(matrices, pairwise(path))
        ),
    )
    assert viterbi_states(matrices) == list(best_path)
    a, b, c = matrices[1:4]
    np.testing.assert_allclose(max_plus(max_plus(a, b), c), max_plus(a, max_plus(b, c)))


def test_oversized_and_regular_texts_match_sentencepiece_and_decode(spark, lattice):
    oversized = [
        prose(1, 9_000),
        "".join(prose(2, 300).split()),
        " " * 700,
        "a▁b " * 60,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *oversized,
        oversized[0],
        "  leading and trailing  ",
        "<s> </s> <0x0A>",
    ]
    codec = PieceCodec(lattice.model, giant_chars=200, chunk_chars=150)
    docs = documents(spark, [(None, text) for text in texts])
    encoded = codec.encode(docs)
    decoded = encoded.withColumn("decoded", codec.decode("piece_ids"))
    rows = decoded.collect()
    assert (
        get_physical_plan(decoded.select("piece_ids", "decoded")).count("in_slices(")
        == 1
    )
    assert encoded.columns == [*docs.columns, "round_trip"]
    assert Counter(row.text for row in rows) == Counter(texts)
    for row in rows:
        assert row.piece_ids == (
            None if row.text is None else lattice.original.encode(row.text)
        )
        assert row.decoded == (row.text and row.text.replace("▁", " "))
        assert row.round_trip == (row.decoded == row.text)


def test_handles_empty_input_and_rejects_small_chunk_size(spark, lattice):
    assert PieceCodec(lattice.model).encode(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="chunk_chars"):
        PieceCodec(lattice.model, chunk_chars=8)
