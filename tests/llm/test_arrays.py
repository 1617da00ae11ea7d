import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tabforge.llm import arrays
from tabforge.llm.components import find_connected_components, find_local_roots
from tests.llm.corpus import min_node_per_component, words_of
from tests.support import table


@settings(max_examples=200)
@given(
    st.lists(
        st.none() | st.text("ab\0é🎲 \t\n\x1c ", max_size=30), min_size=1, max_size=6
    )
)
def test_word_splitting_and_hashing_depend_only_on_bytes(texts):
    data, offsets = arrays.text_bytes(pa.array(["cut off", *texts], pa.string())[1:])
    words = arrays.Words.of(data, offsets)
    actual = [
        data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == [word for text in texts for word in words_of(text)]
    assert np.diff(words.offsets).tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(actual))
        == len(set(words.hashes))
        == len(set(zip(actual, words.hashes)))
    )


def test_iter_slices_splits_batch_into_bounded_chunks():
    texts = pa.array(["a" * 4, None, "b" * 30, "c" * 3, "d" * 3, "e"])
    assert list(arrays.iter_slices(texts, 10)) == [
        slice(0, 3),
        slice(3, 5),
        slice(5, 6),
    ]


@settings(max_examples=100)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_local_components_match_union_find(edges):
    src, dst = np.array(edges, int).reshape(-1, 2).T
    assert find_local_roots(30, src, dst).tolist() == min_node_per_component(30, edges)


def test_connected_components_on_long_path_star_and_self_loops(spark):
    path = np.random.default_rng(1).permutation(60).tolist()
    edges = [
        *zip(path, path[1:]),
        *[(300, leaf) for leaf in range(100, 300)],
        (400, 400),
    ] * 2
    expected = {
        n: root
        for n, root in enumerate(min_node_per_component(401, edges))
        if root != n
    }
    roots = find_connected_components(table(spark, edges, "a bigint, b bigint"))
    assert dict(roots.rows.collect()) == expected
