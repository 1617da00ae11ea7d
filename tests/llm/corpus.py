"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
import re
from pathlib import Path

from tests.support import table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row text_hash first kept score size shard ids cut head node label trusted digest findings "
    "sections draws removed n_words component_id piece_ids"
).split()
SYLLABLES = "ba de fi go hu ka le mi no pu ra se"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "Ünï cödé 🎲 漢字 é \0 #*$%&|<>",
    "x" * 70_000,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: object, n_words: int, syllables: str = SYLLABLES) -> str:
    """Generate sentences of random words. Texts with different seeds share no long n-grams."""
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 18 + [". ", ".\n"]) for word in words
    ).strip()


def replace_random_words(text: str, n_edits: int, seed: object) -> str:
    """Replace ``n_edits`` randomly chosen words in the text with new ones."""
    rng = random.Random(str(seed))
    words = words_of(text)
    for idx in rng.sample(range(len(words)), n_edits):
        words[idx] = f"new{rng.getrandbits(30)}"
    return " ".join(words)


def documents(spark, rows, partitions: int = 3):
    """Build a corpus DataFrame from ``(doc_id, text[, lang[, source]])`` tuples.

    Adds extra columns to test for name collisions with the operators' own columns.
    """
    padded_rows = [
        (*[*row, None, None][:4], row[1] and len(row[1]) or None) for row in rows
    ]
    extra_cols = [f"'extra' AS {name}" for name in CONFLICTING_COLUMNS]
    return table(spark, padded_rows, SCHEMA, partitions).selectExpr(
        "*", *extra_cols, "map(1, 2) AS `a.b`"
    )


def vocabulary(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)


def min_node_per_component(n: int, edges) -> list[int]:
    """Return the smallest node in the connected component of each of the ``n`` nodes."""
    parents = list(range(n))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted([find_root(src), find_root(dst)])
        parents[max_root] = min_root
    return [find_root(node) for node in range(n)]


def min_id_per_component(ids: list, edges) -> list:
    """Return the smallest non-null ID in each row's connected component."""
    roots = min_node_per_component(len(ids), edges)
    id_root_pairs = sorted(
        ((id_, root) for id_, root in zip(ids, roots) if id_ is not None), reverse=True
    )
    return list(map({root: id_ for id_, root in id_root_pairs}.get, roots))
