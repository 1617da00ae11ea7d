import re
from collections import Counter
from dataclasses import replace

import pytest
from tokenizers import Tokenizer

from tabforge.llm.token_counts import ALLOCATION_RULES, TokenCounter
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, vocabulary
from tests.support import get_physical_plan, table

TEXTS = [
    *EDGE_CASE_TEXTS,
    prose(1, 3_000),
    "a\n\n\nb\n",
    "<|endoftext|> it's 12 o'clock",
    "one",
]
FIELDS = [
    ("inter", "national", "ly"),
    ("a th", None, "e end"),
    ("", "🎲漢", "字"),
    (None, None, None),
]


@pytest.fixture(scope="module")
def counter():
    return TokenCounter.from_file(vocabulary("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def expected():
    """Return a function that computes the expected token counts per section.

    It uses character offsets from Hugging Face ``tokenizers`` with the same vocabulary.
    """
    tokenizer = Tokenizer.from_file(str(vocabulary("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True

    def compute_sections(parts, rule):
        section_by_char = [i for i, part in enumerate(parts) for _ in part]
        n_tokens, n_crossing = Counter(), Counter()
        for start, end in tokenizer.encode(
            "".join(parts), add_special_tokens=False
        ).offsets:
            section_ids = section_by_char[start:end]
            candidates = (
                section_ids[0],
                section_ids[-1],
                max(section_ids, key=section_ids.count),
            )
            assigned_section = dict(zip(ALLOCATION_RULES, candidates))[rule]
            n_tokens[assigned_section] += 1
            n_crossing[assigned_section] += len(set(section_ids)) > 1
        offsets = [len("".join(parts[:n])) for n in range(len(parts) + 1)]
        return [
            (offsets[n], offsets[n + 1], n_tokens[n], n_crossing[n])
            for n in range(len(parts))
        ]

    return compute_sections


def test_allocates_full_text_tokens_to_lines(spark, counter, expected):
    rows = counter.by_section(
        documents(spark, [(None, text) for text in TEXTS])
    ).collect()
    assert Counter(row.text for row in rows) == Counter(TEXTS)
    for row in rows:
        lines = re.findall(r"[^\n]*\n|[^\n]+", row.text or "") or [""]
        assert list(map(tuple, row.sections)) == expected(lines, "majority")
        assert row.n_tokens == sum(section.n_tokens for section in row.sections)


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_tokens_spanning_fields_follow_allocation_rule(spark, counter, expected, rule):
    df = table(spark, FIELDS, "a string, b string, c string", 1)
    rows = replace(counter, rule=rule).by_field(df, df.columns, separator="").collect()
    assert sum(section.n_crossing for row in rows for section in row.sections) >= 2
    for row in rows:
        assert list(map(tuple, row.sections)) == expected(
            [part or "" for part in row[:3]], rule
        )


def test_counts_tokens_in_long_whitespace_run_without_shuffle(spark, counter):
    counts_df = counter.by_section(
        spark.range(1).selectExpr("space(1500000 + int(id)) || 'x' text")
    )
    assert "Exchange" not in get_physical_plan(counts_df)
    assert counts_df.select("n_tokens").first().n_tokens == 1_500_000


def test_handles_empty_input_and_rejects_unknown_rule(spark, counter):
    assert counter.by_section(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="rule"):
        replace(counter, rule="middle")
