import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tabforge.llm import language_id
from tabforge.llm.language_id import LanguageIdentifier, build_context_trees
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import save_and_load_model

SYLLABLES = {"aa": "ba de fi go hu", "bb": "ab ed if go hu", "cc": "ża ół ść go hu"}
TRAINING_ROWS = [
    (n, prose(n, 150, SYLLABLES[lang]), lang) for n in range(8) for lang in SYLLABLES
]
INVALID_TRAINING_ROWS = [(None, None, "aa"), (1, "", "dd"), (2, "no label", None)]
ORDER = 3


def reference_code_length(text, training_texts):
    """Return the code length in bits under standard PPM with escape method C and exclusions."""
    context_counts = defaultdict(Counter)
    for data in (b"\xff" * ORDER + sample.encode() for sample in training_texts):
        for i in range(ORDER, len(data)):
            for length in range(ORDER + 1):
                context_counts[data[i - length : i]][data[i]] += 1

    def compute_probability(context, byte):
        escape_prob, excluded = 1.0, set()
        for counts in filter(
            None, (context_counts[context[start:]] for start in range(ORDER + 1))
        ):
            total = len(counts) + sum(
                n for symbol, n in counts.items() if symbol not in excluded
            )
            if byte in counts:
                return escape_prob * counts[byte] / total
            escape_prob *= len(counts) / total
            excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    data = b"\xff" * ORDER + text.encode()
    probabilities = (
        compute_probability(data[i - ORDER : i], data[i])
        for i in range(ORDER, len(data))
    )
    return -sum(map(math.log2, probabilities))


@pytest.fixture(scope="module")
def model(spark):
    return LanguageIdentifier(ORDER).fit(
        documents(spark, TRAINING_ROWS + INVALID_TRAINING_ROWS)
    )


def test_code_lengths_match_reference_implementation(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3", "go", "go", prose("new", 80)]
    rows = model.transform(documents(spark, list(enumerate(texts)))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.score, row.code_bits) == ("und", 0, None)
            continue
        bits_by_lang = {
            lang: reference_code_length(
                row.text, [text for _, text, label in TRAINING_ROWS if label == lang]
            )
            for lang in SYLLABLES
        }
        assert row.lang_pred == min(bits_by_lang, key=bits_by_lang.get)
        assert row.code_bits == pytest.approx(bits_by_lang[row.lang_pred])
        assert 1 / row.score == pytest.approx(
            sum(2 ** (row.code_bits - n) for n in bits_by_lang.values())
        )


def test_saved_model_predicts_language_of_unseen_texts(spark, model, tmp_path):
    rows = [
        (n, prose(-n, 12, SYLLABLES[lang]), lang)
        for n in range(1, 30)
        for lang in SYLLABLES
    ]
    rows.append(
        (0, prose(0, 300, SYLLABLES["aa"]) + prose(0, 9_000, SYLLABLES["bb"]), "bb")
    )
    predictions_df = save_and_load_model(spark, model, tmp_path).transform(
        documents(spark, rows)
    )
    assert predictions_df.filter("lang_pred != lang").collect() == []


def test_200_languages_match_reference_with_and_without_broadcast(spark, monkeypatch):
    training_texts = {
        f"l{n}": prose(n, 12, f"{chr(0x400 + n)} ba {n}") for n in range(199)
    }
    training_texts["large"] = prose("large", 2_000)
    training_df = documents(
        spark, [(1, text, lang) for lang, text in training_texts.items()]
    )
    model = LanguageIdentifier(ORDER).fit(training_df)
    texts = [
        *EDGE_CASE_TEXTS[:5],
        "one",
        *list(training_texts.values())[::40],
        training_texts["large"][:300],
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    columns = ["doc_id", "text", "a.b", "lang_pred", "score", "code_bits"]
    broadcast_rows = sorted(
        [row[name] for name in columns] for row in model.transform(docs_df).collect()
    )
    monkeypatch.setattr(language_id, "MAX_BROADCAST_CODES", 0)
    monkeypatch.setattr(language_id, "BLOCK_BYTES", 500)
    non_broadcast_rows = sorted(
        [row[name] for name in columns] for row in model.transform(docs_df).collect()
    )
    assert non_broadcast_rows == broadcast_rows
    assert model.transform(documents(spark, [])).collect() == []
    for _, text, _, lang_pred, score, code_bits in broadcast_rows[3:]:
        bits_by_lang = {
            lang: reference_code_length(text, [sample])
            for lang, sample in training_texts.items()
        }
        assert [code_bits, bits_by_lang[lang_pred]] == pytest.approx(
            [min(bits_by_lang.values())] * 2
        )
        assert 1 / score == pytest.approx(
            sum(2 ** (code_bits - n) for n in bits_by_lang.values())
        )


def test_probabilities_sum_to_one_for_each_context(model):
    tree = build_context_trees(model.codes.toArrow())["aa"]
    for context in (b" ba", b"xde", b"xyz", b"\xff\xff\xff"):
        ngrams = int.from_bytes(b"\1" + context + b"\0") + np.arange(256)
        assert np.exp2(-tree.code_lengths(ngrams, ORDER)).sum() == pytest.approx(1)


def test_breaks_ties_alphabetically_by_language(spark):
    docs_df = documents(spark, [(1, "same", "y"), (2, "same", "x")])
    rows = LanguageIdentifier().fit(docs_df).transform(docs_df).collect()
    assert {(row.lang_pred, row.score) for row in rows} == {("x", 0.5)}


def test_predicts_undetermined_without_training_data(spark, model):
    empty_df = documents(spark, [])
    empty_model = LanguageIdentifier().fit(empty_df)
    assert (
        empty_model.transform(documents(spark, [(1, "text")])).first().lang_pred
        == "und"
    )
    assert model.transform(empty_df).collect() == []
