import math
import re

import numpy as np
import pytest

from tabforge.llm.arrays import Words, rolling_hashes
from tabforge.llm.license_texts import FAMILIES
from tabforge.llm.licenses import LicenseScanner
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import save_and_load_model

# Synthetic notices whose wording does not appear in the training data.
NOTICES = {
    "You may share this article under the Creative Commons Attribution-ShareAlike 3.0.": "cc-by-sa",
    "Photos are licensed under CC BY-NC 2.0 by their owners.": "cc-by-nc",
    "All figures are available under CC BY 4.0.": "cc-by",
    "THE CODE IS RELEASED UNDER THE MIT LICENSE, ENJOY.": "mit",
    "Copyright 2020 Example. All rights reserved. Licensed under the Apache License.": "apache",
    "# Redistribute it under the terms of the GNU Lesser\n# General Public License.": "lgpl",
    "Our tool is distributed under the GNU General Public License v2.": "gpl",
    "// SPDX-License-Identifier: BSD-3-Clause": "bsd",
    "© 2021 Beispiel. Alle Rechte vorbehalten.": "proprietary",
}
UNLISTED_LICENSE_NOTICE = "This work is licensed under the Quillfeather Public License."
NON_LICENSE_MENTIONS = [
    "Long ago they studied at MIT.",
    "The Apache server is down.",
    "A seat is reserved.",
]
# Synthetic hard cases based on the public BSD, GPL and ISC license texts.
BSD_HEADER = (
    "Copyright (c) 2011 Example.\nAll rights reserved.\n\nRedistribution and use in source and "
    "binary forms, with or without\nmodification, are permitted provided that the conditions below "
    "are met:"
)
HARD_CASES = {
    BSD_HEADER: ["bsd"],
    "This project is not licensed under the MIT License.": [],
    "We compared the MIT License with others in class.": [],
    "Dual licensed under the MIT License or the Apache License, Version 2.0.": [
        "apache",
        "mit",
    ],
    "SPDX-License-Identifier: MIT OR GPL-3.0": ["gpl", "mit"],
    "If this is what you want to do, use the GNU Lesser General Public License instead.": [],
    "It complements the GNU General Public License, which is a copyleft license.": [],
    "Notwithstanding any other provision of this License, you have permission to link or combine "
    "any covered work with a work licensed under version 3 of the GNU Affero General Public "
    "License into a single combined work.": [],
}
ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted."
)


@pytest.fixture(scope="module")
def model(spark):
    texts = [prose(n, 80) for n in range(300)] + [
        "Released under the MIT License."
    ] * 50
    return LicenseScanner().fit(
        documents(spark, list(enumerate(texts + EDGE_CASE_TEXTS)))
    )


def scan(spark, model, texts):
    return sorted(model.transform(documents(spark, list(enumerate(texts)))).collect())


def test_detects_locates_and_confirms_paraphrased_notices(spark, model):
    texts = [
        f"é🎲 {prose(1, 4_000)}.\r\n{notice}\n\n{prose(2, 30)}" for notice in NOTICES
    ]
    for row, (notice, family) in zip(
        scan(spark, model, texts), NOTICES.items(), strict=True
    ):
        (finding,) = row.findings
        assert (
            row.licenses == [family] and finding.confirmed and finding.probability > 0.5
        )
        assert row.text[finding.start : finding.end].strip() == notice


def test_reports_unlisted_license_as_unknown(spark, model):
    for row in scan(spark, model, [UNLISTED_LICENSE_NOTICE, ISC_GRANT]):
        assert row.licenses == []
        assert [(finding.family, finding.confirmed) for finding in row.findings] == [
            ("unknown", False)
        ]


def test_reports_all_granted_license_families_and_ignores_mentions(spark):
    examples = LicenseScanner().examples([prose(n, 15) for n in range(300)])
    training_examples = [
        example
        for example in examples
        if not any(case in example.text for case in HARD_CASES)
    ]
    model = LicenseScanner().fit_examples(training_examples)
    assert [row.licenses for row in scan(spark, model, HARD_CASES)] == list(
        HARD_CASES.values()
    )


def test_probability_and_similarity_match_reference_implementation(spark, model):
    def extract_ngrams(text):
        words = re.findall("[a-z0-9]+", text.lower())
        return {
            tuple(words[i : i + n])
            for n in (1, 2, 3)
            for i in range(len(words) - n + 1)
        }

    def hash_ngram(ngram):
        data = np.frombuffer(" ".join(ngram).encode(), np.uint8)
        return rolling_hashes(
            Words.of(data, np.array([0, len(data)])).hashes, len(ngram)
        )[0]

    paragraph = BSD_HEADER.split("\n\n")[1]
    weights = dict(zip(model.vocabulary, model.weights))
    margins = model.biases + sum(
        weights.get(hash_ngram(ngram), 0) for ngram in extract_ngrams(paragraph)
    )
    probability = math.prod(
        1 / (1 + np.exp(-margins[[0, 1 + list(FAMILIES).index("bsd")]]))
    )
    template_ngrams = extract_ngrams(FAMILIES["bsd"].notices[0])
    similarity = len(template_ngrams & extract_ngrams(paragraph)) / len(template_ngrams)
    (finding,) = scan(spark, model, [paragraph])[0].findings
    assert [finding.probability, finding.similarity] == pytest.approx(
        [probability, similarity], 1e-12
    )
    assert 0.8 < similarity < 1


def test_held_out_precision_recall_and_calibration_meet_thresholds(model):
    assert model.held_out["precision"] > 0.98 and model.held_out["recall"] > 0.95
    assert model.held_out["calibration_error"] < 0.01


def test_non_license_mentions_and_edge_case_texts_have_no_findings(spark, model):
    rows = scan(
        spark,
        model,
        [*EDGE_CASE_TEXTS, *NON_LICENSE_MENTIONS, "\n.\n", prose("new", 2_000)],
    )
    assert [row.findings for row in rows] == [[]] * len(rows)


def test_saved_model_deduplicates_license_families(spark, model, tmp_path):
    grant = "Released under the MIT License."
    text = f"\n{prose(3, 60)}.\n".join([grant, "All rights reserved.", grant])
    first, second = scan(
        spark, save_and_load_model(spark, model, tmp_path), [text, text]
    )
    assert first.licenses == ["mit", "proprietary"]
    assert len(first.findings) == 3 and first.findings == second.findings


def test_model_fitted_on_empty_corpus_detects_licenses(spark):
    model = LicenseScanner(examples_per_class=60).fit(documents(spark, []))
    assert scan(spark, model, []) == []
    assert scan(spark, model, ["Licensed under the Apache License."])[0].licenses == [
        "apache"
    ]
