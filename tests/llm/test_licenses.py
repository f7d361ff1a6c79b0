import random
import re

import pytest

from tests.llm.rows import (
    sort_rows,
    random_text,
    has_python_operator,
    table,
    collect_sorted_tuples,
)
from twinframe.llm import match_templates, scan_licenses
from twinframe.llm.license_texts import PHRASES, TEMPLATES
from twinframe.llm.licenses import block_stride


def tokenize(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def find_phrase_positions(words):
    return [
        (start, label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]


@pytest.fixture(scope="module")
def rows():
    """Generate synthetic documents containing license notices with randomly dropped words."""
    rng, texts = random.Random(1), []
    for template in TEMPLATES * 3:
        partial_notice = " ".join(
            word for word in template.text.split() if rng.random() > 0.15
        )
        texts.append(
            f"{random_text(rng, rng.randrange(91))} {partial_notice}\n{random_text(rng, rng.randrange(41))}"
        )
    texts += [None, "", "CC by-nc cc BY\nNC", "under the MİT license", "é cc by ncé"]
    texts.append(random_text(rng, 60_000) + " under the MIT license")
    return [*enumerate(texts), (None, "Apache License, Version 2")]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_template_blocks_match_brute_force(spark, rows, threshold):
    expected = []
    for doc_id, text in rows:
        words = tokenize(text)
        for template_id, template in enumerate(TEMPLATES):
            template_words = set(tokenize(template.text))
            stride = block_stride(template)
            for start in range(0, len(words), stride):
                containment = len(
                    template_words & set(words[start : start + 2 * stride])
                ) / len(template_words)
                if containment >= threshold:
                    expected.append((doc_id, start, template_id, containment))
    matches_df = match_templates(table(spark, rows), threshold=threshold)
    assert collect_sorted_tuples(
        matches_df, "doc_id", "start", "template", "containment"
    ) == sort_rows(expected)
    assert expected and not has_python_operator(matches_df)


def test_detects_license_phrases(spark, rows):
    result_df = scan_licenses(
        table(spark, rows + rows[:5], clashing="key words phrases licenses")
    )
    results = result_df.collect()
    assert len(results) == len(rows) + 5
    for row in results:
        words = tokenize(row.text)
        matches = find_phrase_positions(words)
        assert (row.n_words, row.phrases) == (len(words), matches)
        assert row.key == row.words == "extra"
        assert {label for _, label in matches} <= set(row.licenses)
        assert (
            (0.8 <= row.license_score <= 1) if row.licenses else row.license_score == 0
        )


def test_distinguishes_similar_licenses(spark):
    labels = {
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
        "licensed under\nCC-BY 4.0": ["cc-by"],
        "It is under version 3 of the GNU General Public License": ["gpl-3"],
        "Licensed under the GNU Lesser General Public License, version 3": ["lgpl"],
        "Released under the fishing license": [],
    }
    result_df = scan_licenses(table(spark, enumerate(labels)))
    assert {row.text: row.licenses for row in result_df.collect()} == labels


def test_labels_are_independent_of_notice_offset(spark):
    # The paraphrased notices are synthetic test data.
    labels = {
        "Licensed under the terms of the Apache Software License, Version 2.0": [
            "apache-2"
        ],
        "Released to one and all, free of any charge, under our plain MIT style License": [
            "mit"
        ],
        "Text licensed under CC BY 4.0, maps licensed under CC BY-SA 4.0": [
            "cc-by",
            "cc-by-sa",
        ],
        "Ein Buch mit Bildern. Licensed under the Apache License, Version 2.0": [
            "apache-2"
        ],
        "MIT License: released under these terms": ["mit"],
        "Part 4 is licensed under CC BY-NC 4.0": ["cc-by-nc"],
        f"All {'la ' * 8} rights {'la ' * 8} reserved": [],
    }
    texts = [
        (doc_id, f"{'la ' * offset}{notice}{' la' * n_trailing_words}")
        for doc_id, notice in enumerate(labels)
        for offset in range(33)
        for n_trailing_words in (0, 40)
    ]
    result_df = scan_licenses(table(spark, texts)).select(
        "doc_id", "licenses", "license_score"
    )
    results = result_df.distinct().orderBy("doc_id").collect()
    assert [row.licenses for row in results] == list(labels.values())


def test_empty_table(spark):
    assert scan_licenses(table(spark, [])).count() == 0
