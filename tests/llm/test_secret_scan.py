"""All credentials in this file are synthetic test data."""

import math
import random
import re
import string

import pytest

from tests.llm.rows import random_text, table
from twinframe.llm import harvest_examples, learn_formats, scan_secrets
from twinframe.llm.grammar import infer_automaton
from twinframe.llm.token_formats import generate_synthetic_tokens

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_rule_spans(text):
    assignments = re.finditer(ASSIGNMENT_PATTERN, text, re.ASCII | re.IGNORECASE)
    spans = [("assign", *match.span()) for match in assignments if len(match[2]) >= 8]
    for kind, pattern, min_length in ("access", "AKIA[A-Z0-9]+", 16), (
        "hex",
        "[0-9a-f]+",
        32,
    ):
        spans += [
            (kind, *m.span())
            for m in re.finditer(pattern, text)
            if len(m[0]) >= min_length
        ]
    return sorted(spans, key=lambda span: span[1])


def make_fake_key(rng):
    return "demo_k_" + "".join(rng.choices(string.ascii_uppercase + "234567", k=26))


def test_rules_match_reference_regexes(spark):
    rng = random.Random(1)
    parts = [
        "ToKeN",
        "secret",
        "api_key",
        "to\N{KELVIN SIGN}en",
        "=",
        " : ",
        '"',
        "'",
        "😀",
        " ",
    ]
    parts += ["AKIA", "ABCDEF", "0123456789abcdef", "xy", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(400)]
    texts += [
        None,
        "",
        texts[0],
        "token" + " " * 300_000,
        "é" * 200_000 + "f" * 200_000,
    ]
    docs = table(spark, enumerate(texts), clashing="secrets label example")
    scanned = scan_secrets(docs, learn_formats(harvest_examples(docs))).collect()
    assert len(scanned) == len(texts)
    for row in scanned:
        rule_spans = [span[:3] for span in row.secrets if span.kind != "grammar"]
        assert rule_spans == find_rule_spans(row.text or "")
    assert {span.kind for row in scanned for span in row.secrets} >= {
        "assign",
        "access",
        "hex",
    }


def test_format_learned_from_assignments_detects_standalone_tokens(spark):
    rng = random.Random(2)
    assignments = [
        f"{random_text(rng, 9)} api_key = '{make_fake_key(rng)}'" for _ in range(200)
    ]
    formats = learn_formats(harvest_examples(table(spark, enumerate(assignments))))
    positives = [f"é {make_fake_key(rng)}. {random_text(rng, 9)}" for _ in range(100)]
    alphabets = [
        string.digits,
        string.ascii_lowercase,
        string.ascii_letters + "0123456789_",
    ] * 40
    negatives = ["".join(rng.choices(alphabet, k=33)) for alphabet in alphabets]
    for row in scan_secrets(
        table(spark, enumerate(positives + negatives)), formats
    ).collect():
        expected = [("grammar", 2, 35, "assign")] if row.doc_id < len(positives) else []
        assert [span[:4] for span in row.secrets if span.score >= 0.5] == expected


def test_known_format_detects_standalone_tokens_of_varying_length(spark):
    rng = random.Random(4)
    # Randomly generated test keys, not real credentials.
    alphabet = string.ascii_letters + string.digits
    keys = [
        "sk_live_" + "".join(rng.choices(alphabet, k=n))
        for n in (10, 25, 99, 300, 5_000)
    ]
    docs = table(spark, enumerate(keys + [key[::-1] for key in keys]))
    scanned = (
        scan_secrets(docs, learn_formats(harvest_examples(docs)))
        .orderBy("doc_id")
        .collect()
    )
    expected = [[("grammar", 0, len(key), "stripe")] for key in keys] + [[]] * len(keys)
    assert [[span[:4] for span in row.secrets] for row in scanned] == expected


def test_long_format_learned_from_assignments_detects_standalone_tokens(spark):
    rng = random.Random(5)
    # Randomly generated test tokens, not real credentials.
    alphabet = string.ascii_letters + string.digits
    tokens = ["long_demo_" + "".join(rng.choices(alphabet, k=290)) for _ in range(220)]
    held_out = tokens[:20]
    training = tokens[20:] + [make_fake_key(rng) for _ in range(200)]
    examples = harvest_examples(
        table(spark, enumerate(f"token = {token}" for token in training))
    )
    docs = table(spark, enumerate(held_out + [token[::-1] for token in held_out]))
    scanned = scan_secrets(docs, learn_formats(examples)).orderBy("doc_id").collect()
    expected = [[("grammar", 0, 300, "assign")]] * len(held_out) + [[]] * len(held_out)
    assert [[span[:4] for span in row.secrets] for row in scanned] == expected


def test_well_known_formats_need_no_examples(spark):
    invalid_examples = table(
        spark, [(None, "x"), ("a", None)], "label STRING, example STRING"
    )
    formats = learn_formats(invalid_examples)
    held_out = list(generate_synthetic_tokens(50, seed=1))
    scored = [formats.score(token) for _, token in held_out]
    assert [label for label, _ in scored] == [label for label, _ in held_out]
    assert min(score for _, score in scored) >= 0.5
    assert max(formats.score(token[::-1])[1] for _, token in held_out) < 0.5


def test_detects_tokens_in_urls_and_file_names(spark):
    # Randomly generated test tokens, not real credentials.
    tokens = [token for _, token in generate_synthetic_tokens(3, seed=2)]
    templates = [
        "https://host.example/hooks/{}/run",
        "backup.{}.json",
        "{}.json",
        "{}/run",
    ]
    positives = [
        (template.format(token), [token]) for template in templates for token in tokens
    ]
    negatives = [
        (template.format(token[::-1]), []) for template in templates for token in tokens
    ]
    texts, expected = zip(*positives, *negatives)
    docs = table(spark, enumerate(texts))
    scanned = (
        scan_secrets(docs, learn_formats(harvest_examples(docs)))
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        [row.text[span.start : span.end] for span in row.secrets] for row in scanned
    ]
    assert actual == list(expected)


def test_state_merging_recovers_generating_automaton():
    rng = random.Random(3)

    def generate_example():
        body = ""
        while rng.random() < 0.8:
            body += rng.choice("01")
        return "k-" + body

    automaton = infer_automaton(generate_example() for _ in range(3_000))
    assert len(automaton.moves) <= 5
    assert automaton.log_likelihood("k-" + "01" * 20) == pytest.approx(
        math.log(0.4**40 * 0.2), rel=0.03
    )
    assert automaton.log_likelihood("-k01") < automaton.log_likelihood("k-01") - 10


def test_empty_table(spark):
    docs = table(spark, [])
    formats = learn_formats(harvest_examples(docs), well_known=False)
    assert formats.score("f" * 40) == (None, 0)
    assert scan_secrets(docs, formats).count() == 0
