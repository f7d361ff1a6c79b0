"""All insults and surrounding text in this file are synthetic test data."""

import random
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.rows import random_text, table, words
from twinframe.llm import fit_toxicity, score_toxicity
from twinframe.llm.abuse import TermMatcher
from twinframe.llm.levenshtein import FuzzyLexicon
from twinframe.llm.toxicity import ToxicityModel

INSULTS = ["dunderhead", "nitwit", "blockhead"]
LABEL_SCHEMA = "doc_id BIGINT, toxic INT"


@cache
def distance(one, other):
    if not (one and other):
        return len(one + other)
    costs = [
        distance(one[1:], other),
        distance(one, other[1:]),
        distance(one[1:], other[1:]),
    ]
    if len(one) > 1 and one[:2] == other[1::-1]:
        costs.append(distance(one[2:], other[2:]))
    return min(costs[2], 1 + min(costs)) if one[0] == other[0] else 1 + min(costs)


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abc", min_size=1, max_size=6), st.integers(0, 2), max_size=8
    ),
    st.lists(st.text("abcd", max_size=7), max_size=20),
)
def test_automaton_matches_reference_edit_distance(terms, candidates):
    lexicon = FuzzyLexicon(terms)
    for word in candidates:
        distances = [(term, distance(term, word)) for term in sorted(terms)]
        assert lexicon.matches(word) == tuple(
            pair for pair in distances if pair[1] <= terms[pair[0]]
        )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("İ NITWIT!!!", [(2, 8, "nitwit", 0, "plain")]),
        ("you n1tw!t", [(4, 10, "nitwit", 0, "addressed")]),
        ("You. A nitiwt", [(7, 13, "nitwit", 1, "plain")]),
        ('so "you nitwit" is rude', [(8, 14, "nitwit", 0, "quoted")]),
        ('"a" nitwit "b"', [(4, 10, "nitwit", 0, "plain")]),
        ("a\n> you nitwit", [(8, 14, "nitwit", 0, "quoted")]),
        ("they called me a nitwit", [(17, 23, "nitwit", 0, "reported")]),
        ("oafish loaf, knitwit", [(0, 6, "oaf~", 0, "plain")]),
    ],
)
def test_matcher_reports_span_term_edits_and_context(text, expected):
    weights = {"nitwit": 1, "oaf~": 1}
    _, hits = TermMatcher(weights, ordinary={"knitwit"}).find(text, weights)
    assert [hit[:5] for hit in hits] == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        # The misspellings are synthetic test data.
        ("skum sc*m scmu", [("scum", 1, 0.7)] * 3),
        ("nimnyish ninyhammer", [("ninny~", 1, 0.7)] * 2),
        ("scum ninnyish", [("scum", 0, 1), ("ninny~", 0, 1)]),
        ("scam sum tinny tinnyish", []),
    ],
)
def test_fuzzy_matches_short_terms_and_stems(text, expected):
    weights = {"scum": 1, "ninny~": 1}
    _, hits = TermMatcher(weights, ordinary={"scam", "sum", "tinny"}).find(
        text, weights
    )
    assert [(hit.term, hit.edits, hit.weight) for hit in hits] == expected


def test_trained_model_flags_misspelled_but_not_quoted_insults(spark):
    rng = random.Random(1)

    def make_text(insertions):
        parts = words(rng, rng.randint(20, 120)) + insertions
        rng.shuffle(parts)
        return " ".join(parts)

    def misspell(word):
        index = rng.randrange(len(word))
        return word[:index] + "x" + word[index + 1 :]

    training = [
        make_text(rng.choices(INSULTS, k=3) if n % 5 == 0 else []) for n in range(600)
    ]
    # Duplicates of a toxic document must not cause its benign words to be learned as toxic.
    training += [f"{training[0]} harmless"] * 200
    labels = [(n, int(n % 5 == 0 or n >= 600)) for n in range(800)] + [
        (None, 1),
        (1, None),
        (0, 0),
    ]
    docs = table(spark, enumerate(training), clashing="toxic family")
    model = fit_toxicity(docs, table(spark, labels, LABEL_SCHEMA))
    assert set(INSULTS) <= model.weights.keys() and "harmless" not in model.weights

    toxic = [make_text([*map(misspell, INSULTS)]) for _ in range(50)]
    toxic.append(random_text(rng, 100_000) + " nitwit" * 2_000)
    clean = [make_text([f'"{insult}"' for insult in INSULTS]) for _ in range(50)]
    clean += [make_text([]) for _ in range(50)] + [None, "", ""]
    held_out_df = table(spark, enumerate(toxic + clean), clashing="toxicity")
    scored = score_toxicity(held_out_df, model).orderBy("doc_id").collect()
    assert [row.toxicity >= 0.5 for row in scored] == [True] * len(toxic) + [
        False
    ] * len(clean)
    assert all(0 <= row.toxicity <= 1 for row in scored)


def test_learns_stem_from_rare_variants_but_not_from_single_word(spark):
    rng = random.Random(2)
    variants = [f"grumblewort{suffix}" for suffix in "a ed ing s ish y ly ous".split()]
    insults = [" ".join(variants[n : n + 2]) for n in range(0, len(variants), 2)] + [
        "pathetic"
    ] * 20
    texts = [
        f"{random_text(rng, 60)} {word}" for word in insults + ["grumblewor"] * 300
    ]
    labels = [(n, int(n < len(insults))) for n in range(len(texts))]
    model = fit_toxicity(
        table(spark, enumerate(texts)), table(spark, labels, LABEL_SCHEMA)
    )
    assert model.weights.keys() == {"grumblewor~", "pathetic"}

    held_out = [
        "grumblewortful grumbleworten",
        "pathetik pathetic",
        "path pathway",
        "grumblewor",
    ]
    docs = table(
        spark,
        [(n, f"{random_text(rng, 60)} {text}") for n, text in enumerate(held_out)],
    )
    scored = score_toxicity(docs, model).orderBy("doc_id").collect()
    assert [row.toxicity >= 0.5 for row in scored] == [True, True, False, False]


def test_scores_with_manually_specified_weights(spark):
    docs = table(spark, [(1, "you nitwitt"), (2, "The word nitwit is rude.")])
    scored = (
        score_toxicity(docs, ToxicityModel({"nitwit": 1.0})).orderBy("doc_id").collect()
    )
    assert [row.toxicity >= 0.5 for row in scored] == [True, False]


def test_model_trained_on_empty_data_flags_nothing(spark):
    model = fit_toxicity(table(spark, []), table(spark, [], LABEL_SCHEMA))
    assert score_toxicity(table(spark, []), model).count() == 0
    assert score_toxicity(table(spark, [(1, "nitwit")]), model).first().toxicity < 0.5
