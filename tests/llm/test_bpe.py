import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.rows import random_text, table
from twinframe.llm import compile_lexicon, decode_tokens, encode_texts
from twinframe.llm.jobs import load_default_vocabulary
from twinframe.llm.transducer import Transducer, compile_transducer
from twinframe.llm.vocabulary import Vocabulary
from twinframe.llm.word_splitter import WordSplitter


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@pytest.fixture(scope="module")
def compiled(tmp_path_factory):
    def build_transducer(entries):
        path = tmp_path_factory.mktemp("lexicon") / "words.fst"
        path.write_bytes(compile_transducer(entries.items()))
        return Transducer(path)

    return build_transducer


_WORDS = st.text("ab\0", max_size=5).map(str.encode)


@settings(deadline=None)
@given(
    st.dictionaries(_WORDS, st.lists(st.integers(0, 2), max_size=4)), st.lists(_WORDS)
)
def test_transducer_lookup_matches_dict(compiled, entries, extra_keys):
    keys = [*entries, *extra_keys]
    assert compiled(entries).lookup(keys).to_pylist() == [
        entries.get(word) for word in keys
    ]


def test_transducer_shares_suffixes(compiled):
    stems = {b"walk": 1, b"talk": 2, b"jump": 3}
    suffixes = {b"ed": 8, b"ing": 9}
    entries = {
        stem + suffix: [stems[stem], suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    assert compiled(entries).n_arcs == len("w t alk jump ed ing $".replace(" ", ""))


_PIECES = [*" \n\t\x1c\x85\xa0'sa1!é", "'ll", "re", "<|endoftext|>"]


@settings(deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(_PIECES), max_size=30).map("".join))
)
def test_split_and_merge_match_reference_tokenizer(vocabulary, tokenizer, texts):
    for text, words in zip(
        texts, WordSplitter(["<|endoftext|>"]).split(texts), strict=True
    ):
        merged = vocabulary.merge_all(words.values)
        assert merged.to_pylist() == [vocabulary.merge(word) for word in words.as_py()]
        assert (
            merged.flatten().to_pylist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("lexicon_size", [0, 300])
def test_round_trip_matches_reference_tokenizer(
    spark, vocabulary, tokenizer, lexicon_size
):
    rng = random.Random(1)
    texts = [random_text(rng, rng.randint(1, 200)) for _ in range(50)]
    texts += ["".join(rng.choices(_PIECES, k=rng.randrange(12))) for _ in range(3_000)]
    texts += [
        None,
        "",
        "",
        "it's  \n\n <|endoftext|> <|endoftext|>x",
        "日本語 😀\0",
        "a" * 50_000,
    ]
    texts += [
        random_text(rng, 250_000),
        "a".join(map(chr, [0x558, 0x1C89, 0xA7CE, 0x105C0])),
    ]
    docs_df = table(spark, enumerate(texts), clashing="token_ids decoded count")
    encoded_df = encode_texts(
        docs_df, vocabulary, compile_lexicon(docs_df, vocabulary, lexicon_size)
    )
    rows = decode_tokens(encoded_df, vocabulary).orderBy("doc_id").collect()
    expected_texts = [text or "" for text in texts]
    expected_encodings = tokenizer.encode_batch(
        expected_texts, add_special_tokens=False
    )
    assert [row.token_ids for row in rows] == [
        encoding.ids for encoding in expected_encodings
    ]
    assert [row.decoded for row in rows] == expected_texts


def test_decodes_arbitrary_token_ids(spark, vocabulary, tokenizer):
    rng = random.Random(2)
    id_lists = [
        rng.choices([*range(100, 260), 50_256, 60_000], k=20) for _ in range(100)
    ]
    expected = tokenizer.decode_batch(id_lists, skip_special_tokens=False) + [
        "",
        "",
        "!",
    ]
    id_lists += [None, [], [None, -1, 0]]
    tokens_df = table(spark, enumerate(id_lists), "doc_id INT, token_ids ARRAY<INT>")
    decoded_rows = decode_tokens(tokens_df, vocabulary).orderBy("doc_id").collect()
    assert [row.decoded for row in decoded_rows] == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_empty_table(spark, vocabulary):
    docs_df = table(spark, [])
    encoded_df = encode_texts(docs_df, vocabulary, compile_lexicon(docs_df, vocabulary))
    assert decode_tokens(encoded_df, vocabulary).collect() == []
