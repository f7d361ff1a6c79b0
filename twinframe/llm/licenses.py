"""License notice detection using an exact set-similarity join between templates and text blocks.

Tokens are sorted globally by ascending document frequency. Two sets that share at least `needed`
tokens must then share one of their first `size - needed + 1`, so only these prefixes are joined.
Length and positional filters prune most remaining candidates before any sets are compared (Xiao,
Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).
"""

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_remove,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from twinframe.llm.columns import (
    WORD,
    join_findings,
    nested_literal,
    literal_dataframe,
    document_key,
    let,
    lowercase_words,
    find_word_positions,
    with_struct_fields,
)
from twinframe.llm.license_texts import PHRASES, TEMPLATES, LicenseTemplate
from twinframe.storage import save_step

_WORDS_TYPE = "ARRAY<STRING>"
_INDEX_SCHEMA = (
    f"stride INT, token STRING, template_rest INT, template INT, label STRING, needed INT,"
    f" wanted {_WORDS_TYPE}, requires {_WORDS_TYPE}, unless {_WORDS_TYPE}, ambiguous {_WORDS_TYPE}"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Detect the licenses in each `text`, by exact phrase or by template (see `match_templates`).

    Adds `n_words`; `phrases`, the `start` word offset and `label` of each phrase occurrence;
    `licenses`, the sorted, distinct labels of phrases and decisive matches; and `license_score`,
    the highest containment among their notices, with 1 for a phrase and 0 for no match. Null text
    is treated as empty, and duplicate rows get the same result.
    """
    matches = _matches(docs, templates, threshold)
    # A filter on `decisive` would be pushed into the join, where its lambdas would prevent codegen.
    per_document = matches.groupBy("key").agg(
        collect_set(when(matches.decisive, matches.label)).alias("licenses"),
        F.max(when(matches.decisive, matches.score)).alias("license_score"),
    )
    with_phrases = with_struct_fields(
        docs, let(lowercase_words(), lambda words: _find_phrases(words, phrases))
    )
    labels = concat(
        col("phrases.label"), coalesce("licenses", nested_literal([], _WORDS_TYPE))
    )
    return join_findings(
        with_phrases, document_key(), save_step(per_document)
    ).withColumns(
        {
            "licenses": sort_array(array_distinct(labels)),
            "license_score": greatest(
                "license_score", (size("phrases") > 0).cast("double")
            ),
        }
    )


def match_templates(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return one row per text block and template with a containment of at least `threshold`.

    Containment is the fraction of the template's distinct words found in the block. Blocks start
    every `block_stride` words and are two strides long, so any notice of up to one stride is fully
    contained in a block.

    The columns are `doc_id`, the block's `start` word offset, the `template` index, its `label`,
    the `containment`, and `decisive`. A match is decisive if such a notice starts in the first half
    of the block, meets the threshold on its own, and contains all of the template's required words
    and none of its excluded words.
    """
    return _matches(docs, templates, threshold).selectExpr(
        "key.doc_id", "* EXCEPT (key, score)"
    )


def block_stride(template: LicenseTemplate) -> int:
    """Return twice the template's word count, rounded up to a power of two (minimum 16).

    Doubling allows for as many inserted words as there are template words.
    """
    return max(16, 1 << (2 * len(_tokenize(template.text)) - 1).bit_length())


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD, text.lower())


def _find_phrases(words: Column, phrases: Mapping[str, str]) -> Column:
    def find_occurrences(starts: Column, phrase: list[str], label: str) -> Column:
        match_starts = F.filter(
            starts, lambda i: F.slice(words, i + 1, len(phrase)) == lit(phrase)
        )
        return transform(
            match_starts, lambda i: struct(i.alias("start"), lit(label).alias("label"))
        )

    tokenized_phrases = [
        (_tokenize(phrase), label) for phrase, label in phrases.items()
    ]
    empty_array = nested_literal([], "ARRAY<STRUCT<start INT, label STRING>>")
    occurrences = let(
        find_word_positions({phrase[0] for phrase, _ in tokenized_phrases}, words),
        lambda starts: concat(
            empty_array,
            *(find_occurrences(starts, *phrase) for phrase in tokenized_phrases),
        ),
    )
    return struct(
        size(words).alias("n_words"), sort_array(occurrences).alias("phrases")
    )


def _matches(
    docs: DataFrame, templates: Sequence[LicenseTemplate], threshold: float
) -> DataFrame:
    if not (
        0 < threshold <= 1
        and templates
        and all(_tokenize(template.text) for template in templates)
    ):
        raise ValueError(
            "Matching needs templates with words, and a threshold in (0, 1]"
        )
    order = _sort_words_by_doc_frequency(docs, templates)
    index = _build_prefix_index(templates, order, threshold)
    min_overlap = min(entry["needed"] for entry in index)
    probes = _blocks(docs, index, order).selectExpr(
        "*",
        f"posexplode(slice(tokens, 1, greatest(size(tokens) - {min_overlap} + 1, 0)))"
        " AS (position, token)",
    )
    # The index is small enough to broadcast: at most one row per template word.
    index_df = broadcast(literal_dataframe(docs.sparkSession, index, _INDEX_SCHEMA))
    return (
        probes.join(index_df, ["stride", "token"])
        .filter("size(tokens) >= needed")
        .filter("least(size(tokens) - position, template_rest) >= needed")
        .withColumn("shared", array_intersect("wanted", "tokens"))
        # A pair can join on several tokens; deduplicate by keeping only the first shared token.
        .filter("size(shared) >= needed AND get(shared, 0) = token")
        .withColumn("in_notice", _max_template_overlap())
        .selectExpr(
            "key",
            "start",
            "template",
            "label",
            "size(shared) / size(wanted) AS containment",
            "in_notice >= needed AS decisive",
            "in_notice / size(wanted) AS score",
        )
    )


def _max_template_overlap() -> Column:
    """Return the maximum template overlap of any notice starting in the first half of `block`.

    A notice spans one stride, so block boundaries do not affect the result. An excluded (`unless`)
    word truncates the notice and also drops the preceding word, because it qualifies that word, as
    "NC" does "BY" in "CC BY-NC".
    """
    block, stride = col("block"), col("stride")

    def extract_notice(window: Column) -> Column:
        excluded_positions = transform(
            "unless", lambda word: array_position(window, word).cast("int")
        )
        length = least(stride, array_min(array_remove(excluded_positions, 0)) - 2)
        return F.slice(window, 1, greatest(length, lit(0)))

    def count_overlap(words: Column) -> Column:
        has_required_words = size(array_except("requires", words)) == 0
        return when(has_required_words, size(array_intersect("wanted", words)))

    def is_notice_start(i: Column) -> Column:
        template_words = concat("wanted", "requires")
        word = get(block, i)
        is_unambiguous = ~array_contains("ambiguous", word) | array_contains(
            template_words, get(block, i + 1)
        )
        return array_contains(template_words, word) & is_unambiguous

    starts = F.filter(sequence(lit(0), stride - 1), is_notice_start)
    notices = transform(
        transform(starts, lambda i: F.slice(block, i + 1, stride + 1)), extract_notice
    )
    return greatest(array_max(transform(notices, count_overlap)), lit(0))


def _sort_words_by_doc_frequency(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> list[str]:
    """Sort template words by ascending document frequency. Other words cannot add to an overlap."""
    template_text = " ".join(
        f"{template.text} {template.requires} {template.unless}"
        for template in templates
    )
    vocabulary = sorted(set(_tokenize(template_text)))
    doc_tokens = explode(
        array_intersect(lowercase_words(), nested_literal(vocabulary, _WORDS_TYPE))
    )
    doc_frequencies = dict(
        docs.select(doc_tokens.alias("token")).groupBy("token").count().collect()
    )
    return sorted(vocabulary, key=lambda token: doc_frequencies.get(token, 0))


def _build_prefix_index(
    templates: Sequence[LicenseTemplate], order: list[str], threshold: float
) -> list[dict]:
    """Build an index with one entry per token in each template's prefix."""
    rank = {token: position for position, token in enumerate(order)}
    index = []
    for template_id, template in enumerate(templates):
        template_tokens = sorted(set(_tokenize(template.text)), key=rank.get)
        min_overlap = max(1, math.ceil(round(threshold * len(template_tokens), 9)))
        template_fields = {
            "stride": block_stride(template),
            "template": template_id,
            "label": template.label,
            "needed": min_overlap,
            "wanted": template_tokens,
            "requires": _tokenize(template.requires),
            "unless": _tokenize(template.unless),
            "ambiguous": _tokenize(template.ambiguous),
        }
        for position, token in enumerate(
            template_tokens[: len(template_tokens) - min_overlap + 1]
        ):
            index.append(
                {
                    "token": token,
                    "template_rest": len(template_tokens) - position,
                    **template_fields,
                }
            )
    return index


def _blocks(docs: DataFrame, index: list[dict], order: list[str]) -> DataFrame:
    """Return each `block` of words containing an indexed token, with `tokens` in global order."""
    words, positions = col("words"), col("places")

    def build_blocks(stride: int) -> Column:
        indexed_tokens = sorted(
            {entry["token"] for entry in index if entry["stride"] == stride}
        )
        match_positions = F.filter(
            positions, lambda position: words[position].isin(indexed_tokens)
        )
        block_starts = transform(
            match_positions, lambda position: position - position % stride
        )
        previous_starts = transform(
            block_starts, lambda start: greatest(start - stride, lit(0))
        )
        return transform(
            array_union(previous_starts, block_starts),
            lambda start: struct(
                lit(stride).alias("stride"),
                start.alias("start"),
                F.slice(words, start + 1, 2 * stride).alias("block"),
            ),
        )

    strides = sorted({entry["stride"] for entry in index})
    return (
        docs.select(document_key().alias("key"), lowercase_words().alias("words"))
        .withColumn(
            "places", find_word_positions({entry["token"] for entry in index}, words)
        )
        .select("key", inline(concat(*map(build_blocks, strides))))
        .withColumn(
            "tokens", array_intersect(nested_literal(order, _WORDS_TYPE), "block")
        )
    )
