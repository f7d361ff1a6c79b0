"""Keyword-based tagging for corpora without topic labels or token counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    lit,
    size,
    struct,
    when,
)

from twinframe.llm.columns import (
    nested_literal,
    let,
    lowercase_words,
    with_struct_fields,
)

DEFAULT_TOPIC = "general"

# Lowercase keywords for each topic.
KEYWORDS = {
    "commerce": "cart checkout discount invoice price shipping".split(),
    "health": "clinical diagnosis disease patient symptoms therapy".split(),
    "legal": "copyright court liability license licensed rights warranty".split(),
    "science": "equation experiment hypothesis molecule theorem".split(),
    "software": "api compiler database password server software token".split(),
    "web": "com http https org www".split(),
}


def tag_topics(
    docs: DataFrame, keywords: Mapping[str, Sequence[str]] = KEYWORDS
) -> DataFrame:
    """Add `n_tokens`, the word count of `text`, and the `topic` with the most keyword matches.

    Each keyword counts once, and ties go to the first topic by name. Text without keywords,
    including null or empty text, is tagged `general`.
    """
    all_keywords = nested_literal(
        sorted(set().union(*keywords.values())), "ARRAY<STRING>"
    )

    def select_topic(matches: Column) -> Column:
        scores = [
            struct(
                (
                    -size(
                        array_intersect(matches, nested_literal(terms, "ARRAY<STRING>"))
                    )
                ).alias("lack"),
                lit(topic).alias("topic"),
            )
            for topic, terms in keywords.items()
        ]
        return when(size(matches) > 0, array_min(array(*scores)).topic).otherwise(
            DEFAULT_TOPIC
        )

    def build_tags(words: Column) -> Column:
        topic = let(array_intersect(words, all_keywords), select_topic)
        return struct(
            topic.alias("topic"), size(words).cast("bigint").alias("n_tokens")
        )

    return with_struct_fields(docs, let(lowercase_words(), build_tags))
