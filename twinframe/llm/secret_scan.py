"""Detects credentials in text using regex rules and formats learned from labelled examples.

The rules match values assigned to a known key name, or one of two fixed patterns. Their matches in
the corpus are used as training examples alongside well-known token formats, so a format that often
appears in assignments is also detected without a key name.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    inline,
    length,
    lit,
    min_by,
    pmod,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from twinframe.llm.grammar import Automaton, infer_automaton
from twinframe.llm.tasks import map_texts
from twinframe.llm.token_formats import generate_synthetic_tokens


class SecretRule(NamedTuple):
    """A regex rule that captures a credential of at least `min_length` characters in `group`."""

    kind: str
    pattern: str
    group: int
    min_length: int


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}", group=0, min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}", group=0, min_length=32),
)

# The kind for spans detected only by a learned format, and the label for negative examples.
LEARNED_KIND = "grammar"
HARMLESS_KIND = "harmless"

_LONG_WORD_RULE = SecretRule(
    HARMLESS_KIND, r"(?<![\w+/-])[A-Za-z][a-z]{15,}+(?![\w+/-])", group=0, min_length=16
)
_CANDIDATE_PATTERN = re.compile(
    r"[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_-]={0,2}"
)
_SEGMENT = re.compile(r"[^/.]{16,}")
_CHARACTER_CLASSES = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "+/_.=-",
)

# Prior log odds that a long token is a credential.
_PRIOR_LOG_ODDS = -5.0

# Log-odds margin a segment needs over its full token, so that noise does not split a credential.
_SEGMENT_SCORE_MARGIN = 5.0

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "format": pa.string(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class TokenFormat:
    """The automaton for one label, with the count and length range of its training examples."""

    automaton: Automaton
    n_examples: int
    shortest: int
    longest: int

    def log_likelihood(self, token: str, baseline_log_prob: float) -> float:
        """Return the automaton's log likelihood, penalizing lengths outside the training range.

        The length weight decays with distance from that range, down to roughly the probability that
        a new example would be the shortest or longest. For symbols beyond the longest example, the
        gain or loss against the per-symbol baseline is averaged over the token; otherwise small
        biases would accumulate and outweigh any prefix. Length alone is therefore never decisive.
        """
        log_prob = self.automaton.log_likelihood(token)
        if (excess := len(token) - self.longest) > 0:
            baseline = (
                self.automaton.log_likelihood(token[:-excess])
                + excess * baseline_log_prob
            )
            log_prob = baseline + (log_prob - baseline) * self.longest / len(token)
        distance = max(self.shortest - len(token), excess, 0)
        min_weight = 2 / (self.n_examples + 2)
        return log_prob + math.log(min_weight + (1 - min_weight) / (1 + distance) ** 2)


@dataclass(frozen=True)
class SecretFormats:
    """Learned credential formats by label, plus an automaton for harmless tokens."""

    formats: dict[str, TokenFormat]
    harmless: Automaton

    def score(self, token: str) -> tuple[str | None, float]:
        """Return the most likely format and the probability that `token` is such a credential."""
        label, log_odds = self.log_odds(token)
        return label, (1 + math.tanh(log_odds / 2)) / 2

    def log_odds(self, token: str) -> tuple[str | None, float]:
        """Return the most likely format and the log odds that `token` is such a credential.

        The format is compared with the better of two null models: the harmless-token automaton and
        a uniform distribution over the character classes in the token.
        """
        if not self.formats:
            return None, -math.inf
        chars = set(token)
        n_symbols = sum(
            len(symbols) for symbols in _CHARACTER_CLASSES if chars & set(symbols)
        )
        baseline_log_prob = -math.log(max(n_symbols, len(chars), 1))
        log_prob, label = max(
            (fmt.log_likelihood(token, baseline_log_prob), label)
            for label, fmt in self.formats.items()
        )
        null_log_prob = max(
            len(token) * baseline_log_prob, self.harmless.log_likelihood(token)
        )
        return label, log_prob - null_log_prob + _PRIOR_LOG_ODDS


def harvest_examples(docs: DataFrame) -> DataFrame:
    """Extract a `label` and `example` row for each rule match and each long (harmless) word."""

    def extract_examples(rule: SecretRule) -> Column:
        matches = regexp_extract_all("text", lit(rule.pattern), rule.group)
        return transform(
            F.filter(matches, lambda example: length(example) >= rule.min_length),
            lambda example: struct(
                lit(rule.kind).alias("label"), example.alias("example")
            ),
        )

    return docs.select(
        inline(concat(*map(extract_examples, (*RULES, _LONG_WORD_RULE))))
    )


def learn_formats(
    examples: DataFrame, max_examples: int = 1_024, well_known: bool = True
) -> SecretFormats:
    """Infer one automaton per `label` from its `example` strings; `harmless` marks negatives.

    Each is fitted on at most `max_examples` distinct, untruncated examples, sampled by hashing into
    that many buckets and keeping one per bucket. Rows with a null or empty example or a null label
    are ignored. `well_known` adds synthetic examples of widely used token formats.
    """
    non_null_examples = examples.select("label", "example").dropna()
    bucket = pmod(F.hash("example"), lit(max_examples))
    sample = (
        non_null_examples.filter(length("example") > 0)
        .groupBy("label", bucket)
        .agg(min_by("example", xxhash64("example")).alias("example"))
        .select("label", "example")
    )
    tokens_by_label = defaultdict(list)
    for label, example in chain(
        sample.collect(), generate_synthetic_tokens() if well_known else ()
    ):
        tokens_by_label[label].append(example)
    harmless = infer_automaton(tokens_by_label.pop(HARMLESS_KIND, []))
    formats = {
        label: TokenFormat(
            infer_automaton(tokens),
            len(tokens),
            min(map(len, tokens)),
            max(map(len, tokens)),
        )
        for label, tokens in tokens_by_label.items()
    }
    return SecretFormats(formats, harmless)


def scan_secrets(
    docs: DataFrame, formats: SecretFormats, min_score: float = 0.5
) -> DataFrame:
    """Add `secrets`: the `kind`, `start`, `end`, most likely `format` and `score` of each span.

    Offsets are in code points, ends are exclusive, and spans are sorted by start and then in
    `RULES` order. Every rule match is reported regardless of score. Any other token of 16 or more
    characters is reported with kind `grammar` if it scores at least `min_score`. If it does not, or
    if one of its segments (split on slashes and dots) scores much higher, the segments are checked
    instead, which detects credentials inside URLs and file names. Null text is treated as empty,
    and rows are scanned independently, without a shuffle.
    """

    def detect_spans(tokens: Iterable[re.Match], rule_mask: bytearray) -> list[tuple]:
        uncovered = (
            token for token in tokens if not all(rule_mask[token.start() : token.end()])
        )
        scored = (
            (LEARNED_KIND, *token.span(), *formats.score(token[0]))
            for token in uncovered
        )
        return [span for span in scored if span[-1] >= min_score]

    def should_split(token: re.Match, segments: list[re.Match]) -> bool:
        threshold = formats.log_odds(token[0])[1] + _SEGMENT_SCORE_MARGIN
        return any(formats.log_odds(segment[0])[1] > threshold for segment in segments)

    def scan(text: str) -> list[tuple]:
        spans, rule_mask = [], bytearray(len(text))
        for rule in RULES:
            for match in re.finditer(rule.pattern, text, re.ASCII):
                if len(match[rule.group]) >= rule.min_length:
                    spans.append(
                        (rule.kind, *match.span(), *formats.score(match[rule.group]))
                    )
                    rule_mask[match.start() : match.end()] = b"\1" * len(match[0])
        for token in _CANDIDATE_PATTERN.finditer(text):
            parts = _SEGMENT.finditer(text, *token.span())
            segments = [part for part in parts if part.span() != token.span()]
            hits = detect_spans([token], rule_mask)
            spans += (
                hits
                if hits and not should_split(token, segments)
                else detect_spans(segments, rule_mask)
            )
        return sorted(spans, key=lambda span: span[1])

    return docs.withColumn("secrets", map_texts(lambda: scan, pa.list_(_SPAN_TYPE)))
