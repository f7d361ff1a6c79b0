"""Match toxicity lexicon terms in a text and weight each match by its context."""

import re
from collections.abc import Collection, Mapping
from functools import lru_cache
from typing import NamedTuple

from twinframe.llm.levenshtein import SUFFIX_WILDCARD, FuzzyLexicon

# Allow single letters to be obfuscated with symbols, as in "id!ot".
_WORD = re.compile(r"[^\W_]+(?:[@$*!#][^\W_]+)*")

# Maps leetspeak digits and symbols to the letters they represent.
_LEETSPEAK_MAP = str.maketrans("013457@$!", "oieastasi")

# Reported-speech and second-person cue words in English, German, French and Spanish.
_REPORTED_SPEECH_WORDS = frozenset(
    "called calling insult quoted said says slur term word wrote "
    "beleidigung genannt nannte sagte schrieb wort "
    "appelé dit insulte mot traité écrit "
    "dijo escribió insulto llamado llamó palabra".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself dein dich dir toi tu vous eres tú usted".split()
)

# Matches quoted spans. Straight quotes only open before a word and only close after one.
_QUOTATION = re.compile(
    r'(?<!\w)"(?=\S)[^"\n]*(?<=\S)"(?!\w)'
    r"|(?<!\w)'(?=\S)(?:[^'\n]|(?<=\w)'(?=\w))*(?<=\S)'(?!\w)"
    r"|„[^„“\n]*“|“[^“”\n]*”|«[^«»\n]*»|^>.*",
    re.MULTILINE,
)
_SENTENCE_END = re.compile(r"[.!?]\s|\n")

# Context window around a match: characters to scan for quotes, and words to scan for cues.
_WINDOW_CHARS = 200
_WINDOW_WORDS = 4

CONTEXT_WEIGHTS = {"quoted": 0.1, "reported": 0.3, "plain": 1.0, "addressed": 2.0}

# Multiplier applied to a term's weight for each edit.
_EDIT_DECAY = 0.7


class TermMatch(NamedTuple):
    """A word that matches a term. Offsets are in code points, and `end` is exclusive."""

    start: int
    end: int
    term: str
    edits: int
    context: str
    weight: float


def tokenize(text: str) -> list[str]:
    """Split a text into lowercase words."""
    return _WORD.findall(_lower_preserving_length(text))


def max_edit_distance(term: str) -> int:
    """Return the allowed edit distance: 1 for terms of 4+ letters, and 2 for 10+.

    Wildcard stems already match broadly, so they allow only 1 edit, at 5+ letters. Fuzzy matching
    on anything shorter would produce too many false positives.
    """
    if term.endswith(SUFFIX_WILDCARD):
        return int(len(term.removesuffix(SUFFIX_WILDCARD)) >= 5)
    return (len(term) >= 4) + (len(term) >= 10)


class TermMatcher:
    """Fuzzy matcher for `terms`. Words in the `ordinary` allowlist can only match exactly.

    Their prefixes are also excluded from fuzzy stem matches, since no list covers every inflection.
    """

    def __init__(self, terms: Collection[str], ordinary: Collection[str] = ()):
        self._lexicon = FuzzyLexicon({term: max_edit_distance(term) for term in terms})
        self._ordinary = ordinary
        self._ordinary_stems = {
            (term, self._spelling(term, word))
            for word in ordinary
            for term, edits in self._lexicon.matches(word)
            if edits and term.endswith(SUFFIX_WILDCARD)
        }
        self.matches = lru_cache(2**17)(self._matches)

    def find(
        self, text: str, weights: Mapping[str, float]
    ) -> tuple[int, list[TermMatch]]:
        """Return the word count of `text` and its matches, scored with the per-term `weights`."""
        lowered = _lower_preserving_length(text)
        matches = list(map(self.matches, _WORD.findall(lowered)))
        hits = []
        for candidates, word in zip(
            matches if any(matches) else (), _WORD.finditer(lowered)
        ):
            if candidates:
                weight, term, edits = max(
                    (weights[term] * _EDIT_DECAY**edits, term, edits)
                    for term, edits in candidates
                )
                context = _classify_context(lowered, *word.span())
                weight *= CONTEXT_WEIGHTS[context]
                hits.append(TermMatch(*word.span(), term, edits, context, weight))
        return len(matches), hits

    def _matches(self, word: str) -> tuple[tuple[str, int], ...]:
        candidates = self._near(word)
        if word in self._ordinary:
            return tuple((term, edits) for term, edits in candidates if term == word)
        if word.isalpha() or word.isdigit():
            return candidates
        return candidates + self._near(word.translate(_LEETSPEAK_MAP))

    def _near(self, word: str) -> tuple[tuple[str, int], ...]:
        candidates = self._lexicon.matches(word)
        return candidates and tuple(
            (term, edits)
            for term, edits in candidates
            if not (edits and term.endswith(SUFFIX_WILDCARD))
            or (term, self._spelling(term, word)) not in self._ordinary_stems
        )

    def _spelling(self, stem: str, word: str) -> str:
        """Return the shortest prefix of `word` that fuzzy-matches `stem`."""
        prefixes = (word[:length] for length in range(len(word) + 1))
        return next(
            prefix for prefix in prefixes if stem in dict(self._lexicon.matches(prefix))
        )


def _lower_preserving_length(text: str) -> str:
    """Lowercase `text` without changing its length. Only U+0130 would expand to two characters."""
    return text.replace("\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}", "I").lower()


def _classify_context(text: str, start: int, end: int) -> str:
    window_start = max(start - _WINDOW_CHARS, 0)
    window_end = end + _WINDOW_CHARS
    for quotation in _QUOTATION.finditer(text, window_start, window_end):
        if quotation.start() < start < quotation.end():
            return "quoted"
    words_before = _WORD.findall(_SENTENCE_END.split(text[window_start:start])[-1])[
        -_WINDOW_WORDS:
    ]
    words_after = _WORD.findall(_SENTENCE_END.split(text[end:window_end])[0])[
        :_WINDOW_WORDS
    ]
    if not _REPORTED_SPEECH_WORDS.isdisjoint(words_before):
        return "reported"
    return (
        "plain"
        if _SECOND_PERSON_WORDS.isdisjoint(words_before + words_after)
        else "addressed"
    )
