"""Detect candidate credentials and extract features that separate real secrets from false positives."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick

# Deliberately broad, ordered most specific first. Group 1 captures the candidate. Must be RE2-compatible.
PATTERNS = {
    "private_key": r"PRIVATE KEY-----[ \r\n]*([A-Za-z0-9+/][A-Za-z0-9+/= \r\n]{30,}[A-Za-z0-9+/=])",
    "url_password": r"://[^\s:/@]{1,64}:([^\s/@]{4,})@",
    "assignment": (
        r"(?i:password|passwd|passphrase|pwd|secret|token|key|credentials?|auth)[\"']?[ \t]{0,8}(?::=|=>|[:=])"
        r"[ \t]{0,8}[\"']?([^\s\"',;]{7,}[^\s\"',;.)])"
    ),
    "opaque_string": r"(eyJ[A-Za-z0-9_.-]{16,}[A-Za-z0-9_-]|[A-Za-z0-9+/_-]{20,}(?:={1,2}\B)?)",
}
ANY_PATTERN = "|".join(PATTERNS.values())
_COMPILED_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, pattern in PATTERNS.items()
}

# Words commonly found in placeholders, identifiers and paths.
COMMON_WORDS = """
    abstract access account admin api application args auth base buffer build cache change class client code com
    config connection content context controller create current data default delete demo docs dummy element enter
    env error event example exception factory fake field file find format get github handler here hidden home http
    images index info input insert instance item key lib list load local main manager message method model module
    name new none null number object options org pass path placeholder private project property provider public
    query read redacted replace request required resource response result sample secret self server service session
    set settings share src static store string system test text todo token type update user usr util value version
    view with word write your
""".split()

CONTEXT_CHARACTERS = 48
_NEIGHBOURS = 3
_MIN_CONTEXT_WORD_COUNT = 5
_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_CHARACTER_CLASSES = ("lower", "upper", "digit", "other")
_CONSONANTS = frozenset("bcdfghjklmnpqrstvwxz")
_RARE_LETTERS = frozenset("jkqvwxz")
_HEX_DIGITS = frozenset("0123456789abcdef")


class Span(NamedTuple):
    """A zero-based character range from `start` (inclusive) to `end` (exclusive)."""

    start: int
    end: int
    kind: str


def find_candidates(text: str) -> list[Span]:
    """Return matching spans sorted by offset. When spans overlap, the earlier pattern takes precedence."""
    spans, matched_mask = [], bytearray(len(text))
    for kind, pattern in _COMPILED_PATTERNS.items():
        for match in pattern.finditer(text):
            start, end = match.span(1)
            if matched_mask.find(1, start, end) < 0:
                matched_mask[start:end] = b"\1" * (end - start)
                spans.append(Span(start, end, kind))
    return sorted(spans)


class Candidate(NamedTuple):
    """A potential secret with its surrounding context and document path."""

    value: str
    before: str
    after: str
    path: str

    @classmethod
    def at(cls, text: str, start: int, end: int, path: str) -> Candidate:
        before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
        after = text[end : end + CONTEXT_CHARACTERS]
        return cls(text[start:end], before, after, path)

    def clues(self) -> dict[str, list[str]]:
        """Return lowercased context words by location, using at most one line of text on each side."""
        before = _WORD_PATTERN.findall(self.before.rstrip().rpartition("\n")[2])
        words_by_location = {
            "last": before[-1:],
            "before": before[-_NEIGHBOURS:],
            "after": _WORD_PATTERN.findall(self.after.partition("\n")[0])[:_NEIGHBOURS],
            "prefix": [self.value[:4]],
            "path": _WORD_PATTERN.findall(self.path),
        }
        return {
            location: [word.lower() for word in words]
            for location, words in words_by_location.items()
        }


def _classify_character(character: str) -> str:
    if character.isalpha():
        return "upper" if character.isupper() else "lower"
    return "digit" if character.isdigit() else "other"


def _extract_character_features(value: str) -> list[float]:
    """Return length, entropy, and character and bigram frequencies, which separate random strings from words."""
    length = len(value)
    lowered = value.lower()
    classes = list(map(_classify_character, value))
    transitions = Counter(zip(classes, classes[1:]))
    counts = [
        *(
            transitions[first, second]
            for first in _CHARACTER_CLASSES
            for second in _CHARACTER_CLASSES
        ),
        sum(count for (first, second), count in transitions.items() if first != second),
        sum(
            ord(second) - ord(first) in (0, 1)
            for first, second in zip(value, value[1:])
        ),
        sum(
            first in _CONSONANTS and second in _CONSONANTS
            for first, second in zip(lowered, lowered[1:])
        ),
        sum(character in _RARE_LETTERS for character in lowered),
        sum(character in _HEX_DIGITS for character in lowered),
    ]
    entropy = -sum(
        count / length * math.log2(count / length) for count in Counter(value).values()
    )
    return [length, entropy, *(count / length for count in counts)]


@dataclass(frozen=True)
class Featurizer:
    """Candidate feature extractor. `log_odds` maps (location, word) to its learned log-odds ratio for a secret."""

    dictionary: ahocorasick.Automaton
    log_odds: Mapping[tuple[str, str], float]

    @classmethod
    def fit(
        cls,
        candidates: Sequence[Candidate],
        labels: Sequence[bool],
        words: Iterable[str],
    ) -> Featurizer:
        dictionary = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in words:
            dictionary.add_word(word.lower())
        dictionary.make_automaton()

        secret_counts = Counter()
        benign_counts = Counter()
        for candidate, is_secret in zip(candidates, labels):
            terms = {
                (location, word)
                for location, context in candidate.clues().items()
                for word in context
            }
            (secret_counts if is_secret else benign_counts).update(terms)
        prior = math.log((sum(labels) + 1) / (len(labels) - sum(labels) + 1))
        vocab = (
            term
            for term, count in (secret_counts + benign_counts).items()
            if count >= _MIN_CONTEXT_WORD_COUNT
        )
        return cls(
            dictionary,
            {
                term: math.log((secret_counts[term] + 1) / (benign_counts[term] + 1))
                - prior
                for term in vocab
            },
        )

    def features(self, candidate: Candidate) -> list[float]:
        features = [
            *_extract_character_features(candidate.value),
            self.coverage(candidate.value),
        ]
        for location, words in candidate.clues().items():
            scores = [
                0.0,
                *(self.log_odds.get((location, word), 0.0) for word in words),
            ]
            features += max(scores), min(scores)
        return features

    def coverage(self, value: str) -> float:
        """Return the fraction of characters covered by dictionary words."""
        lowered = value.lower()
        matches = self.dictionary.iter(lowered) if len(self.dictionary) else ()
        return len(
            {
                end_index - offset
                for end_index, length in matches
                for offset in range(length)
            }
        ) / len(lowered)
