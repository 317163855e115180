"""A weighted finite-state grammar for scoring abusive clauses.

A lexicon maps the words of a clause to classes. Five small transducers, composed into one, then
rewrite and score them: reported speech and negation down-weight hostile words in their scope, a
target adds weight to those that remain, and insults and threats are scored last. So "you are an
idiot" scores above "idiot", and both score above "you are not an idiot" and "he called me an idiot".
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from enum import Enum
from functools import cache, cached_property, reduce

import ahocorasick

from shipgauge.llm.transducers import Arc, Transducer


class WordClass(str, Enum):
    """Word and punctuation classes recognized by the grammar."""

    OTHER = "other"
    INSULT = "insult"
    INTENSIFIER = "intensifier"
    VIOLENCE = "violence"
    INTENT = "intent"
    TARGET = "target"
    NEGATOR = "negator"
    REPORT = "report"
    QUOTE = "quote"
    COMMA = "comma"


# The built-in words of each class. Hostile words are English only; others are learned from labels.
BUILT_IN_WORDS = {
    WordClass.INSULT: "asshole bastard bitch cretin dumbass idiot idiots imbecile jerk moron morons "
    "stupid",
    WordClass.INTENSIFIER: "absolute complete damn filthy fucking such total utter",
    WordClass.VIOLENCE: "choke drown hurt kill lynch murder punch shoot stab strangle torture",
    WordClass.INTENT: "deserve going gonna i'll shall should wanna want we'll will",
    WordClass.TARGET: "you you're your yourself du dich dir euch tu toi vous tú eres usted",
    WordClass.NEGATOR: "ain't aren't don't isn't never no not wasn't won't wouldn't "
    "kein keine nicht nie jamais pas nunca",
    WordClass.REPORT: "called claimed claims quoted said says told wrote nannte sagte disait dit dijo",
    WordClass.QUOTE: '" “ ” „ « »',
    WordClass.COMMA: ",",
}

# Weight each pattern adds to a clause's score, relative to a plain insult.
INSULT_WEIGHT = 1.0
INTENSIFIED_INSULT_WEIGHT = 1.5
VIOLENCE_WEIGHT = 0.1
THREAT_WEIGHT = 1.25
TARGET_WEIGHT = 1.5
NEGATED_WEIGHT = 0.2
REPORTED_SPEECH_WEIGHT = 0.25
# Number of words in the scope of a negator, target or intent word.
CONTEXT_WINDOW_WORDS = 3

STEM_WILDCARD = "*"
STEM_LENGTHS = (4, 5, 6)

_HOSTILE_CLASSES = (WordClass.INSULT, WordClass.VIOLENCE)
_TOKEN_PATTERN = re.compile(r"""[^\W\d_]+(?:'[^\W\d_]+)?|["“”„«»,]""")
_CLAUSE_PATTERN = re.compile(r"""([^.!?;\n]+)[.!?;]*["”»]*""")


def _reported_speech_transition(state: str, word: WordClass) -> Arc:
    """Down-weight hostile words inside quotes, or between a reporting verb and the next comma."""
    if word is WordClass.QUOTE:
        return Arc("own" if state == "quoted" else "quoted", WordClass.COMMA)
    if state != "quoted" and word in (WordClass.REPORT, WordClass.COMMA):
        return Arc("retold" if word is WordClass.REPORT else "own", word)
    if state != "own" and word in _HOSTILE_CLASSES:
        return Arc(state, WordClass.OTHER, REPORTED_SPEECH_WEIGHT)
    return Arc(state, word)


def _negation_transition(reach: int, word: WordClass) -> Arc:
    """Down-weight hostile words in the context window after a negator. A comma ends the window."""
    if word in (WordClass.NEGATOR, WordClass.COMMA):
        return Arc(CONTEXT_WINDOW_WORDS if word is WordClass.NEGATOR else 0, word)
    if reach and word in _HOSTILE_CLASSES:
        return Arc(reach, WordClass.OTHER, NEGATED_WEIGHT)
    return Arc(max(reach - 1, 0), word)


def _target_transition(state: tuple[bool, int], word: WordClass) -> Arc:
    """Add weight when a hostile word and a target share a context window, in either order."""
    was_target, reach = state
    is_target = word is WordClass.TARGET
    if not is_target and word not in _HOSTILE_CLASSES:
        return Arc((was_target, reach - 1) if reach > 1 else (False, 0), word)
    if reach and is_target != was_target:
        return Arc((False, 0), word, TARGET_WEIGHT)
    return Arc((is_target, CONTEXT_WINDOW_WORDS + 1), word)


def _insult_transition(is_stressed: bool, word: WordClass) -> Arc:
    """Score an insult, with a higher weight directly after an intensifier or another insult."""
    if word is WordClass.INSULT:
        return Arc(
            True,
            WordClass.OTHER,
            INTENSIFIED_INSULT_WEIGHT if is_stressed else INSULT_WEIGHT,
        )
    return Arc(word is WordClass.INTENSIFIER, word)


def _threat_transition(reach: int, word: WordClass) -> Arc:
    """Score a violent verb as a threat after an intent word, and with a low weight otherwise."""
    if word is WordClass.VIOLENCE:
        return Arc(0, WordClass.OTHER, THREAT_WEIGHT if reach else VIOLENCE_WEIGHT)
    return Arc(
        CONTEXT_WINDOW_WORDS if word is WordClass.INTENT else max(reach - 1, 0), word
    )


def build_transducer_cascade() -> list[Transducer]:
    """Build the five transducers, in the order they are applied to a clause."""
    rules = [
        ("own", _reported_speech_transition),
        (0, _negation_transition),
        ((False, 0), _target_transition),
        (False, _insult_transition),
        (0, _threat_transition),
    ]
    return [
        Transducer(start_state, transition, WordClass)
        for start_state, transition in rules
    ]


@cache
def grammar() -> Transducer:
    return reduce(Transducer.then, build_transducer_cascade())


def _normalize_text(text: str) -> str:
    return text.lower().replace("’", "'")


def tokens(text: str) -> list[str]:
    """Tokenize text into lowercase words and the punctuation used by the grammar."""
    return _TOKEN_PATTERN.findall(_normalize_text(text))


def get_lexicon_keys(word: str) -> list[str]:
    """Return a word's lexicon lookup keys: the word itself and its stems suffixed with ``*``."""
    return [
        word,
        *(
            word[:length] + STEM_WILDCARD
            for length in STEM_LENGTHS
            if length <= len(word)
        ),
    ]


def _build_default_entries() -> dict[str, WordClass]:
    return {
        word: word_class
        for word_class, words in BUILT_IN_WORDS.items()
        for word in words.split()
    }


@dataclass(frozen=True)
class Lexicon:
    """Mapping from known words and stems to their classes."""

    entries: Mapping[str, WordClass] = field(default_factory=_build_default_entries)

    @cached_property
    def _hostile_strings(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for entry, word_class in self.entries.items():
            if word_class in _HOSTILE_CLASSES:
                automaton.add_word(entry.removesuffix(STEM_WILDCARD))
        automaton.make_automaton()
        return automaton

    def _may_be_hostile(self, text: str) -> bool:
        """Prefilter on hostile substrings. Text without any scores zero, so it needs no parsing."""
        return len(self._hostile_strings) > 0 and any(
            self._hostile_strings.iter(_normalize_text(text))
        )

    def classify(self, word: str) -> WordClass:
        return next(
            filter(None, map(self.entries.get, get_lexicon_keys(word))), WordClass.OTHER
        )

    def matched_clauses(self, text: str) -> Iterator[tuple[int, int, float]]:
        """Yield ``(start, end, weight)`` for each clause with a nonzero weight."""
        for clause in (
            _CLAUSE_PATTERN.finditer(text) if self._may_be_hostile(text) else ()
        ):
            if self._may_be_hostile(clause[1]):
                if weight := grammar().weigh(map(self.classify, tokens(clause[1]))):
                    yield *clause.span(1), weight
