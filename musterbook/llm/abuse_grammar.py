"""A weighted finite-state grammar of abusive clauses, composed from five small transducers.

Text is processed as a sequence of cues. The threat and insult transducers rewrite their patterns
to ``ATTACK``. The target, negation and reported-speech transducers then weight each attack by its
context within the clause. Weights are multiplied along the cascade and summed per clause.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator, Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import cache, reduce
from typing import Any


class Cue(IntEnum):
    """Token classes that form the transducer alphabet.

    A ``SLIGHT`` is an insult only if it describes the addressee, directly or through a ``LINK``.
    The addressee is a ``TARGET``, an ``OBJECT`` (object-only pronoun) or an ``OWNER`` (possessive).
    """

    OTHER = 0
    INSULT = 1
    SLIGHT = 2
    VIOLENCE = 3
    INTENSIFIER = 4
    LINK = 5
    INTENT = 6
    TARGET = 7
    OBJECT = 8
    OWNER = 9
    SPEAKER = 10
    NEGATION = 11
    REPORT = 12
    ATTACK = 13
    QUOTE = 14
    COMMA = 15
    CLAUSE_END = 16
    LINE_END = 17


# English, German, French and Spanish cue words. Tokens are split at apostrophes, so "t" stands for
# "n't", "re" for "are" and "ll" for "will". Further insults are learned from labelled documents.
CUE_WORDS = {
    Cue.INSULT: "asshole bastard bitch cretin dumbass idiot idiots imbecile moron morons scumbag "
    "arschloch dummkopf trottel abruti connard crétin imbécile gilipollas idiota imbécil",
    Cue.SLIGHT: "clown disgusting dumb fool garbage loser losers pathetic pig scum stupid trash "
    "ugly useless worthless dumm hässlich schwein versager wertlos minable moche stupide "
    "basura cerdo estúpido inútil",
    Cue.VIOLENCE: "hurt kill murder punch rape shoot stab strangle torture "
    "erschießen töten umbringen frapper tuer golpear matar",
    Cue.INTENSIFIER: "absolute complete damn fucking total utter verdammter sale maldito",
    Cue.LINK: "a an are just look re really so sound such bist ein eine seid es êtes un une "
    "muy tan una",
    Cue.INTENT: "gonna going ll shall should will werde werden allons vais vamos voy",
    Cue.TARGET: "you yourself yourselves dir du toi tu vous eres tú usted",
    Cue.OBJECT: "dich euch te",
    Cue.OWNER: "your dein deine",
    Cue.SPEAKER: "i we ich wir je nous yo",
    Cue.NEGATION: "hardly never no nobody nor not t kein keine nicht nie jamais pas ni nunca",
    Cue.REPORT: "alleged called claimed quoted reported said says shouted told wrote "
    "nannte sagte schrieb dit écrit traité dijo escribió llamó",
}
CUE_MARKS = {
    Cue.QUOTE: '"“”„«»',
    Cue.COMMA: ",",
    Cue.CLAUSE_END: ".!?;。！？",
    Cue.LINE_END: "\n",
}

ANNOUNCED_THREAT = 4.0
BARE_THREAT = 2.0
INTENSIFIED = 1.5
AIMED = 2.0
NEGATED = 0.1
REPORTED = 0.1
# Maximum distance in words from a violent verb to its object, and from a negation to an attack.
_OBJECT_REACH, _NEGATION_REACH = 2, 3
_ADDRESSEE_CUES = (Cue.TARGET, Cue.OBJECT, Cue.OWNER)

Arc = tuple[int, int, float]
TransitionFunction = Callable[[Any, int], tuple[Hashable, int, float]]


@dataclass(frozen=True)
class Transducer:
    """``arcs[state][cue]`` holds the next state, output cue and weight. The initial state is 0."""

    arcs: list[list[Arc]]

    @classmethod
    def of(cls, initial_state: Hashable, transition: TransitionFunction) -> Transducer:
        """Build the transition table for all states reachable from ``initial_state``."""
        states = [initial_state]
        state_ids = {initial_state: 0}
        arcs = []
        for state in states:
            arcs.append([])
            for cue in Cue:
                next_state, output_cue, weight = transition(state, cue)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1].append((state_ids[next_state], int(output_cue), weight))
        return cls(arcs)

    def then(self, other: Transducer) -> Transducer:
        """Compose this transducer with ``other``, which consumes its output."""

        def transition(state: tuple[int, int], cue: int) -> tuple[Hashable, int, float]:
            left_state, intermediate_cue, left_weight = self.arcs[state[0]][cue]
            right_state, output_cue, right_weight = other.arcs[state[1]][
                intermediate_cue
            ]
            return (left_state, right_state), output_cue, left_weight * right_weight

        return Transducer.of((0, 0), transition)

    def clauses(
        self, cues: Sequence[int], cue_weights: Sequence[float]
    ) -> Iterator[tuple[int, int, float]]:
        """Yield the first cue index, last cue index and weight of each clause with an attack."""
        arcs = self.arcs
        attack = int(Cue.ATTACK)
        clause_end = int(Cue.CLAUSE_END)
        state, start_index, total_weight = 0, 0, 0.0
        for index, cue in enumerate(cues):
            state, output_cue, weight = arcs[state][cue]
            if output_cue == attack:
                total_weight += weight * cue_weights[index]
            elif output_cue >= clause_end:
                if total_weight:
                    yield start_index, index - 1, total_weight
                start_index, total_weight = index + 1, 0.0
        if total_weight:
            yield start_index, len(cues) - 1, total_weight


def _threat_transition(
    state: tuple[bool, bool, int], cue: int
) -> tuple[Hashable, int, float]:
    """Detect a violent verb followed by the addressee, or preceded by them and an intent cue."""
    has_intent, has_object, reach = state
    if cue >= Cue.COMMA:
        return (False, False, 0), cue, 1.0
    if (cue in _ADDRESSEE_CUES and reach) or (
        cue == Cue.VIOLENCE and has_intent and has_object
    ):
        return (
            (has_intent, False, 0),
            Cue.ATTACK,
            ANNOUNCED_THREAT if has_intent else BARE_THREAT,
        )
    reach = _OBJECT_REACH if cue == Cue.VIOLENCE else max(reach - 1, 0)
    has_object = has_object or cue == Cue.OBJECT or (has_intent and cue == Cue.TARGET)
    return (has_intent or cue == Cue.INTENT, has_object, reach), cue, 1.0


def _insult_transition(
    state: tuple[bool, bool], cue: int
) -> tuple[Hashable, int, float]:
    """Detect an insult or a slight on the addressee, up-weighted after an intensifier or insult."""
    is_intensified, describes_target = state
    if cue == Cue.INSULT or (cue == Cue.SLIGHT and describes_target):
        return (
            (True, describes_target),
            Cue.ATTACK,
            INTENSIFIED if is_intensified else 1.0,
        )
    continues_description = describes_target and cue in (
        Cue.LINK,
        Cue.INTENSIFIER,
        Cue.NEGATION,
    )
    output_cue = Cue.OTHER if cue in (Cue.SLIGHT, Cue.LINK) else cue
    return (
        (cue == Cue.INTENSIFIER, cue == Cue.TARGET or continues_description),
        output_cue,
        1.0,
    )


def _target_transition(addressed: bool, cue: int) -> tuple[Hashable, int, float]:
    """Up-weight attacks that follow an addressee cue in the same clause."""
    weight = AIMED if addressed and cue == Cue.ATTACK else 1.0
    return cue in _ADDRESSEE_CUES or (addressed and cue < Cue.CLAUSE_END), cue, weight


def _negation_transition(reach: int, cue: int) -> tuple[Hashable, int, float]:
    """Down-weight negated attacks. Only ``OTHER`` and ``SPEAKER`` cues decrement ``reach``."""
    if cue == Cue.NEGATION:
        return _NEGATION_REACH, cue, 1.0
    remaining = (
        0 if cue >= Cue.COMMA else max(reach - (cue in (Cue.OTHER, Cue.SPEAKER)), 0)
    )
    return remaining, cue, NEGATED if reach and cue == Cue.ATTACK else 1.0


def _reported_speech_transition(
    state: tuple[bool, bool, bool], cue: int
) -> tuple[Hashable, int, float]:
    """Down-weight attacks attributed to someone else, until the clause or quotation ends."""
    is_reported, in_quote, after_speaker = state
    if cue == Cue.LINE_END or (cue == Cue.CLAUSE_END and not in_quote):
        return (False, False, False), cue, 1.0
    if cue == Cue.QUOTE:
        return (is_reported and not in_quote, not in_quote, False), cue, 1.0
    weight = REPORTED if is_reported and cue == Cue.ATTACK else 1.0
    is_reported = is_reported or (cue == Cue.REPORT and not after_speaker)
    return (is_reported, in_quote, cue == Cue.SPEAKER), cue, weight


def build_transducer_cascade() -> list[Transducer]:
    return [
        Transducer.of((False, False, 0), _threat_transition),
        Transducer.of((False, False), _insult_transition),
        Transducer.of(False, _target_transition),
        Transducer.of(0, _negation_transition),
        Transducer.of((False, False, False), _reported_speech_transition),
    ]


@cache
def grammar() -> Transducer:
    """Compose the full cascade into a single transducer."""
    return reduce(Transducer.then, build_transducer_cascade())
