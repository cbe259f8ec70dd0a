"""A weighted finite-state grammar for scoring abusive clauses.

Five small deterministic transducers over word classes are composed into one. Weights are
probabilities and multiply: an arc's weight scales the score of its input word, and the weight of
a clause-ending arc scales the whole clause. So "you idiot", "you are not an idiot" and "they
called me an idiot" score differently although they contain the same insult.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

# Word classes. ABUSE never occurs in the input; transducers emit it to mark a word as abusive.
SYMBOLS = range(11)
(
    OTHER,
    INSULT,
    HARM,
    INTENT,
    TARGET,
    NEGATION,
    REPORTING,
    QUOTE,
    STOP,
    NEWLINE,
    ABUSE,
) = SYMBOLS
CLAUSE_ENDS = (STOP, NEWLINE)

# Number of words in scope after a negation or a statement of intent.
SCOPE = 3

Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """A weighted finite-state transducer with start state 0.

    ``arcs[state][symbol]`` holds the next state, the output symbol and the weight.
    """

    arcs: list[list[Arc]]

    @classmethod
    def from_rule(cls, start: Hashable, rule: Callable[..., Arc]) -> Transducer:
        """Build the transition table of ``rule(state, symbol)`` for states reachable from ``start``."""
        states, arcs = [start], []
        for state in states:
            transitions = [rule(state, symbol) for symbol in SYMBOLS]
            states += dict.fromkeys(
                arc[0] for arc in transitions if arc[0] not in states
            )
            arcs.append(
                [
                    (states.index(dest), output, weight)
                    for dest, output, weight in transitions
                ]
            )
        return cls(arcs)

    def then(self, second: Transducer) -> Transducer:
        """Compose two transducers, feeding this one's output into ``second``."""

        def rule(states: tuple[int, int], symbol: int) -> Arc:
            first_state, intermediate, first_weight = self.arcs[states[0]][symbol]
            second_state, output, second_weight = second.arcs[states[1]][intermediate]
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer.from_rule((0, 0), rule)

    def clause_scores(self, words: Iterable[tuple[int, float]]) -> Iterator[float]:
        """Yield each matched clause's abuse probability, given each word's class and weight."""
        state, benign_prob = 0, 1.0
        for symbol, word_weight in words:
            state, output, weight = self.arcs[state][symbol]
            if output == ABUSE:
                benign_prob *= 1 - word_weight * weight
            elif benign_prob < 1 and output in CLAUSE_ENDS:
                yield (1 - benign_prob) * weight
                benign_prob = 1.0


@dataclass(frozen=True)
class ClauseWeights:
    """Multipliers that discount the abuse score in each context."""

    without_intent: float = 0.15
    without_target: float = 0.75
    threat_without_target: float = 0.3
    negated: float = 0.1
    reported: float = 0.3


def build_abuse_grammar(weights: ClauseWeights = ClauseWeights()) -> Transducer:
    """Compose the target, insult, threat, negation and reported-speech transducers."""

    def target_rule(state: tuple[bool, bool], symbol: int) -> Arc:
        has_target, has_insult = state
        if symbol in CLAUSE_ENDS:
            untargeted_weight = (
                weights.without_target if has_insult else weights.threat_without_target
            )
            return (False, False), symbol, 1.0 if has_target else untargeted_weight
        return (
            (has_target or symbol == TARGET, has_insult or symbol == INSULT),
            symbol,
            1.0,
        )

    def insult_rule(state: None, symbol: int) -> Arc:
        return state, ABUSE if symbol == INSULT else symbol, 1.0

    def threat_rule(remaining_scope: int, symbol: int) -> Arc:
        if symbol == HARM:
            return (
                remaining_scope,
                ABUSE,
                1.0 if remaining_scope else weights.without_intent,
            )
        return _update_scope(remaining_scope, symbol, INTENT), symbol, 1.0

    def negation_rule(remaining_scope: int, symbol: int) -> Arc:
        weight = weights.negated if remaining_scope and symbol == ABUSE else 1.0
        return _update_scope(remaining_scope, symbol, NEGATION), symbol, weight

    def reported_speech_rule(state: str, symbol: int) -> Arc:
        # Quotation marks alone do not lower the score. After a reporting verb, they extend reported
        # speech across clause boundaries, until the closing quote or the end of the line.
        weight = weights.reported if state != "own" and symbol == ABUSE else 1.0
        transitions = {
            "own": {REPORTING: "report"},
            "report": {QUOTE: "quotation", STOP: "own", NEWLINE: "own"},
            "quotation": {QUOTE: "own", NEWLINE: "own"},
        }
        return transitions[state].get(symbol, state), symbol, weight

    transducers = [
        Transducer.from_rule((False, False), target_rule),
        Transducer.from_rule(None, insult_rule),
        Transducer.from_rule(0, threat_rule),
        Transducer.from_rule(0, negation_rule),
        Transducer.from_rule("own", reported_speech_rule),
    ]
    return reduce(Transducer.then, transducers)


def _update_scope(remaining_scope: int, symbol: int, trigger: int) -> int:
    if symbol == trigger:
        return SCOPE
    return 0 if symbol in CLAUSE_ENDS else max(remaining_scope - 1, 0)
