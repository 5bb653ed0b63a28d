"""A weighted finite-state grammar for scoring abusive clauses.

The input symbols are the roles of words and commas. The first transducer resolves pronoun
references. The insult and threat transducers rewrite certain roles to attacks, and the negation,
reported speech and target transducers weight each attack by its context. They are composed into a
single transducer, multiplying their weights. A clause's score is the weighted sum of its attacks,
times the final weight of its end state.
"""

from collections.abc import Callable, Hashable, Iterable
from functools import reduce
from typing import NamedTuple

ROLES = range(14)
PLAIN, INSULT, HARM, FUTURE, INTENT, TARGET, NEGATION, REPORT, PAUSE = ROLES[:9]
SPEAKER, THING, POSSESSIVE, KIN, ATTACK = ROLES[9:]

# Maximum distance, in words, at which one word affects another.
_REACH, _PRONOUN_REACH = 4, 2

# "Your" targets a person only before a kinship term. Future tense with an inanimate subject is not
# intent, and speakers quoting themselves is not reported speech.
_PRONOUN_REWRITES = {
    (POSSESSIVE, KIN): TARGET,
    (THING, FUTURE): PLAIN,
    (SPEAKER, REPORT): PLAIN,
}
_DEFAULT_REWRITES = {
    FUTURE: INTENT,
    SPEAKER: PLAIN,
    THING: PLAIN,
    POSSESSIVE: PLAIN,
    KIN: PLAIN,
}

_REPEATED_INSULT_WEIGHT = 1.3
_THREAT, _BARE_HARM = 1.5, 0.2
_NEGATED, _REPORTED, _AIMED = 0.1, 0.2, 2.5

Arc = tuple[Hashable, int, float]


class Transducer(NamedTuple):
    """A weighted FST with start state 0. `arcs[state][role]` is (next state, output, weight)."""

    arcs: list[list[Arc]]
    final_weights: list[float]

    def weigh(self, roles: Iterable[int], strengths: Iterable[float]) -> float:
        """Score one clause from the role and strength of each of its words."""
        state, total = 0, 0.0
        for role, strength in zip(roles, strengths):
            state, output_role, weight = self.arcs[state][role]
            if output_role == ATTACK:
                total += weight * strength
        return total * self.final_weights[state]


def build_transducer(
    start_state: Hashable,
    transition: Callable[[Hashable, int], Arc],
    final_weight: Callable[[Hashable], float] = lambda state: 1.0,
) -> Transducer:
    """Build the transition table for all states reachable from `start_state`."""
    states = [start_state]
    state_ids = {start_state: 0}
    arcs = []
    for state in states:
        arcs.append([])
        for role in ROLES:
            next_state, output_role, weight = transition(state, role)
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            arcs[-1].append((state_ids[next_state], output_role, weight))
    return Transducer(arcs, list(map(final_weight, states)))


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of `first` into `second`."""

    def transition(states: tuple[int, int], role: int) -> Arc:
        first_state, intermediate_role, first_weight = first.arcs[states[0]][role]
        second_state, output_role, second_weight = second.arcs[states[1]][
            intermediate_role
        ]
        return (first_state, second_state), output_role, first_weight * second_weight

    def final_weight(states: tuple[int, int]) -> float:
        return first.final_weights[states[0]] * second.final_weights[states[1]]

    return build_transducer((0, 0), transition, final_weight)


def build_cascade() -> list[Transducer]:
    """Build the pronoun, insult, threat, target, negation and reported speech transducers."""
    return [
        build_transducer((PLAIN, 0), _person_transition),
        build_transducer(False, _insult_transition),
        build_transducer(0, _threat_transition),
        build_transducer(
            (0, 0), _target_transition, lambda state: 1.0 if state else _AIMED
        ),
        build_transducer(0, _negation_transition),
        build_transducer(False, _reported_speech_transition),
    ]


def build_abuse_grammar() -> Transducer:
    """Compose the full cascade into a single transducer."""
    return reduce(compose, build_cascade())


def _person_transition(state: tuple[int, int], role: int) -> Arc:
    """Rewrite a role based on the most recent pronoun, which stays in scope for a few words."""
    pronoun, remaining = state
    output_role = _PRONOUN_REWRITES.get(
        (pronoun, role), _DEFAULT_REWRITES.get(role, role)
    )
    if role in (SPEAKER, THING, POSSESSIVE):
        return (role, _PRONOUN_REACH), output_role, 1.0
    in_scope = role == PLAIN and remaining > 1
    return (pronoun, remaining - 1) if in_scope else (PLAIN, 0), output_role, 1.0


def _insult_transition(after_insult: bool, role: int) -> Arc:
    if role == INSULT:
        return True, ATTACK, _REPEATED_INSULT_WEIGHT if after_insult else 1.0
    return False, role, 1.0


def _threat_transition(intent: int, role: int) -> Arc:
    if role == HARM:
        return 0, ATTACK, _THREAT if intent else _BARE_HARM
    return _update_scope(intent, role == INTENT), role, 1.0


def _target_transition(state: tuple[int, int] | None, role: int) -> Arc:
    """Enter the absorbing state None once a target and an attack occur within `_REACH` words."""
    if state is None or (role == ATTACK and state[0]) or (role == TARGET and state[1]):
        return None, role, 1.0
    return (
        (
            _update_scope(state[0], role == TARGET),
            _update_scope(state[1], role == ATTACK),
        ),
        role,
        1.0,
    )


def _negation_transition(scope: int, role: int) -> Arc:
    next_scope = 0 if role == PAUSE else _update_scope(scope, role == NEGATION)
    return next_scope, role, _NEGATED if scope and role == ATTACK else 1.0


def _reported_speech_transition(reported: bool, role: int) -> Arc:
    return (
        reported or role == REPORT,
        role,
        _REPORTED if reported and role == ATTACK else 1.0,
    )


def _update_scope(remaining: int, reset: bool) -> int:
    """Decrement the number of words left in scope, or reset it to `_REACH`."""
    return _REACH if reset else max(remaining - 1, 0)
