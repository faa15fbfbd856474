"""Finite-state transducers that judge the insults and threats of a clause by their context.

A clause is a string of word classes: ``Y`` a person, ``N`` a negation, ``R`` a reporting
verb, ``-`` any other word, and numbers for insults and threats.  Each transducer reads
the string and adds its own bit to the marks it judges: aimed at a person, negated
("not an idiot"), or reported ("he called them idiots").  Composed, they are one
transducer that judges a clause in a single pass forwards, after one backwards for
persons named behind a mark, so the time grows with the clause however many marks it has.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

INSULT, THREAT = 0, 1
AIMED, NEGATED, REPORTED = 2, 4, 8
MARKS = range(16)
SYMBOLS = ("-", "Y", "N", "R", *MARKS)


@dataclass(frozen=True)
class Transducer:
    """``moves[state][symbol]`` is the next state and the symbol written; state 0 comes first."""

    moves: list[dict[str | int, tuple[int, str | int]]]

    def run(self, symbols: Sequence[str | int]) -> list[str | int]:
        state, out = 0, []
        for s in symbols:
            state, written = self.moves[state][s]
            out.append(written)
        return out

    def then(self, other: Transducer) -> Transducer:
        """The composition: ``other`` reads what this one writes."""
        n, moves = len(other.moves), []
        for mine in self.moves:
            for theirs in other.moves:
                moves.append({s: (a * n + theirs[w][0], theirs[w][1]) for s, (a, w) in mine.items()})
        return Transducer(moves)


def following(trigger: str, words: int, bit: int) -> Transducer:
    """Adds ``bit`` to marks among the ``words`` words after ``trigger``; the state is how many of them are left."""
    return Transducer([{s: (words if s == trigger else max(left - 1, 0), s | bit if left and s in MARKS else s) for s in SYMBOLS}
                       for left in range(words + 1)])


AIMED_BEHIND = following("Y", 2, AIMED)
CONTEXT = following("Y", 4, AIMED).then(following("N", 3, NEGATED)).then(following("R", 5, REPORTED))


def judge(clause: Sequence[str | int]) -> list[int]:
    """The marks of a clause in order, each with the bits of its context."""
    return [s for s in CONTEXT.run(AIMED_BEHIND.run(clause[::-1])[::-1]) if s in MARKS]
