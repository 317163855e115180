"""Deterministic weighted transducers over word classes, and their composition."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition with its target state, output symbol and weight."""

    state: Hashable
    output: Hashable
    weight: float = 0.0


class Transducer:
    """Transition table for all states reachable from ``start`` via ``rule(state, symbol)``."""

    def __init__(
        self, start: Hashable, rule: Callable[..., Arc], alphabet: Iterable[Hashable]
    ) -> None:
        self.alphabet = tuple(alphabet)
        self.arcs: list[dict[Hashable, Arc]] = []
        states, state_ids = [start], {start: 0}
        while len(self.arcs) < len(states):
            arcs = {
                symbol: rule(states[len(self.arcs)], symbol) for symbol in self.alphabet
            }
            for arc in arcs.values():
                if state_ids.setdefault(arc.state, len(states)) == len(states):
                    states.append(arc.state)
            indexed = {
                symbol: arc._replace(state=state_ids[arc.state])
                for symbol, arc in arcs.items()
            }
            self.arcs.append(indexed)

    def then(self, other: Transducer) -> Transducer:
        """Compose with ``other``, which consumes this transducer's output. Weights are summed."""

        def rule(state: tuple[int, int], symbol: Hashable) -> Arc:
            first = self.arcs[state[0]][symbol]
            second = other.arcs[state[1]][first.output]
            return Arc(
                (first.state, second.state), second.output, first.weight + second.weight
            )

        return Transducer((0, 0), rule, self.alphabet)

    def weigh(self, symbols: Iterable[Hashable]) -> float:
        """Return the total path weight for the input symbols."""
        state, total = 0, 0.0
        for symbol in symbols:
            state, _, weight = self.arcs[state][symbol]
            total += weight
        return total
