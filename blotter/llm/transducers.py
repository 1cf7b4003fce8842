"""Deterministic weighted finite-state transducers, whose weights multiply along a path."""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass

# In a rule, matches any state or input symbol. As the next state or output symbol, it means "unchanged".
WILDCARD = "*"


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer. `arcs` maps (state, input symbol) to (next state, output symbol, weight)."""

    start: Hashable
    alphabet: tuple[str, ...]
    arcs: dict[tuple[Hashable, str], tuple[Hashable, str, float]]

    @classmethod
    def of(
        cls,
        alphabet: Sequence[str],
        start: str,
        rules: Sequence[tuple[str, str, str, str, float]],
    ) -> "Transducer":
        """Build a transducer from (state, input, next state, output, weight) rules. The first matching rule applies.

        If no rule matches, the symbol passes through with weight 1 and the state is unchanged.
        """
        arcs = {}
        for state in {start, *(rule[2] for rule in rules)} - {WILDCARD}:
            for symbol in alphabet:
                matches = (
                    rule[2:]
                    for rule in rules
                    if rule[0] in (state, WILDCARD) and rule[1] in (symbol, WILDCARD)
                )
                target, output, weight = next(matches, (WILDCARD, WILDCARD, 1.0))
                target = state if target == WILDCARD else target
                output = symbol if output == WILDCARD else output
                arcs[state, symbol] = (target, output, weight)
        return cls(start, tuple(alphabet), arcs)

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with `other`, which consumes this transducer's output. Only reachable states are built."""
        start = (self.start, other.start)
        arcs, pending = {}, {start}
        while pending:
            state = pending.pop()
            for symbol in self.alphabet:
                left_state, intermediate, left_weight = self.arcs[state[0], symbol]
                right_state, output, right_weight = other.arcs[state[1], intermediate]
                arcs[state, symbol] = (
                    (left_state, right_state),
                    output,
                    left_weight * right_weight,
                )
                if ((left_state, right_state), self.alphabet[0]) not in arcs:
                    pending.add((left_state, right_state))
        return Transducer(start, self.alphabet, arcs)

    def run(self, symbols: Iterable[str]) -> Iterator[tuple[str, float]]:
        """Yield the output symbol and arc weight for each input symbol."""
        state = self.start
        for symbol in symbols:
            state, output, weight = self.arcs[state, symbol]
            yield output, weight
