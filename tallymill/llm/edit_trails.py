"""Find the minimum-cost edits that make conversation roles alternate, using dynamic programming.

Each state stores its edit sequence as a ``Trail``, a persistent linked list, so states share their
common prefixes. Ties in cost are broken by the lexicographic order of the edits. Binary lifting
over rolling hashes finds the first difference in logarithmic time, whereas string comparison would
take linear time per tie.

A conversation is encoded as a shape string with one character per turn: ``s``, ``u``, ``a`` or
``o`` for its role, uppercase if the text is truncated, or ``-`` if the turn must be dropped.
"""

from collections.abc import Iterable, Iterator, Sequence

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)

_EDIT_COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
_TRUNCATION_COST = 1

_HASH_BASE, _HASH_MODULUS = 1_000_003, 2**61 - 1


class Trail:
    """A persistent symbol sequence. ``ancestors[k]`` is the prefix ``2**k`` symbols shorter."""

    __slots__ = ("symbol", "length", "hash", "ancestors")

    def __init__(self, before: "Trail | None" = None, symbol: int = 0) -> None:
        self.symbol = symbol
        self.length = 0
        self.hash = 0
        self.ancestors = []
        if before is not None:
            self.length = before.length + 1
            self.hash = (before.hash * _HASH_BASE + symbol + 1) % _HASH_MODULUS
            self.ancestors.append(before)
            for level in range(self.length.bit_length() - 1):
                self.ancestors.append(self.ancestors[level].ancestors[level])

    def symbols(self) -> list[int]:
        """Return the symbols from first to last."""
        reversed_symbols, node = [], self
        while node.length:
            reversed_symbols.append(node.symbol)
            node = node.ancestors[0]
        return reversed_symbols[::-1]

    def prefix(self, length: int) -> "Trail":
        """Return the trail containing the first ``length`` symbols."""
        node = self
        while node.length > length:
            node = node.ancestors[(node.length - length).bit_length() - 1]
        return node

    def precedes(self, other: "Trail") -> bool:
        """Return whether this trail sorts lexicographically before another from the same search.

        A search creates each sequence only once, so equal prefixes are the same node. Node identity
        verifies the common prefix found by hashing; after a collision, the comparison continues
        towards the root.
        """
        left = self.prefix(other.length)
        right = other.prefix(self.length)
        is_less = self.length < other.length
        while left is not right:
            for level in reversed(range(len(left.ancestors))):
                if level < len(left.ancestors):
                    if left.ancestors[level].hash != right.ancestors[level].hash:
                        left = left.ancestors[level]
                        right = right.ancestors[level]
            is_less = left.symbol < right.symbol
            left = left.ancestors[0]
            right = right.ancestors[0]
        return is_less


Frontier = dict[int, tuple[int, Trail]]


def find_min_cost_edits(
    shape: str, entry_state: int = START
) -> dict[int, tuple[int, str]]:
    """Return the minimum cost and edits to reach each state. ``END`` completes the conversation."""
    best: Frontier = {entry_state: (0, Trail())}
    for turn_code in shape:
        next_best: Frontier = {}
        for state, (cost, trail) in _with_insertions(best).items():
            for edit, next_state in _allowed_edits(turn_code, state):
                penalty = _TRUNCATION_COST * (edit != "D" and turn_code.isupper())
                _relax_state(
                    next_best,
                    next_state,
                    cost + _EDIT_COSTS[edit] + penalty,
                    trail,
                    ord(edit),
                )
        best = next_best
    results = {
        state: (cost, bytes(path.symbols()).decode())
        for state, (cost, path) in best.items()
    }
    closing_edits = {
        START: "",
        AFTER_SYSTEM: "II",
        AFTER_USER: "I",
        AFTER_ASSISTANT: "",
    }
    results[END] = min(
        (
            cost + _EDIT_COSTS["I"] * len(closing_edits[state]),
            edits + closing_edits[state],
        )
        for state, (cost, edits) in results.items()
    )
    return results


def iter_transition_costs(shape: str, is_last: bool) -> Iterator[tuple[int, int, int]]:
    """Yield the entry state, exit state and minimum cost of each transition through a part.

    Transitions with the same entry state are sorted by edit sequence, so ties can be broken by
    index instead of by comparing edits.
    """
    for entry_state in range(END):
        paths = sorted(
            find_min_cost_edits(shape, entry_state).items(), key=lambda path: path[1][1]
        )
        yield from (
            (entry_state, exit_state, cost)
            for exit_state, (cost, _) in paths
            if (exit_state == END) == is_last
        )


def cheapest_route(
    parts: Sequence[Sequence[tuple[int, int, int]]],
) -> list[tuple[int, int]]:
    """Return each part's optimal entry and exit states, given its ``iter_transition_costs``."""
    best: Frontier = {START: (0, Trail())}
    for transitions in parts:
        next_best: Frontier = {}
        for idx, (entry_state, exit_state, cost) in enumerate(transitions):
            if entry_state in best:
                _relax_state(
                    next_best,
                    exit_state,
                    best[entry_state][0] + cost,
                    best[entry_state][1],
                    idx,
                )
        best = next_best
    return [
        transitions[idx][:2] for transitions, idx in zip(parts, best[END][1].symbols())
    ]


def iter_edited_turns(
    shape: str, edits: str, state: int
) -> Iterator[tuple[int, str | None, str]]:
    """Yield each output turn's index in ``shape`` (-1 if inserted), new role (if any) and edit."""
    turn_idx = 0
    for edit in edits:
        new_role = "assistant" if state == AFTER_USER else "user"
        if edit != "D":
            yield -1 if edit == "I" else turn_idx, (
                None if edit == "K" else new_role
            ), edit
            is_system_turn = edit == "K" and shape[turn_idx] in "sS"
            state = AFTER_SYSTEM if is_system_turn else _next_state(state)
        turn_idx += edit != "I"


def _next_state(state: int) -> int:
    return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER


def _allowed_edits(turn_code: str, state: int) -> Iterable[tuple[str, int]]:
    yield "D", state
    if turn_code != "-":
        is_expected_role = turn_code.lower() == ("a" if state == AFTER_USER else "u")
        yield "K" if is_expected_role else "R", _next_state(state)
    if turn_code in "sS" and state == START:
        yield "K", AFTER_SYSTEM


def _with_insertions(best: Frontier) -> Frontier:
    for state in (START, AFTER_SYSTEM, AFTER_ASSISTANT, AFTER_USER):
        if state in best:
            cost, trail = best[state]
            _relax_state(
                best, _next_state(state), cost + _EDIT_COSTS["I"], trail, ord("I")
            )
    return best


def _relax_state(
    best: Frontier, state: int, cost: int, before: Trail, symbol: int
) -> None:
    best_cost, best_trail = best.get(state, (cost + 1, None))
    if cost <= best_cost:
        trail = Trail(before, symbol)
        if cost < best_cost or trail.precedes(best_trail):
            best[state] = cost, trail
