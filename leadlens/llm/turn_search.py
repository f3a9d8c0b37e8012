"""Find the minimum-cost edits that make a conversation well formed, using depth-first branch and bound.

A well-formed conversation is either empty, or an optional system turn followed by one or more user/assistant
pairs. The search operates on a signature with one character per row: `s`, `u`, `a` or `o` (other) for the
role, in upper case if the text is truncated, `x` if the row must be deleted, and a final `$` as the end marker.

Each row is a step with a few possible moves from each state of this grammar. A run of rows also forms a single
step once it has been solved for every pair of states, so the same search can merge the chunks of a long
conversation. A solution is recorded as an edit script of `K` (keep), `R` (change role), `D` (delete) and `I` (insert).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

START, PRIMED, ASKED, ANSWERED, END = range(5)
OPEN_STATES = (START, PRIMED, ASKED, ANSWERED)
UNUSABLE, LAST = "x", "$"


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for retaining a truncated row. Keeping an intact row is free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "every edit must cost something, and truncation cannot earn anything"
            )


class Move(NamedTuple):
    letters: str
    target: int
    cost: int


# The moves from each open state, sorted by `letters`. Within a state, no move's `letters` is a prefix of another's.
Step = Sequence[Sequence[Move]]
# The minimum-cost path through a run of steps, as (entry state, goal state, cost).
Transition = tuple[int, int, int]


def next_expected_turn(state: int) -> tuple[str, int]:
    """Return the role expected next and the state after its turn."""
    return ("assistant", ANSWERED) if state == ASKED else ("user", ASKED)


def _row_moves(mark: str, state: int, costs: EditCosts) -> Iterator[Move]:
    yield Move("D", state, costs.delete)
    if mark == UNUSABLE:
        return
    (role, next_state), penalty = (
        next_expected_turn(state),
        costs.truncated * mark.isupper(),
    )
    if mark.lower() == "s" and state == START:
        yield Move("K", PRIMED, penalty)
    yield (
        Move("K", next_state, penalty)
        if mark.lower() == role[0]
        else Move("R", next_state, penalty + costs.rerole)
    )


@lru_cache(maxsize=256)
def _row_step(mark: str, costs: EditCosts) -> Step:
    """Build the step for one row. One insert before it is enough, as a second would restore the same expected role."""
    if mark == LAST:
        missing_turns = {START: 0, PRIMED: 2, ASKED: 1, ANSWERED: 0}
        return [
            [Move("I" * missing_turns[state], END, missing_turns[state] * costs.insert)]
            for state in OPEN_STATES
        ]

    def moves_after_insert(state: int) -> list[Move]:
        moves = _row_moves(mark, next_expected_turn(state)[1], costs)
        return [
            Move(f"I{letters}", target, cost + costs.insert)
            for letters, target, cost in moves
        ]

    return [
        sorted([*_row_moves(mark, state, costs), *moves_after_insert(state)])
        for state in OPEN_STATES
    ]


@dataclass(frozen=True)
class Search:
    """A search over ordered `steps`, where `floors[i]` is a lower bound on the cost from step `i` onwards."""

    steps: Sequence[Step]
    floors: Sequence[int]

    @classmethod
    def _bounded(cls, steps: Sequence[Step], extra_costs: Sequence[int]) -> Search:
        lower_bounds = [0]
        for step, extra_cost in zip(
            reversed(steps), reversed(extra_costs), strict=True
        ):
            lower_bounds.append(
                lower_bounds[-1]
                + extra_cost
                + min(move.cost for moves in step for move in moves)
            )
        return cls(steps, lower_bounds[::-1])

    @classmethod
    def of_rows(cls, signature: str, costs: EditCosts) -> Search:
        """Build a search with one step per row.

        The lower bound is each row's minimum cost, plus one edit for each pair of intact rows that have the same
        role and no row worth keeping between them.
        """
        min_edit_cost = min(costs.rerole, costs.delete, costs.insert)
        extra_costs = [0] * len(signature)
        next_mark = None
        for position, mark in reversed(list(enumerate(signature))):
            if mark == next_mark:
                extra_costs[position], next_mark = min_edit_cost, None
            elif mark != UNUSABLE and not (
                mark.isupper() and costs.truncated >= costs.delete + min_edit_cost
            ):
                next_mark = mark if mark in "ua" else None
        return cls._bounded([_row_step(mark, costs) for mark in signature], extra_costs)

    @classmethod
    def of_runs(cls, runs: Sequence[Iterable[Transition]]) -> Search:
        """Build a search with one step per run.

        Each run's `crossings` are sorted by edit script, so a single letter for the rank can represent a whole script.
        """
        steps = [[[] for _ in OPEN_STATES] for _ in runs]
        for step, transitions in zip(steps, runs):
            for rank, (entry, goal, cost) in enumerate(transitions):
                step[entry].append(Move(chr(ord("a") + rank), goal, cost))
        return cls._bounded(steps, [0] * len(steps))

    def _greedy(self, state: int, goal: int) -> tuple[float, str]:
        """Find an initial incumbent greedily with one-step lookahead. The cost is infinite if it misses the goal."""
        cost, edit_script = 0, ""
        for depth, step in enumerate(self.steps, start=1):
            if depth < len(self.steps):
                lookahead_costs = [
                    min(move.cost for move in moves) for moves in self.steps[depth]
                ]
            else:
                lookahead_costs = [
                    0 if target == goal else math.inf for target in range(END + 1)
                ]
            letters, state, move_cost = min(
                step[state], key=lambda move: move.cost + lookahead_costs[move.target]
            )
            cost = cost + move_cost
            edit_script = edit_script + letters
        return (cost, edit_script) if state == goal else (math.inf, "")

    def best(self, entry: int = START, goal: int = END) -> tuple[float, str]:
        """Return the minimum (cost, edit script) from `entry` to `goal`. The cost is infinite if no path exists.

        A prefix is pruned when it cannot beat the incumbent even at the lower bound of the remaining steps,
        or when a better prefix has reached the same step and state. Prefixes are explored in lexicographic
        order, so a node is only re-expanded at a strictly lower cost and ties cannot blow up the search.
        """
        incumbent = self._greedy(entry, goal)
        # START and PRIMED cannot be re-entered once left.
        max_state = goal if goal < ASKED else END
        best_by_node: dict[tuple[int, int], tuple[int, str]] = {}
        stack = [(0, entry, 0, "")]
        while stack:
            depth, state, cost, edit_script = stack.pop()
            if (
                state > max_state
                or (cost + self.floors[depth], edit_script) >= incumbent
            ):
                continue
            if (depth, state) in best_by_node and best_by_node[depth, state] <= (
                cost,
                edit_script,
            ):
                continue
            best_by_node[depth, state] = cost, edit_script
            if depth < len(self.steps):
                for letters, target, move_cost in reversed(self.steps[depth][state]):
                    stack.append(
                        (depth + 1, target, cost + move_cost, edit_script + letters)
                    )
            elif state == goal:
                incumbent = cost, edit_script
        return incumbent

    def route(self, entry: int, goal: int) -> Iterator[tuple[int, Move]]:
        """Yield (state before the step, move) for each step of the optimal path, which must exist."""
        state, edit_script, offset = entry, self.best(entry, goal)[1], 0
        for step in self.steps:
            (move,) = [
                move
                for move in step[state]
                if edit_script.startswith(move.letters, offset)
            ]
            yield state, move
            state, offset = move.target, offset + len(move.letters)

    def crossings(self) -> list[Transition]:
        """Return the optimal transition from each state to each reachable state, sorted by edit script."""
        goals = {move.target for moves in self.steps[-1] for move in moves}
        best_paths = {
            (entry, goal): self.best(entry, goal)
            for entry in OPEN_STATES
            for goal in goals
        }
        feasible = sorted(
            (edit_script, *endpoints, cost)
            for endpoints, (cost, edit_script) in best_paths.items()
            if cost < math.inf
        )
        return [(entry, goal, cost) for _, entry, goal, cost in feasible]


@lru_cache(maxsize=4096)
def cheapest_repair(
    signature: str, entry: int, goal: int, costs: EditCosts
) -> tuple[int, str, list]:
    """Return the cost, the edit script, and the repaired turns as (zero-based row index, new role).

    The row index is None for an inserted turn, and the new role is None for an unchanged one.
    """
    cost, edit_script, turns = 0, "", []
    for row_index, (state, move) in enumerate(
        Search.of_rows(signature, costs).route(entry, goal)
    ):
        cost = cost + move.cost
        edit_script = edit_script + move.letters
        for op in move.letters.removesuffix("D"):
            role, state = next_expected_turn(state)
            turns.append(
                (None if op == "I" else row_index, None if op == "K" else role)
            )
    return cost, edit_script, turns
