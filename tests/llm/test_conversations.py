"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import itertools
import random
import re
from collections import defaultdict
from functools import cache

import pytest

from leadlens.llm.conversations import repair_conversations, summarise_repairs
from leadlens.llm.turn_search import EditCosts, Search
from tests.llm.corpus import VERY_LONG_TEXT, with_conflicting_columns
from tests.support import make_df, only, rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
COST_CONFIGS = [
    EditCosts(),
    EditCosts(rerole=3, delete=4, insert=1, truncated=2),
    EditCosts(rerole=2, delete=2, insert=2, truncated=0),
]
ROLE_BY_INITIAL = {"u": "user", "a": "assistant"}


def reference_repair(symbols, costs):
    """Return the minimum (cost, audit, role initials) over all edit sequences that satisfy the role grammar."""

    @cache
    def best_suffix(position, initials, inserts):
        candidates = (
            [(0, "", "")]
            if position == len(symbols) and re.fullmatch("(s?(ua)+)?", initials)
            else []
        )
        edits = [("I", role, costs.insert) for role in "ua"] if inserts < 3 else []
        if position < len(symbols):
            symbol = symbols[position].lower()
            penalty = costs.truncated * symbols[position].isupper()
            edits.append(("D", "", costs.delete))
            edits += (
                [
                    ("K", symbol, penalty),
                    *[("R", role, penalty + costs.rerole) for role in "ua"],
                ]
                if symbol != "x"
                else []
            )
        for op, role, edit_cost in edits:
            if re.fullmatch("s?(ua)*u?", initials + role):
                next_state = (initials + role).replace("uaua", "ua")
                suffix = (
                    best_suffix(position, next_state, inserts + 1)
                    if op == "I"
                    else best_suffix(position + 1, next_state, 0)
                )
                candidates += (
                    [(edit_cost + suffix[0], op + suffix[1], role + suffix[2])]
                    if suffix
                    else []
                )
        return min(candidates, default=None)

    return best_suffix(0, "", 0)


def reference_report(turns, costs=EditCosts()):
    """Return the expected metrics, audit string and digest for one conversation's (turn, role, text) rows."""
    turns = sorted(
        ((turn, role or "", text or "") for turn, role, text in turns),
        key=lambda r: (r[0] is not None, *r),
    )
    defects, symbols = [], []
    for index, (_, role, text) in enumerate(turns):
        stripped = text.strip(" \t\n\v\f\r")
        role_code = role[0] if role[:1] in ("s", "u", "a") else "o"
        if not stripped or (role, text) in [row[1:] for row in turns[:index]]:
            defects.append("duplicate" if stripped else "blank")
            symbols.append("x")
        else:
            defects.append(None if stripped[-1] in ".!?" else "truncated")
            symbols.append(role_code.upper() if defects[-1] else role_code)
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
        for prev, curr in itertools.pairwise(turns)
    )
    cost, audit, initials = reference_repair(symbols, costs)
    turn_iter = iter(turns)
    role_iter = iter(initials)
    lines = []
    for op in audit:
        _, role, text = (None, None, "") if op == "I" else next(turn_iter)
        if op != "D":
            initial = next(role_iter)
            lines.append(f"{role if op == 'K' else ROLE_BY_INITIAL[initial]}:{text}")
    counts = [defects.count(name) for name in ("blank", "duplicate", "truncated")]
    return (
        gaps,
        *counts,
        illegal_transitions,
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def generate_malformed_turns(seed, lengths):
    rng, turns = random.Random(seed), []
    for conv_id, length in lengths.items():
        for turn in range(length):
            role = rng.choice(
                [ROLE_BY_INITIAL["ua"[turn % 2]]] * 12
                + [*ROLE_BY_INITIAL.values(), "system", "admin", "tool", "", None]
            )
            text = rng.choice(
                [f"Turn {turn}é! \n"] * 12
                + [f"cut {turn}", "Again.", "again", " \t", "", None]
            )
            turns.append(
                (
                    conv_id,
                    rng.choice([turn] * 14 + [turn + 1, turn + 3, None]),
                    role,
                    text,
                )
            )
    return turns


@pytest.mark.parametrize("costs", COST_CONFIGS)
def test_search_finds_minimum_cost_repair(costs):
    rng = random.Random(3)
    short_cases = [
        "".join(symbols)
        for length in range(4)
        for symbols in itertools.product("suaoSUAx", repeat=length)
    ]
    long_cases = [
        "".join(rng.choices("suaoSUAx", [1, 8, 8, 1, 1, 1, 1, 2], k=4 + n // 5))
        for n in range(200)
    ]
    for symbols in short_cases + long_cases:
        search = Search.of_rows(f"{symbols}$", costs)
        assert search.best() == reference_repair(symbols, costs)[:2], symbols
        assert search.floors[0] <= search.best()[0]


def test_tied_costs_do_not_blow_up_search_space():
    assert Search.of_rows("uauauaa" * 70 + "$", EditCosts()).best() == (
        140,
        "KKKKKDK" * 70,
    )


def test_repair_matches_hand_computed_example():
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (1, "user", "Hello?"),
        (2, "user", "Hello!"),
        (5, "user", "And then"),
        (6, "assistant", " "),
    ]
    actual = only(
        repair_conversations(make_df(TURNS_SCHEMA, [(1, *row) for row in turns]))
    )
    assert actual[:10] == (1, 0, True, 2, 1, 1, 1, 3, 7, "KKDRDD")
    assert actual.turns == [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (2, "assistant", "Hello!"),
    ]
    cheap_insert = only(
        repair_conversations(
            make_df(TURNS_SCHEMA, [(1, 4, "assistant", "Yes.")]), COST_CONFIGS[1]
        )
    )
    assert (cheap_insert.audit, cheap_insert.turns) == (
        "IK",
        [(None, "user", ""), (4, "assistant", "Yes.")],
    )


@pytest.mark.parametrize(
    ("costs", "cut"),
    [
        (COST_CONFIGS[0], {}),
        (COST_CONFIGS[0], {"max_whole": 5, "span": 4}),
        (COST_CONFIGS[1], {"max_whole": 0, "span": 6}),
    ],
)
def test_whole_and_chunked_repairs_match_brute_force(costs, cut):
    input_rows = generate_malformed_turns(
        1, {None: 7, -1: 150} | {conv_id: conv_id % 14 + 1 for conv_id in range(80)}
    )
    input_rows += [(90, 1, "user", "Same.")] * 40 + [
        (91, None, None, None),
        (92, 0, "user", VERY_LONG_TEXT),
        (92, 1, "a", "Ok."),
    ]
    turns_by_conv = defaultdict(list)
    for conv_id, *row in input_rows:
        turns_by_conv[conv_id].append(row)
    turns_df = with_conflicting_columns(
        make_df(TURNS_SCHEMA, input_rows),
        "conversation",
        "part",
        "position",
        "length",
        "cost",
    ).repartition(3)
    repaired_df = repair_conversations(turns_df, costs, **cut)
    assert {row[0]: row[1:] for row in summarise_repairs(repaired_df).collect()} == {
        conv_id: reference_report(turns, costs)
        for conv_id, turns in turns_by_conv.items()
    }
    audits = rows(repaired_df.where("conv_id = -1"), "audit")
    assert max(len(audit.replace("I", "")) for (audit,) in audits) == cut.get(
        "span", 150
    )


def test_empty_input_has_no_repairs_and_zero_cost_edits_are_rejected():
    assert (
        summarise_repairs(repair_conversations(make_df(TURNS_SCHEMA, []))).collect()
        == []
    )
    with pytest.raises(ValueError, match="must cost"):
        EditCosts(insert=0)
