"""Labelling by a user's own facts and rules, however many there are.

Rules are worked out once, before any sample is read: a decision diagram tells the state for
every combination of facts, asks for each fact once at most, and holds equal parts once.
It then becomes ordinary column expressions.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigsight.operators.series import filled, with_carry

Rule = tuple[Sequence[int], Sequence[int]]
_COMPARISONS: dict[str, Callable[[Column, Column], Column]] = {">": operator.gt, ">=": operator.ge, "<": operator.lt, "<=": operator.le}


@dataclass(frozen=True)
class Fact:
    """Fact ``number`` holds where ``channel``, less ``minus`` if given, compares with ``threshold`` as stated."""

    number: int
    channel: str
    comparison: str
    threshold: float
    minus: str | None = None

    def holds(self, column: Callable[[str], Column]) -> Column:
        value = column(self.channel) if self.minus is None else column(self.channel) - column(self.minus)
        return _COMPARISONS[self.comparison](value, F.lit(float(self.threshold)))


class DecisionDiagram:
    """Decisions over facts in a fixed order.  Equal decisions are the same number, so they are cheap to compare."""

    def __init__(self, facts: Sequence[int]):
        self.facts = list(facts)
        self.parts: list[tuple] = []  # (fact place, if it doesn't hold, if it holds), or (past the last fact, result)
        self._known: dict[tuple, int] = {}
        self._chosen: dict[tuple, int] = {}

    def _part(self, *part) -> int:
        if part not in self._known:
            self._known[part] = len(self.parts)
            self.parts.append(part)
        return self._known[part]

    def result(self, value: int | bool | None) -> int:
        return self._part(len(self.facts), (type(value), value))

    def fact(self, number: int) -> int:
        return self._part(self.facts.index(number), self.result(False), self.result(True))

    def choose(self, condition: int, yes: int, no: int) -> int:
        """``yes`` where the condition is true, else ``no``."""
        if yes == no or condition == self.result(True):
            return yes
        if condition == self.result(False):
            return no
        key = condition, yes, no
        if key not in self._chosen:
            place = min(self.parts[x][0] for x in key)
            side = lambda x, i: self.parts[x][i] if self.parts[x][0] == place else x
            low, high = (self.choose(*(side(x, i) for x in key)) for i in (1, 2))
            self._chosen[key] = low if low == high else self._part(place, low, high)
        return self._chosen[key]

    def every(self, conditions: Sequence[int]) -> int:
        out = self.result(True)
        for condition in conditions:
            out = self.choose(condition, out, self.result(False))
        return out


def compile_rules(rules: Sequence[Rule], goals: Sequence[int], facts: Sequence[int]) -> tuple[DecisionDiagram, int]:
    """The diagram of the state that forward chaining reaches, and its top.

    Every round adds the conclusions of all rules whose premises hold.  The state is the
    first of ``goals`` that is known after the first round to reach any, or null.  A negative
    premise holds where the fact doesn't, or where a rule concluded the negative number.
    """
    used = [abs(p) for premises, _ in rules for p in premises]
    diagram = DecisionDiagram(sorted(facts, key=lambda f: used.index(f) if f in used else len(used)))
    yes, no, undecided = diagram.result(True), diagram.result(False), diagram.result(None)
    known = {f: diagram.fact(f) for f in facts}
    known |= {-f: diagram.choose(x, no, yes) for f, x in known.items()}
    state, decided = undecided, no
    while True:
        found, reached = undecided, no
        for goal in reversed(goals):
            found = diagram.choose(known.get(goal, no), diagram.result(goal), found)
            reached = diagram.choose(known.get(goal, no), yes, reached)
        state, decided = diagram.choose(decided, state, found), diagram.choose(decided, yes, reached)
        grown = dict(known)
        for premises, conclusions in rules:
            fires = diagram.every([known.get(p, no) for p in premises])
            for c in conclusions:
                grown[c] = diagram.choose(fires, yes, grown.get(c, no))
        if grown == known:
            return diagram, state
        known = grown


def decide(df: DataFrame, diagram: DecisionDiagram, top: int, facts: Mapping[int, Column], name: str) -> DataFrame:
    """Add column ``name``: the result of the diagram for each row.

    Parts that several others lead to become helper columns, so the expression grows with the
    diagram and not with the number of ways through it.
    """
    reached, parents = [top], {top: 1}
    for part in reached:
        for below in diagram.parts[part][1:] if diagram.parts[part][0] < len(diagram.facts) else ():
            if below not in parents:
                reached.append(below)
            parents[below] = parents.get(below, 0) + 1
    columns = df.columns
    df = df.withColumns({f"_fact_{diagram.facts[place]}": facts[diagram.facts[place]] for place in {diagram.parts[x][0] for x in reached} - {len(diagram.facts)}})

    def expression(part: int, inner: bool = True) -> Column:
        place, *rest = diagram.parts[part]
        if place == len(diagram.facts):
            return F.lit(rest[0][1]).cast("int")
        if inner and parents[part] > 1:
            return F.col(f"_part_{part}")
        return F.when(F.col(f"_fact_{diagram.facts[place]}"), expression(rest[1])).otherwise(expression(rest[0]))

    for place in reversed(range(len(diagram.facts))):
        shared = [x for x in reached if diagram.parts[x][0] == place and parents[x] > 1]
        df = df.withColumns({f"_part_{x}": expression(x, inner=False) for x in shared})
    return df.withColumn(name, expression(top)).select(*columns, name)


def label_by_own_rules(labelled: DataFrame, facts: Sequence[Fact], rules: Sequence[Rule], goals: Sequence[int], held: Mapping[int, Column]) -> DataFrame:
    """Replace ``state`` where the user's rules reach one of ``goals``; other samples keep theirs.

    ``labelled`` holds samples with ``chunk``, ``seq`` and ``state``.  Channels of facts are
    forward filled, else 0; ``speed`` and ``block_weight`` are taken as they are.  ``held`` has
    the facts that are known already.
    """
    columns = labelled.columns
    channels = sorted({c for f in facts for c in (f.channel, f.minus) if c} - {"speed", "block_weight"})
    d = with_carry(labelled, last_non_null=channels) if channels else labelled
    d = d.withColumns({f"_own_{c}": filled(c) for c in channels})
    holds = dict(held) | {f.number: f.holds(lambda c: F.col(f"_own_{c}" if c in channels else c)) for f in facts}
    diagram, top = compile_rules(rules, goals, list(holds))
    d = decide(d, diagram, top, holds, "_own_state")
    return d.withColumn("state", F.coalesce("_own_state", "state")).select(*columns)
