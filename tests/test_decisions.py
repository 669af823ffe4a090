"""Decision diagrams against plain forward chaining, and own facts against SQL."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rigsight.operators.decisions import Fact, compile_rules, decide
from rigsight.plans import labeling
from tests.compare import assert_same


def chained(rules, goals, facts: set[int]) -> int | None:
    known = set(facts)
    while True:
        reached = [g for g in goals if g in known]
        if reached:
            return reached[0]
        new = {c for premises, conclusions in rules if known.issuperset(premises) for c in conclusions} - known
        if not new:
            return None
        known |= new


@pytest.mark.parametrize("seed", range(4))
def test_equal_to_forward_chaining(spark, seed):
    """Random rules over 20 facts that also lead to each other through derived facts."""
    rng = random.Random(seed)
    facts, derived, goals = list(range(1, 21)), list(range(50, 56)), [90, 91, 92, 93]
    literals = [*facts, *(-f for f in facts), *derived, *derived]
    rules = [(rng.sample(literals, rng.randint(1, 4)), [rng.choice([*derived, *goals])]) for _ in range(24)]
    rows = [tuple(rng.random() < 0.5 for _ in facts) for _ in range(400)]
    table = spark.createDataFrame(rows, ", ".join(f"f{f} boolean" for f in facts))
    diagram, top = compile_rules(rules, goals, facts)
    got = decide(table, diagram, top, {f: F.col(f"f{f}") for f in facts}, "state").collect()
    expected = [chained(rules, goals, {f if holds else -f for f, holds in zip(facts, tuple(r)[:-1])}) for r in got]
    assert [r.state for r in got] == expected
    assert len(set(expected)) > 2


def test_many_facts_stay_small():
    """Whether any of 30 pairs of facts holds takes one question per fact, not one answer per combination."""
    facts = list(range(1, 61))
    diagram, top = compile_rules([((f, f + 1), (99,)) for f in facts[::2]], [99], facts)
    assert len(diagram.parts) < 4000 and diagram.parts[top][0] == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_own_facts_equal_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(labeling.label_with_own_facts(spark, root), root, labeling.LABEL_WITH_OWN_FACTS_SQL)


def test_order_of_rules_and_difference_facts(spark, sf001):
    """Reversed rules give the same labels, and without rules the standard labels stay."""
    key = lambda df: sorted((r.sample_id, r.state) for r in df.collect())
    plain = key(labeling.rule_label_wells(spark, sf001))
    assert key(labeling.label_with_own_facts(spark, sf001, rules=())) == plain
    own = key(labeling.label_with_own_facts(spark, sf001))
    assert own != plain and own == key(labeling.label_with_own_facts(spark, sf001, labeling.OWN_FACTS[::-1], labeling.OWN_RULES[::-1]))
    deeper = (Fact(107, "hook_load", ">=", 0, minus="hook_load"),)
    assert {s for _, s in key(labeling.label_with_own_facts(spark, sf001, deeper, (((107,), (118,)),), (118,)))} == {118}
