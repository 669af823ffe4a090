"""Rule-based rig-state labelling.

Six threshold facts are derived per sample.  A rule table (premises imply
conclusions, negative ids mean "not") is resolved by forward chaining once
for every one of the 64 fact combinations, in Spark, and the resulting
decision table becomes a literal lookup inside the sample projection, so
labelling billions of samples costs one array index per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.operators.series import (
    KEY,
    filled,
    previous,
    with_carry,
)

# Fact ids as used in rule tables, in bit order of the decision table.
FACTS = ("drilling", "pumping", "rotating", "down", "static", "loaded")
FACT_IDS = {"drilling": 101, "pumping": 102, "rotating": 103, "down": 104, "static": 105, "loaded": 106}

# Default thresholds of the facts (strict comparisons) and rig characteristics.
DEFAULT_THRESHOLDS = {
    "rop": 0.5,  # drilling: rop > 0.5 ft/h
    "flow_in": 5.0,  # pumping: flow_in > 5 gpm
    "rpm": 30.0,  # rotating: rpm > 30
    "static_speed": 0.2,  # static: |block speed| < 0.2 ft per step
    "overpull": 25.0,  # loaded: hook_load - block_weight > 25 klb
}
DEFAULT_BLOCK_WEIGHT = 45.0
HOLD_STATE = 118
FILLED_CHANNELS = ("rop", "flow_in", "rpm", "block_pos", "hook_load")


@dataclass(frozen=True)
class RuleSet:
    """Rules as (premises, conclusions) pairs and goals in priority order."""

    rules: tuple[tuple[tuple[int, ...], tuple[int, ...]], ...]
    goals: tuple[int, ...]
    thresholds: Mapping[str, float] = field(default_factory=lambda: dict(DEFAULT_THRESHOLDS))


def load_rule_set(rules: DataFrame, states: DataFrame, thresholds: Mapping[str, float] | None = None) -> RuleSet:
    """Read a rule table and the goal states (``rule_goal``) of a state catalog."""
    rule_rows = rules.select("rule_id", "premises", "conclusions").orderBy("rule_id").collect()
    goal_rows = states.where(F.col("rule_goal")).select("code").orderBy("code").collect()
    return RuleSet(
        rules=tuple((tuple(r["premises"]), tuple(r["conclusions"])) for r in rule_rows),
        goals=tuple(int(r["code"]) for r in goal_rows),
        thresholds=dict(DEFAULT_THRESHOLDS, **(thresholds or {})),
    )


def _int_array(values: Sequence[int]) -> Column:
    return F.array(*[F.lit(int(v)) for v in values]).cast("array<int>")


def infer_expr(facts: Column, rule_set: RuleSet) -> Column:
    """Forward chaining as one expression over an ``array<int>`` of asserted facts.

    Each round adds the conclusions of every rule whose premises all hold.
    The result is the first goal (in goal order) present after the first round
    that reaches any goal, counting the input facts as round 0; NULL if no
    round does.
    """
    rules = F.array(
        *[F.struct(_int_array(p).alias("p"), _int_array(c).alias("c")) for p, c in rule_set.rules]
    )
    goals = _int_array(rule_set.goals)

    def first_goal(fs: Column) -> Column:
        return F.try_element_at(F.filter(goals, lambda g: F.array_contains(fs, g)), F.lit(1))

    def step(acc: Column, _i: Column) -> Column:
        fired = F.filter(rules, lambda r: F.forall(r["p"], lambda p: F.array_contains(acc["f"], p)))
        grown = F.array_distinct(F.concat(acc["f"], F.flatten(F.transform(fired, lambda r: r["c"]))))
        return F.when(acc["g"].isNotNull(), acc).otherwise(F.struct(grown.alias("f"), first_goal(grown).alias("g")))

    init = F.struct(facts.alias("f"), first_goal(facts).alias("g"))
    rounds = F.sequence(F.lit(1), F.lit(len(rule_set.rules) + 1))
    return F.aggregate(rounds, init, step)["g"]


def combination_bits(cols: Mapping[str, Column] | None = None) -> Column:
    """Integer 0..63 encoding the six facts (bit i is ``FACTS[i]``)."""
    total = F.lit(0)
    for i, name in enumerate(FACTS):
        c = cols[name] if cols else F.col(name)
        total = total + F.when(c, F.lit(1 << i)).otherwise(F.lit(0))
    return total


def decision_table(spark: SparkSession, rule_set: RuleSet) -> DataFrame:
    """State for each of the 64 fact combinations: ``bits``, the six facts and ``state``."""
    combos = spark.range(64).select(F.col("id").cast("int").alias("bits"))
    facts = {name: (F.col("bits").bitwiseAND(F.lit(1 << i)) != 0) for i, name in enumerate(FACTS)}
    signed = F.array(*[F.when(facts[n], F.lit(FACT_IDS[n])).otherwise(F.lit(-FACT_IDS[n])) for n in FACTS])
    return combos.select("bits", *[facts[n].alias(n) for n in FACTS], infer_expr(signed, rule_set).alias("state"))


def decision_lookup(spark: SparkSession, rule_set: RuleSet) -> list[int | None]:
    """The 64-entry decision table as a list indexed by :func:`combination_bits`."""
    rows = decision_table(spark, rule_set).select("bits", "state").collect()
    table: list[int | None] = [None] * 64
    for r in rows:
        table[r["bits"]] = r["state"]
    return table


def signal_facts(df: DataFrame, thresholds: Mapping[str, float] | None = None,
                 cols: Mapping[str, str] | None = None) -> DataFrame:
    """Add the six Boolean facts.

    ``cols`` maps ``rop, flow_in, rpm, speed, hook_load, block_weight`` to the
    columns holding them (by default the same names).
    """
    t = dict(DEFAULT_THRESHOLDS, **(thresholds or {}))
    names = {n: n for n in ("rop", "flow_in", "rpm", "speed", "hook_load", "block_weight")}
    names.update(cols or {})
    c = {n: F.col(v) for n, v in names.items()}
    static = F.abs(c["speed"]) < F.lit(t["static_speed"])
    return df.withColumns(
        {
            "drilling": c["rop"] > F.lit(t["rop"]),
            "pumping": c["flow_in"] > F.lit(t["flow_in"]),
            "rotating": c["rpm"] > F.lit(t["rpm"]),
            "static": static,
            "down": ~static & (c["speed"] > F.lit(0.0)),
            "loaded": (c["hook_load"] - c["block_weight"]) > F.lit(t["overpull"]),
        }
    )


def lookup_state(table: Sequence[int | None]) -> Column:
    """State of the current row's facts from a decision table."""
    return F.get(F.array(*[F.lit(s).cast("int") for s in table]), combination_bits())


def rig_block_weights(wells: DataFrame, default: float = DEFAULT_BLOCK_WEIGHT) -> DataFrame:
    """``(well_id, block_weight)`` with the supplied value or the default."""
    return wells.select(KEY, F.coalesce(F.col("block_weight"), F.lit(default)).alias("block_weight"))


def label_samples(clean: DataFrame, block_weights: DataFrame, rule_set: RuleSet,
                  default_block_weight: float = DEFAULT_BLOCK_WEIGHT, keep_facts: bool = False) -> DataFrame:
    """Label every clean sample with a rig state.

    Channels are forward filled (else 0) per well, block speed is the previous
    filled block position minus the current one (0 before the first sample),
    the facts follow from the thresholds and the state from the rules.  A
    sample whose facts reach no goal keeps the well's last state, or 118 at
    the start.  Raw channel values stay unchanged; filled values are only used
    for the facts.  Adds ``block_weight``, ``speed`` and ``state`` (and the
    six facts when ``keep_facts``).
    """
    table = decision_lookup(clean.sparkSession, rule_set)
    bw = block_weights.select(KEY, F.col("block_weight").alias("_bw"))
    d = clean.join(bw, KEY, "left")
    d = d.withColumn("block_weight", F.coalesce(F.col("_bw"), F.lit(default_block_weight)))
    d = with_carry(d, last_non_null=FILLED_CHANNELS)
    d = d.withColumns({f"_f_{c}": filled(c) for c in FILLED_CHANNELS})
    prev_bp = previous("_f_block_pos", F.coalesce(F.col("_in_block_pos"), F.lit(0.0)))
    d = d.withColumn("speed", prev_bp - F.col("_f_block_pos"))
    d = signal_facts(d, rule_set.thresholds, {c: f"_f_{c}" for c in FILLED_CHANNELS})
    d = d.withColumn("state", lookup_state(table))
    if any(s is None for s in table):
        d = hold_last_state(d)
    keep = list(clean.columns) + ["block_weight", "speed", "state"]
    if keep_facts:
        keep += list(FACTS)
    return d.select(*keep)


def hold_last_state(df: DataFrame, initial: int = HOLD_STATE) -> DataFrame:
    """Give a sample with no state the last decided state of its well, or ``initial``."""
    d = with_carry(df, last_non_null=["state"])
    return d.withColumn("state", filled("state", default=initial).cast("int")).drop("_in_state")


def state_changes(df: DataFrame, col: str = "state") -> DataFrame:
    """Add ``new_run``: true where the value differs from the previous sample's, and on the first."""
    d = with_carry(df, last_value=[col])
    prev = previous(col, F.col(f"_prev_{col}"))
    return d.withColumn("new_run", ~F.col(col).eqNullSafe(prev)).drop(f"_prev_{col}")
