"""Renaming and alias resolution of raw sensor columns."""

from __future__ import annotations

from rigsight.operators.schema import rename_channels, resolve_aliases


def test_rename_keeps_or_trims(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 118)], "`Hook Load [klb]` double, `ROP [fph]` double, junk double, `Rig State` int")
    mapping = {"ROP [fph]": "rop", "Hook Load [klb]": "hook_load"}
    full = rename_channels(df, mapping)
    assert full.columns == ["hook_load", "rop", "junk", "Rig State", "label"]
    trimmed = rename_channels(df, mapping, trim=True, label_col="Rig State")
    assert trimmed.columns == ["rop", "hook_load", "label"]
    assert trimmed.first()["label"] == 118


def test_aliases_coalesce_in_order(spark):
    df = spark.createDataFrame([(None, 5.0, 7.0, 1.0), (4.0, 6.0, 8.0, 1.0)], "HKLA double, `Hook Load (klbs)` double, BPOS double, other double")
    got = resolve_aliases(df, {"hook_load": ["HKLA", "Hook Load (klbs)"], "block_pos": ["BPOS"], "rpm": ["RPMA"]})
    assert got.columns == ["hook_load", "block_pos"]
    assert [tuple(r) for r in got.collect()] == [(5.0, 7.0), (4.0, 8.0)]
