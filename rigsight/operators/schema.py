"""Adopting sensor tables with foreign column names.

Exports name the same channel differently.  These operators map raw names to
canonical ones by a dictionary or by alias lists, as plain projections.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rename_channels(df: DataFrame, mapping: Mapping[str, str], trim: bool = False,
                    label_col: str | None = None) -> DataFrame:
    """Rename columns by ``mapping`` (raw name to canonical name).

    With ``trim`` only the mapped columns are kept, in the mapping's order.
    ``label_col`` names an existing column to adopt as ``label``; without one
    a NULL ``label`` is added when the table has none.
    """
    present = {raw: new for raw, new in mapping.items() if raw in df.columns}
    if trim:
        cols = [F.col(f"`{raw}`").alias(new) for raw, new in present.items()]
        if label_col and label_col in df.columns:
            cols.append(F.col(f"`{label_col}`").alias("label"))
        out = df.select(*cols)
    else:
        out = df.withColumnsRenamed(present)
        if label_col and label_col in out.columns:
            out = out.withColumnRenamed(label_col, "label")
    if "label" not in out.columns:
        out = out.withColumn("label", F.lit(None).cast("int"))
    return out


def resolve_aliases(df: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """Keep one column per canonical name, found by exact match against its alias list.

    When several aliases of one name are present, the first non-NULL value in
    alias order is used.  Columns matching no alias are dropped; a name with
    no matching column is left out.
    """
    cols = []
    for name, names in aliases.items():
        found = [F.col(f"`{a}`") for a in names if a in df.columns]
        if found:
            cols.append((found[0] if len(found) == 1 else F.coalesce(*found)).alias(name))
    return df.select(*cols)
