"""Data-quality reports: violation counts per rule, computed in one pass over the data.

A rule is ``(rule, column, condition)``; its count is the number of rows where ``condition`` is
true. A key rule counts repeated keys. When present, the scan groups rows by that key with a
partial aggregation (so a hot key is pre-summed on the map side) and sums every rule from the
per-key totals; otherwise one global aggregation does it. The schema check compares names and
types with a declared schema, from metadata only.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class KeyRule:
    """Repeated-key rule: among rows where ``eligible`` holds, grouped by ``keys``.

    ``mode`` ``"extra"`` counts every row after the first of a key; ``"all"`` counts all rows of
    keys that occur more than once.
    """

    rule: str
    column: str
    keys: tuple[str, ...]
    eligible: Column
    mode: str = "extra"


def schema_matches(df: DataFrame, expected_ddl: str) -> bool:
    """True when ``df`` has exactly the expected column names and types, in order."""
    expected = StructType.fromDDL(expected_ddl)
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    return got == want


def quality_report(df: DataFrame, rules: Sequence[tuple[str, str, Column]], key_rule: KeyRule | None = None,
                   schema_ddl: str | None = None, with_column: bool = True, schema_of: DataFrame | None = None) -> DataFrame:
    """One row per rule: ``rule``, ``column`` (unless ``with_column`` is false), ``violations``, ``rows``.

    The schema rule checks ``schema_of`` (default ``df``) against ``schema_ddl``.
    """
    names = [f"_r{i}" for i in range(len(rules))]
    if key_rule is None:
        totals = df.agg(F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(n) for c, n in zip(_raw(rules), names)])
    else:
        per_key = df.groupBy(*key_rule.keys).agg(
            F.count(F.lit(1)).alias("_n"),
            F.count_if(key_rule.eligible).alias("_e"),
            *[F.sum(c).alias(n) for c, n in zip(_raw(rules), names)])
        dup = (F.greatest(F.col("_e") - 1, F.lit(0)) if key_rule.mode == "extra"
               else F.when(F.col("_e") > 1, F.col("_e")).otherwise(0))
        totals = per_key.agg(F.sum("_n").alias("_n"), F.sum(dup).alias("_k"), *[F.sum(n).alias(n) for n in names])
    entries = [F.struct(F.lit(r).alias("rule"), F.lit(c).alias("column"), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("violations"))
               for (r, c, _), n in zip(rules, names)]
    if key_rule is not None:
        entries.append(F.struct(F.lit(key_rule.rule).alias("rule"), F.lit(key_rule.column).alias("column"),
                                F.coalesce(F.col("_k"), F.lit(0)).cast("bigint").alias("violations")))
    if schema_ddl is not None:
        bad = 0 if schema_matches(schema_of if schema_of is not None else df, schema_ddl) else 1
        entries.append(F.struct(F.lit("schema").alias("rule"), F.lit("*").alias("column"), F.lit(bad).cast("bigint").alias("violations")))
    out = totals.select(F.explode(F.array(*entries)).alias("_e"), F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("rows"))
    cols = ["_e.rule"] + (["_e.column"] if with_column else []) + ["_e.violations", "rows"]
    return out.select(*cols)


def _raw(rules: Sequence[tuple[str, str, Column]]) -> list[Column]:
    return [F.when(cond, 1).otherwise(0) for _, _, cond in rules]
