"""Column-name normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame


def normalise_name(name: str) -> str:
    """Lower-case, turn spaces and hyphens into '_', then strip white space.

    Stripping comes last, so ``" A-B "`` becomes ``"_a_b_"``; runs of '_'
    are kept as they are.
    """
    return name.lower().replace(" ", "_").replace("-", "_").strip()


def normalise_columns(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalise_name` in one projection.

    Raises ``ValueError`` naming both raw names when two of them normalise to
    the same name, instead of silently producing a duplicate column.
    """
    seen: dict[str, str] = {}
    for raw in df.columns:
        new = normalise_name(raw)
        if new in seen:
            raise ValueError(
                f"columns {seen[new]!r} and {raw!r} both normalise to {new!r}"
            )
        seen[new] = raw
    return df.toDF(*[normalise_name(c) for c in df.columns])
