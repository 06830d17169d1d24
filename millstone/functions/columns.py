"""Column expressions shared by the operators. All are built-in Spark SQL, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def is_present(col: str | Column, dtype=None) -> Column:
    """True when a value is neither NULL nor NaN (NaN only exists for floating columns)."""
    c = F.col(col) if isinstance(col, str) else col
    if dtype is not None and not isinstance(dtype, (DoubleType, FloatType)):
        return c.isNotNull()
    return c.isNotNull() & ~F.isnan(c)


def present_value(col: str, dtype=None) -> Column:
    """The value as a double, NULL where it is NULL or NaN."""
    c = F.col(col).cast("double")
    if dtype is not None and not isinstance(dtype, (DoubleType, FloatType)):
        return c
    return F.when(~F.isnan(c), c)


def all_present(df, cols: Iterable[str]) -> Column:
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_present(c, types[c])
    return cond



def seeded_hash(seed: int | str, key: str | Column) -> Column:
    """Hex md5 of ``'<seed>:<key>'``: a random-looking order that depends only on the seed and
    the key, never on partitioning or file order."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))


def ceil_to_step(ts: Column, step_s: int) -> Column:
    """The first UTC multiple of ``step_s`` seconds at or after ``ts``."""
    micros = F.unix_micros(ts)
    step = F.lit(step_s * 1_000_000)
    return F.timestamp_micros(micros + F.pmod(-micros, step))


def floor_to_step(ts: Column, step_s: int) -> Column:
    """The last UTC multiple of ``step_s`` seconds at or before ``ts``."""
    micros = F.unix_micros(ts)
    step = F.lit(step_s * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))



def add_seconds(ts: Column, seconds) -> Column:
    s = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_micros(F.unix_micros(ts) + (s * F.lit(1_000_000)).cast("long"))


def whole_json(text: Column) -> Column:
    """``text`` as a variant where all of it is one JSON value, else NULL. The parser ignores what
    follows a value, so the text is parsed as the first of two elements, before its own checksum."""
    mark = F.md5(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    two = F.size(F.try_variant_get(pair, "$", "array<variant>")) == 2
    return F.when(two & (F.try_variant_get(pair, "$[1]", "string") == mark), F.try_variant_get(pair, "$[0]", "variant"))
