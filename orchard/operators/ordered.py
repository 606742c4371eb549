"""Order-dependent work (running totals, positions, previous rows) at scale.

A window partitioned only by key puts every row of a key into one task, and an
unpartitioned window puts the whole table into one task. With a handful of
keys, one of which may hold a third of all rows, neither survives large
inputs. Every operator here therefore works on two levels:

* rows are cut into time buckets (the ordering starts with a timestamp, so
  bucket order is row order); the row-level window is partitioned by
  ``(keys, bucket)`` and stays small however hot a key is;
* a per-bucket summary (one row per key and bucket) gives, through a window
  over buckets, what all earlier buckets contribute; it is joined back on
  ``(keys, bucket)``.

The summary has at most (keys x buckets) rows, far fewer than the input, and
Spark's adaptive execution broadcasts it when it is small enough. Its
prefix itself runs on two levels (buckets within groups of FAN_OUT, then
groups), so neither a hot key nor a long time span puts many summary rows
in one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions import times

_BUCKET = "_bucket"


def _bucketed(df: DataFrame, ts: str, bucket_seconds: int) -> DataFrame:
    return df.withColumn(_BUCKET, times.bucket_of(ts, bucket_seconds * times.MICROS_PER_SECOND))


def _null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, present: Sequence[str] = ()
) -> DataFrame:
    """Join on columns ``on`` treating nulls as equal; the right side's copies are dropped.

    Columns in ``present`` hold no nulls and are compared plainly. If that is
    all of them, rows already partitioned by ``on`` are not shuffled again.
    """
    renamed = right
    for k in on:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in on:
        c = left[k] == renamed[f"_r_{k}"] if k in present else left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in on])


def _join_back(df: DataFrame, summary: DataFrame, keys: Sequence[str], present: bool = False) -> DataFrame:
    """Left-join a per-bucket ``summary`` on keys and bucket.

    Rows without a time sort first, so nothing is carried into their bucket
    and its plain comparison loses nothing.
    """
    return _null_safe_join(df, summary, [*keys, _BUCKET], "left", [*(keys if present else ()), _BUCKET])


# Buckets per group in the second level of the bucket prefix; a key's window
# over groups then holds (buckets / FAN_OUT) rows however long the input spans.
FAN_OUT = 1024


def _exclusive_prefix(
    summary: DataFrame, keys: Sequence[str], carries: dict[str, str], kind: str, present: bool = False
) -> DataFrame:
    """What all earlier buckets of a key contribute: ``keys, bucket`` and a column per entry of ``carries``.

    ``carries`` maps each output column to the summary column it is made of.
    ``kind`` is ``sum``, ``max`` or ``last`` (the value of the latest earlier
    bucket). Computed on two levels (buckets within a group of FAN_OUT
    buckets, then groups), so no window holds more than FAN_OUT or
    buckets/FAN_OUT rows per key. Null where no earlier bucket exists.
    ``present`` promises keys without nulls: both levels then read the same
    shuffled summary.
    """
    if kind == "sum":
        total = F.sum
        earlier = lambda c, w: F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, -1))
        both = lambda a, b: F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
            F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
        )
    elif kind == "max":
        total, both = F.max, F.greatest
        earlier = lambda c, w: F.max(c).over(w.rowsBetween(Window.unboundedPreceding, -1))
    elif kind == "last":
        total, both = lambda c: F.max_by(c, _BUCKET), F.coalesce
        earlier = lambda c, w: F.lag(c).over(w)
    else:
        raise ValueError(kind)
    s = summary.withColumn("_grp", F.floor(F.col(_BUCKET) / F.lit(FAN_OUT)).cast("long"))
    in_grp = Window.partitionBy(*keys, "_grp").orderBy(_BUCKET)
    over_grp = Window.partitionBy(*keys).orderBy("_grp")
    g = s.groupBy(*keys, "_grp").agg(*[total(value).alias(f"_g_{name}") for name, value in carries.items()])
    g = g.select(*keys, "_grp", *[earlier(f"_g_{name}", over_grp).alias(f"_before_{name}") for name in carries])
    s = s.select(*keys, _BUCKET, "_grp", *[earlier(value, in_grp).alias(f"_in_{name}") for name, value in carries.items()])
    out = _null_safe_join(s, g, [*keys, "_grp"], "inner", keys if present else ())
    return out.select(*keys, _BUCKET, *[both(F.col(f"_in_{name}"), F.col(f"_before_{name}")).alias(name) for name in carries])


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: dict[str, Column | str],
    bucket_seconds: int = 60,
    keys_present: bool = False,
) -> DataFrame:
    """Add inclusive running sums per key in ``order``.

    ``order[0]`` must be a timestamp column; later entries break ties. Each
    entry of ``sums`` maps an output column to the value summed; a constant 1
    gives the 1-based position of the row within its key. ``keys_present``
    promises keys without nulls, which saves one shuffle of the rows.
    A bucket should hold many rows of a busy key: with hardly more than one,
    the per-bucket summary is as large as the input.
    """
    b = _bucketed(df, order[0], bucket_seconds)
    per_bucket = b.groupBy(*keys, _BUCKET).agg(*[F.sum(times.col_of(v)).alias(f"_tot_{n}") for n, v in sums.items()])
    carry = _exclusive_prefix(per_bucket, keys, {f"_carry_{n}": f"_tot_{n}" for n in sums}, "sum", keys_present)

    inside = Window.partitionBy(*keys, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumns({f"_in_{n}": F.sum(times.col_of(v)).over(inside) for n, v in sums.items()})
    out = _join_back(b, carry, keys, keys_present)
    for name in sums:
        carried = F.col(f"_carry_{name}")
        inner = F.col(f"_in_{name}")
        # A row without a value, first in its bucket, has the total of the buckets before.
        out = out.withColumn(name, F.when(carried.isNull(), inner).otherwise(F.coalesce(inner + carried, carried)))
    return out.drop(_BUCKET, *[f"_{p}_{n}" for n in sums for p in ("in", "carry")])


def positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str = "position",
    bucket_seconds: int = 1,
) -> DataFrame:
    """Add the 1-based position of each row within its key (or the whole table when no keys)."""
    out = running_sums(df, keys, order, {name: F.lit(1).cast("long")}, bucket_seconds)
    return out


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carried: Sequence[str],
    prefix: str = "prev_",
    bucket_seconds: int = 1,
    keys_present: bool = False,
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carried``: its value on the previous row of the key.

    Null for the first row of each key. ``keys_present`` as in :func:`running_sums`.
    """
    ts = order[0]
    b = _bucketed(df, ts, bucket_seconds)
    payload = F.struct(*[F.col(c) for c in carried])
    inside = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    b = b.withColumn("_prev_in", F.lag(payload).over(inside))

    last_in_bucket = b.groupBy(*keys, _BUCKET).agg(
        F.max_by(payload, F.struct(*[F.col(c) for c in order])).alias("_last")
    )
    carry = _exclusive_prefix(last_in_bucket, keys, {"_prev_bucket": "_last"}, "last")
    out = _join_back(b, carry, keys, keys_present)
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_bucket"))
    for c in carried:
        out = out.withColumn(prefix + c, prev[c])
    return out.drop(_BUCKET, "_prev_in", "_prev_bucket")


def running_max_before(
    df: DataFrame,
    order: Sequence[str],
    value: str,
    name: str,
    bucket_seconds: int = 1,
) -> DataFrame:
    """Add ``name``: the greatest ``value`` over all rows strictly earlier in ``order``.

    Null for the first row. The per-bucket summary has no key, so its prefix
    runs on two levels: no window sees more than FAN_OUT buckets or
    buckets / FAN_OUT groups.
    """
    ts = order[0]
    b = _bucketed(df, ts, bucket_seconds)
    inside = Window.partitionBy(_BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_in_max", F.max(value).over(inside))
    per_bucket = b.groupBy(_BUCKET).agg(F.max(value).alias("_bucket_max"))
    carry = _exclusive_prefix(per_bucket, [], {"_carry_max": "_bucket_max"}, "max")
    out = _join_back(b, carry, [])
    return out.withColumn(name, F.greatest("_in_max", "_carry_max")).drop(_BUCKET, "_in_max", "_carry_max")


def running_reduce(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    combine,
    value_type: str,
    name: str = "reduced",
    bucket_seconds: int = 60,
) -> DataFrame:
    """Fold each row's ``value`` into its key's previous result with a user ``combine(a, b)``.

    The first row of a key passes through unchanged; every later row gets
    ``combine(previous_result, value)``. ``combine`` must be associative
    (sum, max, min, product, concatenation, ...), which lets the fold run on
    two levels like the other operators here: each (key, bucket) is folded in
    order by a pandas function, the bucket results are folded per key into a
    carry (one row per bucket, not per input row), and the carry is combined
    into each row's in-bucket result. ``order`` must identify a row within
    its key (end it with a unique id); ``value_type`` is the values' Spark type.
    """
    import pandas as pd

    ts = order[0]
    b = _bucketed(df.select(*keys, *[c for c in order if c not in keys], value), ts, bucket_seconds)
    ident = [*keys, *[c for c in order if c not in keys]]
    schema = {f.name: f.dataType.simpleString() for f in b.schema.fields}
    ident_schema = ", ".join(f"{c} {schema[c]}" for c in ident)

    def fold_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(list(order), kind="mergesort")
        acc = None
        out = []
        for v in pdf[value].tolist():
            acc = v if acc is None else combine(acc, v)
            out.append(acc)
        return pdf[[*ident, _BUCKET]].assign(_in=out)

    inside = b.groupBy(*keys, _BUCKET).applyInPandas(
        fold_bucket, f"{ident_schema}, {_BUCKET} long, _in {value_type}"
    )
    bucket_last = inside.groupBy(*keys, _BUCKET).agg(
        F.max_by("_in", F.struct(*[F.col(c) for c in order])).alias("_last")
    )

    def fold_carry(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(_BUCKET, kind="mergesort")
        acc = None
        carries = []
        for v in pdf["_last"].tolist():
            carries.append(acc)
            acc = v if acc is None else combine(acc, v)
        return pdf[[*keys, _BUCKET]].assign(_carry=carries)

    key_schema = "".join(f"{k} {schema[k]}, " for k in keys)
    # One group per key holds one row per bucket of that key, not its rows.
    carry = bucket_last.groupBy(*keys).applyInPandas(fold_carry, f"{key_schema}{_BUCKET} long, _carry {value_type}")

    def apply_carry(frames):
        for pdf in frames:
            out = [
                v if c is None or (isinstance(c, float) and pd.isna(c)) else combine(c, v)
                for c, v in zip(pdf["_carry"].tolist(), pdf["_in"].tolist())
            ]
            yield pdf[ident].assign(**{name: out})

    joined = _join_back(inside, carry, keys)
    reduced = joined.mapInPandas(apply_carry, f"{ident_schema}, {name} {value_type}")
    return _null_safe_join(df, reduced, ident, "left")
