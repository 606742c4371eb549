"""Feedback loops: apply a step to rows until a condition holds.

A stream with a feedback edge sends each row through a step function; rows
meeting the exit condition leave, the others go round again. On Spark this is
a loop of distributed jobs over a shrinking frontier:

* each round applies the step to every frontier row in parallel;
* rows meeting the condition are appended to the output table (one
  partition per round, replaced if the round is re-run);
* the rest form the next frontier, which is checkpointed every few rounds so
  its lineage does not grow with the number of rounds.

Spark's driver only counts rounds; no rows pass through it.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType


def iterate_until(
    seeds: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    done: Callable[[DataFrame], Column],
    out_path: str,
    max_rounds: int | None = None,
    stuck: Callable[[DataFrame], Column] | None = None,
    checkpoint_every: int = 1,
) -> DataFrame:
    """Feed rows back through ``step`` until ``done`` holds for all of them.

    Rows leave with ``rounds`` (steps applied) and ``reached`` (whether the
    condition held). Rows for which ``stuck`` holds can never meet the
    condition and leave early with ``reached`` false, as do rows still
    going round after ``max_rounds``, if that is given. Output is written under ``out_path``
    and returned as one DataFrame.
    """
    frontier = seeds.withColumn("rounds", F.lit(0).cast("int"))
    spark = seeds.sparkSession
    for r in count(1) if max_rounds is None else range(1, max_rounds + 1):
        stepped = step(frontier).withColumn("rounds", F.col("rounds") + 1).persist()
        reached = done(stepped)
        leaving = reached if stuck is None else (reached | stuck(stepped))
        finished = stepped.where(leaving).withColumn("reached", reached)
        finished.withColumn("round_no", F.lit(r)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("round_no").parquet(out_path)
        frontier = stepped.where(~leaving)
        if r % checkpoint_every == 0:
            frontier = frontier.checkpoint(eager=True)
        empty = frontier.isEmpty()
        stepped.unpersist()
        if empty:
            break
    else:
        frontier.withColumn("reached", F.lit(False)).withColumn("round_no", F.lit(max_rounds + 1)).write.mode(
            "overwrite"
        ).option("partitionOverwriteMode", "dynamic").partitionBy("round_no").parquet(out_path)
    schema = StructType([*frontier.schema, StructField("reached", BooleanType()), StructField("round_no", IntegerType())])
    # Rounds in which no row leaves write no file.
    return spark.read.schema(schema).parquet(out_path).drop("round_no")
