"""Data organisation: total-order sorted files, shuffled files, nesting, partitioned
and binned outputs, and merging snapshots into one current row per key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableworks.operators.filters import row_hash


def write_total_order(df: DataFrame, keys: Sequence[str], files: int, path: str) -> None:
    """Write ``df`` sorted by ``keys`` into ``files`` Parquet files of contiguous ranges.

    Range partitioning samples the keys to pick boundaries, so the files read in name
    order give the full order, and no task ever holds more than one range.
    """
    df.repartitionByRange(files, *keys).sortWithinPartitions(*keys).write.mode("errorifexists").parquet(path)


def read_with_positions(spark: SparkSession, path: str, schema: T.StructType, position: str = "position") -> DataFrame:
    """Read total-order files back with a global 1-based position.

    Each row's position is the number of rows in earlier files (from per-file
    counts, one small row per file) plus its row index within its own file, so no
    global window or single-task numbering is needed.
    """
    files = spark.read.schema(schema).parquet(path).select("*", F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    counts = files.groupBy("__file").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__file",
        (F.sum("__n").over(Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    ).select("__file", F.coalesce("__offset", F.lit(0)).alias("__offset"))
    return files.join(F.broadcast(offsets), "__file").select(
        (F.col("__offset") + F.col("__row") + 1).alias(position), *schema.fieldNames()
    )


def write_shuffled(df: DataFrame, files: int, seed: int, path: str) -> None:
    """Write the rows in a seeded random order, spread over ``files`` files.

    ``df`` must come from files, so that the order is the same however they are split.
    Rows get a seeded random key, are range-partitioned on it and sorted within each
    file, so the written order is a random permutation unrelated to input order.
    """
    write_ordered(df.withColumn("__shuffle_key", row_hash(df, seed)), "__shuffle_key", files, path)


def write_ordered(df: DataFrame, key: str, files: int, path: str) -> None:
    """Write the rows in the order of the column ``key``, without it, spread over ``files`` files."""
    df.repartitionByRange(files, key).sortWithinPartitions(key).drop(key).write.mode("errorifexists").parquet(path)


def nest_children(parents: DataFrame, children: DataFrame, parent_key: str, child_key: str, child_fields: Sequence[str], name: str) -> DataFrame:
    """Nest each parent's children as a list of structs sorted by the first child field.

    Parents are one row per distinct key; repeated child rows count once; children
    with no parent are dropped and parents with none get an empty list. Children
    are combined per key on the map side before the shuffle (a hash set per key
    drops repeats in linear time, even for a parent holding a large share of all
    children); the join then reuses the aggregate's partitioning.
    """
    element = F.struct(*child_fields)
    nested = (
        children.where(F.col(child_key).isNotNull())
        .groupBy(F.col(child_key).alias("__pk"))
        .agg(F.array_sort(F.collect_set(element)).alias(name))
    )
    out = parents.dropDuplicates([parent_key]).join(nested, F.col(parent_key) == F.col("__pk"), "left")
    empty = F.array().cast(nested.schema[name].dataType)
    return out.withColumn(name, F.coalesce(F.col(name), empty)).drop("__pk")


def write_partitioned(df: DataFrame, column: str, path: str) -> None:
    """One output folder per value of ``column``; every row lands in exactly one.

    No repartition on the column: each task writes its own file per value, so a
    value holding most rows is still written by many tasks.
    """
    df.write.partitionBy(column).mode("errorifexists").parquet(path)


def bin_labels(bins: Mapping[str, Column]) -> Column:
    """The names of all bins whose predicate holds, as an array (zero or more)."""
    return F.array_compact(F.array(*[F.when(pred, F.lit(name)) for name, pred in bins.items()]))


def write_named_outputs(df: DataFrame, label: str, path: str, names: Sequence[str]) -> dict[str, int]:
    """Write each label's rows as its own output folder and count rows per label.

    The counts are observed during the write itself, so the data is read once.
    """
    obs_name = f"named_outputs_{abs(hash(path))}"
    metrics = [F.count_if(F.col(label) == F.lit(n)).alias(n) for n in names]
    obs = Observation(obs_name)
    df.observe(obs, *metrics).write.partitionBy(label).mode("errorifexists").parquet(path)
    counts = {n: int(obs.get.get(n, 0)) for n in names}
    spark = df.sparkSession
    spark.createDataFrame(list(counts.items()), f"{label} string, rows bigint").coalesce(1).write.mode(
        "errorifexists"
    ).json(f"{path}/_counts")
    return counts


def latest_per_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (nulls lowest).

    A ``max`` over a struct of the ordering and the whole row is a declarative
    aggregate, combined on the map side, so a key with a third of the rows costs
    one partial row per task. Remaining ties go to the greatest whole row, so the
    choice does not depend on input order.
    """
    cols = df.columns
    best = F.max(F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)], F.struct(*cols).alias("__row")))
    return df.groupBy(F.col(key).alias("__k")).agg(best.alias("__best")).select(
        *[F.col("__best.__row")[c].alias(c) for c in cols]
    )


def merge_latest(current: DataFrame | None, incoming: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Upsert ``incoming`` into ``current``: new keys are inserted, and a row is
    replaced only when the incoming one wins on ``order``.

    On a full tie the current row stays, so merging the same input again changes
    nothing, and merging in any order or in batches gives the same table.
    """
    cols = incoming.columns
    inc = incoming.withColumn("__src", F.lit(0))
    union = inc if current is None else current.select(*cols).withColumn("__src", F.lit(1)).unionByName(inc)
    ordering = [F.col(o) for o in order] + [F.col("__src")]
    return latest_per_key(union, key, ordering).drop("__src")
