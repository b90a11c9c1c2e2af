"""A sharded key-value store of named hashes, laid out as a Parquet dataset.

The store holds ``(hash_name, shard, field, value)`` entries; one shard is one store
host. Exports pick one winning value per field and place it on a shard that depends on
the field alone, so a retry or re-run leaves the same contents. Reads filter on the hash
name and shard, which Spark turns into partition pruning: only the requested hashes and
hosts are read. An update reads the stored contents and gives the new ones, which go to a
new folder; the old folder stays as it is until its owner removes it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.functions.text import parse_int, parse_long

# English three-letter month names in calendar order, as stored in the month hashes.
MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]

STORE_SCHEMA = "field string, value string, hash_name string, shard int"
MONTH_SCHEMA = "id bigint, reputation int, change string, shard int, month string"


def shard_of(field: Column, hosts: int) -> Column:
    """Shard in ``[0, hosts)`` from the field text alone; stable across runs."""
    return F.pmod(F.xxhash64(field.cast("string")), F.lit(hosts)).cast("int")


def kv_entries(winners: DataFrame, key: str, value: str, hash_name: str, hosts: int) -> DataFrame:
    """``shard, hash_name, field, value`` entries, one per key, as text."""
    if not hash_name:
        raise ValueError("a hash name is required")
    if hosts < 1:
        raise ValueError("the host count must be at least 1")
    return winners.select(
        shard_of(F.col(key), hosts).alias("shard"),
        F.lit(hash_name).alias("hash_name"),
        F.col(key).cast("string").alias("field"),
        F.col(value).cast("string").alias("value"),
    )


def write_store(entries: DataFrame, path: str) -> None:
    """Write store entries into one folder for each hash and shard, from every task.

    Entries are dealt by field, so a shard has as many writers as its size needs.
    """
    entries.repartition("hash_name", "shard", "field").write.partitionBy("hash_name", "shard").mode("errorifexists").parquet(path)


def read_store(spark: SparkSession, path: str, hash_names: Sequence[str], shards: Sequence[int] | None = None) -> DataFrame:
    """Entries of the given hashes (and shards), reading only their partitions."""
    df = spark.read.schema(STORE_SCHEMA).parquet(path).where(F.col("hash_name").isin(list(hash_names)))
    if shards is not None:
        df = df.where(F.col("shard").isin(list(shards)))
    return df


def upsert_entries(stored: DataFrame | None, entries: DataFrame) -> DataFrame:
    """``stored`` entries with ``entries`` added or put in the place of the same field of the same hash."""
    if stored is None:
        return entries
    return stored.join(entries.select("hash_name", "field"), ["hash_name", "field"], "left_anti").unionByName(entries)


def write_by_host(entries: DataFrame, path: str) -> None:
    """Write ``entries(host, hash_name, field, value)`` as found, in one folder for each hash and host."""
    entries.select("host", "hash_name", "field", "value").write.partitionBy("hash_name", "host").mode("errorifexists").parquet(path)


def read_hosts(spark: SparkSession, path: str, hash_name: str, max_hosts: int = 10_000) -> DataFrame:
    """``host, field, value`` of one hash from a store written by ``write_by_host``.

    Each host is a scan of its own, so no task reads from two hosts: a slow or failed host
    holds up or repeats its own tasks only. Only the list of hosts reaches the driver.
    """
    store = spark.read.schema("field string, value string, hash_name string, host string").parquet(path).where(F.col("hash_name") == hash_name)
    hosts = [row.host for row in store.select("host").distinct().sort("host").limit(max_hosts + 1).collect()]
    if len(hosts) > max_hosts:
        raise ValueError(f"more than {max_hosts} hosts")
    scans = [store.where(F.col("host").eqNullSafe(host)).select("host", "field", "value") for host in hosts]
    return reduce(DataFrame.union, scans) if scans else store.select("host", "field", "value")


def month_name(ts: Column) -> Column:
    """``JAN`` ... ``DEC`` for a timestamp, the year ignored."""
    return F.upper(F.date_format(ts, "MMM"))


def month_shard(ts: Column) -> Column:
    """Two months per host: JAN and FEB on shard 0, ..., NOV and DEC on shard 5."""
    return ((F.month(ts) - 1) / 2).cast("int")


def parse_months(months: str | Sequence[str]) -> list[str]:
    """Validate a comma-separated (or listed) set of month names."""
    names = [m.strip() for m in months.split(",")] if isinstance(months, str) else list(months)
    names = [m for m in names if m]
    if not names:
        raise ValueError("at least one month name is required")
    unknown = [m for m in names if m not in MONTHS]
    if unknown:
        raise ValueError(f"unknown month names {unknown}; expected names from {MONTHS}")
    return names


def month_number(name: Column) -> Column:
    """0 for JAN ... 11 for DEC."""
    return (F.array_position(F.array(*[F.lit(m) for m in MONTHS]), name) - 1).cast("int")


def month_entries(entries: DataFrame, months: Sequence[str]) -> DataFrame:
    """``month, id, reputation`` from month-hash entries whose field and value are whole numbers."""
    return (
        entries.where(F.col("hash_name").isin(list(months)))
        .select(
            month_number(F.col("hash_name")).alias("month"),
            parse_long(F.col("field")).alias("id"),
            parse_int(F.col("value")).alias("reputation"),
        )
        .where(F.col("id").isNotNull() & F.col("reputation").isNotNull())
    )


def with_shard(rows: DataFrame) -> DataFrame:
    """``rows(month, id, reputation)`` with the shard of their month: two months per host."""
    return rows.withColumn("shard", (month_number(F.col("month")) / 2).cast("int"))


def write_months(rows: DataFrame, path: str) -> None:
    """Write month entries into one folder for each shard and month, from every task."""
    rows.write.partitionBy("shard", "month").mode("errorifexists").parquet(path)


def update_months(stored: DataFrame | None, load: DataFrame) -> DataFrame:
    """``stored(month, id, reputation)`` brought up to date with ``load`` of the same columns, one row for each id in both.

    Returns ``month, shard, id, reputation, change``; ``change`` is ``added``, ``moved`` (to
    another month), ``updated`` (another reputation) or ``kept``. Loading the same rows again
    changes nothing.
    """
    stored = load.limit(0) if stored is None else stored
    old = stored.select("id", F.struct("month", "reputation").alias("old"))
    both = old.join(load.select("id", F.struct("month", "reputation").alias("new")), "id", "full")
    differs = lambda name: ~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))
    change = F.when(F.col("new").isNull(), "kept").when(F.col("old").isNull(), "added").when(differs("month"), "moved").when(differs("reputation"), "updated").otherwise("kept")
    merged = both.select("id", F.coalesce("new", "old").alias("entry"), change.alias("change")).select("id", "entry.*", "change")
    return with_shard(merged).select("month", "shard", "id", "reputation", "change")
