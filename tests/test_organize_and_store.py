import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tableworks.operators import organize as O
from tableworks.plans import filtering, inout, multistep, organizing
from tableworks.session import new_output_dir
from tableworks.sources import generate as G
from tableworks.sources import kv as KV
from tableworks.sources.schemas import USERS, read_table
from tests import fixtures
from tests.conftest import data_root


def test_total_order_files_are_contiguous_and_positions_dense(spark):
    base = os.path.join(data_root(), "sf0.001")
    out = organizing.users_total_order_by_last_access(spark, base)
    rows = sorted(out.collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.last_access_date, r.id) for r in rows]
    assert keys == sorted(keys)
    users = read_table(spark, base, "users").where(F.col("last_access_date").isNotNull())
    assert len(rows) == users.count()


def test_total_order_writes_ordered_files(spark):
    users = fixtures.users(spark).where(F.col("last_access_date").isNotNull())
    path = new_output_dir(spark, "test_total_order")
    O.write_total_order(users, ["last_access_date", "id"], 2, path)
    files = spark.read.parquet(path).select("id", "last_access_date", F.col("_metadata.file_name").alias("f")).collect()
    by_file = sorted(files, key=lambda r: (r.f, r.last_access_date))
    assert [r.id for r in by_file] == [1, 2, 3, 4]
    assert len({r.f for r in files}) == 2
    back = O.read_with_positions(spark, path, users.select("id", "last_access_date").schema)
    assert sorted((r.position, r.id) for r in back.collect()) == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_shuffled_output_is_a_seeded_permutation(spark):
    source = new_output_dir(spark, "test_shuffle_source")
    spark.range(0, 3000).write.parquet(source)
    df = spark.read.parquet(source)
    paths = [new_output_dir(spark, "test_shuffle") for _ in range(3)]
    for p, seed in zip(paths, [5, 5, 6]):
        O.write_shuffled(df, 4, seed, p)

    def order(p):
        rows = spark.read.parquet(p).select("id", F.col("_metadata.file_name").alias("f"), F.col("_metadata.row_index").alias("i"))
        return [r.id for r in sorted(rows.collect(), key=lambda r: (r.f, r.i))]

    a, b, c = map(order, paths)
    assert spark.read.parquet(paths[0]).select("_metadata.file_name").distinct().count() == 4
    assert sorted(a) == list(range(3000))
    assert a == b and a != c and a != sorted(a)


def test_nesting_keeps_childless_parents_and_drops_orphans(spark):
    posts = fixtures.posts(spark).select("id", "post_type_id", "title")
    nested = O.nest_children(posts, fixtures.comments(spark), "id", "post_id", ["id", "user_id"], "comments")
    got = {r.id: [c.id for c in r.comments] for r in nested.collect()}
    assert got == {100: [10, 11, 14], 101: [12], 102: [], 103: [], 104: [], 105: []}


def test_question_answer_nesting(spark):
    posts = fixtures.posts(spark)
    questions = posts.where(F.col("post_type_id") == 1).select("id", "title", "tags")
    answers = posts.where(F.col("post_type_id").isNull() | (F.col("post_type_id") != 1))
    nested = O.nest_children(questions, answers, "id", "parent_id", organizing.ANSWER_FIELDS, "answers")
    assert {r.id: [a.id for a in r.answers] for r in nested.collect()} == {100: [101, 104, 105], 102: []}


def test_tag_bins(spark):
    bins = {(r.bin, r.id) for r in organizing.tag_bins(fixtures.posts(spark)).collect()}
    assert bins == {("chain-tag", 100), ("wheels-tag", 100), ("bike-post", 100)}


def test_named_outputs_count_rows(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "bin string, v int")
    counts = O.write_named_outputs(df, "bin", new_output_dir(spark, "test_named"), ["a", "b", "c"])
    assert counts == {"a": 2, "b": 1, "c": 0}


def test_split_by_average_on_fixture(spark, tmp_path):
    base = str(tmp_path)
    fixtures.posts(spark).write.parquet(f"{base}/posts.parquet")
    fixtures.users(spark).write.parquet(f"{base}/users.parquet")
    rows = {(r.bin, r.user_id, r.posts, r.reputation) for r in multistep.split_by_average(spark, base).collect()}
    assert rows == {("aboveAverage", 1, 3, 6000), ("belowAverage", 3, 1, 1501), ("belowAverage", 9, 1, None)}
    means = {r.bin: r.mean_reputation for r in multistep.poster_cohort_average(spark, base).collect()}
    assert means == {"aboveAverage": 6000.0, "belowAverage": 1501.0}
    bins = {(r.bin, r.user_id) for r in multistep.poster_reputation_bins(spark, base).collect()}
    assert bins == {("above5000", 1), ("below5000", 3)}


def snapshot_rows(spark):
    def user(i, rep, last, name):
        return (i, rep, dt.datetime(2010, 1, 1), name, last, None, None, None, 0, 0, 0, None, None, None)

    old, new = dt.datetime(2012, 1, 1), dt.datetime(2013, 1, 1)
    return spark.createDataFrame(
        [user(1, 10, old, "a"), user(1, 50, new, "b"), user(1, 40, new, "c"), user(2, 5, None, "d"), user(2, 1, old, "e"), user(3, 7, None, "f")],
        USERS,
    )


def test_upsert_keeps_newest_and_is_idempotent_and_order_free(spark, tmp_path):
    rows, merged = snapshot_rows(spark), []

    def merge(part, stored):
        base = f"{tmp_path}/{len(merged)}"
        part.write.parquet(f"{base}/users.parquet")
        merged.append(sorted(organizing.users_latest_upsert(spark, base, f"{base}/out", stored).collect()))
        return f"{base}/out"

    once = merge(rows, None)
    assert {r.id: r.display_name for r in merged[0]} == {1: "b", 2: "e", 3: "f"}
    merge(rows, once)
    merge(rows.where(~F.col("display_name").isin("b", "f")), merge(rows.where(F.col("display_name").isin("b", "f")), None))
    assert merged[1] == merged[0] == merged[3]


def test_store_export_is_rerunnable_and_shards_by_field(spark):
    base = os.path.join(data_root(), "sf0.001")
    stores = [new_output_dir(spark, "test_store") for _ in range(3)]
    first = sorted(inout.reputation_kv_export(spark, base, "user_reputation", 4, stores[0]).collect())
    other = sorted(inout.reputation_kv_export(spark, base, "other", 4, stores[1], stores[0]).collect())
    again = sorted(inout.reputation_kv_export(spark, base, "user_reputation", 4, stores[2], stores[1]).collect())
    assert first == again and len(other) == len(first)
    fields = [r.field for r in first]
    assert len(fields) == len(set(fields))
    assert all(0 <= r.shard < 4 for r in first)
    assert sorted(KV.read_store(spark, stores[2], ["other"]).select(*other[0].__fields__).collect()) == other
    assert {r.shard for r in KV.read_store(spark, stores[2], ["user_reputation"], [0]).collect()} <= {0}


def test_no_task_reads_from_two_hosts(spark):
    # Made-up entries: one host holds most of them, one field is on two hosts.
    rows = [("kv-1", "points", str(i), "5") for i in range(50)] + [("kv-2", "points", "1", "6"), ("kv-2", "points", "1", "6"), ("kv/3 é", "points", "7", ""), ("kv-4", "other", "1", "1")]
    store = new_output_dir(spark, "test_hosts")
    KV.write_by_host(spark.createDataFrame(rows, "host string, hash_name string, field string, value string").repartition(3), store)
    found = KV.read_hosts(spark, store, "points")
    assert sorted(tuple(r) for r in found.collect()) == sorted((h, f, v) for h, name, f, v in rows if name == "points")
    tasks = found.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("host").alias("hosts")).collect()
    assert len(tasks) >= 3 and all(t.hosts == 1 for t in tasks)
    assert KV.read_hosts(spark, store, "unknown").count() == 0


def test_month_names_are_validated(spark):
    assert KV.parse_months("JAN,DEC") == ["JAN", "DEC"]
    for bad in ("", "JAN,XYZ", "jan"):
        with pytest.raises(ValueError):
            KV.parse_months(bad)
    df = spark.createDataFrame([("2012-01-05 00:00:00",), ("2012-12-31 23:59:59",)], "d string").select(F.col("d").cast("timestamp_ntz").alias("t"))
    got = [(r.m, r.s) for r in df.select(KV.month_name(F.col("t")).alias("m"), KV.month_shard(F.col("t")).alias("s")).collect()]
    assert got == [("JAN", 0), ("DEC", 5)]


def test_month_read_pushes_the_month_filter_to_the_scan(spark):
    df = inout.month_partition_read(spark, os.path.join(data_root(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(hash_name), In(hash_name, [DEC,JAN])]" in plan or "In(hash_name" in plan


def test_generated_comments_respect_bounds_and_seed(spark):
    words = spark.createDataFrame([("chain",), ("wheel",), ("",)], "word string")
    a = G.generate_comments(spark, words, 4, 100, seed=1)
    rows = a.collect()
    assert len(rows) == 400
    for r in rows:
        assert 0 <= r.id < 10**9 and 0 <= r.post_id < 10**8 and 0 <= r.user_id < 10**6 and 0 <= r.score < 15000
        assert dt.datetime(2010, 1, 1) <= r.creation_date < dt.datetime(2015, 1, 1)
        n = len(r.text.split(" "))
        assert 1 <= n <= 30 and set(r.text.split(" ")) <= {"chain", "wheel"}
    assert sorted(rows) == sorted(G.generate_comments(spark, words, 4, 100, seed=1).collect())
    assert sorted(rows) != sorted(G.generate_comments(spark, words, 4, 100, seed=2).collect())
    assert a.rdd.getNumPartitions() == 4


def test_hotlist_keys_strip_one_carriage_return(spark, tmp_path):
    # Invented word list for the test.
    spark.createDataFrame([("chain\r",), ("chain",), (" Bike\r\r",), ("\r",)], "word string").write.parquet(f"{tmp_path}/hotlist.parquet")
    assert Counter(r.word for r in filtering.hotlist_keys(spark, str(tmp_path)).collect()) == Counter(["chain", "chain", " Bike\r"])


def test_store_is_written_by_more_tasks_than_shards(spark):
    entries = spark.range(1000).select(F.lit("points").alias("hash_name"), F.lit(0).alias("shard"), F.col("id").cast("string").alias("field"), F.lit("1").alias("value"))
    path = new_output_dir(spark, "test_store")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        KV.write_store(entries, path)
    finally:
        spark.conf.unset(merging)
    back = KV.read_store(spark, path, ["points"])
    assert back.count() == 1000
    assert back.select(F.input_file_name()).distinct().count() > 1


def test_year_and_bin_outputs_are_separate_folders(spark):
    base = os.path.join(data_root(), "sf0.001")
    users = read_table(spark, base, "users").where(F.col("last_access_date").isNotNull())
    path = new_output_dir(spark, "test_years")
    O.write_partitioned(users.select(F.year("last_access_date").alias("year"), "id"), "year", path)
    local = path.replace("file:", "")
    folders = sorted(f for f in os.listdir(local) if f.startswith("year="))
    years = sorted({r.y for r in users.select(F.year("last_access_date").alias("y")).collect()})
    assert folders == [f"year={y}" for y in years]
    back = spark.read.parquet(path)
    assert back.count() == users.count()

    bins = spark.createDataFrame([("chain-tag", 1), ("bike-post", 1), ("bike-post", 2)], "bin string, id long")
    out = new_output_dir(spark, "test_bins")
    O.write_named_outputs(bins, "bin", out, ["chain-tag", "bike-post", "wheels-tag"])
    local = out.replace("file:", "")
    assert sorted(f for f in os.listdir(local) if f.startswith("bin=")) == ["bin=bike-post", "bin=chain-tag"]
    counts = {r.bin: r.rows for r in spark.read.json(f"{out}/_counts").collect()}
    assert counts == {"chain-tag": 1, "bike-post": 2, "wheels-tag": 0}


def test_loading_users_again_leaves_the_month_store_as_it_is(spark):
    months = lambda *rows: spark.createDataFrame(rows, "month string, id bigint, reputation int")
    found = lambda df: {(r.id, r.month, r.shard, r.reputation, r.change) for r in df.collect()}
    first = KV.update_months(None, months(("JAN", 1, 5), ("FEB", 2, 6), ("DEC", 3, 7)))
    assert found(first) == {(1, "JAN", 0, 5, "added"), (2, "FEB", 0, 6, "added"), (3, "DEC", 5, 7, "added")}
    load = months(("MAR", 1, 5), ("FEB", 2, 8))
    second = KV.update_months(first, load)
    assert found(second) == {(1, "MAR", 1, 5, "moved"), (2, "FEB", 0, 8, "updated"), (3, "DEC", 5, 7, "kept")}
    assert found(KV.update_months(second, load)) == {(*row[:4], "kept") for row in found(second)}


def test_month_store_update_goes_on_from_the_last_one(spark):
    base, folders = os.path.join(data_root(), "odd"), [new_output_dir(spark, "test_months") for _ in range(2)]
    first = inout.month_store_update(spark, base, folders[0])
    second = inout.month_store_update(spark, base, folders[1], folders[0])
    assert {r.change for r in second.collect()} == {"kept"}
    assert sorted(first.drop("change").collect()) == sorted(second.drop("change").collect())
