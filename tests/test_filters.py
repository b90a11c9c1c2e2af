import pytest
from pyspark.sql import functions as F

from tableworks.operators import filters as FL
from tableworks.session import new_output_dir
from tests import fixtures


def test_grep_is_anchored_and_trims_control_characters(spark):
    df = spark.createDataFrame([("\t mail me at a1@b.example.com \r\n",), ("xa1@b.example.comx",), ("nothing",)], "text string")
    kept = FL.grep(df, "text", r"mail.*com").collect()
    assert [r.text for r in kept] == ["\t mail me at a1@b.example.com \r\n"]
    assert FL.grep(df, "text", "a1@b").count() == 0


def test_sample_is_repeatable_however_files_are_split(spark):
    path = new_output_dir(spark, "test_sample")
    spark.range(0, 20000).coalesce(1).write.option("parquet.block.size", 4096).parquet(path)
    df = spark.read.parquet(path)
    with pytest.raises(ValueError):
        FL.random_sample(df, 1.5, 1)
    sample = lambda seed: sorted(r.id for r in FL.random_sample(spark.read.parquet(path), 0.1, seed).collect())
    a, c = sample(7), sample(8)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        assert spark.read.parquet(path).rdd.getNumPartitions() > 1
        b = sample(7)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert a == b and a != c
    n, f = 20000, 0.1
    assert abs(len(a) - n * f) <= 4 * (n * f * (1 - f)) ** 0.5 + 1
    assert FL.random_sample(df, 0.0, 1).count() == 0
    assert FL.random_sample(df, 1.0, 1).count() == n


def test_key_by_drops_missing_keys_and_rejects_unknown_columns(spark):
    got = FL.key_by(fixtures.comments(spark), "user_id")
    assert got.columns[0] == "key" and got.count() == 4
    assert {r.key for r in got.collect()} == {"1", "3", "9"}
    with pytest.raises(ValueError):
        FL.key_by(fixtures.comments(spark), "nope")


def test_top_k_ties_and_distinct_scores(spark):
    users = fixtures.users(spark)
    assert [r.id for r in FL.top_k(users, "reputation", 2, "id").collect()] == [1, 4]
    got = FL.top_k_distinct_scores(users, "reputation", 2, "id", ["display_name"]).collect()
    assert [(r["rank"], r.id, r.reputation) for r in got] == [(1, 1, 6000), (2, 3, 1501)]


def test_valid_rows_threshold_is_strict(spark):
    kept = FL.filter_valid(fixtures.users(spark), ["id", "reputation", "last_access_date"], F.col("reputation") > 1500)
    assert sorted(r.id for r in kept.collect()) == [1, 3, 4]


def test_anonymize_drops_ids_and_cuts_dates(spark):
    out = FL.anonymize(fixtures.comments(spark), ["id", "user_id"], ["creation_date"])
    assert "id" not in out.columns and "user_id" not in out.columns
    assert dict(out.dtypes)["creation_date"] == "date"


def test_rows_with_any_key(spark):
    # Invented words and texts for the test.
    df = spark.createDataFrame([(1, "a Chain b"), (2, "chain"), (3, "x\tChain"), (3, "x\tChain"), (4, ""), (5, None)], "id long, text string")
    keys = spark.createDataFrame([("Chain",), ("Chain",), (None,)], "word string")
    tokens = F.regexp_extract_all(F.col("text"), F.lit(r"[^ \t\n\x0B\f\r]+"), 0)
    assert sorted(r.id for r in FL.rows_with_any_key(df, tokens, keys, "word").collect()) == [1, 3, 3]
    assert FL.rows_with_any_key(df, tokens, keys.limit(0), "word").count() == 0
    with pytest.raises(ValueError, match="too many"):
        FL.rows_with_any_key(df, tokens, keys, "word", max_keys=0)


def test_strict_number_and_time_parsing(spark):
    from tableworks.functions.text import parse_dump_timestamp, parse_int, parse_long, strip_one_trailing_cr

    df = spark.createDataFrame([("12",), ("12\n",), (" 12",), ("+1",), ("-7",), ("99999999999",), ("a\r\r",)], "v string")
    got = df.select(parse_long("v").alias("l"), parse_int("v").alias("i"), strip_one_trailing_cr("v").alias("s")).collect()
    assert [r.l for r in got] == [12, None, None, None, -7, 99999999999, None]
    assert [r.i for r in got] == [12, None, None, None, -7, None, None]
    assert got[-1].s == "a\r"
    ts = spark.createDataFrame([("2012-05-01T09:00:00.999",), ("2012-13-45T09:00:00.000",), ("2012-05-01T09:00:00.999\n",)], "v string")
    assert [r.t is not None for r in ts.select(parse_dump_timestamp("v").alias("t")).collect()] == [True, False, False]
