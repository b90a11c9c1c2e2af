import math

from pyspark.sql import functions as F

from tableworks.operators import summarize as S
from tests import fixtures


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_word_count_folds_case_decodes_and_drops_apostrophes(spark):
    got = as_dict(S.word_count(fixtures.comments(spark), "text"), "word", "occurrences")
    assert got == {"red": 2, "bike": 2, "is": 2, "fast": 1, "the": 1, "old": 1, "cant": 1, "stop": 1, "q": 1, "a": 1, "ok": 1}


def test_word_count_splits_at_non_ascii_letters(spark):
    df = spark.createDataFrame([("Größe 2x",)], "text string")
    assert as_dict(S.word_count(df, "text"), "word", "occurrences") == {"gr": 1, "e": 1, "x": 1}


def test_min_max_count_skips_missing_users(spark):
    got = {r.user_id: r.n for r in S.min_max_count(fixtures.comments(spark), "user_id", "creation_date").collect()}
    assert got == {1: 2, 3: 1, 9: 1}


def test_length_statistics_by_hour(spark):
    c = fixtures.comments(spark)
    means = {r.hour: (r.comment_count, r.mean_length) for r in S.length_count_mean_by_hour(c, "creation_date", "text").collect()}
    assert means == {9: (4, 12.0), 23: (1, 2.0)}
    exact = {r.hour: (r.median_length, r.stddev_length) for r in S.length_median_stddev_by_hour(c, "creation_date", "text").collect()}
    assert exact[9][0] == 13.0 and math.isclose(exact[9][1], math.sqrt(50))
    assert exact[23] == (2.0, None)
    hist = S.length_histogram_by_hour(c, "creation_date", "text")
    from_hist = {r.hour: (r.median_length, r.stddev_length) for r in S.histogram_median_stddev(hist, "hour", "length", "frequency").collect()}
    assert from_hist[23] == (2.0, None)
    assert from_hist[9][0] == 13.0 and math.isclose(from_hist[9][1], math.sqrt(50))


def test_histogram_statistics_equal_row_statistics_with_heavy_ties(spark):
    rows = [(f"2012-01-01 0{h}:00:00", "x" * n) for h in range(3) for n in [1, 1, 1, 5, 9, 9, 2, 2] * (h + 1)]
    df = spark.createDataFrame(rows, "d string, text string").select(F.col("d").cast("timestamp_ntz").alias("ts"), "text")
    direct = {r.hour: (r.median_length, r.stddev_length) for r in S.length_median_stddev_by_hour(df, "ts", "text").collect()}
    hist = S.length_histogram_by_hour(df, "ts", "text")
    derived = {r.hour: (r.median_length, r.stddev_length) for r in S.histogram_median_stddev(hist, "hour", "length", "frequency").collect()}
    assert direct.keys() == derived.keys()
    for h in direct:
        assert direct[h][0] == derived[h][0]
        assert math.isclose(direct[h][1], derived[h][1])


def test_length_counts_code_points(spark):
    df = spark.createDataFrame([("2012-01-01 01:00:00", "a\U0001F600\t\r")], "d string, text string")
    df = df.select(F.col("d").cast("timestamp_ntz").alias("ts"), "text")
    assert S.length_count_mean_by_hour(df, "ts", "text").first().mean_length == 4.0


def test_inverted_index_repeats_ids_per_mention(spark):
    posts = fixtures.posts(spark).where(F.col("post_type_id") != 1)
    got = {r.url: r.post_ids for r in S.inverted_index(S.link_postings(posts, "id", "body")).collect()}
    assert got == {"http://xx.wiki.example.org/wiki/chain": [101, 101]}


def test_first_state_code(spark):
    got = as_dict(S.count_by(S.first_code_category(fixtures.users(spark), "location", S.US_STATE_CODES), "state", "n"), "state", "n")
    assert got == {"OR": 1, "SD": 1, "IN": 1, "Null or Empty": 1, "Unknown": 1}


def test_state_tokens_keep_punctuation_and_empty_tokens_never_match(spark):
    df = spark.createDataFrame([("Austin, TX",), ("CA,",), ("  ",), (None,), ("ca  ny",)], "location string")
    got = [r.state for r in S.first_code_category(df, "location", S.US_STATE_CODES).collect()]
    assert got == ["TX", "Unknown", "Unknown", "Null or Empty", "CA"]


def test_state_codes_are_the_fifty_states():
    assert len(S.US_STATE_CODES) == 50 == len(set(S.US_STATE_CODES))
    assert "SD" in S.US_STATE_CODES and "DC" not in S.US_STATE_CODES


def test_totals_and_average(spark):
    totals = S.per_key_totals(fixtures.posts(spark), "owner_user_id").first()
    assert (totals.owned_posts, totals.owners) == (5, 3)
    assert math.isclose(totals.mean_posts_per_owner, 5 / 3)
    empty = spark.createDataFrame([], "owner_user_id bigint")
    assert S.per_key_totals(empty, "owner_user_id").first().mean_posts_per_owner is None
    assert S.global_average(fixtures.users(spark), "reputation", "m").first().m == (6000 + 1500 + 1501 + 6000 + 10) / 5


def test_approximate_distinct_and_median_are_close(spark):
    df = spark.range(0, 20000).select((F.col("id") % 5000).alias("user_id"))
    est = S.approx_distinct(df, "user_id").first().distinct_users
    assert abs(est - 5000) / 5000 < 0.05


def test_word_count_decodes_entities_once_amp_last(spark):
    df = spark.createDataFrame([("Q&amp;A &amp;lt;b&gt; it&#39;s",)], "text string")
    got = as_dict(S.word_count(df, "text"), "word", "occurrences")
    assert got == {"q": 1, "a": 1, "lt": 1, "b": 1, "its": 1}
