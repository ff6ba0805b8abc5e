"""Headline jobs: DuckDB statements, a brute-force scorer and file round trips."""

from __future__ import annotations

import collections
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.brute_sentiment import score as brute_score
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tickwise.operators import news as nw
from tickwise.plans import headlines, load_sql
from tickwise.operators.sentiment import score_headlines
from tickwise.sources.daily_file import scan_daily_sentiment, write_daily_sentiment
from tickwise.sources.tables import read_lexicon, read_modifiers, read_news

SQL_JOBS = {
    "drop_blank_titles": 0,
    "title_quality_profile": 0,
    "parse_article_time": 0,
    "article_day": 0,
    "sort_newest_first": 1,
    "latest_headlines": 0,
    "preview_headlines": 1,
}


def _dicts(spark, folder):
    lex = {r.token: r.valence for r in read_lexicon(spark, folder).collect()}
    mods = {r.token: r.kind for r in read_modifiers(spark, folder).collect()}
    return lex, mods


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_scores_match_brute_force(spark, which):
    from tests.conftest import data_root

    sf_dir = os.path.join(data_root(), which)
    lex, mods = _dicts(spark, sf_dir)
    # Article ids may repeat with different titles, so keep each row's own title.
    clean = nw.drop_blank_titles(read_news(spark, sf_dir).select("article_id", "date_raw", "title"))
    got = score_headlines(clean, read_lexicon(spark, sf_dir), read_modifiers(spark, sf_dir))
    assert got.count() == headlines.score_headlines(spark, sf_dir).count()
    rows = got.collect()
    assert rows
    for r in rows:
        assert abs(r.score - brute_score(r.title, lex, mods)) < 1e-12, r.title
        assert -1.0 <= r.score <= 1.0


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_daily_mean_matches_brute_force(spark, which):
    from tests.conftest import data_root

    sf_dir = os.path.join(data_root(), which)
    lex, mods = _dicts(spark, sf_dir)
    timed = nw.with_article_day(nw.with_article_time(nw.drop_blank_titles(read_news(spark, sf_dir))))
    sums = collections.defaultdict(lambda: [0.0, 0])
    for r in timed.select("date", "title").collect():
        if r.date is not None:
            sums[r.date][0] += brute_score(r.title, lex, mods)
            sums[r.date][1] += 1
    want = [(d, s / n) for d, (s, n) in sums.items()]
    got = spark_rows(headlines.daily_sentiment(spark, sf_dir), ["date", "sentiment_score_mean_day"])
    assert_same_rows(got, want, 1, rel=1e-12, abs_=1e-12)


def test_pipeline_without_binding_cap_equals_daily_mean(spark, sf_dir):
    a = spark_rows(headlines.news_to_daily_sentiment(spark, sf_dir), ["date", "sentiment_score_mean_day"])
    b = spark_rows(headlines.daily_sentiment(spark, sf_dir), ["date", "sentiment_score_mean_day"])
    assert_same_rows(a, b, 1, rel=0, abs_=0)


@pytest.mark.parametrize("n", [1, 7, 500, 5000])
def test_latest_n_matches_full_order(spark, duck, sf_dir, n):
    clean = nw.with_article_time(nw.drop_blank_titles(read_news(spark, sf_dir).select(
        "article_id", "date_raw", "title")))
    got = spark_rows(nw.latest_n(clean, n), ["article_id", "ts", "title"])
    sql = load_sql("latest_headlines").replace("15000000", str(n))
    assert_same_rows(got, duck_rows(duck, sql, ["article_id", "ts", "title"]))


def test_latest_n_large_boundary_uses_distributed_ranking(spark, duck, sf_dir, monkeypatch):
    monkeypatch.setattr(nw, "TOP_K_LIMIT", 0)
    clean = nw.with_article_time(nw.drop_blank_titles(read_news(spark, sf_dir).select(
        "article_id", "date_raw", "title")))
    got = spark_rows(nw.latest_n(clean, 4321), ["article_id", "ts", "title"])
    sql = load_sql("latest_headlines").replace("15000000", "4321")
    assert_same_rows(got, duck_rows(duck, sql, ["article_id", "ts", "title"]))


@pytest.mark.parametrize("sep", [",", ";"])
def test_daily_file_round_trip(spark, sep):
    rows = [("2020-01-01", 0.00012345), ("2020-01-02", -1e-7), ("2020-01-03", 0.1 + 0.2),
            ("2020-01-04", 0.0), ("2020-01-05", -0.5), ("2020-01-06", 1.0 / 3.0)]
    df = spark.createDataFrame(rows, "d string, s double").select(
        F.to_date("d").alias("date"), F.col("s").alias("sentiment_score_mean_day"))
    path = os.path.join(tempfile.mkdtemp(prefix="daily-"), "out")
    write_daily_sentiment(df, path, sep)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert f"date{sep}sentiment_score_mean_day" in text
    assert "E-" not in text
    back = scan_daily_sentiment(spark, path, sep)
    assert sorted(back.collect()) == sorted(df.collect())


@pytest.mark.parametrize("body", [
    "date,sentiment_score_mean_day\n2020-01-01\n",
    "date,sentiment_score_mean_day\n2020-01-01,0.5,1\n",
    "date,sentiment_score_mean_day\n2020-02-30,0.5\n",
    "date,sentiment_score_mean_day\n2020-01-01,abc\n",
    "date,sentiment_score_mean_day\n,0.5\n",
])
def test_daily_file_reader_fails_on_malformed_line(spark, body):
    folder = tempfile.mkdtemp(prefix="daily-bad-")
    with open(os.path.join(folder, "part.csv"), "w") as fh:
        fh.write(body)
    with pytest.raises(Exception):
        scan_daily_sentiment(spark, folder, ",").collect()


def test_global_positions_are_a_permutation(spark, sf_dir):
    clean = nw.with_article_time(nw.drop_blank_titles(read_news(spark, sf_dir)))
    ranked = nw.global_positions(clean.select("article_id", "ts", "title"), partitions=5)
    pos = sorted(r.position for r in ranked.select("position").collect())
    assert pos == list(range(1, len(pos) + 1))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_scores_with_a_joined_lexicon_match_brute_force(spark, which):
    from tests.conftest import data_root
    from tickwise.operators.sentiment import score_headlines
    from tickwise.sources.tables import read_lexicon, read_modifiers

    sf_dir = os.path.join(data_root(), which)
    lex, mods = _dicts(spark, sf_dir)
    titles = nw.drop_blank_titles(read_news(spark, sf_dir)).select("article_id", "title").repartition(5)
    scored = score_headlines(titles, read_lexicon(spark, sf_dir), read_modifiers(spark, sf_dir), max_inline=10)
    rows = scored.collect()
    assert len(rows) == titles.count()
    assert all(abs(r.score - brute_score(r.title, lex, mods)) < 1e-9 for r in rows)


def test_positions_do_not_need_exchange_reuse(spark, sf_dir):
    clean = nw.with_article_time(nw.drop_blank_titles(read_news(spark, sf_dir)))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = nw.global_positions(clean, partitions=5).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    ranked.sort(key=lambda r: r.position)
    assert [r.position for r in ranked] == list(range(1, len(ranked) + 1))
    keys = [(r.ts is None, -r.ts.timestamp() if r.ts else 0, r.article_id) for r in ranked]
    assert keys == sorted(keys)


def test_daily_mean_is_the_same_for_any_partitioning(spark, sf_dir):
    from tickwise.operators.sentiment import daily_sentiment

    rng = random.Random(3)
    rows = [(f"2020-01-{1 + i % 9:02d}", round(rng.uniform(-1, 1), 4)) for i in range(5000)]
    scored = spark.createDataFrame(rows, "date string, score double")
    first, second = (dict(daily_sentiment(scored.repartition(n)).collect()) for n in (4, 13))
    assert first == second


def test_all_headlines_count_in_the_daily_series(spark, sf_dir, monkeypatch):
    monkeypatch.setattr(nw, "latest_n", lambda *_: pytest.fail("headlines were cut"))
    assert headlines.news_to_daily_sentiment(spark, sf_dir).count() > 0


def test_kth_smallest_over_the_whole_range_of_longs(spark):
    rng = random.Random(8)
    values = [-2 ** 63, 2 ** 63 - 1, 0, 0, 0] + [rng.randrange(-2 ** 63, 2 ** 63) for _ in range(200)] + [7] * 50
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    ordered = sorted(values)
    for k in (1, 2, 100, 120, len(values)):
        want = ordered[k - 1]
        assert nw.kth_smallest(rows, F.col("v"), k) == (want, ordered.index(want))


@pytest.mark.parametrize("k", [1, 40, 77, 120, 150])
def test_newest_of_a_day_with_ties_and_missing_ids(spark, k):
    rng = random.Random(4)
    rows = [(None if rng.random() < 0.2 else rng.randrange(6), 1_600_000_000 + rng.randrange(4), f"title {rng.randrange(5)}")
            for _ in range(150)]
    day = spark.createDataFrame(rows, "article_id long, seconds long, title string").select(
        "article_id", F.timestamp_seconds("seconds").alias("ts"), "title")
    want = sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] or 0, r[2]))[:k]
    got = [(r[0], int(r[1].timestamp()), r[2]) for r in nw.newest_of_day(day, k).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("n", [None, 500])
def test_title_audit_comes_with_the_daily_file(spark, tiny_dir, n):
    news = read_news(spark, tiny_dir)
    path = os.path.join(tempfile.mkdtemp(prefix="daily-"), "out")
    run = headlines.run_news_to_daily_sentiment(
        news, read_lexicon(spark, tiny_dir), read_modifiers(spark, tiny_dir), path, n=n)
    assert run.quality == nw.title_quality_profile(news).first().asDict()
    assert run.quality["total_rows"] == news.count() and run.daily.count() > 0
