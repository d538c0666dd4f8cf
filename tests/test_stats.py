import pytest

from postgraph.operators import stats as St


def _hist(spark, values, lower, upper, bins=20):
    df = spark.createDataFrame([(float(x),) for x in values], "v double")
    return [tuple(r) for r in St.trimmed_histogram(df, "v", lower, upper, bins).collect()]


def test_untrimmed_histogram_edges_and_max_in_last_bin(spark):
    rows = _hist(spark, [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10], 0.0, 1.0, bins=5)
    assert [r[0] for r in rows] == [0, 1, 2, 3, 4]
    assert [r[3] for r in rows] == [2, 2, 2, 2, 3]
    assert rows[0][1] == 0.0 and rows[-1][2] == pytest.approx(10.0)


def _kept(n, lower, upper):
    # Python's round() also rounds half to even, on the same double arithmetic.
    return max(0, round((1 - lower) * n) - round((1 - upper) * n))


def test_trimming_by_rank_half_to_even(spark):
    for n in (10, 30, 41):
        rows = _hist(spark, range(n), 0.05, 0.95)
        assert sum(r[3] for r in rows) == _kept(n, 0.05, 0.95)
    rows = _hist(spark, range(30), 0.05, 0.95)
    top = 30 - 1 - round((1 - 0.95) * 30)
    assert rows[-1][2] == pytest.approx(float(top))


def test_single_value_and_nothing_kept(spark):
    rows = _hist(spark, [4, 4, 4], 0.0, 1.0)
    assert len(rows) == 20 and rows[10][3] == 3
    assert rows[0][1] == pytest.approx(3.5) and rows[-1][2] == pytest.approx(4.5)
    assert _hist(spark, [], 0.0, 1.0) == []


def test_approximate_counts_are_close(spark):
    names = [(f"user{i % 500}", [f"m{i % 37}"], "en") for i in range(3000)]
    df = spark.createDataFrame(names, "user_name string, user_mentions array<string>, language string")
    r = St.approx_user_counts(df).first()
    assert abs(r.authors - 500) <= 25 and abs(r.mentioned - 37) <= 2
    vals = spark.createDataFrame([(i,) for i in range(1, 1001)], "d long")
    got = {r.q: r.value for r in St.approx_percentiles(vals, "d").collect()}
    for q, v in got.items():
        assert abs(v - q * 1000) <= 10
