from viewtrail.llm.key_filter import may_match, split_by_match


def test_no_match_is_told_apart(spark):
    rows = spark.range(20000).selectExpr("id - 10000 as id", "'x' as name")
    keys = spark.range(-10000, 10000, 7).selectExpr("id", "1 as more")
    apart, rest = split_by_match(rows, keys, "id")
    assert apart.columns == rest.columns == rows.columns
    apart, rest = ([r.id for r in part.collect()] for part in (apart, rest))
    assert sorted(apart + rest) == list(range(-10000, 10000))
    matches = set(range(-10000, 10000, 7))
    assert matches <= set(rest) and len(rest) < len(matches) + 20


def test_without_keys_nothing_matches(spark):
    apart, rest = split_by_match(spark.range(5), spark.range(0), "id")
    assert (apart.count(), rest.count()) == (5, 0)
    assert may_match(spark.range(0), spark.range(5), "id").count() == 0
