"""URL parts, rules, and exact membership by the cascade."""

from tessel.llm.urls import build_cascade, filter_urls, mark_listed


def test_parts_and_longest_rule(spark):
    want = {
        "http://Www.Example.COM/en/a?b#c": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        "https://x.example.com/en/": ("x.example.com", "/en/", "example.com/en/", "block"),
        "https://example.com": ("example.com", "", None, "block"),  # its other page is blocked
        "https://example.com/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
        "a://b.com?x/en/": ("b.com", "", None, "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://s.net/es/1": ("s.net", "/es/1", "net/es/", "block"),
        "http://s.net/en/\nx": ("s.net", "/en/\nx", None, "block"),
        "http://t.net/en/": ("t.net", "/en/", None, "allow"),
        "http://É.net://q/fr/": ("É.net:", "//q/fr/", None, "allow"),
        "no scheme/en/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "h", "r") for u in want], "url string, host string, rule string")
    got = {r.row.url: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages.unionByName(pages)).collect()}
    assert got == want
    assert filter_urls(pages.limit(0)).count() == 0


def test_membership_is_exact_for_every_key(spark):
    keys = spark.range(20_000).selectExpr("concat('host', id) as key", "id % 7 = 0 as listed")
    assert len(build_cascade(keys)) > 1
    rows = keys.withColumnRenamed("listed", "truth").unionByName(
        spark.createDataFrame([(None, False)], "key string, truth boolean"))
    for size in (1 << 20, 1000):  # one cascade, and several
        marked = mark_listed(rows, "key", keys, "listed", cascade_keys=size)
        assert marked.count() == 20_001 and marked.where("truth != listed").count() == 0


def test_all_or_no_keys_listed(spark):
    for listed in ("true", "false"):
        keys = spark.range(50).selectExpr("string(id) as key", f"{listed} as listed")
        assert mark_listed(keys.select("key"), "key", keys, "x").where(f"x != {listed}").count() == 0


def test_a_long_list_takes_one_pass_over_the_rows(spark, scratch):
    keys = spark.range(3000).selectExpr("concat('host', id) as key", "id % 3 = 0 as listed")
    keys.selectExpr("key", "key as row", "1 as part", "2 as `a.b`").write.parquet(f"{scratch}/rows")
    marked = mark_listed(spark.read.parquet(f"{scratch}/rows"), "key", keys, "listed", cascade_keys=200)
    assert marked.columns == ["key", "row", "part", "a.b", "listed"] and marked.where("listed").count() == 1000
    assert not [f for f in marked.inputFiles() if f"{scratch}/rows" in f]  # only the written slices
