import datetime as dt

from martflow.llm.url_lists import listed_captures


def day(n):
    return dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)


def judged(spark, captures, changes):
    pages = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp")
    entries = spark.createDataFrame(changes, "list string, entry string, listed boolean, changed_at timestamp")
    return {r.page_id: r.lists for r in listed_captures(pages, entries).collect()}


def test_entries_hold_from_addition_to_removal(spark):
    changes = [("ads", "example.com", True, day(10)), ("ads", "example.com", True, day(12)), ("ads", "example.com", False, day(90)),
               ("ads", "example.com", True, day(200)), ("spam", "EXAMPLE.com", True, day(50))]
    urls = [(n, "http://www.example.com/a?b", day(n)) for n in (9, 10, 60, 89, 90, 199, 200, 400)]
    assert judged(spark, urls, changes) == {9: [], 10: ["ads"], 60: ["ads", "spam"], 89: ["ads", "spam"], 90: ["spam"], 199: ["spam"],
                                            200: ["ads", "spam"], 400: ["ads", "spam"]}


def test_domains_and_folders(spark):
    changes = [("a", "example.com", True, day(0)), ("b", "shop.test/ads/", True, day(0)), ("b", "shop.test/ads/", False, day(0)),
               ("c", "shop.test/ads/", True, day(0))]
    urls = ["https://Sub.Example.com:8080/x", "http://notexample.com/", "http://user@example.com", "http://shop.test/ads/1.html",
            "http://shop.test/ads", "http://shop.test/news/ads/", "no url", "", None]
    found = judged(spark, [(k, url, day(1)) for k, url in enumerate(urls)], changes)
    assert found == {0: ["a"], 1: [], 2: ["a"], 3: ["c"], 4: [], 5: [], 6: [], 7: [], 8: []}


def test_folders_keep_their_case(spark):
    changes = [("a", "Shop.Test/Ads/", True, day(0))]
    urls = ["http://SHOP.test/Ads/1", "http://shop.test/ads/1"]
    assert judged(spark, [(k, url, day(1)) for k, url in enumerate(urls)], changes) == {0: ["a"], 1: []}


def test_nulls_and_empty_tables(spark):
    change = ("a", "example.com", True, day(0))
    url = "http://example.com/"
    assert judged(spark, [(1, url, None), (None, url, day(1)), (2, url, day(1)), (2, url, day(1))], [change, (None, None, None, None)]) == {
        1: [], None: ["a"], 2: ["a"]}
    assert judged(spark, [], [change]) == {} and judged(spark, [(1, url, day(1))], []) == {1: []}
