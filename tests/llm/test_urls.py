import random
from urllib.parse import urlsplit

from marketbars.llm.urls import judge_urls

RULES = {"com/": "allow", "bad.com/en/": "block", "www.bad.com/en/": "allow", "net/": "block"}


def verdicts(spark, urls):
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    return {r["page_id"]: r for r in judge_urls(pages, RULES).collect()}


def test_longest_rule_decides(spark):
    cases = {
        "http://a.com/x?q#f": ("a.com", "/x", "com/", "allow"),
        "http://BAD.com/en/1": ("bad.com", "/en/1", "bad.com/en/", "block"),
        "http://x.www.bad.com/en/#f": ("x.www.bad.com", "/en/", "www.bad.com/en/", "allow"),
        "http://notbad.com/en/": ("notbad.com", "/en/", "com/", "allow"),
        "s://a.net/?http://b.com/": ("a.net", "/", "net/", "block"),
    }
    found = verdicts(spark, cases)
    for i, expected in enumerate(cases.values()):
        assert tuple(found[i])[1:5] == expected


def test_unruled_urls_follow_how_accepted_and_rejected_ones_read(spark):
    rng = random.Random(4)
    word = lambda letters: "".join(rng.choices(letters, k=8))
    good, poor = "aeioulmnr", "xzqkjvw019"
    urls = [f"http://{word(good)}.com/{word(good)}" for _ in range(150)] + [f"http://{word(poor)}.net/{word(poor)}" for _ in range(150)]
    tests = [(good, "allow"), (poor, "block")] * 40
    found = verdicts(spark, urls + [f"http://{word(letters)}.org/{word(letters)}" for letters, _ in tests])
    right = sum(found[300 + i]["verdict"] == verdict for i, (_, verdict) in enumerate(tests))
    assert right >= 76


def test_odd_rows(spark):
    found = verdicts(spark, [None, "", "no scheme", "http://", "http://a.com", "http://a.com", "http://é.org/\n" + "x" * 50_000])
    assert len(found) == 7 and {r["verdict"] for r in found.values()} <= {"allow", "block"}
    assert [(found[i]["host"], found[i]["path"]) for i in range(5)] == [("", "")] * 4 + [("a.com", "")]
    assert found[4]["rule"] is None and urlsplit("http://a.com").path == ""
    assert verdicts(spark, ["http://a.org/"])[0]["verdict"] == "allow"


def test_what_follows_the_path_counts(spark):
    # Made-up addresses: rules tell good from bad ones by host, and their queries differ too.
    good = [(i, f"http://www.good.org/page?id={i}&view=article") for i in range(40)]
    bad = [(i, f"http://www.bad.net/page?id={i}&buy=casino") for i in range(40, 80)]
    asked = [(90, "http://other.edu/page?id=7&view=article"), (91, "http://other.edu/page?id=7&buy=casino")]
    pages = spark.createDataFrame(good + bad + asked, "page_id long, url string")
    found = {r["page_id"]: r for r in judge_urls(pages, {"good.org/": "allow", "bad.net/": "block"}).collect()}
    assert (found[90]["host"], found[90]["path"]) == (found[91]["host"], found[91]["path"])
    assert (found[90]["verdict"], found[91]["verdict"]) == ("allow", "block")
