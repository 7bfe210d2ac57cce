"""Tests for boilerplate removal and HTML text extraction. All pages and URLs are synthetic."""

from collections import Counter

from pyspark.sql.functions import col

from litdex.llm.boilerplate import drop_boilerplate, extract_host
from litdex.llm.web_text import add_visible_text
from tests.llm.corpus import EDGE_CASE_TEXTS, make_rng, add_conflicting_columns
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id bigint, url string, text string"


def compute_expected_cleaned_pages(rows, max_ratio, min_pages):
    def trim_line(line):
        return line.strip(" \t\v\f\r")

    pages = [
        (page_id, url and url.split("/")[2].lower(), (text or "").split("\n"))
        for page_id, url, text in rows
    ]
    pages_per_host = Counter(host for _, host, _ in pages)
    pages_per_line = Counter(
        (host, line)
        for _, host, lines in pages
        if host
        for line in set(map(trim_line, lines))
        if line
    )
    boilerplate = {
        key
        for key, n in pages_per_line.items()
        if n >= min_pages and n / pages_per_host[key[0]] > max_ratio
    }
    for page_id, host, lines in pages:
        content_lines = [
            line for line in lines if (host, trim_line(line)) not in boilerplate
        ]
        yield page_id, host, "\n".join(content_lines), sum(
            map(bool, map(trim_line, lines))
        ), len(lines) - len(content_lines)


def test_detects_boilerplate_per_host(spark, either_plan):
    rng = make_rng()
    lines = ["Home", " Home\r", "home", "© Site", "", "rare", "rarer"]
    weights = [9, 3, 2, 6, 3, 1.5, 0.5]
    hosts = (
        ["big.example"] * 20
        + ["BIG.example"] * 20
        + ["mid.example"] * 10
        + ["tiny.example"] * 2
        + [None] * 5
    )
    texts = ["\n".join(rng.choices(lines, weights, k=rng.randint(1, 8))) for _ in hosts]
    rows = [
        (page_id, host and f"https://{host}/{page_id}", texts[page_id])
        for page_id, host in enumerate(hosts)
    ]
    rows += [(None, "http://mid.example/", text) for text in EDGE_CASE_TEXTS]
    rows += [(99, "http://long.example/", "\n".join(map(str, range(40_000))))] * 3
    pages_df = add_conflicting_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA),
        "host",
        "content",
        "boilerplate",
        "others",
    )
    result_df = drop_boilerplate(pages_df, max_ratio=0.3, min_pages=3)
    assert_same_rows(
        result_df.select("page_id", "host", "text", "n_lines", "n_dropped"),
        compute_expected_cleaned_pages(rows, 0.3, 3),
    )
    assert result_df.select(
        "content", "boilerplate", "others"
    ).distinct().collect() == [("mine",) * 3]


def test_keeps_line_exactly_at_max_ratio(spark):
    rows = [
        (
            page_id,
            "//site.example",
            "at\nabove" if page_id < 3 else "above" * (page_id == 3),
        )
        for page_id in range(10)
    ]
    assert (
        drop_boilerplate(spark.createDataFrame(rows, PAGES_SCHEMA))
        .where("page_id = 0")
        .first()
        .text
        == "at"
    )


def test_extracts_host_from_url(spark):
    expected_hosts = {
        " HTTPS://user:pw@WWW.Site.example.:8080/a@b?c": "www.site.example",
        "//site.example?x=//y": "site.example",
        "http://[::1]:80/": "[::1]",
        "http:///path": None,
        "not a url": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_hosts], "url string")
    assert (
        dict(urls_df.select("url", extract_host(col("url"))).collect())
        == expected_hosts
    )


def test_extracts_visible_text_from_html(spark):
    expected_texts = {
        '<!DOCTYPE><title>T</title><SCRIPT>a="</p>"</SCRIPT><P class=x>a <b>b</b>\n c<br/>1 < 2': "T\na b c\n1 < 2",
        "<li>&copy; &lt;p&gt;<!-- <p>no --></li><pre>x</pre><style>never closed<p>y": "© <p>\nx",
        "<a " * 100_000 + "<!--" * 100_000: "<a " * 99_999 + "<a",
        None: "",
    }
    pages_df = add_conflicting_columns(
        spark.createDataFrame([(html,) for html in expected_texts], "html string"),
        "text",
    )
    assert (
        dict(add_visible_text(pages_df).select("html", "text").collect())
        == expected_texts
    )


def test_handles_empty_input(spark):
    assert drop_boilerplate(spark.createDataFrame([], PAGES_SCHEMA)).count() == 0
