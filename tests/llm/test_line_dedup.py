import random
from collections import Counter

from pyspark.sql.functions import lit

from tallyhouse.llm.html_text import extract_host, extract_visible_text
from tallyhouse.llm.line_dedup import remove_boilerplate
from tests.comparing import assert_rows
from tests.llm.corpus import table

PAGE_LAYOUT = {"page_id": "bigint", "host": "string", "text": "string"}


def test_matches_brute_force(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            rng.choice("aaabcd"),
            [f"line {int(rng.paretovariate(0.7))}" for _ in range(8)],
        )
        for n in range(300)
    ]
    pages_per_host = Counter(host for _, host, _ in rows)
    pages_per_line = Counter(
        (host, line) for _, host, lines in rows for line in set(lines)
    )
    expected = []
    for n, host, lines in rows:
        retained_lines = [
            x
            for x in lines
            if pages_per_line[host, x] < 3
            or pages_per_line[host, x] / pages_per_host[host] <= 0.1
        ]
        expected.append(
            (n, host, 8, 8 - len(retained_lines), "\n".join(retained_lines))
        )
    pages_df = table(
        spark, [(n, host, "\n".join(lines)) for n, host, lines in rows], PAGE_LAYOUT
    )
    assert_rows(remove_boilerplate(pages_df), expected)


def test_removes_only_lines_exceeding_max_share_per_host(spark):
    texts = ["menu\nhalf\nhalf", " menu\r\n\nhalf", "menu\n\nthird\nmenu", "\nfourth"]
    rows = [(n, "a", text) for n, text in enumerate(texts)] + [(4, "b", "menu")]
    result_df = remove_boilerplate(
        table(spark, rows, PAGE_LAYOUT), max_share=0.5, min_pages=2
    )
    assert_rows(
        result_df.select("page_id", "kept_text"),
        enumerate(["half\nhalf", "\nhalf", "\nthird", "\nfourth", "menu"]),
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {n}" for n in range(30_000))
    rows = [
        (1, "a", None),
        (2, "a", ""),
        (None, "a", "x\ny"),
        (3, "a", "z\nx"),
        (3, "a", "z\nx"),
    ]
    rows += [(4, None, "x")] * 3 + [
        (n, "b", f"{long_text}\nend {n}") for n in (5, 6, 7)
    ]
    assert_rows(
        remove_boilerplate(table(spark, rows, PAGE_LAYOUT)),
        [
            (1, "a", 0, 0, ""),
            (2, "a", 0, 0, ""),
            (None, "a", 2, 1, "y"),
            *[(3, "a", 2, 1, "z")] * 2,
        ]
        + [(4, None, 1, 0, "x")] * 3
        + [(n, "b", 30_001, 30_000, f"end {n}") for n in (5, 6, 7)],
    )


def test_handles_empty_input(spark):
    assert remove_boilerplate(table(spark, [], PAGE_LAYOUT)).isEmpty()


def test_extracts_host_and_visible_text(spark):
    # The username and password are dummy credentials.
    urls = [
        "HTTP://me:pw@Example.com.:80/a@b",
        "//[::1]:8/",
        "https://x.org?q=/",
        "no url",
        None,
    ]
    hosts = (
        spark.range(1)
        .select(*(extract_host(lit(url).cast("string")) for url in urls))
        .first()
    )
    assert list(hosts) == ["example.com", "[::1]", "x.org", None, None]
    html = (
        "<!DOCTYPE html><script>t='</p>'</script><!-- <p>ad --><p> One <B>bold</b> word<br>"
        "1 < 2 &amp;lt; 3</p><article>&copy; <a href='/'>us</a></article><style>never closed"
    )
    text = spark.range(1).select(extract_visible_text(lit(html))).first()[0]
    assert text == "One bold word\n1 < 2 &lt; 3\n© us"
