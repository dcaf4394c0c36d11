import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from curbcast.llm.boilerplate import drop_boilerplate_lines
from curbcast.llm.markup import host_of, visible_text
from curbcast.session import create_small_df
from tests.llm.corpus import collect_sorted_values


def pages(spark, rows):
    return create_small_df(
        spark,
        [(page_id, *row) for page_id, row in enumerate(rows)],
        "page_id int, host string, text string",
    )


def evaluate_expression(spark, expression, values):
    df = create_small_df(spark, zip(values, strict=True), "value string")
    return [result for (result,) in df.select(expression(col("value"))).collect()]


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_boilerplate_removal_matches_reference_implementation(
    spark, many_partitions, broadcast_bytes
):
    rng = random.Random(0)
    hosts = rng.choices(["hot", "mid", "tiny", None], [40, 10, 1, 3], k=300)
    lines_by_page = [
        [f"line {int(rng.paretovariate(0.6))}" for _ in range(rng.randint(1, 9))]
        for _ in hosts
    ]
    page_counts = Counter(hosts)
    line_counts = Counter(
        (host, line)
        for host, lines in zip(hosts, lines_by_page, strict=True)
        for line in set(lines)
        if host
    )
    expected = [
        "\n".join(
            line
            for line in lines
            if line_counts[host, line] < 3
            or 10 * line_counts[host, line] <= page_counts[host]
        )
        for host, lines in zip(hosts, lines_by_page, strict=True)
    ]
    df = pages(spark, zip(hosts, map("\n".join, lines_by_page), strict=True))
    assert (
        collect_sorted_values(
            drop_boilerplate_lines(df, broadcast_bytes=broadcast_bytes),
            "text",
            "page_id",
        )
        == expected
    )


def test_handles_threshold_ties_blanks_nulls_and_duplicate_lines_within_a_page(spark):
    rows = [
        ("a", "menu\nhalf\n\nown\nown\nown"),
        ("a", " menu\r\nhalf\n"),
        ("a", "menu\n\nmenu"),
        ("a", None),
        ("b", "menu"),
        *[(None, "menu")] * 3,
    ]
    cleaned_df = drop_boilerplate_lines(
        pages(spark, rows), max_page_share=0.5, min_pages=2
    ).orderBy("page_id")
    assert cleaned_df.select("text", "n_lines", "n_dropped_lines").collect() == [
        ("half\n\nown\nown\nown", 6, 1),
        ("half\n", 3, 1),
        ("", 3, 2),
        (None, 0, 0),
        *[("menu", 1, 0)] * 4,
    ]


def test_extracts_normalized_host_from_url(spark):
    expected_hosts = {
        "HTTPS://WWW.Example.org:8080/a b?x=@y": "example.org",
        "http://user@m.example.org#top": "m.example.org",
        "example.org/path": "example.org",
        "http://[::1]/": "[::1]",
        "/relative": None,
        "": None,
        None: None,
    }
    assert evaluate_expression(spark, host_of, expected_hosts) == list(
        expected_hosts.values()
    )


def test_extracts_visible_text_from_html(spark):
    expected_texts = {
        '<title>t</title><SCRIPT>a="</p>"</script><!-- <p>c --><li><a>Home</a><p> a <b>b</b><br>c': "Home\na b\nc",
        "&copy; &#233;&#x1F600; &amp;lt;": "© é😀 &lt;",
        "&nosuch; R&D &#55296; &#9999999; &": "&nosuch; R&D &#55296; &#9999999; &",
        "1 < 2 <script>never closed": "1 < 2",
        "": "",
        None: None,
    }
    assert evaluate_expression(spark, visible_text, expected_texts) == list(
        expected_texts.values()
    )
