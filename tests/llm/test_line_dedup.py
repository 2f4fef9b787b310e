import re

import pytest

from botsieve.llm import queries
from botsieve.llm.line_dedup import drop_site_boilerplate, extract_host, html_to_lines
from tests.support import make_df, get_physical_plan, rows

PAGE_SCHEMA = "page_id bigint, url string, text string"


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_drops_boilerplate_by_per_host_page_frequency(
    spark, configure, broadcast_limit
):
    configure("spark.botsieve.broadcastLimitBytes", broadcast_limit)
    long_text = "\n".join(map(str, range(20_000)))
    data = [
        (1, "http://a.test/1", "Menu\nhalf\nown\nown\nown"),
        (2, "https://user@A.test:8080/2", " Menu\r\n\n \nhalf"),
        (3, "//a.test?3", f"{long_text}\nMenu\nmenu\nMenu"),
        (4, "http://a.test/4", None),
        (5, "http://b.test/", "Menu"),
        *[(6, "http://c.test/", "repeated row")] * 2,
        (7, "no url", "Menu"),
        (None, None, "Menu"),
    ]
    pages_df = make_df(
        spark, f"{PAGE_SCHEMA}, lines int, host int", [(*row, 7, 7) for row in data]
    )
    cleaned_df = drop_site_boilerplate(pages_df, max_share=0.5, min_pages=2)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(cleaned_df))
    assert rows(
        cleaned_df, "page_id", "lines", "host", "n_lines", "n_dropped", "text"
    ) == [
        (1, 7, "a.test", 5, 1, "half\nown\nown\nown"),
        (2, 7, "a.test", 2, 1, "half"),
        (3, 7, "a.test", 20_003, 2, f"{long_text}\nmenu"),
        (4, 7, "a.test", 0, 0, ""),
        (5, 7, "b.test", 1, 0, "Menu"),
        *[(6, 7, "c.test", 1, 1, "")] * 2,
        (7, 7, None, 1, 0, "Menu"),
        (None, 7, None, 1, 0, "Menu"),
    ]


def test_extracts_host_from_url(spark):
    expected = {
        "HTTP://Www.X.test/a@b": "www.x.test",
        "ftp://[::1]:21/": "[::1]",
        "/path": None,
    }
    urls_df = make_df(spark, "url string", [(url,) for url in expected])
    assert dict(urls_df.select("url", extract_host("url")).collect()) == expected


def test_html_to_lines_splits_on_block_elements_and_strips_hidden_content(spark):
    html = '<SCRIPT>x="</p>"</script><p class=a>One <b>bold</b> 1 < 2<br><!-- <p> -->Two<style>p{'
    page_df = make_df(spark, "html string", [(html,)])
    assert rows(page_df.select(html_to_lines("html"))) == [("\nOne bold 1 < 2\nTwo",)]


def test_empty_input_returns_no_rows(spark):
    assert rows(drop_site_boilerplate(make_df(spark, PAGE_SCHEMA, []))) == []


def test_query_matches_reference_sql(spark, sample_data, corpus_sql):
    expected = corpus_sql(queries.SITE_CONTENT_SQL, sample_data)
    assert rows(queries.site_boilerplate(spark, sample_data)) == expected
    assert any(n_dropped for _, _, _, n_dropped, _ in expected)
