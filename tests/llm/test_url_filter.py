"""Tests for URL filter rules and path templates. All hostnames are synthetic."""

from termwise.llm.url_filter import Rule, TreeOptions, classify_urls
from tests.builders import make_df
from tests.llm.corpora import collect_by_id


def run_url_filter(spark, labelled_pages, unlabelled_urls, columns, **kwargs):
    """Classify the URLs and return the selected result columns for each unlabelled URL."""
    pages = [
        (page_id, *page)
        for page_id, page in enumerate(
            [*((url, None) for url in unlabelled_urls), *labelled_pages]
        )
    ]
    result = collect_by_id(
        classify_urls(
            make_df(spark, "page_id bigint, url string, is_bad boolean", pages),
            **kwargs,
        ),
        *columns,
    )
    return {url: result[page_id] for page_id, url in enumerate(unlabelled_urls)}


def test_merges_similar_paths_and_blocks_bad_templates_per_host(spark, as_if_large):
    labelled_pages = [
        *(
            (f"http://a.test/{section}/{chr(97 + n)}-story/{n}.html", False)
            for section in ("news", "blog")
            for n in range(4)
        ),
        *((f"http://a.test/ads/{chr(97 + n)}-offer/{n}.html", True) for n in range(10)),
        *(
            (f"http://b.test/{language}/{n}", n == 0)
            for language in ("en", "fr", "de")
            for n in range(10)
        ),
        *((f"http://few.test/ads/{n}", True) for n in range(2)),
    ]
    expected = {
        "http://a.test/ads/unseen/77.html": ("/ads/*/{n}.html", "block"),
        "http://a.test/shop/unseen/77.html": ("/*/*/{n}.html", "allow"),
        "http://b.test/en/123": ("/*/{n}", "allow"),
        "http://b.test/ads/123": ("/*/{n}", "allow"),
        "http://few.test/ads/9": ("/*/*", "allow"),
        None: ("/*", "allow"),
    }
    assert (
        run_url_filter(spark, labelled_pages, expected, ("template", "verdict"))
        == expected
    )


def test_template_generalises_opaque_ids_and_keeps_remaining_path_in_last_level(spark):
    labelled_pages = [
        (f"http://a.test/{n:04x}0123-4567-89ab-cdef/x/y/z", True) for n in range(8)
    ]
    unseen_url = "http://a.test/ffffffff00000000/x/y/z"
    result = run_url_filter(
        spark,
        labelled_pages,
        [unseen_url],
        ("template", "purity"),
        options=TreeOptions(levels=2),
    )
    assert result == {unseen_url: ("/{id}/x/y/z", 0.9)}


def test_longest_matching_rule_overrides_tree_without_blocking_other_paths(spark):
    rules = [
        Rule("block", "test", "/a"),
        Rule("allow", "x.test", "/a/ok"),
        Rule("block", "test", "/a/ok/1"),
    ]
    labelled_pages = [(f"http://x.test/a/{n}", None) for n in range(20)]
    expected = {
        "http://W.X.test/a/ok/1": ("x.test/a/ok", "allow"),
        "http://notx.test/a/ok": ("test/a", "block"),
        "http://x.test/b/1": (None, "allow"),
    }
    assert (
        run_url_filter(
            spark, labelled_pages, expected, ("rule", "verdict"), rules=rules
        )
        == expected
    )
