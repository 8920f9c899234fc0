"""Test wrapper induction on synthetic sites, and on the corpus against its <article> elements."""

import html
import re
import time
from pathlib import Path
from unittest.mock import Mock

import pytest

from tallyard.llm import queries, wrapper
from tallyard.llm.dom import Page
from tallyard.llm.main_text import extract_main_text
from tallyard.llm.wrapper import BoilerplateKeys, PageTemplate, simple_tree_matching
from tallyard.operators.tables import create_local_dataframe
from tests.llm.support import get_corpus_dir, generate_text, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"


def extract_articles(*pages: str) -> list[str]:
    parsed_pages = list(map(Page, pages))
    return list(map(PageTemplate(parsed_pages).article, parsed_pages))


def story(number: int) -> list[str]:
    return [
        f"Story {number}",
        *(generate_text(100 * number + i, 25) for i in range(1 + number % 4)),
    ]


def make_unmarked_page(number: int) -> str:
    """Build a page whose article has no semantic markup and is shorter than the boilerplate."""
    headline, *paragraphs = story(number)
    notice = "<div><p>We are closed on Monday.</p></div>" if number % 2 else ""
    return (
        f"<div><h1>The Gazette</h1></div>{notice}<div><a href=a>{generate_text(number, 3)}</a></div>"
        f"<div class=k7><div><p>{generate_text(-1, 400)}</p></div>"
        f"<div class=x{number}><h1>{headline}</h1><p>{'<p>'.join(paragraphs)}"
        "<p>Tell your friends.<div>Print this page</div></div>"
        f"<div><div>{generate_text(number + 7, 12)}</div><div>{generate_text(number + 8, 9)}</div></div></div>"
        "<div>All rights reserved</div>"
    )


def test_tree_matching_respects_sibling_order_and_depth():
    def match_score(left_html, right_html):
        return simple_tree_matching(Page(left_html).root, Page(right_html).root)[0]

    assert match_score("<div><p>a</p></div><table>", "<div><p>b</p></div><table>") == 12
    assert (
        match_score("<div><p>a</p></div><table>", "<table></table><div><p>b</p></div>")
        == 9
    )
    assert match_score("<div><p>a</p></div>", "<section><div><p>a") == 3


def test_learns_template_from_other_pages():
    pages = list(map(make_unmarked_page, range(6)))
    assert extract_articles(*pages) == ["\n".join(story(number)) for number in range(6)]
    assert generate_text(-1, 400) in extract_articles(pages[0])[0]


@pytest.mark.parametrize("paragraph", ["<p>{}</p>", "<div>{}</div>", "{}<br><br>"])
@pytest.mark.parametrize("cell", ["div", "td"])
def test_excludes_unmarked_ads_teasers_and_comments(paragraph, cell):
    def make_page(number: int) -> str:
        headline, first, *others = story(number)
        comment = f"<div class=q><div>user{number}</div><p>{generate_text(-number, 12)}</p></div>"
        return (
            f"<{cell}><p>{generate_text(number + 50, 14)}</{cell}><{cell}><h1>{headline}</h1>"
            f"{paragraph.format(first)}<div class=z>Buy product {number % 3}</div>"
            f"{''.join(map(paragraph.format, others))}"
            f"<div class=w>{comment * (number % 3)}</div></{cell}>"
        )

    assert extract_articles(*map(make_page, range(12))) == [
        "\n".join(story(number)) for number in range(12)
    ]


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<p>a &amp;\n\t<b>b</b>c&#233;&nbsp;&lt;p&gt; <p> d<br>e",
            "a & bcé <p>\nd\ne",
        ),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>c --><p title="a>b">1 < 2',
            "1 < 2",
        ),
        (
            "<p>kept<span class=ad>buy</span><i hidden>no</i><![if x]><p>cut <a href='",
            "kept\ncut",
        ),
        ("<nav>menu</nav><article></article><footer>legal</footer>", ""),
        (
            "<article><header><h1>T</h1>by me</header><p>x<form>y</form><aside>z</aside>",
            "T\nx",
        ),
        (
            "<article><p>x<ul><li>a<li>b</ul><p>x<div id=comments><p>a long reply",
            "x\na\nb\nx",
        ),
        (
            "<form><div class=with-sidebar><h1>T</h1><p>the text<div class=sidebar>s",
            "T\nthe text",
        ),
        (
            "<div><section><p>first part</section><section><p>second</section>",
            "first part\nsecond",
        ),
        (f"<p>&#{'9' * 5000};&#{'0' * 5000}65;", "\N{REPLACEMENT CHARACTER}A"),
    ],
    ids=range(9),
)
def test_extracts_text_from_single_page(markup, text):
    assert extract_articles(markup) == [text]


# The malformed HTML below is synthetic test data.
@pytest.mark.parametrize(
    "markup, title, texts",
    [
        ("a<SCRIPT x='>'>1 < 2 </scripts><p>b</Script >c", "", ["ac"]),
        (
            "<title> </title><TITLE>a  <b>&amp;</title><title>later</title>x",
            "a <b>&",
            ["x"],
        ),
        ("<style-guide>a</style-guide><p>b<textarea>never <p>closed", "", ["a", "b"]),
        (
            "<p> a b <p>a  b<p>a\u2003b<p>a\u200bb",
            "",
            ["a b", "a b", "a b", "a\u200bb"],
        ),
    ],
    ids=["script", "title", "unclosed", "spaces"],
)
def test_parses_raw_text_elements_and_normalises_whitespace(markup, title, texts):
    page = Page(markup)
    assert (page.title, [block.text for block in page.blocks]) == (title, texts)


def test_story_skips_tree_matching_when_article_tag_is_present(monkeypatch):
    matching_spy = Mock(wraps=simple_tree_matching)
    monkeypatch.setattr(wrapper, "simple_tree_matching", matching_spy)
    page = Page("<div>offer</div><article><h1>T</h1><p>the text</article>")
    template = PageTemplate([page], BoilerplateKeys(set(), set()))
    assert [block.text for block in template.story(page)] == ["T", "the text"]
    assert not matching_spy.called
    assert template.article(page) == "T\nthe text"
    assert matching_spy.called


def test_hashes_text_once_and_skips_navigation(monkeypatch):
    hash_spy = Mock(wraps=wrapper.xxh3_64_intdigest)
    monkeypatch.setattr(wrapper, "xxh3_64_intdigest", hash_spy)
    page = Page("<nav><ul><li><a>entry</a></ul></nav><div class=k><p>the text")
    assert len(wrapper.slot_texts(page)) == 2
    hashed_values = [call.args[0] for call in hash_spy.call_args_list]
    assert hashed_values.count(b"the text") == 1
    assert b"nav" not in hashed_values


def test_duplicate_and_near_duplicate_pages_keep_article_text():
    lines = story(3)
    pages = [
        f"<title>{lines[0]}</title><div>offer {i}</div>"
        f"<article><h1>{lines[0]}</h1><p>{'<p>'.join(lines[1:])}{suffix}"
        for i, suffix in enumerate(["", "", " one", " two"])
    ]
    assert extract_articles(*pages[:2]) == ["\n".join(lines)] * 2
    assert extract_articles(*pages) == [
        "\n".join(lines) + suffix for suffix in ["", "", " one", " two"]
    ]


def test_deep_wide_and_malformed_pages_lose_no_text():
    start_time = time.process_time()
    for fragment in ("<div>w", "<div>w</div>", "<p><b>w</i>", "<li><ul>w"):
        page = "<article>" + fragment * 10_000
        assert extract_articles(page, page) == ["\n".join("w" * 10_000)] * 2
    assert extract_articles("<a " * 100_000, "<!--" * 100_000) == ["", ""]
    assert time.process_time() - start_time < 60


@pytest.mark.parametrize(
    "before",
    [
        "<div></div>" * 50,
        f"<nav>{'<div><a href=a>entry</a></div>' * 2000}</nav>",
        "<div>" * 2000,
    ],
    ids=["siblings", "menu", "depth"],
)
@pytest.mark.parametrize(
    "markup",
    [
        "<article><header><h1>T</h1>by me</header><p>the text<p><a href=a>a link</a>",
        "<form><div class=with-sidebar><h1>T</h1><p>the text<p><a>a link</a><div class=sidebar>s",
    ],
    ids=["article", "form"],
)
def test_extraction_is_independent_of_preceding_markup(before, markup):
    assert (
        extract_articles(before + markup)
        == extract_articles(markup)
        == ["T\nthe text\na link"]
    )


def test_learns_template_despite_variable_length_menus():
    pages = [
        "<div class=e><a>entry</a></div>" * (2000 + n) + make_unmarked_page(n)
        for n in range(6)
    ]
    assert extract_articles(*pages) == ["\n".join(story(number)) for number in range(6)]


def test_handles_edge_cases_and_host_split_across_cohorts(spark):
    rows = [
        (n, f"https://Gazette.example:80/{n}", make_unmarked_page(n)) for n in range(90)
    ]
    expected = [(n, url, "\n".join(story(n))) for n, url, _ in rows]
    rows += [
        rows[0],
        (None, None, "<p>same"),
        (91, "no url", "<p>same"),
        (92, "//b.example", None),
    ]
    expected += [
        expected[0],
        (None, None, "same"),
        (91, "no url", "same"),
        (92, "//b.example", ""),
    ]
    actual = extract_main_text(
        with_conflicting_columns(create_local_dataframe(spark, rows, SCHEMA))
    ).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_near_duplicates_are_counted_once_per_host(spark):
    rows, expected = [], []

    def add_page(
        host: str, container_tag: str, lines: list[str], extra_html: str = ""
    ) -> None:
        markup = (
            f"<div><p>{generate_text(-1, 400)}</div><{container_tag}><h1>{lines[0]}</h1><p>{'<p>'.join(lines[1:])}"
            f"{extra_html}<div class=k>Print this page</div></{container_tag}>"
        )
        rows.append(
            (len(rows), f"//{host}.{container_tag}.example/{len(rows)}", markup)
        )
        expected.append("\n".join([*lines, *re.findall(">([^<]+)", extra_html)]))

    extra_html = (
        "<h2>Steps</h2><ul><li>mix<li>bake</ul><blockquote>Good</blockquote><td>12</td>"
    )
    for container_tag in ("article", "main"):
        for host, n_duplicates, n_unique in (
            ("small", 2, 5),
            ("third", 30, 60),
            ("most", 300, 60),
        ):
            for i in range(n_duplicates):
                add_page(
                    host,
                    container_tag,
                    [
                        "Bread",
                        f"{generate_text(-2, 40)} edit{i}",
                        generate_text(-3, 20),
                    ],
                    extra_html,
                )
            for number in range(n_unique):
                add_page(host, container_tag, story(number))
    actual = extract_main_text(create_local_dataframe(spark, rows, SCHEMA)).collect()
    assert [row.text for row in sorted(actual)] == expected


def test_template_is_independent_of_cohort_size(spark):
    rows = [(n, f"//gazette.example/{n}", make_unmarked_page(n)) for n in range(12)]
    actual = extract_main_text(
        create_local_dataframe(spark, rows, SCHEMA), cohort_pages=1
    ).collect()
    assert [row.text for row in sorted(actual)] == [
        "\n".join(story(n)) for n in range(12)
    ]


def test_empty_input(spark):
    assert extract_main_text(create_local_dataframe(spark, [], SCHEMA)).collect() == []


def test_corpus_query_matches_article_elements(spark):
    expected = set()
    for page_id, url, markup in queries.read_corpus_table(
        spark, get_corpus_dir(), "pages"
    ).collect():
        blocks = re.split(
            "</?(?:p|h1|br?)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.add((page_id, url, text, len(text)))
    assert (
        set(map(tuple, queries.page_main_texts(spark, get_corpus_dir()).collect()))
        == expected
    )


def test_count_shuffle_files_are_cleaned_up_before_page_shuffle(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = list(map(Path, disk_manager.localDirsString()))

    def get_shuffle_ids() -> set[str]:
        files = (
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        )
        return {file.name.split("_")[1] for file in files}

    pages = [
        (n, f"https://gazette.example/{n}", make_unmarked_page(n)) for n in range(12)
    ]
    initial_shuffle_ids = get_shuffle_ids()
    texts_df = extract_main_text(create_local_dataframe(spark, pages, SCHEMA))
    # Only the two small shuffles that compute host sizes may remain on disk.
    assert len(get_shuffle_ids() - initial_shuffle_ids) <= 2
    assert texts_df.count() == len(pages)
