"""Tests for main-text extraction. All pages and hosts are synthetic."""

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.alignment import common_subsequence
from skyledger.llm.extraction import extract_main_text
from skyledger.llm.html_lines import Role, parse_page
from tests.llm.support import generate_random_text, with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_rows

PAGES_SCHEMA = "page_id long, url string, html string"


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 5), max_size=25)] * 2)
def test_finds_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if not i or not j:
            return 0
        return (
            lcs_length(i - 1, j - 1) + 1
            if left[i - 1] == right[j - 1]
            else max(lcs_length(i - 1, j), lcs_length(i, j - 1))
        )

    indices = sorted(common_subsequence(left, right))
    right_iter = iter(right)
    assert len(indices) == lcs_length(len(left), len(right)) and all(
        left[index] in right_iter for index in indices
    )


@pytest.mark.parametrize(
    "html, lines",
    [
        ("<p>a &amp;\n <b>b</b>c&#33;&nbsp; <p>d<br>e", ["a & bc!", "d", "e"]),
        (
            '<title>t</title><script>var p="</p>"</script><style>p{}</style><!-- <p>c -->text',
            ["text"],
        ),
        (
            '<p title="a>b">x</i></p><p hidden>y</p><p style="display: none">z<p>w',
            ["x", "w"],
        ),
        (
            "<header>site</header><article><header><h1>h</h1></header><p>p<footer>f</footer></article>out",
            ["h", "p"],
        ),
        (
            '<div class="cookie-bar">c</div><div class="lead">l</div><div id="userComments"><article>r</article>',
            ["l"],
        ),
        (
            "<form><h1>h</h1><p>the whole page</p><form>search</form></form>",
            ["h", "the whole page"],
        ),
        (
            '<ul><li><a href="/">Home</a><li>an item with <a href="/">a link</a></ul>',
            ["an item with a link"],
        ),
        ("<![broken]><div>" * 3000 + "deep", ["deep"]),
    ],
    ids=[
        "spacing",
        "unseen",
        "hidden",
        "landmarks",
        "class names",
        "page-wide form",
        "menus",
        "nesting",
    ],
)
def test_parse_page_splits_lines_and_flags_boilerplate(html, lines):
    _, texts, roles, *_ = parse_page(html)
    assert [text for text, role in zip(texts, roles) if role != Role.FURNITURE] == lines


def make_non_semantic_page(template: str, title: str, *paragraphs: str) -> str:
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    lines = f"{template} top", "Search", *paragraphs, f"{template} bottom"
    return f"<title>{title}</title>" + "".join(f"<div>{line}</div>" for line in lines)


def test_diffing_removes_template_per_host_and_section(spark):
    rows, expected = [], []
    for n in range(600):
        host = ["big.test", "big.test", "small.test"][n % 3]
        section = ["news", "shop"][n % 2]
        article = (
            generate_random_text(n, 20),
            "A sentence that all articles quote.",
            generate_random_text(-n - 1000, 30),
        )
        rows.append(
            (
                n,
                f"https://{host}/{section}/{n}?from=feed",
                make_non_semantic_page(f"{host} {section}", str(n), *article),
            )
        )
        expected.append((n, "\n".join(article), 4))
    result_df = extract_main_text(create_df(spark, rows, PAGES_SCHEMA))
    assert_same_rows(result_df.select("page_id", "text", "n_shared_lines"), expected)
    assert_same_rows(
        extract_main_text(
            create_df(spark, rows[::-1], PAGES_SCHEMA).repartition(3),
            trust_markup=False,
        ),
        result_df,
    )


def test_preserves_content_shared_by_near_duplicate_pages(spark):
    body = generate_random_text(1, 50)
    other_body = generate_random_text(2, 50)
    pages = [
        ("other", other_body),
        ("story", body, "first ending"),
        ("story", body, "second ending"),
        ("last", generate_random_text(3, 9)),
    ]
    rows = [
        (n, f"http://site.test/{n}", make_non_semantic_page("site", *page))
        for n, page in enumerate(pages)
    ]
    result_df = extract_main_text(create_df(spark, rows, PAGES_SCHEMA)).select(
        "page_id", "text"
    )
    assert_same_rows(
        result_df, [(n, "\n".join(page[1:])) for n, page in enumerate(pages)]
    )


def test_preserves_shared_paragraphs_inside_article_element(spark):
    def make_page(n):
        return f'<article><h1>Title {n}</h1><p>{generate_random_text(n, 9)}</p><p>Licence.</p><div class="x7">Follow us</div>'

    result_df = extract_main_text(
        create_df(
            spark,
            [(n, f"http://site.test/{n}", make_page(n)) for n in range(2)],
            PAGES_SCHEMA,
        )
    )
    assert_same_rows(
        result_df.select("text"),
        [(f"Title {n}\n{generate_random_text(n, 9)}\nLicence.",) for n in range(2)],
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<div><h1>{}</h1><p>{}<p>{}<p>{}</div>",
        '<div class="a"><div class="b"><h1>{}</h1></div><div class="c"><p>{}<p>{}<p>{}</div></div>',
        "<div><section><h1>{}</h1><p>{}</section><section><p>{}<p>{}</section></div>",
        "<table><tr><td><h1>{}</h1>{}<br>{}<br>{}<td>Side column</table>",
    ],
    ids=["flat", "nested", "chapters", "table"],
)
def test_excludes_unmarked_ads_and_comments(spark, layout):
    articles = [
        (
            f"Title {n}",
            generate_random_text(n, 60),
            generate_random_text(-n, 40),
            "Licence.",
        )
        for n in range(1, 4)
    ]
    rows = []
    for n, article in enumerate(articles):
        comments = "".join(
            f"<div><p>{generate_random_text(f'{n} {i}', 30)}</div>" for i in range(4)
        )
        html = make_non_semantic_page(
            "site",
            article[0],
            generate_random_text(f"advert {n}", 9),
            layout.format(*article),
            comments,
        )
        rows.append((n, f"http://site.test/{n}", html))
    assert_same_rows(
        extract_main_text(create_df(spark, rows, PAGES_SCHEMA)).select("text"),
        [("\n".join(lines),) for lines in articles],
    )


def test_handles_edge_case_pages(spark):
    paragraphs = [generate_random_text(n, 5) for n in range(20_000)]
    rows = [
        (1, "http://a.test/1", None, ""),
        (2, "http://a.test/2", "", ""),
        (3, None, "<nav>menu</nav><p>no address", "no address"),
        (None, "not a url", "no id", "no id"),
        *[(5, "http://b.test/", "<p>twice", "twice")] * 2,
        (6, "http://a.test/3", "<p>".join(paragraphs), "\n".join(paragraphs)),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(create_df(spark, rows, f"{PAGES_SCHEMA}, text string"))
    )
    assert_same_rows(
        [row[:3] for row in collect_rows(result_df)],
        [(*row[:2], row[3]) for row in rows],
    )
    assert extract_main_text(create_df(spark, [], PAGES_SCHEMA)).isEmpty()
