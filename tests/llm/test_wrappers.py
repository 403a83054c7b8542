"""Tests for main-text extraction on synthetic HTML pages."""

import html
import re
from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

from ledgerstar.llm import wrappers
from ledgerstar.llm.dom import Block, Node
from ledgerstar.llm.queries import extract_articles
from ledgerstar.llm.wrappers import Slot, extract_main_text, match_trees
from ledgerstar.session import create_small_dataframe
from tests.llm.corpus import collect_by_key, generate_text, with_conflicting_columns
from tests.support import to_sorted_tuples

PAGE_TEMPLATES = {
    "semantic": """<header><h2>The Daily</h2></header><nav><a href=/>{noise}</a></nav>
        <div class="cookieNotice">{noise}</div><main><article><header><h1>{title}</h1></header>
        {body}<div class="ad-300">{noise}</div><p>Thank you for reading.</p>
        <section id=comments><article><p>{noise}</p></article></section></article></main>
        <aside>{noise}</aside><form><label>{noise}</label></form><footer>{noise}</footer>""",
    "nameless": """{optional}
        <div>Welcome to our site, where we publish all that is fit to print</div>
        <div><a href=/a>{noise}</a> | <a href=/b>More</a></div>
        <div><h1>{title}</h1>{body}<div>Tell your friends about us</div></div>
        <div>All rights reserved</div>""",
    "table": """<form><div class="with-sidebar"><table><tr><td>Shop hours: nine to five
        <td><h1>{title}</h1>{body}<td><ul><li><a href=/x>{noise}</a></ul></table></div></form>""",
}
# Layouts with unlabelled comments and sidebars, or with misleading class names and IDs.
MENU_HTML = "<div class=k1><a href=/>Home</a> <a href=/a>About</a></div>"
PAGE_TEMPLATES |= {
    name: f"{MENU_HTML}{layout}<div class=k9>All rights reserved</div>"
    for name, layout in {
        "unnamed comments": """<div class=w><div class=text><h1>{title}</h1>{body}</div>
            <div class=talk><h3>Responses</h3>{records}</div></div>""",
        "unnamed comments in main": """<main><div class=text><h1>{title}</h1>{body}</div>
            <div class=talk>{records}</div></main>""",
        "replies beside": "<article><h1>{title}</h1>{body}</article><section>{replies}</section>",
        "replies within": """<article><h1>{title}</h1>{body}
            <section><h3>{noise}</h3>{replies}<article><p>{noise}</article></section></article>""",
        "only replies marked": "<div><h1>{title}</h1>{body}</div><section>{replies}</section>",
        "topics as classes": """<article class="post category-social tag-cookies has-comments">
            <h1 id=social-life>{title}</h1>{body}</article><div id=comments>{records}</div>""",
        "frame named like a sidebar": """<div class=sidebar-layout><article><h1>{title}</h1>{body}
            </article></div><div id=comments>{records}</div>""",
        "varying column": "<table><tr><td><p>{teaser}<td><h1>{title}</h1>{body}</table>",
        "varying boxes": """<div class=z>{noise}</div><div class=text><h1>{title}</h1>{body}</div>
            <div class=y><p>{teaser}</p></div>""",
        "headline in a header": """<div class=post><div class=post-header><h1>{title}</h1></div>
            <div class=post-body>{body}</div></div>""",
        "page in a form": """<form><div>Search</div><div class=text><h2>{title}</h2>{body}</div>
            </form>""",
    }.items()
}
SINGLE_PAGE_CASES = [
    (None, ""),
    ("", ""),
    ("no  markup,\n1 < 2", "no markup, 1 < 2"),
    ("<p>a &amp;amp; <b>b</b>c&#233;&nbsp;d<br>e<p title='>'>f", "a &amp; bcé d e\nf"),
    (
        "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c --><p>seen",
        "seen",
    ),
    (
        "<article>one<p>two</p>three<ul><li>four<li>four</ul>",
        "one\ntwo\nthree\nfour\nfour",
    ),
    ("<p>a <span hidden>x</span><button>y</button> <a href=/>b</a> c d</p>", "a b c d"),
    ("<article><div><button>open</div><a class=ad><div>buy</div></a><p>one", "one"),
    ("<article><h2><a href='#part'>Part</a></h2><p>one", "Part\none"),
    ("<article><h1>Title</h1><article><p>one</article></article>", "Title\none"),
    (
        "<h1>Title</h1><p>lead<div class=text><p>the rest of it",
        "Title\nlead\nthe rest of it",
    ),
    (
        "<section><h1>A</h1><p>a long part</section><section><p>end",
        "A\na long part\nend",
    ),
    ("<article><p>one</article><article><p>two</article>", "one\ntwo"),
    (
        "<header><h1>Site</h1></header><form><h2>Log in</h2><p>Please give your name</form>",
        "",
    ),
    ("</div></p><![bad]><p>kept", "kept"),
    ("<p>cut off" + "<a" * 300_000, "cut off"),
    (f"<p>&#{'0' * 5000}233;&#{'9' * 5000};", "é\N{REPLACEMENT CHARACTER}"),
    ("<div>" * 5000 + "deep", "deep"),
    (
        "<article>" + "<p>word</p><h2>head</h2>" * 20_000,
        "\n".join(["word\nhead"] * 20_000),
    ),
]


def pages(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id bigint, url string, html string")
    )


@pytest.mark.parametrize("layout", PAGE_TEMPLATES)
def test_removes_boilerplate_and_preserves_article(spark, layout):
    rng, rows, expected = Random(10), [], {}
    for page_id in range(90):
        title, noise = (" ".join(generate_text(rng, 6)) for _ in range(2))
        paragraphs = [
            " ".join(generate_text(rng, 30)) for _ in range(rng.randint(1, 6))
        ]
        paragraphs += ["A line that some articles quote."] * (page_id % 9 == 0)
        comments = [generate_text(rng, 40) for _ in range(rng.randrange(9))]
        page = PAGE_TEMPLATES[layout].format(
            teaser=" ".join(generate_text(rng, 60)),
            replies="".join(
                f"<article><p>{' '.join(words)}</article>" for words in comments
            ),
            records="".join(
                f"<div class=entry><div class=who>{name}</div><p>{' '.join(words)}</div>"
                for name, *words in comments
            ),
            title=title,
            noise=noise,
            body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            optional="<div>Closed on public holidays</div>" * (page_id % 2),
        )
        rows.append((page_id, f"https://News.example.org:8080/{page_id}", page))
        expected[page_id] = "\n".join([title, *paragraphs])
    result = collect_by_key(
        extract_main_text(pages(spark, rows), cohort_pages=30), "page_id"
    )
    assert {page_id: row.text for page_id, row in result.items()} == expected


@pytest.mark.parametrize("layout", ["semantic", "nameless"])
@pytest.mark.parametrize("sections", [{0: 40}, {7: 40}, {3: 40, 5: 1500, 9: 1000}])
def test_removes_boilerplate_when_page_lengths_are_skewed(spark, layout, sections):
    rng, rows, expected = Random(15), [], []
    for page_id in range(12):
        title, noise = (" ".join(generate_text(rng, 6)) for _ in range(2))
        tags = ["h2", "p"] * sections.get(page_id, 1)
        blocks = [(tag, " ".join(generate_text(rng, 20))) for tag in tags]
        body = "".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks)
        page = PAGE_TEMPLATES[layout].format(
            title=title, noise=noise, body=body, optional=""
        )
        rows.append((page_id, f"https://example.org/{page_id}", page))
        expected.append("\n".join([title, *(text for _, text in blocks)]))
    assert [
        text for *_, text in to_sorted_tuples(extract_main_text(pages(spark, rows)))
    ] == expected


def test_vectorized_tree_matching_equals_pairwise_matching(monkeypatch):
    rng = Random(16)

    def make_random_tree(widths):
        label = rng.choice("ab")
        width = rng.randrange(widths[0]) if widths else 0
        blocks = [Block(0, str(rng.randrange(200)), 0) for _ in range(rng.randrange(3))]
        return Node(
            label,
            label,
            blocks=blocks,
            children=[make_random_tree(widths[1:]) for _ in range(width)],
        )

    def to_slot(node):
        return Slot(node.label, list(map(to_slot, node.children)), Counter(node.texts))

    pairs = [
        (make_random_tree([100, 4, 3]), to_slot(make_random_tree([100, 4, 3])))
        for _ in range(10)
    ]
    monkeypatch.setattr(wrappers, "FEW_SIBLINGS", 100)
    expected = [match_trees(*pair) for pair in pairs]
    monkeypatch.setattr(wrappers, "FEW_SIBLINGS", 2)
    assert [match_trees(*pair) for pair in pairs] == expected


def test_removes_in_article_boilerplate_for_host_with_very_large_pages(spark):
    rng = Random(17)
    script = f"<script>{'x' * 3_000_000}</script>"
    articles = [" ".join(generate_text(rng, 30)) for _ in range(12)]
    htmls = [
        f"{script}<article><h1>{article}</h1><p>Thank you for reading."
        for article in articles
    ]
    rows = [
        (page_id, "https://example.org", page) for page_id, page in enumerate(htmls)
    ]
    assert [
        text for *_, text in to_sorted_tuples(extract_main_text(pages(spark, rows)))
    ] == articles


def test_handles_edge_cases_on_single_page_hosts(spark):
    rows = [
        (n, f"http://host{n}.example", page)
        for n, (page, _) in enumerate(SINGLE_PAGE_CASES)
    ]
    result = to_sorted_tuples(extract_main_text(pages(spark, rows)))
    assert [text for *_, text in result] == [text for _, text in SINGLE_PAGE_CASES]


def test_element_roles_apply_at_any_nesting_depth(spark):
    content = """<p>one</p><nav><ul><li>menu</ul></nav><aside><p>aside</aside>
        <div class=ad><div>buy</div>now</div><div hidden><div><p>unseen</div>too</div><p>two</p>"""
    htmls = [
        *(
            "<article>" + "<div>" * depth + content
            for depth in (0, 97, 98, 99, 150, 5000)
        ),
        "<div>" * 150 + f"<p>outside</p><form><main>{content}</main></form>",
        "<main>" * 500 + content,
        f"<p>one<span hidden>{'<span>' * 150}{'</span>' * 150}unseen</span><p>two",
    ]
    rows = [(n, f"http://host{n}.example", page) for n, page in enumerate(htmls)]
    result = to_sorted_tuples(extract_main_text(pages(spark, rows)))
    assert [text for *_, text in result] == ["one\ntwo"] * len(htmls)


def test_duplicate_pages_are_not_treated_as_boilerplate(spark):
    rows = [
        (page_id, None, "<div><p>same story</p></div>")
        for page_id in (None, 1, 1, 2, 3, 4)
    ]
    result = extract_main_text(pages(spark, rows)).collect()
    assert [row.text for row in result] == ["same story"] * 6
    assert extract_main_text(pages(spark, [])).count() == 0


def test_pages_with_null_id_and_url_are_distributed_across_cohorts(spark, monkeypatch):
    monkeypatch.setattr(wrappers, "map_groups", lambda groups, *_: groups.count())
    rows = [(None, None, f"<p>story {n}</p>") for n in range(300)]
    cohort_sizes = [
        row[-1]
        for row in to_sorted_tuples(
            extract_main_text(pages(spark, rows), cohort_pages=30)
        )
    ]
    assert sum(cohort_sizes) == len(rows)
    assert max(cohort_sizes) < 60


def test_query_extracts_full_text_of_each_sample_article(spark, data_dir):
    result = collect_by_key(extract_articles(spark, str(data_dir / "sf0.1")), "page_id")
    for page in pq.read_table(data_dir / "sf0.1" / "pages.parquet").to_pylist():
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert result.pop(page["page_id"])[1:] == (page["url"], text, len(text))
    assert not result
