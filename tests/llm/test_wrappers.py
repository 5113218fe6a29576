import html
import re
from collections import Counter

import pytest

from formcast.llm import frames, queries
from formcast.llm.dom import TextRun, match_trees, parse_page
from formcast.llm.wrappers import WrapperSettings, extract_main_text
from tests.llm.corpus import create_documents_df, prose

PAGES_SCHEMA = "page_id long, url string, html string"


def words(seed, count):
    return " ".join(prose(seed, count))


def extract_text_runs(node):
    return [
        text
        for child in node.children
        for text in (
            [child.text] if isinstance(child, TextRun) else extract_text_runs(child)
        )
    ]


def make_page_without_markup_hints(n):
    """Return the HTML and expected article text of a synthetic page with no semantic markup hints."""
    title = words(f"t{n}", 4)
    paragraphs = [words(f"p{n}.{k}", 2 if n == 4 else 40) for k in range(1 + n % 4)]
    banner = f"<div><p>{words(f'f{n}', 5)}</p></div>" if n % 3 == 0 else ""
    menu = "".join(f"<li><a href='/'>{words(f'm{n}.{k}', 9)}</a>" for k in range(9))
    replies = "".join(
        f"<div class=k7><p>{words(f'c{n}.{k}', 15)}</div>" for k in range(n % 7)
    )
    markup = (
        f"{banner}<div><ul>{menu}</ul></div><div class=k1><p>{words('about us', 300)}</p></div>"
        f"<div class=k2><h1>{title}</h1><div class=k3><p>{words(f'ad{n}', 8)}</p></div><div class=k4>"
        f"<p>{'<p>'.join(paragraphs)}<p>Tell your friends.</div><div class=k6>{replies}</div></div>"
        f"<div>Made by us. {words(f'e{n}', 3)}</div>"
    )
    return markup, " ".join([title, *paragraphs])


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<p>a&amp;b &#233;\n <b>bo</b>ld<br>x &lt;p&gt; &am<p>next &amp",
            ["a&b é bold x <p> &am", "next &"],
        ),
        (
            "<title>t</title><script>a='</p><p>no'</script><style>p{}</style><!-- <p>no -->yes",
            ["yes"],
        ),
        (
            "<p>a<script>no</script>b <span hidden>no <span>no</span> no</span>c<button>no</button>",
            ["ab c"],
        ),
        (
            "<header>no</header><article><header><h1>t</h1></header><p>a<footer>no</footer></article>",
            ["t", "a"],
        ),
        (
            "<nav>no</nav><div class='x ad-slot'>no</div><div id=comments><p>no</div><form>no</form><p>a",
            ["a"],
        ),
        (
            "<form><div class='has-sidebar download'><h1>t</h1><p>a</div></form>",
            ["t", "a"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul></div></p><table><tr><td>d<td>e<tr><td>f</table>",
            list("abcdef"),
        ),
        ("<![if x]>a<![nonsense[ ]]> b<a href='cut", ["a b"]),
        ("<div>" * 5000 + "deep<script>no</script>", ["deep"]),
        (
            f"<p title='&#{'1' * 5000}'>&#{'9' * 5000}; &#{'0' * 5000}65;&#000000066;",
            ["\ufffd AB"],
        ),
    ],
    ids=range(10),
)
def test_parses_malformed_html_into_text_blocks(markup, expected):
    assert extract_text_runs(parse_page(markup, use_hints=True)) == expected


def test_tree_matching_aligns_children_in_order_by_subtree():
    left_tree = parse_page(
        "<div><h2>a</h2></div><div><h1>b</h1><p>c<p>d<p>e</div><div><ul><li>f</ul></div>",
        False,
    ).shape
    right_tree = parse_page(
        "<div><h1>b</h1><p>c</div><section>x</section><div><ul><li>f<li>g</ul></div>",
        False,
    ).shape
    assert match_trees(left_tree, right_tree, {}) == (3 * 7, {1: 0, 2: 2})


@pytest.mark.parametrize(
    "broadcast_bytes", [frames.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_induces_template_without_markup_hints(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (n, f"https://Site.example:{n}/{n}", make_page_without_markup_hints(n)[0])
        for n in range(30)
    ]
    results = (
        extract_main_text(create_documents_df(spark, rows, PAGES_SCHEMA))
        .orderBy("page_id")
        .collect()
    )
    assert [row.text for row in results] == [
        make_page_without_markup_hints(n)[1] for n in range(30)
    ]


def test_extracts_articles_from_flat_split_and_table_layouts(spark):
    layouts = [
        "<div>{noise}</div><h1>{title}</h1><p>{one}</p><div>{advert}</div><p>{two}</p><div>{noise}</div>",
        "<div><h1>{title}</h1><div><p>{one}</div><div><p>{advert}</div><div><p>{two}</div></div><div><p>{noise}</div>",
        "<div><h1>{title}</h1><p>{one}<p>{two}<div><div><p>{noise}</div><div><p>{noise}</div></div></div>",
        "<table><tr><td>{noise}<td><b>{title}</b><br>{one}<br><br>{two}<td>{advert}<tr><td>Made by us.</table>",
        "<div>{noise}</div><div class=k1><h2>{title}</h2><div>{one}</div><div>{two}</div></div>",
        "<article><h1>{title}</h1><p>{one}<div class=k9><p>{advert}</div><p>{two}</article>",
        "<div class=r><div class=c><h1>{title}</h1><p>{one}<p>{two}</div></div><div class=r><div class=c><p>{noise}",
        "<div><p>{one}{two}{one}</div><main><div><h1>{title}</h1><p>{one}<p>{two}</div><div><p>{noise}</div></main>",
    ]
    rows, expected = [], []
    for n in range(12 * len(layouts)):
        article = {
            "title": words(f"t{n}", 5),
            "one": words(f"a{n}", 50),
            "two": words(f"b{n}", 40),
        }
        markup = layouts[n // 12].format(
            **article, noise=words(f"n{n}", 9), advert=words(n % 3, 12)
        )
        rows.append((n, f"http://site{n // 12}.example/{n}", markup))
        expected.append(" ".join(article.values()))
    assert [
        row.text
        for row in extract_main_text(create_documents_df(spark, rows, PAGES_SCHEMA))
        .orderBy("page_id")
        .collect()
    ] == expected


@pytest.mark.parametrize(
    "url", ["http://deep.example/", None], ids=["matched", "unmatched"]
)
def test_distinguishes_deeply_nested_divs_without_attributes(spark, url):
    rows, expected = [], []
    for n in range(12):
        title = words(f"t{n}", 5)
        first_paragraph = words(f"a{n}", 50)
        second_paragraph = words(f"b{n}", 40)
        markup = f"<div><h1>{title}</h1><p>{first_paragraph}<p>{second_paragraph}</div><div><p>{words(f'c{n}', 12)}</div>"
        markup = f"<div><p>{words(f's{n}', 9)}</div>" * (n % 3) + markup
        for level in range(8):
            markup = f"<div><p>Level {level}</div>" * 4 + f"<div>{markup}</div>"
        rows.append((n, url, markup))
        expected.append(f"{title} {first_paragraph} {second_paragraph}")
    result_df = extract_main_text(
        create_documents_df(spark, rows, PAGES_SCHEMA), WrapperSettings(use_hints=False)
    )
    assert [row.text for row in result_df.orderBy("page_id").collect()] == expected


def test_tree_matching_aligns_thousands_of_siblings():
    siblings = "<div><p>a</div>" * 3000
    left_tree, right_tree = (
        parse_page(f"{prefix}{siblings}<h1>b</h1>", False).shape
        for prefix in ("<h2>c</h2>", "")
    )
    assert match_trees(left_tree, right_tree, {}) == (
        3 * 6002,
        {index + 1: index for index in range(3001)},
    )


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    body = words("body", 50)
    rows = [
        (n, "http://copies.example/", f"<div><p>{body}</p></div>") for n in range(5)
    ]
    rows += [
        (
            n,
            "http://edits.example/",
            f"<article><p>{body}<p>v{n}</article><div>{words(n, 9)}</div>",
        )
        for n in range(5, 10)
    ]
    results = (
        extract_main_text(create_documents_df(spark, rows, PAGES_SCHEMA))
        .orderBy("page_id")
        .collect()
    )
    assert [row.text for row in results] == [body] * 5 + [
        f"{body} v{n}" for n in range(5, 10)
    ]


def test_handles_edge_case_and_duplicate_rows(spark):
    long_page_blocks = [words(n, 5) for n in range(20_000)]
    cases = [
        (1, "http://a.example/", None, ""),
        (2, "http://a.example/", "", ""),
        (3, "http://a.example/", "<nav>only a menu</nav>", ""),
        (4, None, "plain text", "plain text"),
        (None, "no host", "<div class=a><p>one</div><div class=b><p>two</div>", "one"),
        (
            5,
            "http://b.example/",
            "<div>" + "</div><div>".join(long_page_blocks),
            " ".join(long_page_blocks),
        ),
        *[(6, "http://c.example/", "<p>again", "again")] * 4,
    ]
    pages_df = create_documents_df(
        spark, [case[:3] for case in cases], PAGES_SCHEMA
    ).selectExpr("*", "1 AS host", "2 AS text", "3 AS blocks")
    assert Counter(extract_main_text(pages_df).collect()) == Counter(
        (page_id, url, text) for page_id, url, _, text in cases
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_extracts_articles_from_pages_table_with_and_without_hints(spark, medium_data):
    pages_df = queries.read_table(spark, medium_data, "pages")
    articles = {
        row.page_id: re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        for row in pages_df.collect()
    }
    expected = {
        page_id: " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())
        for page_id, markup in articles.items()
    }
    results = queries.main_texts(spark, medium_data).collect()
    assert {row.page_id: (row.text, row.n_chars) for row in results} == {
        page_id: (text, len(text)) for page_id, text in expected.items()
    }
    results_without_hints = extract_main_text(
        pages_df, WrapperSettings(use_hints=False)
    ).collect()
    assert sum(
        row.text == expected[row.page_id] for row in results_without_hints
    ) >= 0.98 * len(expected)
