import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statloom.llm import jobs
from statloom.llm.markup import parse_page
from statloom.llm.page_templates import Template, infer_templates, extract_main_text
from tests.llm.corpus import frame, random_text
from tests.support import read_rows


def article(page_id: int) -> list[str]:
    paragraphs = [
        random_text(100 * page_id + i, 2 if page_id == 5 else 60)
        for i in range(1 + page_id % 3)
    ]
    return [
        random_text(-page_id - 1000, 4),
        *paragraphs,
        *["A line that some articles share."] * (page_id % 3 == 0),
    ]


def unlabelled_page(page_id: int) -> str:
    """Build a synthetic page with no semantic markup to identify its boilerplate."""
    title, *paragraphs = article(page_id)
    links = "".join(
        f"<li><a href='/{n}'>{random_text(page_id + n + 5000, 3)}</a>"
        for n in range(2 + page_id % 4)
    )
    return (
        f"<html><body><div class=a>Example Daily</div><div class=b><div class=c><h1>{title}</h1>"
        f"{''.join(f'<p>{text}' for text in paragraphs)}<p>Tell your friends about us.<ul>{links}</ul></div>"
        f"<div class=d>{random_text(page_id + 9000, 15)}</div></div></body></html>"
    )


def extract_page_texts(spark, rows: list[tuple]) -> dict:
    extracted = extract_main_text(frame(spark, rows, "pages")).collect()
    assert len(extracted) == len(rows) and all(
        row.n_chars == len(row.text) for row in extracted
    )
    return {row.page_id: row.text for row in extracted}


def test_extracts_article_text_from_sample_pages(spark, cohort):
    def reference_main_text(page: str | None) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>",
            (page or "").partition("<article>")[2].partition("</article>")[0],
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )

    actual = {
        row.page_id: (row.url, row.text)
        for row in jobs.page_main_text(spark, cohort).collect()
    }
    assert actual == {
        row["page_id"]: (row["url"], reference_main_text(row["html"]))
        for row in read_rows(cohort, "pages")
    }


def test_infers_nested_equivalence_classes_and_rejects_unordered_ones(spark):
    def build_page(page_id: int) -> str:
        unordered = ["<h2>a</h2><h3>b</h3>", "<h3>c</h3><h2>d</h2>", ""][page_id % 3]
        return f"<div>{page_id}<dl>{f'<dt>{page_id}<dd>{page_id}' * (1 + page_id % 2)}</dl>{unordered}</div>"

    tag_names = {
        element.token: element.name for element in parse_page(build_page(0)).elements
    }
    template_df = infer_templates(
        frame(
            spark,
            [(n, "http://example.org/", build_page(n)) for n in range(12)],
            "pages",
        )
    )
    entries = {
        tag_names[row.token]: row
        for row in template_df.collect()
        if row.token in tag_names
    }
    assert set(entries) == {"div", "dl", "dt", "dd"}
    assert (
        entries["div"]["class"]
        == entries["dl"]["class"]
        != entries["dt"]["class"]
        == entries["dd"]["class"]
    )
    assert entries["dt"].slot == entries["dl"].token


def test_handles_edge_case_pages(spark):
    long_text = random_text(0, 40_000)
    rows = [
        (1, None, "<p>no url"),
        (2, "http://a.example/", None),
        (3, "junk", ""),
        (None, "//b", f"<p>{long_text}"),
    ]
    rows += [
        (n, "http://copies.example/", "<nav>menu</nav><p>same")
        for n in (4, 4, 5, 6, 7, 8)
    ]
    assert extract_page_texts(spark, rows) == {
        1: "no url",
        2: "",
        3: "",
        None: long_text,
    } | dict.fromkeys(range(4, 9), "same")


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain < text & more", "plain < text & more"),
        ("<P>a &amp;lt; <B>b</b>c &#233;&nbsp;\n\t d<br>e", "a &lt; bc é d\ne"),
        (
            "<title>t</title><script>'</p><p>x'</SCRIPT><style>p{}</style><!-- <p>y --><p title='a>b'>z",
            "z",
        ),
        (
            "<header>h</header><article><header><h1>t</h1>by me</header><p>a<aside>b</aside><p>c</article>",
            "t\na\nc",
        ),
        (
            "<body class='has-sidebar'><p>a<form><p>b</form><div id=comments><p>c</div><div hidden>d</div>",
            "a",
        ),
        (
            "<article><h1>t</h1><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></article><div>e</div>",
            "t\na\nb\nc\nd",
        ),
        ("<p>cut off <a href='", "cut off"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=range(8),
)
def test_extracts_main_text_from_markup(page, text):
    assert Template().main_text(parse_page(page)) == text


@pytest.mark.parametrize(
    "layout",
    [
        "<main><section><h2>{0}</h2><p>{1}</section><section><p>{2}</section></main>",
        "<section id=intro><h2>{0}</h2><p>{1}</section><section id=usage><p>{2}</section>",
        "<div class=part1><h2>{0}</h2><p>{1}</div><div class=part2><p>{2}</div>",
        "<main>{0}<div><div class=a>{1}</div><div class=b><p>{2}</div></div></main>",
        "<h1>{0}</h1><p>{1}<div><p>{2}</div>",
        "<h1>{0}</h1><ul><li>{1}</ul><div><p>{2}</div>",
        "<div class=top><h1>{0}</h1><p>{1}</div><div><p>{2}</div>",
    ],
    ids=range(7),
)
def test_keeps_text_adjacent_to_largest_container_and_drops_sidebar(layout):
    parts = random_text(0, 4), random_text(1, 60), random_text(2, 200)
    page = f"<html><body>{layout.format(*parts)}<div class=side><p>{random_text(3, 10)}</div></body></html>"
    assert Template().main_text(parse_page(page)) == "\n".join(parts)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            '<p> </p> <div> </div> <li> <a> <nav> <script> <!-- --> < > " = & x / \n'.split(
                " "
            )
        )
    )
)
def test_malformed_html_yields_trimmed_non_empty_lines(parts):
    text = Template().main_text(parse_page("".join(parts)))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())
