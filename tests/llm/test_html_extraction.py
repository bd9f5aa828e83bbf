"""Tests for HTML main text extraction. All pages defined here are synthetic."""

import html
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm import queries
from airtally.llm.html_extraction import (
    cluster_threshold,
    extract_main_text,
    extract_page_text,
    gaussian_smooth,
)
from tests.llm.support import (
    count_rows,
    generate_text,
    create_df_with_conflicting_columns,
)

A, B, C = (" ".join(generate_text(seed, 60).split()) for seed in "abc")
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
TABLE_HTML = f"<div><table>{'<tr><td><span><b>Mon</b></span></td><td><span><i>12°</i></span></td></tr>' * 200}</table></div>"
BODY = f"<p>{A}</p><p>Short.</p><p>{B}</p>"
FRAGMENTS = [
    *'<>/&#;"= x',
    " class",
    "9" * 5000,
    *"<![ <!-- <? <p> </p> <div </div> <li> <td> <tr> <h1>".split(),
]
FRAGMENTS += ["<article>", "<script>"]

PAGES = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header><h1>Title</h1></header><p>{A}
        <aside>{C}</aside><p>Short.<div class="ad-slot">{C}</div><p>{B}<section id="comments"><article><p>{C} {C} {C}
        </article></section></article></main><form><label>{C}</label></form><footer>{C}</footer>""",
    "plain divisions": f"<div>{MENU}</div><div><h1>Title</h1>{BODY}</div><div><p>{C}<p>Bye</div>",
    "heading outside the body": f"<div>{MENU}<h1>Title</h1><div><div>{BODY}</div></div><div>Imprint</div></div>",
    "divisions as paragraphs": f"""{MENU}<div><h2>Title</h2><div>{A}</div><div>Short.</div><div>{B}</div></div>
        <div>Imprint</div>""",
    "line breaks": f"<body class='has-sidebar'>{MENU}<div>Title<br>{A}<br/>Short.<br>{B}</div><div hidden>{C}</div>",
    "split body": f"""<div class=t><h1>Title</h1><p>{A}</div><div class=promo>{C}</div>
        <div class=t><p>Short.<p>{B}</div><div>End</div>""",
    "more text in thin markup": f"{TABLE_HTML}<div><h1>Title</h1><p>{A}</p><p>Short.</p><p>{B}</p></div>",
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_article_text(layout):
    assert extract_page_text(PAGES[layout]) == f"Title {A} Short. {B}"


def test_handles_entities_whitespace_and_inline_markup():
    page = """<title>No</title><style>p {}</style><article>
        <p> un<b>brok</b>en &amp;\n\t<a href=x>linked</a> &#233;&lt;p&gt;
        <!-- no --><script>var no = "</p>"</script>text<p>next"""
    assert extract_page_text(page) == "unbroken & linked é<p> text next"


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.full(2, 4.0), 1.5) == pytest.approx([4, 4])
    assert gaussian_smooth(np.eye(21)[10], 1.0)[9:12] == pytest.approx(
        [0.242, 0.399, 0.242], abs=1e-3
    )
    assert cluster_threshold(np.array([0.2, 5.0, 0.1, 4.0, 6.0, 1.0])) == 4
    assert cluster_threshold(np.array([5.0, 5.0, 5.1])) == 5


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


EDGE_CASE_PAGES = {
    None: "",
    "": "",
    f"<nav>{MENU}</nav>": "",
    "just text": "just text",
    "<div>" * 20_000 + "deep": "deep",
    "<p>x&#" + "9" * 5000 + ";": "x�",
    "<article>" + f"<p>{A} &amp;</p>" * 5000: " ".join([f"{A} &"] * 5000),
}


@pytest.mark.parametrize(
    "pages", [[*EDGE_CASE_PAGES, "just text"], []], ids=["odd", "empty"]
)
def test_handles_edge_case_inputs(spark, pages):
    nulls = pa.nulls(len(pages), pa.int64())
    pages_df = create_df_with_conflicting_columns(
        spark, {"page_id": nulls, "html": pa.array(pages, pa.string()), "text": nulls}
    )
    assert count_rows(extract_main_text(pages_df), "html", "text") == Counter(
        (page, EDGE_CASE_PAGES[page]) for page in pages
    )


def test_query_extracts_articles_from_sample_data(spark, sample_dir):
    expected = Counter()
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page["page_id"], page["url"], text, len(text)] += 1
    assert count_rows(queries.html_extraction(spark, sample_dir)) == expected
