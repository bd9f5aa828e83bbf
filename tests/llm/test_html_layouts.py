"""Tests for layouts whose markup does not clearly identify the article. All page text is synthetic."""

import pytest

from airtally.llm.html_extraction import extract_page_text

TITLE = "The harbour in winter"
PARAGRAPH_TEXTS = [
    f"Part {n} tells how the boats were pulled ashore, mended and painted before the ice came."
    for n in range(5)
]
H1 = f"<h1>{TITLE}</h1>"
P = [f"<p>{text}</p>" for text in PARAGRAPH_TEXTS]
ARTICLE_HTML = H1 + "".join(P)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))
    + "</ul>"
)
OTHER = "<p>Our little paper has been printed in the same shed by the same family for as long as anyone recalls.</p>"
AD_HTML = f'<div class="ad">{OTHER}</div>'
COMMENT_HTML = f'<div class="k2"><p>A reader</p>{OTHER}{OTHER}</div>'

LAYOUTS = {
    "sections": f"<main>{H1}{P[0]}<section>{P[1]}{P[2]}</section><section>{P[3]}{P[4]}</section></main>",
    "split by an advert": f"<div>{H1}<div>{P[0]}{P[1]}</div>{AD_HTML}<div>{P[2]}{P[3]}{P[4]}</div></div>",
    "lead and ending outside the body": f'<div>{H1}{P[0]}<div class="k1">{P[1]}{P[2]}{P[3]}</div>{P[4]}</div>',
    "wrapped in a form": f"<form><div>{ARTICLE_HTML}</div>{AD_HTML}</form>",
    "wrapper named after its sidebar": f'<div class="sidebar-right"><div>{ARTICLE_HTML}</div><aside>{OTHER}</aside></div>',
    "article tagged like furniture": f'<article class="tag-social comments-open">{ARTICLE_HTML}{AD_HTML}</article>',
    "table cells": f"<table><tr><td>{MENU}</td><td>{ARTICLE_HTML}</td><td><h3>About</h3>{OTHER}</td></tr></table>",
    "unnamed comments longer than the article": f'<div class="k1">{ARTICLE_HTML}</div><div class="k3">{COMMENT_HTML * 4}</div>',
    "unnamed comment under the same heading": f'<div>{H1}<div class="k1">{"".join(P)}</div>{COMMENT_HTML}</div>',
    "sidebar with a main heading": f'<div class="sidebar"><h1>About</h1>{OTHER * 9}</div><div>{ARTICLE_HTML}</div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    page = f"<html><body><div>{MENU}</div>{LAYOUTS[layout]}<footer>{OTHER}</footer></body></html>"
    assert extract_page_text(page) == " ".join([TITLE, *PARAGRAPH_TEXTS])


def test_does_not_fall_back_to_masthead_when_article_is_missing():
    assert (
        extract_page_text(
            f'<body><div class="masthead">{H1}{OTHER}</div><header><form>{H1}{OTHER}</form></header>'
        )
        == ""
    )
