"""Names of page parts are hints: misleading ones cost no article, and the
surroundings still go. All pages are made up for the tests."""

from __future__ import annotations

import pytest

from starlens.llm import page_text

BODY = ("<p>The harbour opened again on Monday, after two long weeks of repairs, and boats returned.</p>"
        "<p>Fishers said that the catch was good; prices, however, fell by a tenth.</p>")
TEXT = " ".join(BODY.replace("</p><p>", " ")[3:-4].split())
MENU = "<nav><ul><li><a href=/a>Home</a></li><li><a href=/b>News</a></li></ul></nav>"
FOOTER = "<footer>&copy; 2020 The Paper. All rights reserved.</footer>"
COMMENTS = '<div class="comments"><p>First! I think that this is a great story, thanks.</p></div>'


@pytest.mark.parametrize("name", ["site-content has-sidebar", "no-sidebar main", "search-results", "social-science"])
def test_wrapper_with_a_misleading_name(name):
    assert page_text.main_text(f'<body>{MENU}<div class="{name}">{BODY}{COMMENTS}</div>{FOOTER}</body>') == TEXT
    assert page_text.main_text(
        f'<body>{MENU}<div class="{name}"><article>{BODY}</article>{COMMENTS}</div>{FOOTER}</body>') == TEXT


@pytest.mark.parametrize("source", [
    f"<body><form>{MENU}<div>{BODY}</div>{COMMENTS}{FOOTER}</form></body>",
    f'<body>{MENU}<article class="story-body comments-open">{BODY}{COMMENTS}</article>{FOOTER}</body>',
    f'<body>{MENU}<article>{BODY}</article><aside class="related"><article><p>Another story about boats, '
    f'with a teaser.</p></article></aside>{FOOTER}</body>'])
def test_surroundings_go_and_the_article_stays(source):
    assert page_text.main_text(source) == TEXT


def test_long_advert_beside_a_short_article():
    advert = '<div class="ad">' + "Buy now, very cheap, and good. " * 20 + "</div>"
    assert page_text.main_text(f"<body>{MENU}{advert}<article><p>Short.</p></article>{FOOTER}</body>") == "Short."


def test_scores_alone_tell_an_advert_from_an_article(monkeypatch):
    monkeypatch.setattr(page_text, "OUTSIDE_NAMES", page_text.re.compile(r"(?!)"))
    source = f'<body><div class="ad">A cheap boat for all.</div><article>{BODY * 2}</article></body>'
    assert page_text.main_text(source) == f"{TEXT} {TEXT}"
