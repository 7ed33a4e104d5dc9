"""Pages written by hand, in layouts that the examples for learning lack. All text is made up for the tests."""

from __future__ import annotations

import time

import pytest

from tripline.llm import pages


@pytest.fixture(scope="module")
def model():
    return pages.fit_main_text()


LONG = "The river rose again last night, and the lower fields are under water. Nobody was hurt."
CASES = {
    "a head that is never closed": (f"<html><head><title>River</title><meta charset=utf-8><article><p>{LONG}</p></article>", LONG),
    "a head that text ends": (f"<head><title>River</title>{LONG}", LONG),
    "a drawing closed at once": (f'<body><article><p><svg width="9" />{LONG}</p><p>More rain is due.</p></article>', f"{LONG}\n\nMore rain is due."),
    "a drawing with content": (f"<body><article><svg><text>No</text></svg><p>{LONG}</p></article>", LONG),
    "a tag that is never closed": (f"<body><article><div <p>{LONG}</p></article>", LONG),
    "signs in quoted attributes": (f"<body><article><p title=\"a > b < c\">{LONG}</p></article>", LONG),
}


@pytest.mark.parametrize("name", CASES)
def test_no_text_is_lost(model, name):
    source, text = CASES[name]
    assert pages.main_texts([source], model) == [text]


def test_layouts_around_the_text(model):
    source = f"""<!doctype html><html lang=en><head><title>River</title></head><body>
    <div id=top-menu><ul><li><a href=/>Home</a><li><a href=/news>News</a></ul></div>
    <main><h1>High water</h1><p>{LONG}<p>The mayor said: <q>We are ready.</q></main>
    <section class=comments><p>First!</section><footer>&copy; The paper</footer></body></html>"""
    assert pages.main_texts([source], model) == [f"High water\n\n{LONG}\n\nThe mayor said: We are ready."]


@pytest.mark.parametrize("piece", ["<a ", "<!x", '<a "', "<div '", "< ", "<p>x"])
def test_long_broken_pages_take_seconds(piece):
    began = time.perf_counter()
    pages.read_page(piece * (500_000 // len(piece)))
    assert time.perf_counter() - began < 15
