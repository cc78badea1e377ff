"""Texts made up to be as hard as possible take time in proportion to their length."""

import time

import pytest

from wattline.llm import page_text, secret_scan

PAGES = ["<a ", '<a "', "<b x='", "<article><a href=x ", "<div class=ad>", "<a title='>' ", "<!-- ", "<", "<div></section>"]
TEXTS = ["secret ", "auth key ", "token a1", "password", "secret Ab1xYz9QwErTy7Uio "]


def seconds(work, text):
    began = time.process_time()
    work(text)
    return time.process_time() - began


@pytest.mark.parametrize("part", PAGES)
def test_pages_of_unclosed_tags(part):
    assert seconds(page_text.main_text, part * 20_000) < 5


@pytest.mark.parametrize("part", TEXTS)
def test_texts_of_sensitive_words(part):
    assert seconds(secret_scan.find, part * 50_000) < 10


def test_unclosed_tags_end_at_the_next_one():
    assert page_text.main_text("<article><p class=x <b>one</b> two</p><p>three</article><footer") == "one two three"


def test_named_region_inside_another():
    """The inner advert goes; the wrapper around nearly everything stays although it is named like a sidebar."""
    story = "It is the story of a town and of the people who live in it, and it is told by one of them. " * 3
    page = f"<div class=sidebar><div class=advert><p>{'buy the best of it all now and be glad. ' * 3}</p></div><p>{story}</p><p>{story}</p></div>"
    assert page_text.main_text(page) == f"{story.strip()} {story.strip()}"
