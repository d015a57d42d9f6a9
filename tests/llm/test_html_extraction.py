import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.llm.html_extraction import (
    find_dense_spans,
    extract_main_text,
    find_main_text,
    page_texts,
)
from factorloom.sources.tables import create_local_df
from tests.llm.corpora import collect_by_key, generate_prose, read_rows

ONE, TWO, ASIDE = (" ".join(generate_prose(seed, 60).split()) for seed in range(3))
MENU_HTML = "<ul>" + "<li><a href='/x'>Section</a>" * 6 + "</ul>"
BODY_HTML = f"<h1>Title</h1><p>{ONE}<p>Yes.</p><p>{TWO}</p>"
ARTICLE_TEXT = f"Title\n\n{ONE}\n\nYes.\n\n{TWO}"


def extract_text(html):
    return find_main_text(html, window=3, surge=0.25)


def test_finds_dense_spans_and_peak_densities():
    lengths = [4, 0, 0, 0, 5, 90, 0, 0, 3, 80, 0, 0, 0, 9, 9, 0, 0, 0, 60]
    spans = [
        ([*filter(None, lengths[start:end])], peak)
        for start, end, peak in find_dense_spans(lengths, 3)
    ]
    assert spans == [([4], 4), ([5, 90, 3, 80], 95), ([9, 9], 18), ([60], 60)]


def test_article_without_headline_extends_only_to_dense_spans():
    blocks = ["Welcome", ONE, "Yes.", TWO, "Contact us"]
    html = "".join(f"<div><p>{block}</p></div>" for block in blocks)
    assert extract_text(html) == "\n\n".join(blocks[1:4])


@pytest.mark.parametrize(
    "html",
    [
        BODY_HTML,
        f"<div>Site</div><div>{MENU_HTML}</div><div>{BODY_HTML}</div><div><div>© Site, 2020</div></div>",
        f"<table><tr><td>{MENU_HTML}<td>{BODY_HTML}<td>{MENU_HTML}<tr><td>Contact us</table>",
        f"<table><tr><td>{ASIDE}</td><td>{BODY_HTML}</td><td><p>{ASIDE}</p></td></tr></table>",
        f"<p>{ASIDE}</p><div>{BODY_HTML}</div><div><p>{ASIDE}</p></div><div>{ASIDE}</div>",
        f"<main><div class=a>{BODY_HTML}</div><div class=b>{f'<p>{ASIDE}</p>' * 9}</div></main>",
        f"<div>{BODY_HTML}<div><h3>2 replies</h3>{f'<div><b>Jo</b><p>{ASIDE}</div>' * 2}</div></div>",
        f"<div>{BODY_HTML}</div><section>{f'<article><p>{ASIDE * 2}</article>' * 2}</section>",
        f"<div><div><h1>Title</h1></div><div><p>{ONE}<div class=ad><p>Buy</div><p>Yes.</div>"
        f"<div><p>{TWO}</div></div><div><div><p>{ASIDE}</div></div>",
        f"<div><h1>Title</h1>{ONE}<br><br>Yes.<br/> <br/>{TWO}</div><div>{ASIDE}</div>",
        f"<main><h1>Title</h1><article>{BODY_HTML[14:]}</article><section><p>{ASIDE}</section></main>",
        f"<article>{BODY_HTML}<section><h3>2 Comments</h3><div><p>{ASIDE}</div></section></article>",
        f"<article>{BODY_HTML}<article><p>{ASIDE}</article></article>",
        f"<div><div class=post-header><h1>Title</h1></div><div>{BODY_HTML[14:]}</div></div>",
        f"<div>{BODY_HTML}<div class=adBox>Buy</div><div class=userComment>{ASIDE}</div></div>",
        f"<div class=layout-sidebar>{BODY_HTML}</div><div class=comments>{ASIDE * 9}</div>",
        f"<header><h1>Site</h1></header><main>{BODY_HTML}</main><aside>{ASIDE}</aside>",
        f"<div class='has-sidebar'>{BODY_HTML}<div id=comments><p>{ASIDE * 9}</div></div>",
        f"<form><div class='cookie-notice'>{ASIDE}</div>{BODY_HTML}</form>",
        f"<p>{ASIDE}</p><article>{BODY_HTML}</article><article><h2>Next</h2>{ASIDE}</article>",
        f"<article><header><h1>Title</h1></header><p>{ONE}</p><div class=ad><div><div>Buy</div>"
        f"</div></div><div><div><p>Yes.<button>Like</button></div></div>{MENU_HTML}<p hidden>No<p>{TWO}"
        f"<form>Mail</form><article class=comment>{ASIDE}</article></article>",
        f"<TITLE>x</TITLE><script>if(a<b)'</p>{ASIDE}'</script><!-- <p>{ASIDE} -->{BODY_HTML}<style>p{{",
    ],
)
def test_extracts_article_across_layouts(html):
    assert extract_text(html) == ARTICLE_TEXT


def test_keeps_sibling_articles_above_density_threshold():
    html = f"<article><p>{ONE} {ONE}</article><article><p>{TWO}</article><article><p>More</article>"
    assert extract_text(html) == f"{ONE} {ONE}\n\n{TWO}"
    assert find_main_text(html, window=3, surge=0.9) == f"{ONE} {ONE}"
    assert (
        extract_text(f"<article>{BODY_HTML}</article>" * 2)
        == f"{ARTICLE_TEXT}\n\n{ARTICLE_TEXT}"
    )


def test_teaser_in_article_tag_does_not_override_longer_body():
    html = f"<article><p>{ASIDE}</article><div><p>{ONE}<p>{TWO}<p>{ONE[:200]}.</div>"
    assert extract_text(html) == f"{ONE}\n\n{TWO}\n\n{ONE[:200]}."
    assert (
        extract_text(f"<div><p>{ONE} And more.</div><article><p>{ONE}</article>") == ONE
    )


def test_window_size_controls_boundaries_on_page_with_article_tag():
    html = f"<article>{BODY_HTML}</article><p>{ASIDE}"
    assert extract_text(html) == ARTICLE_TEXT
    assert find_main_text(html, window=4, surge=0.25) == f"{ARTICLE_TEXT}\n\n{ASIDE}"


def test_handles_html_entities_whitespace_and_inline_markup():
    html = "<p id='a>b'> 1 < 2 &amp;amp;\n<b>bo</b>ld<br>&#x1F99C;&nbsp;<a href=x/>&lt;p&gt;</a> "
    assert extract_text(html) == "1 < 2 &amp; bold 🦜 <p>"


@pytest.mark.parametrize(
    "piece", ["<div>", "<p><b>", "<a ", "</i>", "<!--", '<a b="', "&#1", "1"]
)
def test_parses_large_malformed_pages_in_linear_time(piece):
    assert (
        extract_text(f"<article>{BODY_HTML}</article><nav>&#{piece * 60_000}")
        == ARTICLE_TEXT
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\" &;!-x", *"p a li br h1 div nav main article".split()]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    blocks = extract_text("".join(fragments)).split("\n\n")
    assert all(block == " ".join(block.split()) for block in blocks)


def test_handles_edge_case_pages(spark):
    htmls = [
        None,
        "",
        f"<nav>{MENU_HTML}</nav><footer>{ASIDE}</footer>",
        BODY_HTML,
        BODY_HTML,
    ]
    pages_df = create_local_df(
        spark, [(html, 1) for html in htmls], "html string, text int"
    )
    assert [row.text for row in extract_main_text(pages_df).collect()] == [""] * 3 + [
        ARTICLE_TEXT
    ] * 2
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_exact_article_text_from_sample_data(spark, medium_dir):
    rows_by_id = collect_by_key(page_texts(spark, medium_dir), "page_id")
    for page in read_rows(medium_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        expected_text = "\n\n".join(filter(None, blocks))
        assert rows_by_id[page["page_id"]][1:] == (
            page["url"],
            expected_text,
            len(expected_text),
        )
