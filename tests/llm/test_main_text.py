"""Tests for main text extraction from synthetic HTML pages."""

import random
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shortlist.llm.main_text import extract_main_text, with_main_text
from tests.helpers import executed_plan, create_df, collect_rows
from tests.llm.corpus import prose, with_conflicting_columns

ARTICLE_PARAGRAPHS = [" ".join(prose(seed, 60).split()) for seed in range(4)]
ARTICLE_HTML = "".join(f"<p>{paragraph}</p>" for paragraph in ARTICLE_PARAGRAPHS)
BOILERPLATE_TEXT = "We are glad, as ever, that you came by. Do come again."
NAV_LINKS_HTML = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(30)) + "</ul>"
)
LONG_COMMENTS = f"<div class='comment'><p>{prose(9, 300)}</p></div>" * 3

HTML_FRAGMENTS = [*"<>/&#;![]-='\" x9", "<p>", "</p>", "<li>", "<td>", "<a>", "<svg>"]

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><div id=cookieBar>{BOILERPLATE_TEXT}</div>
        <main><article><header><h1>Title</h1></header><div>{ARTICLE_HTML}</div><aside>{BOILERPLATE_TEXT}</aside>
        </article><section id=comments><h2>Comments</h2>{LONG_COMMENTS}</section></main>
        <form><p>{BOILERPLATE_TEXT}<button>Send</button></form><footer>{BOILERPLATE_TEXT}</footer>""",
    "unnamed boxes": f"""<div class=w><div class=a>{NAV_LINKS_HTML}</div><div class=b><h1>Title</h1>{ARTICLE_HTML}
        </div><div class=c><h3>Hello</h3><p>{BOILERPLATE_TEXT}</div><div class=d>{BOILERPLATE_TEXT}</div></div>""",
    "numbered boxes": f"""<div class=c1><p>{BOILERPLATE_TEXT}</div><div class=c2><h1>Title</h1>{ARTICLE_HTML}</div>
        <div class=c3><p>{BOILERPLATE_TEXT}</div>""",
    "bare boxes": f"<div>{BOILERPLATE_TEXT}</div><div><h1>Title</h1>{ARTICLE_HTML}</div><div><p>{BOILERPLATE_TEXT}</div>",
    "sections": f"""<div><h1>Title</h1><section><p>{ARTICLE_PARAGRAPHS[0]}</section>
        <section><p>{ARTICLE_PARAGRAPHS[1]}<p>{ARTICLE_PARAGRAPHS[2]}<p>{ARTICLE_PARAGRAPHS[3]}</section></div><div>{BOILERPLATE_TEXT}</div>""",
    "loose title": f"<p>{BOILERPLATE_TEXT}<h1>Title</h1><div class=text>{ARTICLE_HTML}</div><p>{BOILERPLATE_TEXT}",
    "boxed lines": f"<div><div>Title</div><div>{'</div><div>'.join(ARTICLE_PARAGRAPHS)}</div></div>{BOILERPLATE_TEXT}",
    "long thread": f"""<article class=comments-open><h1>Title</h1>{ARTICLE_HTML}</article>
        <div>{LONG_COMMENTS.replace("comment", "c")}</div>""",
    "unnamed thread": f"""<div class=x><h1>Title</h1>{ARTICLE_HTML}</div>
        <div class=y>{f"<div class=z><b>Ann</b><p>{prose(9, 60)}</div>" * 3}</div>""",
    "lead apart": f"""<div class=top><h1>Title</h1><p>{ARTICLE_PARAGRAPHS[0]}</div>
        <div class=rest><p>{"<p>".join(ARTICLE_PARAGRAPHS[1:])}</div><div class=end>{BOILERPLATE_TEXT}</div>""",
    "table": f"""<table><tr><td>{NAV_LINKS_HTML}<td><h1>Title</h1>{ARTICLE_HTML}<td>{BOILERPLATE_TEXT}
        <tr><td>{BOILERPLATE_TEXT}</table>""",
    "line breaks": f"<div><b>Title</b><br>{'<br><br>'.join(ARTICLE_PARAGRAPHS)}</div><p>{BOILERPLATE_TEXT}",
    "wrapped": f"<form><div class=sidebar-layout><h1>Title</h1>{ARTICLE_HTML}</div></form><p>{BOILERPLATE_TEXT}",
    "telling ids": f"""<article><h1 id=market-share>Title</h1><p>{ARTICLE_PARAGRAPHS[0]}<p>{ARTICLE_PARAGRAPHS[1]}
        <section id=related-work><p>{ARTICLE_PARAGRAPHS[2]}</section><div id=social-impact>{ARTICLE_PARAGRAPHS[3]}</div>""",
    "page builder": f"<h1>Title</h1><div class=elementor-widget-container>{ARTICLE_HTML}</div>",
    "plain widget": f"<div><h1>Title</h1><div class=widget>{ARTICLE_HTML}</div></div><div>{BOILERPLATE_TEXT}</div>",
    "sidebar wrap": f"""<header><h1>Site</h1></header><div class=content-sidebar-wrap><h2>Title</h2>
        {ARTICLE_HTML}<div class=sidebar>{BOILERPLATE_TEXT}</div></div><p>{BOILERPLATE_TEXT}""",
    "page-wide form": f"<form><h2>Title</h2>{ARTICLE_HTML}<footer>{BOILERPLATE_TEXT}</footer></form>{LONG_COMMENTS}",
    "hosted thread": f"<div><h1>Title</h1>{ARTICLE_HTML}<div id=disqus_thread>{ARTICLE_HTML}</div></div>",
    "foreign thread": f"<div><h1>Title</h1>{ARTICLE_HTML}</div><div class=comentarios>{ARTICLE_HTML * 50}</div>",
    "thread by shape": f"""<div><h1>Title</h1>{ARTICLE_HTML}</div>
        <div>{f"<div><b>Ann</b><p>{prose(9, 300)}</div>" * 20}</div>""",
    "unclosed": f"<title>Site</title><article><h1>Title</h1><p><b>{'<p>'.join(ARTICLE_PARAGRAPHS)}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_main_text(LAYOUTS[layout]).split("\n") == [
        "Title",
        *ARTICLE_PARAGRAPHS,
    ]


def test_keeps_short_article_blocks_and_drops_embedded_boilerplate():
    html = f"""<div class=post>{ARTICLE_HTML}<h2>Next</h2><ul><li>one<li>two</ul><div class=ad>{BOILERPLATE_TEXT}</div>
        <table><tr><td>1<td>2</table><blockquote><p>Said so</blockquote>{NAV_LINKS_HTML}
        <p hidden>unseen<p>See <a href=x>this</a>.<script>a = "</p><p>no"</script><!-- no -->"""
    short_blocks = ["Next", "one", "two", "1", "2", "Said so", "See this."]
    assert extract_main_text(html).split("\n") == ARTICLE_PARAGRAPHS + short_blocks


def test_ignores_class_and_id_on_headings_and_inline_elements():
    html = f"<h1>T</h1>{ARTICLE_HTML}<h2 id=share>Share</h2><pre>x = 1 <span class=comment># one</span>"
    assert extract_main_text(html).split("\n") == [
        "T",
        *ARTICLE_PARAGRAPHS,
        "Share",
        "x = 1 # one",
    ]


def test_boilerplate_only_page_returns_empty_text():
    html = f"<header><h1>Site</h1></header><div class=ad>{BOILERPLATE_TEXT}</div><footer>{BOILERPLATE_TEXT}"
    assert extract_main_text(html) == ""


def test_selects_plain_divs_by_density_score():
    rng = random.Random(1)
    for _ in range(200):
        divs = [
            [
                " ".join(prose(rng.random(), rng.randint(3, 80)).split())
                for _ in range(num_paragraphs)
            ]
            for num_paragraphs in rng.choices(range(1, 6), k=5)
        ]
        texts = ["".join(div) for div in divs]
        punctuation_counts = [
            text.count(".") + text.count(",") + len(text) / 100 for text in texts
        ]
        scores = [
            len(text) * count / len(div)
            for text, count, div in zip(texts, punctuation_counts, divs)
        ]
        expected_divs = [
            div for div, score in zip(divs, scores) if score >= max(scores) / 4
        ]
        html = "".join(f"<div><p>{'<p>'.join(div)}</div>" for div in divs)
        assert extract_main_text(html).split("\n") == sum(expected_divs, [])


def test_sample_pages_match_without_name_heuristics(larger_sample_dir):
    htmls = pq.read_table(f"{larger_sample_dir}/pages.parquet")["html"].to_pylist()
    matches = [
        extract_main_text(html) == extract_main_text(html, use_names=False)
        for html in htmls
    ]
    assert sum(matches) >= 0.99 * len(matches)


@pytest.mark.parametrize(
    "scrap", ["a<b ", "<!-- >", '<a b="x>" ', "<a b='", "<script>"]
)
def test_parses_large_unterminated_markup_in_linear_time(scrap):
    start_time = time.process_time()
    assert extract_main_text(ARTICLE_HTML + scrap * (1_000_000 // len(scrap)))
    assert time.process_time() - start_time < 10


def test_decodes_entities_once_and_collapses_whitespace():
    html = "<p>\n a&amp;lt;&#x1F642;&eacute;\t<i>b</i>c&nbsp; 1 < 2 </p><p> </p>"
    assert extract_main_text(html) == "a&lt;🙂é bc 1 < 2"


def test_handles_deep_nesting():
    assert extract_main_text("<div><b>" * 20_000 + "Deep." + "</i>" * 20_000) == "Deep."


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_markup_yields_trimmed_blocks(fragments):
    text = extract_main_text("".join(fragments))
    assert all(
        line == " ".join(line.split()) != "" for line in text.split("\n") if text
    )


def test_replaces_out_of_range_character_reference():
    assert (
        extract_main_text(
            f"<p title='&#{'9' * 5000};'>a&#{'9' * 5000};&#{'0' * 5000}65;"
        )
        == "a�A"
    )


def test_extracts_full_text_for_every_row_without_shuffle(spark):
    htmls = [
        None,
        "",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        "bare text",
        ARTICLE_HTML,
        ARTICLE_HTML,
        ARTICLE_HTML * 3000,
    ]
    expected = [
        "",
        "",
        "",
        "bare text",
        *["\n".join(ARTICLE_PARAGRAPHS * repeats) for repeats in (1, 1, 3000)],
    ]
    pages_df = create_df(spark, "page_id long, html string", enumerate(htmls))
    extracted_df = with_main_text(with_conflicting_columns(pages_df, "text"))
    assert collect_rows(extracted_df.select("page_id", "text")) == list(
        enumerate(expected)
    )
    assert "Exchange" not in executed_plan(extracted_df)
    assert with_main_text(pages_df.limit(0)).count() == 0
