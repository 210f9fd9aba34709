"""Test the HTML extraction job on the sample pages and on synthetic layouts not seen in training."""

import html
import re

import pyarrow as pa
import pyarrow.parquet as pq

from epitally.llm import jobs

FIRST_PARAGRAPH = "The council met on Tuesday and agreed to repair the old bridge before the winter floods."
SECOND_PARAGRAPH = (
    "Work will begin in March, and the road will stay open to cyclists throughout."
)
OTHER_PARAGRAPH = "This is a fairly long sentence that reads like prose but is no part of the article at all."
BODY = f"<h1>Bridge</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LAYOUTS = [
    BODY,
    f"<header><h1>Site</h1><p>{OTHER_PARAGRAPH}</p></header><main>{BODY}</main><footer><p>{OTHER_PARAGRAPH}</p></footer>",
    f"<div id=cookie-notice><p>{OTHER_PARAGRAPH}</p><button>OK</button></div><div class=post-body>{BODY}</div>",
    f"<article>{BODY}<section class=comments><h2>Comments</h2><div><p>{OTHER_PARAGRAPH}</p></div></section></article>",
    f"<article><h1>Bridge</h1><p>{FIRST_PARAGRAPH}<div class='ad top'>{OTHER_PARAGRAPH}</div><aside>{OTHER_PARAGRAPH}</aside><p>{SECOND_PARAGRAPH}</article>",
    f"<main><article>{BODY}</article><form><p>{OTHER_PARAGRAPH}<label>Mail</label></form><aside><p>{OTHER_PARAGRAPH}</aside></main>",
    f"<table><tr><td><a href=/>Home</a> <a href=/n>News</a><td>{BODY}</table><div class=footer>{OTHER_PARAGRAPH}</div>",
    f"<div role=navigation><a href=/>Home</a></div><div role=main>{BODY}</div><div role=complementary>{OTHER_PARAGRAPH}</div>",
    f"<form id=whole-page><nav><a href=/>Home</a></nav><main><article>{BODY}</article></main></form>",
    f"<div class='layout has-sidebar'><main>{BODY}</main><div class=sidebar><p>{OTHER_PARAGRAPH}</p></div></div>",
    f"<article class='post category-social tag-menu'>{BODY}</article><div id=disqus-comments><p>{OTHER_PARAGRAPH}</p></div>",
    f"<div class=content-sidebar-wrap><main><article>{BODY}</article></main><aside><p>{OTHER_PARAGRAPH}</aside></div>",
    f"<div class='site-content right-sidebar'><div>{BODY}</div><div class=widget-area><p>{OTHER_PARAGRAPH}</div></div>",
    f"<nav class=wy-nav-side><a href=/>Docs</a></nav><div class=wy-nav-content><div role=main>{BODY}</div></div>",
    f"<article class='post comments-open'>{BODY}</article>",
    f"<article>{BODY}</article><div id=disqus_thread><p>{OTHER_PARAGRAPH}</p></div>",
    f"<main><article>{BODY}<div class=kommentare><p>{OTHER_PARAGRAPH}</p></div></article></main>",
    f"<main><article>{BODY}</article><div><h3>What readers say</h3><p>{OTHER_PARAGRAPH}</p><p>{OTHER_PARAGRAPH * 3}</p></div></main>",
    f"<div class=_3xQz9><p>{OTHER_PARAGRAPH}</p><button>OK</button></div><article>{BODY}</article><div class=k8>{OTHER_PARAGRAPH}</div>",
]
SECTIONS = {
    f"<article>{BODY}<section id={name.lower().replace(' ', '-')}><h2>{name}</h2><p>{OTHER_PARAGRAPH}</section></article>": name
    for name in ("Related work", "Social impact", "Side effects")
}
LONG_BODY = f"<div><div class=lede>{BODY}</div><div>{f'<p>{OTHER_PARAGRAPH}' * 9}</div></div><footer>{OTHER_PARAGRAPH}</footer>"


def extract_article_text(page: str) -> str:
    blocks = re.split(
        "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    lines = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
        for block in blocks
    )
    return "\n".join(filter(None, lines))


def test_extracts_article_text_from_every_page(spark, medium_tables, tmp_path):
    sample_pages = pq.read_table(f"{medium_tables}/pages.parquet")["html"].to_pylist()
    markup = [*sample_pages, *LAYOUTS, None, *SECTIONS, LONG_BODY]
    pages = pa.table(
        {
            "page_id": range(len(markup)),
            "url": ["https://example.org/"] * len(markup),
            "html": markup,
        }
    )
    pq.write_table(pages, tmp_path / "pages.parquet")
    expected = [
        *map(extract_article_text, sample_pages),
        *[f"Bridge\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"] * len(LAYOUTS),
        "",
    ]
    expected += [
        f"Bridge\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}\n{heading}\n{OTHER_PARAGRAPH}"
        for heading in SECTIONS.values()
    ]
    expected.append(
        "\n".join(["Bridge", FIRST_PARAGRAPH, SECOND_PARAGRAPH, *[OTHER_PARAGRAPH] * 9])
    )
    actual = jobs.html_extraction(spark, str(tmp_path)).collect()
    assert [
        markup[row.page_id][:60] for row in actual if row.text != expected[row.page_id]
    ] == []
    assert sorted((row.page_id, row.n_chars) for row in actual) == list(
        enumerate(map(len, expected))
    )
