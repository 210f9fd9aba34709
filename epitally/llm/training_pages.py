"""Generate synthetic labelled pages for training a content extractor on an unlabelled crawl.

Text sampled from the crawl is inserted into randomized layouts, so the article blocks are known by construction. As on
the real web, class names and ids may be descriptive, misleading, non-English or meaningless.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from html import escape
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import require_columns
from epitally.llm.html_blocks import extract_leaf_blocks
from epitally.llm.page_structure import BOILERPLATE_WORDS
from epitally.sources.tables import single_row

# Ensures the layouts have text even when the input table has none.
FILLER = "<p>The river rose overnight, and by morning the lower road was closed to all traffic.<p>Nobody was hurt."

BODIES = (
    *["html>body"] * 8,
    "html>body>div#page",
    "html>body>div.wrapper",
    "html>body>form#page>main",
)
ARTICLES = (
    *(
        "article",
        "article",
        "main",
        "main>article",
        "div.wrap>article",
        "div#content",
        "div.post",
        "div.entry-content",
    ),
    *(
        "main>div.story",
        "div#main>div.text",
        "section.article-body",
        "div.container>div.row>div.col",
        "div",
    ),
    *("section", "table>tr>td"),
)
ARTICLE_PARTS = (
    *["p"] * 8,
    *(
        "h2",
        "h3",
        "div",
        "pre",
        "blockquote>p",
        "section>p",
        "ul",
        "table",
        "topic",
        "topic",
        "listing",
    ),
)
MENUS = (
    "nav>ul",
    "nav>ul",
    "div.menu>ul",
    "ul.nav",
    "div#navbar>ul",
    "ol.breadcrumb",
    "header>nav>ul",
    "div>ul",
)
HEADERS = (
    "header",
    "header>div",
    "div#header",
    "div.site-header",
    "div.masthead",
    "div.topbar",
)
NOTICES = (
    "div.cookie-banner",
    "div#consent",
    "div.notice",
    "div.alert",
    "div.modal>div.modal-content",
    "dialog",
)
ADVERTS = (
    "div.ad",
    "div.ads",
    "div.advert",
    "div.sponsored",
    "aside.promo",
    "div#banner",
    "div.ad-slot>div",
)
SIDEBARS = (
    "aside",
    "aside>section",
    "div.sidebar",
    "div#sidebar>div.widget",
    "section.related",
    "aside>article",
)
FORMS = ("form", "form>fieldset", "div.newsletter>form", "div.subscribe", "div.share")
COMMENT_AREAS = (
    "section#comments",
    "div.comments",
    "div.comment-list",
    "section.discussion",
    "div.replies",
)
COMMENTS = (
    "div.comment",
    "article.comment",
    "article",
    "div",
    "blockquote",
    "div.comment>div.content",
    "ol>li",
)
FOOTERS = (
    "footer",
    "footer",
    "footer>div",
    "div#footer",
    "div.site-footer",
    "div.copyright",
)

# Class names unknown to the extractor, wrapper class templates for boilerplate keywords, and real section headings.
UNKNOWN_NAMES = (
    "css-1x9f2k",
    "sc-bdVaJa",
    "col-md-4",
    "reacties",
    "barra-lateral",
    "hinweis",
    "pied-de-page",
    "b_7",
)
WRAPPER_NAMES = (
    "content-{}-wrap",
    "site-content right-{}",
    "layout {}-open",
    "{}-container",
    "grid-{}",
)
TOPICS = ("Discussion", "Cookies", "Navigation", "Consent", "Copyright", "Notice")


def generate_synthetic_pages(
    pages: DataFrame,
    n_pages: int = 600,
    sample_size: int = 100,
    max_page_bytes: int = 200_000,
) -> DataFrame:
    """Generate ``n_pages`` rows of ``html`` and ``main_text`` using text sampled from ``pages``.

    Generation runs in a single task. At most ``sample_size`` pages of up to ``max_page_bytes`` each are sampled by HTML
    hash. The sample only supplies text, so input with no text still produces ``n_pages`` rows.
    """
    require_columns(pages, ["html"], "the page table")

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        markup = sorted(html for batch in batches for html in batch["html"].to_pylist())
        texts = [
            block.text
            for html in markup
            for block in extract_leaf_blocks(html)
            if not block.link_share
        ]
        yield pa.RecordBatch.from_pylist(
            [PageGenerator(texts, Random(seed)).page() for seed in range(n_pages)]
        )

    sample = (
        pages.filter(F.octet_length("html") <= max_page_bytes)
        .select("html", F.xxhash64("html").alias("turn"))
        .orderBy("turn")
        .limit(sample_size)
        .select(F.make_valid_utf8("html").alias("html"))
    )
    filler = single_row(pages.sparkSession).select(F.lit(FILLER).alias("html"))
    return (
        sample.union(filler)
        .repartition(1)
        .mapInArrow(generate_pages, "html string, main_text string")
    )


class PageGenerator:
    """Generates a single random page and its main text label."""

    def __init__(self, texts: list[str], rng: Random) -> None:
        self.texts, self.random = texts, rng
        self.main_lines: list[str] = []
        self.uses: Counter[str] = Counter()

    def page(self) -> dict[str, str]:
        """Return the ``html`` and ``main_text`` of an article surrounded by random boilerplate."""
        before = self.beside(
            0.6,
            self.header,
            self.menu,
            self.link_bar,
            self.notice,
            self.advert,
            self.sidebar,
        )
        article = self.within(ARTICLES, self.article())
        if self.random.random() < 0.15:
            article = re.sub(
                r"^<(\w+)[^>]*", rf'<\1 class="post {self.misleading_name()}"', article
            )
        middle = article + self.beside(
            0.5, self.comments, self.sidebar, self.form, self.advert
        )
        if self.random.random() < 0.3:
            middle = f'<div class="{self.misleading_name()}">{middle}</div>'
        after = self.beside(0.3, self.menu, self.notice) + self.beside(0.9, self.footer)
        html = self.within(BODIES, before + middle + after)
        return {"html": html, "main_text": "\n".join(self.main_lines)}

    def article(self) -> str:
        """Render headings, paragraphs, lists, quotations and tables, with boilerplate between and after them."""
        title_template = self.random.choice(
            ["<h1>{}</h1>"] * 8 + ["<h2>{}</h2>", "<header><h1>{}</h1></header>"]
        )
        parts = [title_template.format(self.main(10))]
        for _ in range(self.random.choice([1, 1, 2, 4, 6, 10])):
            kind = self.random.choice(ARTICLE_PARTS)
            if kind == "ul":
                parts.append(
                    self.within(["ul", "ol"], f"<li>{self.main(8)}<li>{self.main(8)}")
                )
            elif kind == "table":
                parts.append(f"<table><tr><th>{self.main(2)}<td>{self.main(4)}</table>")
            elif kind == "topic":
                parts.append(self.topic())
            elif kind == "listing":
                parts.append(
                    f"<div><button>Copy</button><pre>{self.main(20)}</pre></div>"
                )
            else:
                parts.append(
                    self.within([kind], self.main(6 if kind.startswith("h") else 150))
                )
            parts.append(
                self.some(
                    0.04,
                    self.advert,
                    self.sidebar,
                    self.form,
                    self.notice,
                    self.menu,
                    self.prompt,
                )
            )
        return "".join(parts) + self.some(
            0.15, self.comments, self.footer, self.further_reading
        )

    def topic(self) -> str:
        """Render an article section whose id is derived from a heading that contains a boilerplate keyword."""
        words = [
            self.random.choice(sorted(BOILERPLATE_WORDS)),
            self.random.choice(["in", "costs"]),
        ]
        self.random.shuffle(words)
        heading = self.once(
            self.random.choice([" ".join(words)] * 2 + [self.random.choice(TOPICS)])
        )
        self.main_lines.append(heading)
        selectors = [
            f"{tag}#{heading.lower().replace(' ', '-')}" for tag in ("section", "div")
        ]
        return self.within(selectors, f"<h2>{heading}</h2><p>{self.main(150)}</p>")

    def main(self, max_words: int) -> str:
        """Record and render a line of main text, occasionally with a link."""
        self.main_lines.append(line := self.text(max_words))
        link_end = (
            self.random.randint(1, len(line)) if self.random.random() < 0.15 else 0
        )
        return f'<a href="/">{escape(line[:link_end])}</a>{escape(line[link_end:])}'

    def header(self) -> str:
        """Render a header with the site name and tagline."""
        return self.within(
            HEADERS,
            self.within(["h1", "h2", "div"], escape(self.text(3))) + self.prose(10),
        )

    def menu(self) -> str:
        """Render a navigation menu as a list of links."""
        return self.within(
            MENUS,
            "".join(
                f"<li>{self.link(2)}</li>" for _ in range(self.random.randint(1, 5))
            ),
        )

    def link_bar(self) -> str:
        """Render a row of links in a generic element with no class or id."""
        return self.within(
            ["div", "p", "table>tr>td"], " ".join(self.link(2) for _ in range(3))
        )

    def notice(self) -> str:
        """Render a consent banner or alert."""
        return self.within(NOTICES, self.prose(60))

    def prompt(self) -> str:
        """Render a notice that can only be identified by its button."""
        return self.within(
            [f"div.{name}" for name in UNKNOWN_NAMES],
            f"{self.prose(30)}<button>OK</button>",
        )

    def further_reading(self) -> str:
        """Render related links with a heading-derived id or class, so they resemble an article section."""
        heading = self.random.choice(
            ["Related", "Related posts", "Share this", "Sponsored links"]
        )
        links = "".join(
            f"<li>{self.link(8)}</li>" for _ in range(self.random.randint(1, 3))
        )
        selectors = [
            f"{element}{heading.lower().replace(' ', '-')}"
            for element in ("section#", "div.")
        ]
        return self.within(selectors, f"<h2>{heading}</h2><ul>{links}</ul>")

    def advert(self) -> str:
        """Render a text ad or sponsored link."""
        return self.within(
            ADVERTS, self.random.choice([self.prose, self.prose, self.link])(150)
        )

    def sidebar(self) -> str:
        """Render a sidebar with teasers for other pages."""
        return self.within(
            SIDEBARS,
            f"<h3>{escape(self.text(3))}</h3>{self.prose(150)}<p>{self.link(8)}</p>",
        )

    def form(self) -> str:
        """Render a form with one input field."""
        return self.within(
            FORMS,
            f"{self.prose(30)}<div><label>{escape(self.text(2))}</label><input></div>",
        )

    def comments(self) -> str:
        """Render a reader comments section."""
        posts = "".join(
            self.within(COMMENTS, self.prose(150))
            for _ in range(self.random.randint(1, 3))
        )
        heading = self.random.choice(
            ["", f"<h2>{escape(self.text(2))}</h2>", "<h2>3 Comments and replies</h2>"]
        )
        return self.within(COMMENT_AREAS, heading + posts)

    def footer(self) -> str:
        """Render a footer, sometimes with a copyright symbol."""
        return self.within(
            FOOTERS, self.random.choice(["", "&copy; "]) + self.prose(40)
        )

    def prose(self, max_words: int) -> str:
        """Render boilerplate text, either unwrapped or as a paragraph."""
        return self.random.choice(["{}", "<p>{}</p>"]).format(
            escape(self.text(max_words))
        )

    def link(self, max_words: int) -> str:
        """Render boilerplate text as a link."""
        return f'<a href="/">{escape(self.text(max_words))}</a>'

    def text(self, max_words: int) -> str:
        """Return up to ``max_words`` words from the start of a randomly chosen text block."""
        return self.once(
            " ".join(self.random.choice(self.texts).split(" ", max_words)[:max_words])
        )

    def once(self, text: str) -> str:
        """Prefix text already used on this page with its occurrence number to keep labels unambiguous."""
        self.uses[text] += 1
        return text if self.uses[text] == 1 else f"{self.uses[text]}{text}"

    def misleading_name(self) -> str:
        """Return an article wrapper class name that contains a boilerplate keyword."""
        word = self.random.choice(["sidebar", "nav", "comments", "menu", "ads"])
        return self.random.choice(WRAPPER_NAMES).format(word)

    def beside(self, probability: float, *renderers: Callable[[], str]) -> str:
        """Render parts like ``some``, but occasionally strip a part's semantic tags and descriptive classes and ids."""

        def maybe_obfuscate(render: Callable[[], str]) -> str:
            markup = render()
            if self.random.random() < 0.25 and "<h1" not in markup:
                markup = re.sub(
                    r"(</?)(?:article|aside|dialog|footer|form|header|nav)\b",
                    r"\1div",
                    markup,
                )
                replacement = self.random.choice(
                    ["", *(f' class="{name}"' for name in UNKNOWN_NAMES)]
                )
                return re.sub(r' (?:class|id)="[^"]*"', replacement, markup)
            return markup

        return self.some(
            probability, *(partial(maybe_obfuscate, render) for render in renderers)
        )

    def some(self, probability: float, *renderers: Callable[[], str]) -> str:
        """Call each renderer with the given probability, in random order, and concatenate the results."""
        return "".join(
            render()
            for render in self.random.sample(renderers, len(renderers))
            if self.random.random() < probability
        )

    def within(self, selectors: Sequence[str], content: str) -> str:
        """Wrap ``content`` in the nested elements described by a randomly chosen CSS-style selector."""
        for element in reversed(self.random.choice(selectors).split(">")):
            tag, separator, name = element.partition("#" if "#" in element else ".")
            attribute = (
                f' {"id" if separator == "#" else "class"}="{name}"' if name else ""
            )
            content = f"<{tag}{attribute}>{content}</{tag}>"
        return content
