"""Test HTML leaf block parsing, CRF decoding and extraction accuracy on held-out pages. All pages are synthetic."""

from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from epitally.llm.crf import ChainCrf, Sequences, fit_crf
from epitally.llm.html_blocks import extract_leaf_blocks
from epitally.llm.main_text import extract_main_text, train_extractor
from tests.llm.corpus import prose, with_columns
from tests.support import rows, table

MARKUP = "<p> </p> <li> <td> <tr> <b> </b> <p\thidden> <svg> </li> <body> <![ <!-- < & x".split(
    " "
)
LABELLED_SCHEMA = "html string, main_text string"


def make_labelled_page(rng: Random) -> tuple[str, str]:
    def make_boilerplate() -> str:
        templates = [
            "<nav><a href=/>{}</a></nav>",
            "<aside><p>{}</aside>",
            "<div class='adSlot'>{}</div>",
        ]
        templates += [
            "<section id=comments><article><p>{}</article></section>",
            "<footer>{}</footer>",
            "",
            "",
        ]
        return rng.choice(templates).format(prose(rng, rng.randint(1, 30)))

    title, *lines = (prose(rng, rng.randint(1, 40)) for _ in range(rng.randint(2, 6)))
    body = "".join(f"<p>{line}</p>{make_boilerplate()}" for line in lines)
    tag = rng.choice(["article", "main", "div"])
    return (
        f"{make_boilerplate()}<{tag}><h1>{title}</h1>{body}</{tag}>{make_boilerplate()}",
        "\n".join([title, *lines]),
    )


@pytest.fixture(scope="module")
def extractor(spark) -> ChainCrf:
    pages = [make_labelled_page(Random(seed)) for seed in range(150)]
    return train_extractor(
        table(spark, LABELLED_SCHEMA, [*pages, (None, "x"), ("<p>x", None), ("", "")]),
        most_pages=120,
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<title>no</title><p>a &amp; <b>b</b>c&nbsp;\n d<br>e<p>&#233;&lt;",
            ["a & bc d e", "é<"],
        ),
        ("a<script>var t='</p>';</script>b<!-- no --><style>p{}</style>c", ["abc"]),
        (
            "<div>a<p hidden>no<p>b</p>c<span style='display: none'>no</span>d</div>",
            ["a", "b", "cd"],
        ),
        (
            "<ul><li>a<li>b</ul></div></b><table><tr><td>c<td>d</table>e",
            ["a", "b", "c", "d", "e"],
        ),
        ("<p>a<noscript><div>no</div></noscript>b<![odd]>c<button>no", ["abc"]),
        ("<div><p>a<button>no</div>b", ["a", "b"]),
    ],
)
def test_leaf_blocks_contain_only_visible_text(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


@given(st.lists(st.sampled_from(MARKUP)))
def test_parses_arbitrary_markup_without_empty_blocks(fragments):
    assert all(block.text for block in extract_leaf_blocks("".join(fragments)))


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(11)
    lengths = np.array([7, 0, 1, 5])
    steps = rng.integers(0, 2, 13)
    crf = ChainCrf(
        {str(n): rng.normal() for n in range(13)}, rng.normal(size=(2, 2, 2))
    )

    def find_best_labels(start: int, length: int) -> tuple[int, ...]:
        def score(labels: tuple[int, ...]) -> float:
            emission_score = sum(
                crf.weights[str(start + n)] * label for n, label in enumerate(labels)
            )
            return emission_score + sum(
                crf.transitions[steps[start + n], labels[n - 1], labels[n]]
                for n in range(1, length)
            )

        return max(product((0, 1), repeat=length), key=score)

    decoded = crf.decode(Sequences([[str(n)] for n in range(13)], steps, lengths))
    assert tuple(decoded) == find_best_labels(0, 7) + find_best_labels(
        7, 1
    ) + find_best_labels(8, 5)


def test_items_without_features_inherit_neighbouring_label():
    features = [["yes"], [], [], ["no"], [], []] * 20
    labels = np.array([True, True, True, False, False, False] * 20)
    sequences = Sequences(features, np.zeros(120, int), np.full(40, 3))
    assert (fit_crf(sequences, labels, step_kinds=1).decode(sequences) == labels).all()


def test_exact_match_accuracy_on_held_out_pages(spark, extractor):
    pages_df = table(
        spark,
        LABELLED_SCHEMA,
        [make_labelled_page(Random(seed)) for seed in range(1000, 1200)],
    )
    assert (
        extract_main_text(pages_df, extractor).filter("text = main_text").count() >= 198
    )


def test_handles_edge_case_rows(spark, extractor):
    long_html = "<article>" + "<p>One more line of it." * 20_000
    nested_html = "<main>" + "<div>" * 5000 + "<p>Far down, but still the text."
    input_rows = [
        (None, "<nav><a href=/>menu</a>"),
        (1, None),
        (2, ""),
        (3, long_html),
        (4, nested_html),
        (4, nested_html),
    ]
    pages_df = with_columns(
        table(spark, "page_id long, html string", input_rows), "text"
    )
    assert rows(extract_main_text(pages_df, extractor), "page_id", "text") == [
        *((page_id, "") for page_id in (None, 1, 2)),
        (3, "\n".join(["One more line of it."] * 20_000)),
        *[(4, "Far down, but still the text.")] * 2,
    ]
    untrained_extractor = train_extractor(table(spark, LABELLED_SCHEMA, []))
    assert set(
        rows(
            extract_main_text(pages_df.filter("page_id = 4"), untrained_extractor),
            "text",
        )
    ) == {("",)}
    assert extract_main_text(pages_df.limit(0), extractor).collect() == []
