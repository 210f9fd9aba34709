"""Main text extraction from HTML. A conditional random field (CRF) labels each leaf block as content or boilerplate."""

from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import require_columns
from epitally.llm.arrays import limit_arrow_batch_size, slice_bounds, split_batches
from epitally.llm.crf import ChainCrf, Sequences, fit_crf
from epitally.llm.html_blocks import Block, Element, parse_page
from epitally.llm.page_structure import ElementContext, settings

# Transition types between consecutive blocks. Adjacent blocks in the same container almost always share a label.
_STEP_KINDS = _IN_ONE_CONTAINER, _IN_ONE_PART, _INTO_ANOTHER_PART = range(3)

_EXAMPLE_TYPE = pa.list_(
    pa.struct(
        {"features": pa.list_(pa.string()), "step": pa.int64(), "is_main": pa.bool_()}
    )
)


def train_extractor(
    labelled_pages: DataFrame, most_pages: int = 2_000, max_page_bytes: int = 500_000
) -> ChainCrf:
    """Train the CRF on pages with ``html`` and the expected ``main_text``, which has one line per block.

    The model is fitted on the driver, using at most ``most_pages`` pages of up to ``max_page_bytes`` each, sampled by a
    hash of their HTML. Pages with a null in either column are skipped. A model trained on no pages extracts no text.
    """
    require_columns(
        labelled_pages, ["html", "main_text"], "the table of labelled pages"
    )

    def build_examples(batch: pa.RecordBatch) -> pa.RecordBatch:
        examples = map(
            _label_blocks, batch["html"].to_pylist(), batch["main_text"].to_pylist()
        )
        return pa.record_batch({"blocks": pa.array(examples, _EXAMPLE_TYPE)})

    pages = (
        labelled_pages.filter(
            f"octet_length(html) <= {max_page_bytes} AND main_text IS NOT NULL"
        )
        .selectExpr("html", "main_text", "xxhash64(html) AS turn")
        .orderBy("turn")
        .limit(most_pages)
        .selectExpr(
            "make_valid_utf8(html) AS html", "make_valid_utf8(main_text) AS main_text"
        )
        .mapInArrow(
            lambda batches: map(build_examples, split_batches(batches, "html")),
            "blocks array<struct<features: array<string>, step: long, is_main: boolean>>",
        )
        .toArrow()["blocks"]
        .combine_chunks()
    )
    features, transitions, labels = pages.flatten().flatten()
    sequences = Sequences(
        features.to_pylist(),
        transitions.to_numpy(),
        pc.list_value_length(pages).to_numpy(),
    )
    return fit_crf(sequences, labels.to_numpy(zero_copy_only=False), len(_STEP_KINDS))


def extract_main_text(pages: DataFrame, extractor: ChainCrf) -> DataFrame:
    """Add a ``text`` column with the main text blocks of each page's ``html``, one per line. Requires no shuffle.

    Null or empty HTML, or a page without an article, produces an empty string. Pages may have any length and nesting
    depth. Rows are processed independently. Other columns pass through, and empty input produces empty output.
    """
    require_columns(pages, ["html"], "the page table")
    limit_arrow_batch_size(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html_batch in batches:
            for start, stop in slice_bounds(html_batch):
                yield pa.array(
                    extract_main_text_batch(
                        html_batch[start:stop].to_pylist(), extractor
                    ),
                    pa.string(),
                )

    return pages.withColumn("text", extract(F.make_valid_utf8("html")))


def extract_main_text_batch(
    html_batch: list[str | None], extractor: ChainCrf
) -> list[str]:
    """Return the main text of each page in a small batch."""
    pages = [_featurise_blocks(html) for html in html_batch]
    lengths = np.array([len(blocks) for blocks in pages])
    features = [features for blocks in pages for _, features, _ in blocks]
    transitions = np.array(
        [transition for blocks in pages for _, _, transition in blocks], int
    )
    labels = np.split(
        extractor.decode(Sequences(features, transitions, lengths)),
        np.cumsum(lengths)[:-1],
    )
    return [
        "\n".join(text for text, _, _ in compress(*page))
        for page in zip(pages, labels, strict=True)
    ]


def _label_blocks(html: str, main_text: str) -> list[tuple[list[str], int, bool]]:
    """Label blocks by aligning them with the lines of ``main_text``.

    The alignment preserves order, so a teaser that repeats a line of the article is not labelled as main text.
    """
    blocks = _featurise_blocks(html)
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    matches = SequenceMatcher(
        None, [text for text, _, _ in blocks], lines, autojunk=False
    ).get_matching_blocks()
    main_indices = {
        match.a + offset for match in matches for offset in range(match.size)
    }
    return [
        (features, transition, index in main_indices)
        for index, (_, features, transition) in enumerate(blocks)
    ]


def _featurise_blocks(html: str | None) -> list[tuple[str, list[str], int]]:
    """Return each block's text, features and incoming transition type."""
    page = parse_page(html)
    contexts = settings(page)
    elements = [block.element for block in page.blocks]
    transitions = [
        _INTO_ANOTHER_PART,
        *(
            _step(previous, current, contexts)
            for previous, current in pairwise(elements)
        ),
    ]
    return [
        (
            block.text,
            _extract_block_features(block, contexts[block.element]),
            transitions[i],
        )
        for i, block in enumerate(page.blocks)
    ]


def _extract_block_features(block: Block, context: ElementContext) -> list[str]:
    text = block.text
    tag = block.element.tag
    zone = context.zone
    length_bucket = min((text.count(" ") + 1).bit_length(), 7)
    link_density_bucket = round(4 * block.link_share)
    return [
        f"tag:{tag}",
        f"zone:{zone}",
        f"zone and tag:{zone}:{tag}",
        f"words:{zone}:{length_bucket}",
        f"links:{zone}:{link_density_bucket}",
        f"links and tag:{link_density_bucket}:{tag}",
        f"sentence:{zone}:{text[-1] in '.!?…。'}",
        f"copyright:{zone}:{text[0] == '©'}",
        *context.features,
        *(f"within:{tag}" for tag in block.element.ancestors),
    ]


def _step(
    previous: Element, current: Element, contexts: dict[Element, ElementContext]
) -> int:
    if contexts[previous].part is not contexts[current].part:
        return _INTO_ANOTHER_PART
    return _IN_ONE_CONTAINER if previous.parent is current.parent else _IN_ONE_PART
