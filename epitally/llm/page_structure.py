"""Extract structural features for HTML elements: position relative to the likely main content, and markup hints.

Class and id names alone are unreliable. Authors put "sidebar" on a whole-page wrapper and "related" on an article
section, and give real boilerplate non-English or meaningless names. Each hint is therefore combined with the element's
position, tag and contents, and elements without a hint still get positional features.
"""

from dataclasses import dataclass
from typing import NamedTuple

from epitally.llm.html_blocks import Element, Page

# Tags, and keywords in class, id and role attributes, that commonly identify the sections of a page.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert anzeige aside banner breadcrumb breadcrumbs comentario "
    "comentarios comment commentaire commentaires comments complementary consent contentinfo cookie cookies copyright "
    "dialog discussion disqus footer gdpr kommentar kommentare login masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo publicidad publicite related replies reply respond share side sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar werbung widget".split()
)
_SITE_HEADER_WORDS = frozenset("header masthead topbar".split())
_CONTENT_WORDS = frozenset("article content entry main post story".split())

# For a title outside an article tag, the article is the smallest enclosing element that holds more than this fraction
# of the non-boilerplate prose.
_ARTICLE_SHARE = 0.3


class ElementContext(NamedTuple):
    """An element's ``zone``, its structural ``features``, and the root element of its page section (``part``)."""

    zone: str
    features: tuple[str, ...]
    part: Element


@dataclass(frozen=True, slots=True)
class _AncestorPath:
    """Summary of an element's ancestors, including the element itself."""

    article: Element | None = None
    has_text: Element | None = None
    in_content: bool = False
    in_header: bool = False
    in_furniture_tag: bool = False
    n_furniture_names: int = 0


def settings(page: Page) -> dict[Element, ElementContext]:
    """Return the structural context of every element on the page."""
    main_element, kind = _find_main_element(page)
    main_path, element = set(), main_element
    while element:
        main_path.add(element)
        element = element.parent

    contexts: dict[Element, ElementContext] = {}
    positions: dict[Element, str] = {}
    for element in page.elements:
        if element in main_path:
            positions[element] = position = (
                "inside" if element is main_element else "around"
            )
            wrapper_features = (f"wrapper:{kind}:{_mark(element)}",)
            contexts[element] = ElementContext(
                position, (f"place:{position}:{kind}", *wrapper_features), element
            )
            continue
        position = positions[element.parent]
        context = contexts[element.parent]
        if position == "around":
            position = "before" if element.number < main_element.number else "after"
            context = ElementContext(
                position,
                (
                    f"place:{position}:{kind}",
                    f"share:{position}:{_text_share_bucket(element, page)}",
                ),
                element,
            )
        positions[element] = position
        contexts[element] = (
            _derive_element_context(element, context, position, page)
            if _mark(element)
            else context
        )
    return contexts


def _mark(element: Element) -> str | None:
    if element.tag in _BOILERPLATE_TAGS or not element.names.isdisjoint(
        BOILERPLATE_WORDS
    ):
        return "furniture"
    if element.tag == "form" or element.has_controls:
        return "form" if element.tag == "form" else "controls"
    return "header" if element.tag == "header" or "header" in element.names else None


def _derive_element_context(
    element: Element, parent_context: ElementContext, position: str, page: Page
) -> ElementContext:
    """Derive the context of an element that has a markup hint.

    A name that only repeats the element's heading is a link anchor, so it does not indicate boilerplate.
    """
    hint, keywords = _mark(element), element.names & BOILERPLATE_WORDS
    if parent_context.zone.endswith(("furniture", "form")):
        return parent_context
    if (
        hint == "furniture"
        and element.tag not in _BOILERPLATE_TAGS
        and element.names <= element.heading_words
    ):
        hint = "titled" if keywords == element.names else "anchored"
    link_density_bucket = round(4 * element.link_chars / max(element.chars, 1))
    features = (
        f"tag:{element.tag}",
        f"links:{link_density_bucket}",
        f"share:{_text_share_bucket(element, page)}",
        *keywords,
    )
    return ElementContext(
        f"{position} {hint}",
        (
            parent_context.features[0],
            *(f"{position} {hint} {feature}" for feature in features),
        ),
        element,
    )


def _text_share_bucket(element: Element, page: Page) -> int:
    return 3 * element.chars // (page.elements[0].chars + 1)


def _find_main_element(page: Page) -> tuple[Element, str]:
    """Return the main content element and a label for how it was selected.

    Prefers the element containing the page's title, then the largest content landmark, then the page root.
    """
    root = page.elements[0]
    paths = _build_ancestor_paths(
        page, _ARTICLE_SHARE * _count_unmarked_prose_chars(page)
    )
    title_paths = (
        paths[block.element] for block in page.blocks if block.element.tag == "h1"
    )
    title_containers = [
        path.article or path.has_text or root
        for path in title_paths
        if not path.in_furniture_tag and (path.in_content or not path.in_header)
    ]
    landmarks = [
        element
        for element, path in paths.items()
        if _is_content(element)
        and element.prose_chars
        and not path.in_furniture_tag
        and not path.n_furniture_names
    ]
    if not title_containers and not landmarks:
        return root, "page"
    best = max(
        title_containers or landmarks,
        key=lambda el: (
            el.tag == "article",
            -paths[el].n_furniture_names,
            el.prose_chars,
        ),
    )
    return (
        best,
        f"{'titled' if title_containers else 'untitled'} {best.tag if best.tag in ('article', 'main') else 'element'}",
    )


def _count_unmarked_prose_chars(page: Page) -> int:
    excluded = set()
    chars = page.elements[0].prose_chars
    for element in page.elements:
        if element.parent in excluded or _mark(element) in ("furniture", "form"):
            chars -= 0 if element.parent in excluded else element.prose_chars
            excluded.add(element)
    return chars


def _build_ancestor_paths(
    page: Page, prose_threshold: float
) -> dict[Element, _AncestorPath]:
    paths: dict[Element, _AncestorPath] = {}
    for element in page.elements:
        parent_path = paths.get(element.parent) or _AncestorPath()
        paths[element] = _AncestorPath(
            element if element.tag == "article" else parent_path.article,
            (
                element
                if element.prose_chars > prose_threshold and _mark(element) != "header"
                else parent_path.has_text
            ),
            parent_path.in_content or _is_content(element),
            parent_path.in_header
            or element.tag == "header"
            or not element.names.isdisjoint(_SITE_HEADER_WORDS),
            parent_path.in_furniture_tag or element.tag in _BOILERPLATE_TAGS,
            parent_path.n_furniture_names
            + (not element.names.isdisjoint(BOILERPLATE_WORDS)),
        )
    return paths


def _is_content(element: Element) -> bool:
    return element.tag in ("article", "main") or not element.names.isdisjoint(
        _CONTENT_WORDS
    )
