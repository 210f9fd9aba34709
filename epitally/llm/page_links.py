"""DataFrame expressions that parse URLs and extract redirects and canonical links from HTML and HTTP headers."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import require_columns
from epitally.llm.words import WHITESPACE

# Also match comments and raw text elements, so that tags inside them are skipped. Anything unclosed matches to the end
# of the page, which keeps the search linear.
_HEAD_TAG_PATTERN = r"""(?isx) <(?: !--.*?(?:-->|\z)
                          | (script|style|textarea|title)\b.*?(?:</\1|\z)
                          | ((?:link|meta|base)\s[^>]*+) )"""
_ATTRIBUTE_PATTERN = r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
_REFRESH_TARGET_PATTERN = (
    r"""(?is)^\s*+[\d.]++\s*+[;,\s]?\s*+(?:url\s*+=\s*+)?["']?([^"']*)"""
)
_HEADER_LINK_PATTERN = r"""<([^<>]*+)>((?:[^,"]++|"[^"]*+")*+)"""
_REL_CANONICAL_PATTERN = r"""(?ix) ^(?:[^";]++|"[^"]*+"|;(?!\s*+rel\s*+=))*+ ;\s*+rel\s*+=\s*+
                          (?:canonical\s*+(?:;|\z) | "(?:[^"]*\s)?canonical[\s"])"""
_SCHEME_PATTERN = "^[A-Za-z][A-Za-z0-9+.-]*+:"

# HTTP status codes that redirect the client to another URL (RFC 9110, section 15.4).
_REDIRECT_STATUS_CODES = (301, 302, 303, 307, 308)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return ascii_lower(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def extract_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``. Returns an empty string if the URL is null or has no host."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*+([^?#]*)", 1), F.lit(""))


def normalise_address(url: Column) -> Column:
    """Lowercase a URL's scheme and host and strip its fragment. Returns null if it has no ``://``."""
    scheme, path_and_query = F.substring_index(url, "://", 1), F.regexp_extract(
        url, "://[^/?#]*+([^#]*)", 1
    )
    return F.when(
        url.contains("://"),
        F.concat(ascii_lower(scheme), F.lit("://"), extract_host(url), path_and_query),
    )


def resolve_reference(base: Column, reference: Column) -> Column:
    """Resolve a URL reference against the ``base`` URL (RFC 3986, section 5)."""
    origin = F.regexp_extract(base, "(?s)^.*?://[^/?#]*", 0)
    path, suffix = (
        F.regexp_extract(reference, "(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = F.regexp_extract(extract_path(base), "(?s)^(.*)/", 1)
    absolute_path = F.when(path.startswith("/"), path).otherwise(
        F.concat(base_dir, F.lit("/"), path)
    )
    return (
        F.when(reference.rlike(_SCHEME_PATTERN), reference)
        .when(
            reference.startswith("//"),
            F.concat(F.regexp_extract(base, _SCHEME_PATTERN, 0), reference),
        )
        .when(
            reference.startswith("?"), F.concat(origin, extract_path(base), reference)
        )
        .when(path == "", base)
        .otherwise(F.concat(origin, _remove_dot_segments(absolute_path), suffix))
    )


def extract_html_links(pages: DataFrame) -> DataFrame:
    """Extract 'canonical' links and meta refresh 'redirect' links from ``html`` as ``source, target, kind``.

    References are resolved against the page's first ``base`` tag with an ``href``, falling back to its ``url``. Pages
    may have any length. A page without a ``url`` or ``html`` produces no links, and duplicate pages produce duplicate
    links. Other columns are dropped.
    """
    require_columns(pages, ["url", "html"], "the page table")
    url, tag = F.col("url"), F.col("tag")
    is_canonical = tag.ilike("link%") & _extract_attribute(tag, "rel").rlike(
        r"(?i)(^|\s)canonical(\s|$)"
    )
    is_refresh = tag.ilike("meta%") & (
        F.lower(_extract_attribute(tag, "http-equiv")) == "refresh"
    )
    target = F.when(is_canonical, _extract_attribute(tag, "href")).when(
        is_refresh,
        F.regexp_extract(
            _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
        ),
    )
    base_hrefs = F.transform(
        "tags", lambda t: F.when(t.ilike("base%"), _extract_attribute(t, "href"))
    )
    return (
        pages.filter(url.contains("://"))
        .select(
            "url",
            F.regexp_extract_all("html", F.lit(_HEAD_TAG_PATTERN), 2).alias("tags"),
        )
        .select(
            "url",
            "tags",
            _clean_reference(
                F.coalesce(F.get(F.array_compact(base_hrefs), 0), F.lit(""))
            ).alias("base"),
        )
        # With a plain explode, Spark would run the regex a second time to filter out pages without tags.
        .select("url", "base", F.explode_outer("tags").alias("tag"))
        .filter(tag.rlike("(?i)canonical|refresh"))
        .withColumns(
            {
                "base": resolve_reference(url, F.col("base")),
                "reference": _clean_reference(target),
            }
        )
        .filter("reference != ''")
        .select(
            url.alias("source"),
            resolve_reference(F.col("base"), F.col("reference")).alias("target"),
            F.when(tag.ilike("link%"), "canonical").otherwise("redirect").alias("kind"),
        )
    )


def extract_header_links(responses: DataFrame) -> DataFrame:
    """Extract links from a crawl log with ``url``, ``status`` and the ``location`` and ``link`` headers.

    The output schema matches ``extract_html_links``. A Location header counts as a 'redirect' only with a redirect
    status code. A Link header entry (RFC 8288) counts only if its first ``rel`` includes 'canonical'. Null and empty
    values produce no links, and duplicate rows produce duplicate links.
    """
    require_columns(responses, ["url", "status", "location", "link"], "the crawl log")

    def build_link(condition: Column, reference: Column, kind: str) -> Column:
        trimmed = F.when(condition, F.btrim(reference, F.lit(WHITESPACE)))
        return F.struct(trimmed.alias("reference"), F.lit(kind).alias("kind"))

    targets, parameters = (
        F.regexp_extract_all(
            F.nvl("link", F.lit("")), F.lit(_HEADER_LINK_PATTERN), group
        )
        for group in (1, 2)
    )
    canonical = F.zip_with(
        targets,
        parameters,
        lambda target, params: build_link(
            params.rlike(_REL_CANONICAL_PATTERN), target, "canonical"
        ),
    )
    redirect = build_link(
        F.col("status").try_cast("int").isin(*_REDIRECT_STATUS_CODES),
        F.col("location"),
        "redirect",
    )
    return (
        responses.filter(F.col("url").contains("://"))
        .select(
            F.col("url").alias("source"), F.inline(F.array_append(canonical, redirect))
        )
        .filter("reference != ''")
        .select(
            "source",
            resolve_reference(F.col("source"), F.col("reference")).alias("target"),
            "kind",
        )
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    """Return the value of the attribute's first occurrence, with surrounding quotes removed."""
    names, values = (
        F.regexp_extract_all(text, F.lit(_ATTRIBUTE_PATTERN), group)
        for group, text in ((1, ascii_lower(tag)), (2, tag))
    )
    value = F.get(values, (F.array_position(names, name) - 1).cast("int"))
    return F.regexp_replace(value, r"""(?s)^(["'])(.*)\1\z""", "$2")


def _clean_reference(value: Column) -> Column:
    return F.replace(F.btrim(value, F.lit(WHITESPACE)), F.lit("&amp;"), F.lit("&"))


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        without_last = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", without_last)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(F.regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
    normalised = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
    return F.when(path.contains("/."), normalised).otherwise(path)
