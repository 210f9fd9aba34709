"""URL encoding for WARC records, and SURT sort keys for the archive index."""

import re
from string import punctuation
from urllib.parse import quote

NO_URL = "about:blank"

_PARTS = re.compile(
    r"""[a-z][a-z0-9+.-]*://  (?:[^/?\#]*@)?  (?:www\.)?  (?P<host>[^/?\#:]*)
        (?::(?:80|443)(?![0-9]))?  (?P<port>:[0-9]*)?  /?  (?P<rest>[^\#]*)""",
    re.IGNORECASE | re.VERBOSE,
)
_UNPRINTABLE = re.compile(r"[^!-~]")


def encode_target_uri(url: str | None) -> str:
    """Percent-encode everything except visible ASCII characters. Return ``NO_URL`` for a null or empty URL."""
    if not url:
        return NO_URL
    return quote(url, punctuation) if _UNPRINTABLE.search(url) else url


def surt_key(url: str | None) -> str:
    """Return the SURT key of a URL: the reversed host, followed by the path and query.

    ``https://www.news.example.org/a?b#c`` becomes ``org,example,news)/a?b``. A URL without a host is its own key.
    """
    uri = encode_target_uri(url)
    if not (parts := _PARTS.match(uri)):
        return uri
    host, port, path_and_query = parts.groups("")
    return f"{','.join(reversed(host.lower().split('.')))}{port})/{path_and_query}"
