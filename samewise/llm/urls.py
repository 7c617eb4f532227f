"""Column functions for parsing URLs and extracting canonical links and refresh redirects from HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from samewise.llm.words import ascii_lower

# Query parameters used only for traffic attribution.
TRACKING_PARAMETERS = r"(?i)^(utm_\w*|gclid|fbclid|msclkid)(=|$)"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Also match comments and scripts so that tags inside them are skipped.
_HTML_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the text after the host up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def normalise_url(url: Column) -> Column:
    """Strip the URL parts that servers commonly normalise with redirects; return null if there is no host.

    Removes the scheme, a ``www.`` or ``m.`` prefix, a default port, a trailing slash or index page,
    tracking parameters and the fragment.
    """
    host = F.regexp_replace(
        extract_host(url), r"^(www|m)\.(?=.*\.)|\.?(:80|:443)?\z", ""
    )
    path = F.regexp_replace(extract_path(url), r"/(index\.(html?|php))?\z", "")
    params = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETERS),
    )
    query = F.nullif(F.array_join(params, "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def extract_declared_aliases(url: Column, html: Column) -> Column:
    """Return the absolute target URLs of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.rlike("(?i)^link") & _extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_refresh = tag.rlike("(?i)^meta") & (
            F.lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        )
        refresh_url = F.regexp_extract(
            _extract_attribute(tag, "content"),
            r"""(?i)[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)""",
            1,
        )
        return F.when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_url
        )

    targets = F.filter(
        F.transform(
            F.regexp_extract_all(html, F.lit(_HTML_TAG_PATTERN), 1), extract_target
        ),
        lambda target: target != "",
    )
    return F.transform(
        targets,
        lambda target: resolve_url(url, F.replace(target, F.lit("&amp;"), F.lit("&"))),
    )


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against ``base`` to an absolute URL (RFC 3986, section 5.2)."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    base_dir = F.concat(
        F.regexp_extract(extract_path(base), r"(?s)^(.*)/", 1), F.lit("/")
    )
    path = F.concat(
        F.when(reference.startswith("/"), "").otherwise(base_dir),
        F.regexp_extract(reference, "^[^?#]*", 0),
    )
    resolved_path = F.array_join(
        F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), apply_segment),
        "/",
    )
    origin, suffix = F.regexp_extract(base, "(?s)^.*?://[^/?#]*", 0), F.regexp_extract(
        reference, "(?s)[?#].*", 0
    )
    return (
        F.when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(
            reference.startswith("//"),
            F.concat(F.regexp_extract(base, "^[^:]*:", 0), reference),
        )
        .when(reference.startswith("#"), base)
        .when(
            reference.startswith("?"), F.concat(origin, extract_path(base), reference)
        )
        .otherwise(F.concat(origin, resolved_path, suffix))
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _extract_attribute(tag: Column, name: str) -> Column:
    return F.btrim(
        F.regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1),
        F.lit("\"' \t\r\n"),
    )
