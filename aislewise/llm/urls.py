"""URL canonicalisation, for matching captures of the same page."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME_PATTERN = r"(?i)^(?:[a-z][a-z0-9+.-]*://)?"
_HOST_PATTERN = (
    _SCHEME_PATTERN
    + r"(?:[^/?#@]*@)?(?:www\.)?([^/?#]*?)\.?(?::(?:{port})?)?(?:[/?#]|$)"
)
_PATH_PATTERN = _SCHEME_PATTERN + r"[^/?#]*([^?#]*)"
_QUERY_PATTERN = r"^[^?#]*\?([^#]*)"
# Matches empty query parameters and tracking parameters.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_\w+|fbclid|gclid|msclkid)?(=.*)?$"
_PERCENT_ESCAPE_PATTERN = "%[0-9A-Fa-f]{2}"
# Characters that are equivalent to their percent-encoded form (RFC 3986, section 2.3).
_UNRESERVED_PATTERN = "[A-Za-z0-9._~-]"


def canonical_url(url: Column | str) -> Column:
    """Return the host, path and query as web archives compare them; null for a null or blank URL.

    The host is lower-cased and query parameters are sorted. The scheme and its default port,
    credentials, `www.`, trailing slashes, tracking parameters and fragment are dropped. Unreserved
    characters are percent-decoded, other escapes are upper-cased, and `.` and `..` path segments
    are resolved.
    """
    trimmed = F.trim(url)
    parameters = F.split(
        _normalise_percent_encoding(F.regexp_extract(trimmed, _QUERY_PATTERN, 1)), "&"
    )
    query = F.array_join(
        F.sort_array(F.filter(parameters, lambda p: ~p.rlike(_TRACKING_PARAM_PATTERN))),
        "&",
    )
    https_host, http_host = (
        F.regexp_extract(trimmed, _HOST_PATTERN.format(port=port), 1)
        for port in (443, 80)
    )
    host = F.lower(
        F.when(trimmed.rlike("(?i)^https:"), https_host).otherwise(http_host)
    )
    raw_path = F.regexp_extract(trimmed, _PATH_PATTERN, 1)
    resolved_path = F.when(
        trimmed.rlike(r"%|/\."),
        _remove_dot_segments(_normalise_percent_encoding(raw_path)),
    )
    path = F.rtrim(resolved_path.otherwise(raw_path), F.lit("/"))
    return F.when(
        trimmed != "", F.rtrim(F.concat(host, path, F.lit("?"), query), F.lit("?"))
    )


def _normalise_percent_encoding(text: Column) -> Column:
    def normalise_escape(part: Column) -> Column:
        escape = F.substring(part, 1, 3)
        rest = F.substr(part, F.lit(4))
        character = F.decode(F.unhex(F.substring(part, 2, 2)), "ISO-8859-1")
        normalised = F.when(character.rlike(_UNRESERVED_PATTERN), character).otherwise(
            F.upper(escape)
        )
        return F.when(
            part.rlike(f"^{_PERCENT_ESCAPE_PATTERN}"), F.concat(normalised, rest)
        ).otherwise(part)

    return F.array_join(
        F.transform(F.split(text, f"(?={_PERCENT_ESCAPE_PATTERN})"), normalise_escape),
        "",
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*\z", "")
        child = F.concat(acc, F.lit("/"), segment)
        return (
            F.when(segment == ".", acc).when(segment == "..", parent).otherwise(child)
        )

    return F.aggregate(F.split(F.substr(path, F.lit(2)), "/"), F.lit(""), apply_segment)
