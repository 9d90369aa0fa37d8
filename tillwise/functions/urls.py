"""URL parsing helpers. Spark's ``parse_url`` rejects real-world URLs, such as those with spaces."""

from tillwise.functions.sql import quote

_ABSOLUTE_URL_PATTERN = quote(r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]")
_HOST_PATTERN = quote(r"://([^/?#:]*)")


def strip_fragment(url: str) -> str:
    """Return everything before the first ``#``."""
    return f"substring_index({url}, '#', 1)"


def strip_query(url: str) -> str:
    """Return everything before the first ``?``."""
    return f"substring_index({url}, '?', 1)"


def strip_trailing_slashes(url: str) -> str:
    """Remove trailing slashes so that home pages can be compared and paths appended."""
    return f"trim(TRAILING '/' FROM {url})"


def extract_query_string(url: str) -> str:
    """Return the query string of a URL that has no fragment, or an empty string if absent."""
    return f"substr({url}, length({strip_query(url)}) + 2)"


def extract_query_param(url: str, name: str) -> str:
    """Return the first value of a query parameter, undecoded, or null if absent or empty."""
    query_string = f"concat('&', {extract_query_string(strip_fragment(url))})"
    remainder = f"split_part({query_string}, {quote(f'&{name}=')}, 2)"
    return f"nullif(substring_index({remainder}, '&', 1), '')"


def extract_host(url: str) -> str:
    """Return the lowercased host without its port, or null if absent or empty."""
    return f"lower(nullif(regexp_extract({url}, {_HOST_PATTERN}, 1), ''))"


def resolve_url(url: str, base_url: str) -> str:
    """Resolve a URL that has no query or fragment against ``base_url``, which may be empty.

    An absolute URL only has its scheme lowercased. Anything else is treated as a path on the
    store's site, except that without a base URL, values such as ``(not set)`` are left unchanged.
    """
    scheme = f"lower(substring_index({url}, ':', 1))"
    return f"""CASE
        WHEN NOT startswith({url}, '/') AND {url} RLIKE {_ABSOLUTE_URL_PATTERN}
            THEN concat({scheme}, substr({url}, instr({url}, ':')))
        WHEN NOT startswith({url}, '/') AND {base_url} = '' THEN {url}
        ELSE concat({base_url}, {_normalize_path(url)})
    END"""


def _normalize_path(path: str) -> str:
    """Normalise a path to have one leading slash and no empty, ``.`` or ``..`` segments."""
    simple_path = f"concat('/', trim(LEADING '/' FROM {path}))"
    parent_path = (
        "left(done, length(done) - length(substring_index(done, '/', -1)) - 1)"
    )
    resolved_path = f"""aggregate(split({path}, '/'), '', (done, segment) -> CASE
        WHEN segment IN ('', '.') THEN done
        WHEN segment = '..' THEN {parent_path}
        ELSE concat(done, '/', segment)
    END)"""
    trailing_slash = f"if(substring_index({path}, '/', -1) IN ('', '.', '..'), '/', '')"
    needs_resolving = (
        f"contains({path}, '//') OR contains({path}, '/.') OR startswith({path}, '.')"
    )
    return f"if({needs_resolving}, concat({resolved_path}, {trailing_slash}), {simple_path})"
