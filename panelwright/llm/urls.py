"""Column expressions for parsing URLs. All components are empty if the URL is null or has no ``://``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelwright.llm.frames import ascii_lower

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def _extract_url_part(url: Column, group_idx: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group_idx)


def extract_host(url: Column) -> Column:
    """Extract everything between the first ``://`` and the path, query or fragment, lowercasing ASCII letters."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def reversed_host_key(url: Column) -> Column:
    """Build a SURT-style key to sort pages by site: ``org,example,www)/a?b`` for ``http://www.example.org/a?b#c``."""
    reversed_host = F.array_join(F.reverse(F.split(extract_host(url), r"\.")), ",")
    return F.replace(
        F.concat(
            reversed_host, F.lit(")"), extract_path(url), _extract_url_part(url, 3)
        ),
        F.lit(" "),
        F.lit("%20"),
    )
