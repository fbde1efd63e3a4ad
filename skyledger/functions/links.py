"""Extract links from HTML directory listings and derive their URLs and file names."""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    lit,
    ltrim,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    substring_index,
    transform,
    url_decode,
)

# Case-sensitive substring that identifies a link to a data file.
DATA_MARKER = ".csv"

_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTE = rf"[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE})?+"
_HREF = r"href(?![^\s/>=])"
_REST_OF_TAG = rf"(?:{_ATTRIBUTE})*+[\s/]*+"

# Match comments, scripts, styles and other tags in full, so nothing inside them is mistaken for an anchor.
# The only capture group holds an anchor's first href attribute.
_MARKUP = "(?is)" + "|".join(
    [
        r"<!--.*?(?:-->|\z)",
        r"<script(?=[\s/>]).*?(?:</script(?=[\s/>])|\z)",
        r"<style(?=[\s/>]).*?(?:</style(?=[\s/>])|\z)",
        rf"<a(?=[\s/])(?:(?![\s/]*+{_HREF}){_ATTRIBUTE})*+[\s/]*+({_HREF}(?:\s*+=\s*+{_VALUE})?+){_REST_OF_TAG}>",
        rf"<[a-z][^\s/>]*+{_REST_OF_TAG}",
    ]
)
_HREF_VALUE = r"""(?is)\Ahref\s*+=?+\s*+(?:"(.*)"|'(.*)'|(.*))\z"""


def _decode_entities(pages: pd.Series) -> pd.Series:
    return pages.map(lambda links: [html.unescape(link) for link in links])


def anchor_targets(page: Column | str) -> Column:
    """Extract every anchor's href in document order, decoding entities such as ``&amp;`` once.

    The page is scanned in the JVM. Only the links are sent to Python, which provides the HTML entity table.
    """
    matches = regexp_extract_all(coalesce(page, lit("")), lit(_MARKUP), 1)
    targets = transform(
        array_remove(matches, ""),
        lambda href: regexp_replace(href, _HREF_VALUE, "$1$2$3"),
    )
    return pandas_udf(_decode_entities, "array<string>")(targets)


def strip_trailing_slashes(url: Column | str) -> Column:
    """Normalize a directory URL for comparison by removing trailing slashes."""
    return rtrim(url, lit("/"))


def build_data_urls(page_url: Column | str, links: Column | str) -> Column:
    """Select the links to data files and append each to the page URL with a single slash. Duplicates are kept."""
    base_url = concat(strip_trailing_slashes(page_url), lit("/"))
    data_links = F.filter(links, lambda link: link.contains(DATA_MARKER))
    return transform(data_links, lambda link: concat(base_url, ltrim(link, lit("/"))))


def url_file_name(url: Column | str) -> Column:
    """Return the text after the last slash, percent-decoded as UTF-8. Preserves '+' and malformed '%' escapes.

    The result may contain slashes and dots, so it must never be used as a path.
    """
    name = regexp_replace(substring_index(url, "/", -1), "%(?![0-9A-Fa-f]{2})", "%25")
    # Java emits one replacement character per encoded surrogate, whereas Unicode calls for one per byte.
    name = regexp_replace(name, "(?i)%ED(?=%[AB])", "%FF")
    return url_decode(replace(name, lit("+"), lit("%2B")))
