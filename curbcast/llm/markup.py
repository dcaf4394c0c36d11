"""Column expressions that extract the host from a URL and the visible text from HTML."""

import json
from html.entities import entitydefs

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    length,
    lit,
    lower,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    substring,
    transform,
    try_element_at,
    unhex,
    when,
)

# Block-level HTML elements, which delimit text blocks.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
# Elements whose content browsers do not render as page text.
NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)

_NON_TEXT_PATTERN = rf"(?is)<(?:!--.*?(?:-->|\z)|({'|'.join(sorted(NON_TEXT_TAGS))})(?=[\s>]).*?(?:</\1\s*>|\z))"
_LINE_BREAK_PATTERN = rf"(?i)</?(?:br|{'|'.join(sorted(BLOCK_TAGS))})(?=[\s/>])[^<>]*>"
_TAG_PATTERN = r"<[a-zA-Z/!?][^<>]*>"
_ENTITY_PATTERN = r"^(\w{2,8}|#\d{1,7}|#[xX]\p{XDigit}{1,6});"
_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_SURROGATE_RANGE = (0xD800, 0xDFFF)
_MAX_CODE_POINT = 0x10FFFF


def host_of(url: Column) -> Column:
    """Extract the lowercase host without port, user info or leading `www.`, or null if the URL has no host."""
    return nullif(regexp_extract(lower(url), _HOST_PATTERN, 1), lit(""))


def visible_text(html: Column) -> Column:
    """Extract all visible text, including menus and footers, as trimmed, non-empty lines.

    Lines are split at block boundaries, `<br>` tags and newlines in the source.
    """
    with_newlines = regexp_replace(
        regexp_replace(html, _NON_TEXT_PATTERN, ""), _LINE_BREAK_PATTERN, "\n"
    )
    lines = transform(
        split(
            _decode_html_entities(regexp_replace(with_newlines, _TAG_PATTERN, "")), "\n"
        ),
        trimmed,
    )
    return array_join(F.filter(lines, lambda line: line != ""), "\n")


def trimmed(line: Column) -> Column:
    return btrim(line, lit(" \t\r"))


def _decode_html_entities(text: Column) -> Column:
    """Decode numeric character references and HTML 4 named entities, leaving unrecognised sequences unchanged."""
    entity_map = from_json(
        lit(json.dumps({**entitydefs, "apos": "'"})), "map<string, string>"
    )

    def decode_part(part: Column, index: Column) -> Column:
        entity = regexp_extract(part, _ENTITY_PATTERN, 1)
        is_hex = lower(entity).startswith("#x")
        digits = when(is_hex, conv(substring(entity, 3, 6), 16, 10)).otherwise(
            substring(entity, 2, 7)
        )
        code_point = digits.try_cast("int")
        is_valid = code_point.between(1, _MAX_CODE_POINT) & ~code_point.between(
            *_SURROGATE_RANGE
        )
        decoded_numeric = when(
            is_valid, decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
        )
        character = when(entity.startswith("#"), decoded_numeric).otherwise(
            try_element_at(entity_map, entity)
        )
        decoded_part = concat(character, substr(part, length(entity) + 2))
        return when(index == 0, part).otherwise(
            coalesce(decoded_part, concat(lit("&"), part))
        )

    return array_join(transform(split(text, "&"), decode_part), "")
