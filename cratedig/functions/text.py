"""Text cells: stripping, wrappers, list cells, slugs and extract names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() removes: ASCII white space, the
# information separators U+001C..U+001F and the Unicode space separators.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_CLASS = (
    "[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\u1680\u2000-\u200a"
    "\u2028\u2029\u202f\u205f\u3000]"
)
_TEXT_WRAPPER = r'(?s)\A=T\("(.*)"\)\z'
_TIME_LIKE_TITLE = r"\A[0-9:]*\z"
IMAGE_FORMULA_START = "=IMAGE("


def strip(c: Column) -> Column:
    """Remove white space (Unicode aware) from both ends of a text cell."""
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def is_blank(c: Column) -> Column:
    """True when the cell is null or only white space."""
    return F.coalesce(strip(c) == "", F.lit(True))


def unwrap_text(c: Column) -> Column:
    """``=T("x")`` becomes ``x``; any other cell is unchanged."""
    return F.regexp_replace(c, _TEXT_WRAPPER, "$1")


def protect_title(title: Column) -> Column:
    """Wrap a title in ``=T("…")`` when a spreadsheet would read it as a
    number or time (only digits and colons) or when it holds an apostrophe."""
    needs = title.rlike(_TIME_LIKE_TITLE) | title.contains("'")
    return F.when(needs, F.concat(F.lit('=T("'), title, F.lit('")'))).otherwise(title)


def split_list(c: Column) -> Column:
    """Split a list cell: on ``;`` when present, else on ``|``.

    Parts are stripped and empty parts dropped; order and repeats are kept.
    Commas never split (``Folk, World, & Country`` is one genre).
    """
    raw = F.coalesce(c, F.lit(""))
    parts = F.when(raw.contains(";"), F.split(raw, ";")).otherwise(F.split(raw, "[|]"))
    return F.filter(F.transform(parts, strip), lambda p: p != "")


def join_list(arr: Column) -> Column:
    """Join list elements in the canonical ``a; b`` form."""
    return F.array_join(arr, "; ")


def normalize_list(c: Column) -> Column:
    """Rewrite a list cell in canonical form (split, then joined by ``; ``)."""
    return join_list(split_list(c))


def sorted_tag_set(arr: Column) -> Column:
    """Distinct elements sorted by code point and joined, '' for none."""
    clean = F.coalesce(arr, F.array().cast("array<string>"))
    return F.array_join(F.array_sort(F.array_distinct(clean)), "; ")


def unwrap_image(c: Column) -> Column:
    """The URL inside ``=IMAGE("…")`` (double then single quotes trimmed), else ''."""
    return F.when(
        c.startswith(IMAGE_FORMULA_START),
        F.btrim(F.btrim(c.substr(F.lit(8), F.length(c) - 8), F.lit('"')), F.lit("'")),
    ).otherwise(F.lit(""))


def wrap_image(url: Column) -> Column:
    return F.concat(F.lit('=IMAGE("'), url, F.lit('")'))


def slug(c: Column, allow_period: bool = False) -> Column:
    """Strip the ends, keep ASCII letters, digits and spaces (and periods when
    allowed), turn spaces into ``_`` and lower-case the result."""
    keep = "[^A-Za-z0-9 .]" if allow_period else "[^A-Za-z0-9 ]"
    return F.lower(F.translate(F.regexp_replace(strip(c), keep, ""), " ", "_"))


def album_slug(album: Column, artist: Column, year: Column, link: Column) -> Column:
    """The image-index key of a row: title, artist, year and the last path
    segment of a non-blank link, joined by spaces and slugged."""
    base = F.concat_ws(" ", album, artist, year)
    last_segment = F.substring_index(F.coalesce(link, F.lit("")), "/", -1)
    raw = F.when(is_blank(link), base).otherwise(F.concat_ws(" ", base, last_segment))
    return slug(raw)


def extract_name(reason: Column) -> Column:
    """File name of a reason's extract: white space, ``&`` and ``/`` become ``_``."""
    return F.regexp_replace(reason, f"{WHITESPACE_CLASS}|[&/]", "_")
