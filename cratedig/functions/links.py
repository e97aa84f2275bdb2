"""Catalogue links: the path of a URL and its (kind, id) key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Path of a URL: after an optional scheme and //host, before ? or #.
_URL_PATH = r"\A(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)"
_MASTER_IN_PATH = r"/master/(?:view/)?([0-9]+)"
_RELEASE_IN_PATH = r"/release/(?:view/)?([0-9]+)"
_STRICT_RECORD_PATH = r"\A/(master|release)/([0-9]+)/?\z"


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATH, 1)


def _first_id(path: Column, pattern: str) -> Column:
    return F.regexp_extract(path, pattern, 1).try_cast("bigint")


def link_key(url: Column) -> tuple[Column, Column]:
    """(kind, id) of a link: the first ``/master/N`` (or ``/master/view/N``)
    in its path, else the first ``/release/N``; kind is ``unknown`` for any
    other non-blank link and ``none`` for a blank one, with a null id."""
    path = url_path(url)
    master = _first_id(path, _MASTER_IN_PATH)
    release = _first_id(path, _RELEASE_IN_PATH)
    blank = F.coalesce(url == "", F.lit(True))
    kind = (
        F.when(blank, F.lit("none"))
        .when(master.isNotNull(), F.lit("master"))
        .when(release.isNotNull(), F.lit("release"))
        .otherwise(F.lit("unknown"))
    )
    key_id = F.when(master.isNotNull(), master).otherwise(release)
    return kind, F.when(kind.isin("master", "release"), key_id)


def with_link_key(df, url: Column, base: str, prefix: str = "") -> "DataFrame":
    """Add ``{prefix}link_kind``, ``{prefix}link_id`` and
    ``{prefix}canonical_url`` for the link cell ``url``.

    Each step is its own projection, so Catalyst keeps every regex as one
    evaluated column instead of inlining it wherever it is used.
    """
    cell, path, m, r = (f"_{prefix}{n}" for n in ("cell", "path", "m", "r"))
    kind, key_id, canon = (f"{prefix}{n}" for n in ("link_kind", "link_id", "canonical_url"))
    from cratedig.functions.text import strip

    out = df.withColumn(cell, strip(F.coalesce(url, F.lit(""))))
    out = out.withColumn(path, url_path(F.col(cell)))
    out = out.withColumn(m, _first_id(F.col(path), _MASTER_IN_PATH)).withColumn(
        r, _first_id(F.col(path), _RELEASE_IN_PATH)
    )
    c, mc, rc = F.col(cell), F.col(m), F.col(r)
    derived = F.struct(
        F.when(c == "", F.lit("none"))
        .when(mc.isNotNull(), F.lit("master"))
        .when(rc.isNotNull(), F.lit("release"))
        .otherwise(F.lit("unknown"))
        .alias(kind),
        F.when(c != "", F.coalesce(mc, rc)).alias(key_id),
        F.when(c == "", F.lit(""))
        .when(mc.isNotNull(), record_url(base, F.lit("master"), mc))
        .when(rc.isNotNull(), record_url(base, F.lit("release"), rc))
        .otherwise(c)
        .alias(canon),
    )
    # One-row inline: the derived columns are computed once per row, and
    # filters on them stay above this point instead of being rewritten into
    # copies of every regex below it.
    out = out.select("*", F.inline(F.array(derived)))
    return out.drop(cell, path, m, r)


def spread_null(key: Column, row_id: Column) -> Column:
    """Join key with nulls replaced by distinct negative numbers.

    Ids are positive, so the replacements never match; they only keep rows
    without a key from piling up in a single shuffle partition."""
    return F.coalesce(key, -1 - F.pmod(F.xxhash64(row_id), F.lit(1 << 20)))


def strict_record_key(url: Column) -> tuple[Column, Column]:
    """(kind, id) of a stored record's URL, whose path must be exactly
    ``/master/DIGITS`` or ``/release/DIGITS`` (one trailing ``/`` allowed);
    both are null otherwise."""
    path = url_path(url)
    ok = path.rlike(_STRICT_RECORD_PATH)
    key_id = F.when(ok, F.regexp_extract(path, _STRICT_RECORD_PATH, 2).try_cast("bigint"))
    kind = F.when(key_id.isNotNull(), F.regexp_extract(path, _STRICT_RECORD_PATH, 1))
    return kind, key_id


def record_url(base: str, kind: Column, key_id: Column) -> Column:
    """Canonical link ``{base}/{kind}/{id}``."""
    return F.concat(F.lit(base.rstrip("/") + "/"), kind, F.lit("/"), key_id.cast("string"))
