"""DuckDB SQL fragments that state the catalogue's cell rules.

They build the reference SQL kept beside each job, which the tests run in
DuckDB over the same Parquet tables and compare with the Spark result.
"""

from __future__ import annotations

from cratedig.config import SHEET_COLUMNS
from cratedig.functions.numbers import SERIAL_MAX
from cratedig.functions.text import WHITESPACE_CLASS

WS = WHITESPACE_CLASS


def q(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def strip(x: str) -> str:
    return f"regexp_replace({x}, {q(rf'\A{WS}+|{WS}+\z')}, '', 'g')"


def unwrap(x: str) -> str:
    pattern = q('(?s)\\A=T\\("(.*)"\\)\\z')
    return f"regexp_replace({x}, {pattern}, '\\1')"


def split_list(x: str) -> str:
    parts = f"CASE WHEN contains({x}, ';') THEN string_split({x}, ';') ELSE string_split({x}, '|') END"
    return f"list_filter(list_transform({parts}, lambda p: {strip("p")}), lambda p: p <> '')"


def canonical_key(x: str) -> tuple[str, str]:
    """(kind, id) SQL of a stripped link cell."""
    path = f"regexp_extract({x}, {q(r'\A(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)')}, 1)"
    m = f"TRY_CAST(NULLIF(regexp_extract({path}, '/master/(?:view/)?([0-9]+)', 1), '') AS BIGINT)"
    r = f"TRY_CAST(NULLIF(regexp_extract({path}, '/release/(?:view/)?([0-9]+)', 1), '') AS BIGINT)"
    kind = (
        f"CASE WHEN {x} = '' THEN 'none' WHEN {m} IS NOT NULL THEN 'master' "
        f"WHEN {r} IS NOT NULL THEN 'release' ELSE 'unknown' END"
    )
    return kind, f"coalesce({m}, {r})"


def scanned_cte(table: str = "sheet_rows", unwrap_cells: bool = True) -> str:
    def cell(c: str) -> str:
        filled = f"coalesce({c}, '')"
        return unwrap(filled) if unwrap_cells else filled

    cells = ", ".join(f"{cell(c)} AS {c}" for c in SHEET_COLUMNS)
    return f"SELECT row_id, {cells} FROM {table} WHERE row_id <> 1"


def parsed_cte(scanned: str = "scanned") -> str:
    """Columns: row_id, the cells, s_* stripped cells, score_value, note,
    year_value, listened_date, main_artists, error, reasons, genre_list,
    style_list, warnings flags."""
    stripped = ", ".join(f"{strip(c)} AS s_{c}" for c in SHEET_COLUMNS)
    dec = q(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
    integer = q(r"[+-]?[0-9]+")
    return f"""
    s AS (SELECT *, {stripped} FROM {scanned}),
    t AS (
      SELECT *,
        CASE WHEN regexp_full_match(s_score, {dec}) THEN TRY_CAST(s_score AS DOUBLE) END AS score_value,
        CASE WHEN s_score IN ('nope', 'cant find') THEN s_score END AS note,
        CASE WHEN s_year = '' THEN 1
             WHEN regexp_full_match(s_year, {integer}) THEN TRY_CAST(s_year AS INTEGER) END AS year_value,
        CASE WHEN regexp_full_match(s_listened_on, '[0-9]+')
              AND TRY_CAST(s_listened_on AS BIGINT) <= {SERIAL_MAX}
             THEN DATE '1899-12-30' + CAST(CASE WHEN TRY_CAST(s_listened_on AS BIGINT) < 60
                  THEN TRY_CAST(s_listened_on AS BIGINT) + 1
                  ELSE TRY_CAST(s_listened_on AS BIGINT) END AS INTEGER) END AS listened_date,
        list_transform({split_list('s_main_artist_id')},
          lambda x: CASE WHEN regexp_full_match(x, {integer}) THEN TRY_CAST(x AS BIGINT) END) AS main_artists,
        {split_list('s_reason')} AS reasons,
        {split_list('s_genres')} AS genre_list,
        {split_list('s_styles')} AS style_list
      FROM s),
    p AS (
      SELECT *,
        CASE WHEN year_value IS NULL THEN 'bad_year'
             WHEN s_listened_on <> '' AND score_value IS NULL THEN 'date_without_score'
             WHEN s_listened_on <> '' AND listened_date IS NULL THEN 'bad_date'
             WHEN score_value IS NOT NULL AND s_listened_on = '' THEN 'score_without_date'
             WHEN len(list_filter(main_artists, lambda x: x IS NULL)) > 0 THEN 'bad_artist_id' END AS error
      FROM t)"""
