"""Building blocks for the DuckDB statements that state what some jobs return.

Each job module keeps, beside its Spark code, a SQL statement over the input
tables (registered as views under their table names) that computes the same
result independently. These helpers spell the shared rules (trimming, name
normalisation, the territory) once, so the statements stay readable.
"""

from __future__ import annotations

# White space as Python's str.strip() sees it, written so that both Java and RE2 accept it.
WS = r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# Territory settings that the gazetteer does not hold.
EPCI = "246100417"
DEPARTMENT3 = "061"
CONSTITUENCIES = ("061-01", "061-02", "061-03", "061-04", "061-05", "061-06")
BBOX = {"lon_min": -0.40, "lat_min": 48.20, "lon_max": 0.30, "lat_max": 48.75}

MEMBER_CODES = "(SELECT code FROM communes WHERE in_territory)"
MEMBER_POSTAL = "(SELECT unnest(postal_codes) FROM communes WHERE in_territory)"
ALL_CODES = "(SELECT code FROM communes)"
ALL_POSTAL = "(SELECT unnest(postal_codes) FROM communes)"


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def name_norm(x: str) -> str:
    return f"strip_accents(replace(replace({trim(f'lower({x})')}, '_', ' '), '-', ' '))"


def town_norm(x: str) -> str:
    return f"regexp_replace({name_norm(x)}, '{WS}+cedex({WS}*[0-9]+)?$', '')"


def in_list(x: str, values) -> str:
    return f"{x} IN ({', '.join(repr(v) for v in values)})"


def dedup_cells(where: str = "TRUE") -> str:
    """Distinct (file_id, row_no) rows of cells: copies are equal, so any one is kept."""
    return (
        "(SELECT file_id, row_no, any_value(record) AS record FROM cells "
        f"WHERE {where} GROUP BY file_id, row_no)"
    )


def cell(key: str) -> str:
    return f"record[{key}]"
