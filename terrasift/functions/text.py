"""Text normalisation and cleaning expressions."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as str.strip() sees it: Unicode white space plus the ASCII separators.
WS = r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_TRIM_RE = rf"^{WS}+|{WS}+$"


@lru_cache(maxsize=1)
def accent_table() -> tuple[str, str]:
    """Pairs (accented letter, base letter) derived from Unicode canonical decomposition.

    Covers the Latin, Greek and Cyrillic blocks: a letter whose decomposition is one
    base letter plus combining marks maps to that letter. Letters without such a
    decomposition (oe ligature, ß, ø) are left as they are.
    """
    src, dst = [], []
    ranges = [(0x00C0, 0x0250), (0x0370, 0x0400), (0x0400, 0x0530), (0x1E00, 0x1F00), (0x1F00, 0x2000)]
    for lo, hi in ranges:
        for cp in range(lo, hi):
            ch = chr(cp)
            base = "".join(c for c in unicodedata.normalize("NFD", ch) if unicodedata.category(c) != "Mn")
            if base != ch and len(base) == 1:
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, tabs and no-break spaces included."""
    return F.regexp_replace(c, _TRIM_RE, "")


def strip_accents(c: Column) -> Column:
    """Drop accents from letters; combining marks of decomposed text are removed too."""
    src, dst = accent_table()
    return F.regexp_replace(F.translate(c, src, dst), r"\p{Mn}", "")


def name_norm(c: Column) -> Column:
    """Comparison form of a place name.

    Lower-case, outer white space removed, `_` and `-` turned into spaces, accents
    dropped, in that order. Inner runs of spaces are kept, and so are apostrophes.
    """
    v = strip_ws(F.lower(c))
    v = F.translate(v, "_-", "  ")
    return strip_accents(v)


def town_norm(c: Column) -> Column:
    """`name_norm` without a trailing `cedex` word and its optional office number."""
    return F.regexp_replace(name_norm(c), rf"{WS}+cedex({WS}*[0-9]+)?$", "")


def fold_ascii(c: Column) -> Column:
    """Lower-case ASCII fold for free-text search: accents dropped, other non-ASCII removed."""
    return F.lower(F.regexp_replace(strip_accents(c), r"[^\x00-\x7F]", ""))


def collapse_ws(c: Column) -> Column:
    """Runs of white space become one space; outer white space is removed."""
    return strip_ws(F.regexp_replace(c, f"{WS}+", " "))


def slugify(title: Column, default: str = "fichier", max_len: int = 50) -> Column:
    """File slug of a resource title: no extension, normalised, `[a-z0-9]` runs joined by hyphens."""
    v = F.regexp_replace(title, r"\.[A-Za-z0-9]{1,5}$", "")
    v = F.regexp_replace(name_norm(v), r"[^a-z0-9]+", "-")
    v = F.regexp_replace(v, r"^-+|-+$", "")
    v = F.regexp_replace(F.substring(v, 1, max_len), r"-+$", "")
    return F.when(v.isNull() | (v == ""), F.lit(default)).otherwise(v)


def folder_name(dataset_id: Column) -> Column:
    """Output folder of a dataset: its first 30 characters with `-` turned into `_`."""
    return F.translate(F.substring(dataset_id, 1, 30), "-", "_")


def layer_slug(typename: Column) -> Column:
    """Slug of a service layer: the part after the last `:`, unsafe characters as `_`."""
    return F.regexp_replace(F.substring_index(typename, ":", -1), r"[^A-Za-z0-9_.-]", "_")


def clean_publisher_name(c: Column) -> Column:
    """Publisher name without a `fournisseur /` prefix or a trailing `(ACRONYM)`, spaces collapsed."""
    v = F.regexp_replace(c, r"(?iU)^\s*fournisseur\s*/\s*", "")
    v = F.regexp_replace(v, r"(?U)\s*\([A-Z0-9-]+\)\s*$", "")
    return collapse_ws(v)


EMAIL_RE = r"^[^@\s]+@[^@\s]+\.[^@\s.]+$"


def deobfuscate_email(c: Column) -> Column:
    """Undo `[@]`, `[at]` and `(at)` obfuscation (any case, spaces around allowed), then trim."""
    return strip_ws(F.regexp_replace(c, r"(?i)\s*(\[@\]|\[at\]|\(at\))\s*", "@"))


def is_valid_email(c: Column) -> Column:
    """local@domain.tld with a single @ and no white space; null is not valid."""
    return F.coalesce(c.rlike(EMAIL_RE), F.lit(False))


def email_slug(name: Column, max_len: int = 64) -> Column:
    """ASCII local part made from a name; `contact` when nothing is left."""
    v = strip_accents(F.coalesce(name, F.lit("")))
    v = F.lower(F.regexp_replace(F.regexp_replace(v, r"[^A-Za-z0-9]+", "-"), r"^-+|-+$", ""))
    v = F.substring(v, 1, max_len)
    return F.when(v == "", F.lit("contact")).otherwise(v)


def fallback_email(name: Column, domain: str = "example.org") -> Column:
    """A generated address, unique per name, under a reserved domain."""
    return F.concat(email_slug(name), F.lit("@" + domain))


def summarize_text(description: Column, fallback: Column, max_len: int = 150, min_len: int = 40) -> Column:
    """Short synopsis of a Markdown description.

    Under `min_len` trimmed characters the fallback (a title) is used as is. Otherwise
    links keep their text, emphasis marks (* _ # `) go, white space collapses; over
    `max_len` the text is cut there, back to the last space, trailing , ; : . removed,
    and an ellipsis added.
    """
    t = strip_ws(F.coalesce(description, F.lit("")))
    v = F.regexp_replace(t, r"\[([^\]]*)\]\([^)]*\)", "$1")
    v = F.regexp_replace(v, r"[*_#`]", "")
    v = collapse_ws(v)
    head = F.substring(v, 1, max_len)
    cut = F.when(F.instr(head, " ") > 0, F.regexp_extract(head, r"^(.*) ", 1)).otherwise(head)
    cut = F.regexp_replace(cut, r"[,;:. ]+$", "")
    long_form = F.when(F.length(v) > max_len, F.concat(cut, F.lit("\u2026"))).otherwise(v)
    return F.when(F.length(t) < min_len, fallback).otherwise(long_form)


# A line that only tells where a text comes from, with all before it.
SOURCE_LINE = r"(?is)^(?:[^\n]*\n)*?[^\n\w]*(?:jeu de donn[^\n]* )?source\b[^\n]*(?:\n|$)"
# How generated descriptions begin.
GENERATED_MARKER = "Données du thème"


def strip_preamble(text: Column, cut_at_marker: bool = True) -> Column:
    """Descriptive part of a description: what follows its first source line, without generated text."""
    rest = F.regexp_replace(F.coalesce(text, F.lit("")), SOURCE_LINE, "")
    return strip_ws(F.substring_index(rest, GENERATED_MARKER, 1) if cut_at_marker else rest)
