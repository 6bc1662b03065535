"""Commune-code classification and code normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from terrasift.functions.text import name_norm, strip_ws, town_norm
from terrasift.territory import Territory

# Classes of a commune-like code.
RM, OUTSIDE, AMB_CODE, AMB_POSTAL = "rm", "hors_rm", "amb_insee", "amb_cp"


def code_class(value: Column, terr: Territory, town_code: Column | None = None, name: Column | None = None) -> Column:
    """Class of a commune-like code: rm, hors_rm, amb_insee or amb_cp.

    `value` should be the trimmed code (see `with_code_class`, which stages the
    inputs so the generated code stays small). `town_code`, when given, is the
    gazetteer code of the row's town name (null when the town names no commune)
    and settles code/postal collisions. `name` is the value's `name_norm`, if at hand.
    """
    v = F.coalesce(value, F.lit(""))
    name = name_norm(v) if name is None else name
    in_m = terr.is_member_code(v)
    in_p = terr.is_member_postal(v)
    five = v.rlike(r"^[0-9]{5}$")
    rule = (
        F.when(v == F.lit(terr.epci), F.lit(RM))
        .when((F.length(v) > 5) & v.rlike(r"^[0-9]{5}"),
              F.when(terr.is_member_code(F.substring(v, 1, 5)), F.lit(RM)).otherwise(F.lit(OUTSIDE)))
        .when(~five, F.when(terr.is_member_name(name), F.lit(RM)).otherwise(F.lit(OUTSIDE)))
        .when(~in_m & ~in_p, F.lit(OUTSIDE))
        .when(in_m & in_p, F.lit(RM))
    )
    if town_code is not None:
        rule = rule.when(town_code.isNotNull() & ~terr.is_member_code(town_code), F.lit(OUTSIDE)).when(
            town_code.isNotNull() & ((v == town_code) | terr.is_code_postal_pair(town_code, v)), F.lit(RM)
        )
    return (
        rule.when(in_m, F.when(terr.is_any_postal(v), F.lit(AMB_CODE)).otherwise(F.lit(RM)))
        .otherwise(F.when(terr.is_any_code(v), F.lit(AMB_POSTAL)).otherwise(F.lit(RM)))
    )


def town_code_of(town: Column, terr: Territory) -> Column:
    """Gazetteer code of a raw town cell (cedex suffix ignored), null when blank or unknown."""
    t = strip_ws(town)
    return F.when(t.isNotNull() & (t != ""), terr.code_of_name(town_norm(t)))


def with_code_class(df, code: Column, terr: Territory, town: Column | None = None,
                    department: Column | None = None, out: str = "code_class"):
    """Add `_code` (trimmed, rebuilt from the department when short) and the class column.

    The inputs are projected first so each expression is evaluated once.
    """
    c = rebuild_short_code(code, department) if department is not None else F.coalesce(strip_ws(code), F.lit(""))
    df = df.withColumn("_code", c)
    if town is not None:
        df = df.withColumn("_town_code", town_code_of(town, terr))
        return df.withColumn(out, code_class(F.col("_code"), terr, F.col("_town_code"))).drop("_town_code")
    return df.withColumn(out, code_class(F.col("_code"), terr))


def keep_class(cls: Column, nature: Column) -> Column:
    """Whether a classified code is kept, given the nature voted for its column."""
    n = F.coalesce(nature, F.lit("inconnue"))
    return (
        (cls == RM)
        | ((cls == AMB_CODE) & (n != "cp"))
        | ((cls == AMB_POSTAL) & (n == "cp"))
    )


def rebuild_short_code(code: Column, department: Column) -> Column:
    """Commune code rebuilt from a department cell when the code cell is shorter than 5.

    The department loses its leading zeros and is padded to 2; the code is padded
    with zeros to 3 (a longer code is not padded). Blank codes stay blank.
    """
    c = F.coalesce(strip_ws(code), F.lit(""))
    d = F.regexp_replace(F.coalesce(strip_ws(department), F.lit("")), r"^0+", "")
    d = F.when(d == "", F.lit("0")).otherwise(d)
    d = F.when(F.length(d) < 2, F.lpad(d, 2, "0")).otherwise(d)
    c3 = F.when(F.length(c) < 3, F.lpad(c, 3, "0")).otherwise(c)
    return F.when((F.length(c) < 5) & (c != "") & department.isNotNull(), F.concat(d, c3)).otherwise(c)


def department_code(value: Column, trimmed: bool = False) -> Column:
    """Department cell trimmed, stripped of leading zeros and padded to 3."""
    v = F.ltrim(F.coalesce(value if trimmed else strip_ws(value), F.lit("")), F.lit("0"))
    return F.when(F.length(v) < 3, F.lpad(v, 3, "0")).otherwise(v)


def is_department(value: Column, terr: Territory, trimmed: bool = False) -> Column:
    v = F.coalesce(value if trimmed else strip_ws(value), F.lit(""))
    return (v != "") & terr.is_in(department_code(value, trimmed), terr.department_codes)


def constituency_code(value: Column) -> Column:
    """Constituency as `DDD-CC`: digits only, the last two are CC, the rest padded to 3.

    Fewer than three digits gives null.
    """
    digits = F.regexp_replace(F.coalesce(value, F.lit("")), r"[^0-9]", "")
    head = F.regexp_replace(F.regexp_extract(digits, r"^([0-9]*)[0-9]{2}$", 1), r"^0+", "")
    head = F.when(head == "", F.lit("0")).otherwise(head)
    head = F.when(F.length(head) < 3, F.lpad(head, 3, "0")).otherwise(head)
    return F.when(F.length(digits) >= 3, F.concat(head, F.lit("-"), F.substring(digits, -2, 2)))


def company_siren(value: Column) -> Column:
    """First 9 digits of a company ID once white space is removed, when it has 9 or 14 digits."""
    v = F.regexp_replace(F.coalesce(value, F.lit("")), r"(?U)\s", "")
    return F.when((F.length(value) >= 9) & v.rlike(r"^([0-9]{9}|[0-9]{14})$"), F.substring(v, 1, 9))
