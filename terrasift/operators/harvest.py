"""Territorial filtering of many files at once, each with its own role columns.

A role map (`role -> header`) per file says which columns carry geography. For each
row exactly one predicate decides, picked from the roles by a fixed priority; a
blank cell is false and never falls through to the next role. A code column is
judged together with the nature voted over its whole file, so the per-file votes
are aggregated first (partial aggregation, so a file holding a third of all rows
costs one small record per map task) and joined back as a per-file table that is
broadcast after a size check. No file is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrasift.functions.codes import company_siren, constituency_code, is_department, keep_class, with_code_class
from terrasift.functions.geometry import geometry_any_vertex_in_box, parse_decimal
from terrasift.functions.text import name_norm, strip_ws
from terrasift.operators.cells import (
    cell, first_present, is_address_in, is_epci, is_member_name_postal, is_member_postal, is_member_town,
    nature_votes, not_blank,
)
from terrasift.plans.joins import sized_join
from terrasift.plans.select import distinct_rows, first_per_key
from terrasift.territory import Territory

# Priority used when harvesting and profiling accepted datasets.
HARVEST_ORDER = ("code", "postal+town", "town", "postal", "department")
# Priority of the general dispatcher (all roles).
FULL_ORDER = ("code", "address", "company", "epci", "lat+lon", "constituency", "department",
              "postal+town", "town", "postal")


def role(name: str) -> Column:
    """Header configured for a role in the row's `roles` map, else null."""
    return F.try_element_at(F.col("roles"), F.lit(name))


def _present(choice: str) -> Column:
    if choice == "postal+town":
        return role("postal").isNotNull() & role("town").isNotNull()
    if choice == "lat+lon":
        return role("lat").isNotNull()
    return role(choice).isNotNull()


def chosen_role(order=HARVEST_ORDER) -> Column:
    """The role that decides for a row, from its `roles` map; null when none applies."""
    expr = None
    for choice in order:
        expr = F.when(_present(choice), F.lit(choice)) if expr is None else expr.when(_present(choice), F.lit(choice))
    return expr


def _department_cell() -> Column:
    dep_h = F.coalesce(role("department"), first_present("dep", "departement"))
    return F.when(dep_h.isNotNull(), cell(dep_h))


def _town_cell() -> Column:
    """Town cell that helps settle code collisions: the town role, else a `commune` column."""
    return cell(F.coalesce(role("town"), F.lit("commune")))


def code_natures(rows: DataFrame, terr: Territory) -> DataFrame:
    """Nature of the code column of every file whose roles have one (copies counted once)."""
    coded = rows.filter(role("code").isNotNull()).select("file_id", "row_no", cell(role("code")).alias("_v"))
    return nature_votes(distinct_rows(coded), F.col("_v"), terr).select("file_id", "nature")


def _predicate(choice: str, terr: Territory) -> Column:
    if choice == "code":
        return keep_class(F.col("_class"), F.col("nature"))
    if choice == "address":
        return is_address_in(cell(role("address")), terr)
    if choice == "epci":
        return is_epci(cell(role("epci")), terr)
    if choice == "lat+lon":
        lat_v = cell(role("lat"))
        point = terr.in_bbox(parse_decimal(lat_v), parse_decimal(cell(role("lon"))))
        return F.when(role("lon").isNotNull(), point).otherwise(geometry_any_vertex_in_box(lat_v, terr))
    if choice == "constituency":
        return F.coalesce(terr.is_in(constituency_code(cell(role("constituency"))), terr.constituencies), F.lit(False))
    if choice == "department":
        return F.coalesce(is_department(cell(role("department")), terr), F.lit(False))
    if choice == "postal+town":
        return is_member_name_postal(cell(role("town")), cell(role("postal")), terr)
    if choice == "town":
        return is_member_town(cell(role("town")), terr)
    if choice == "postal":
        return is_member_postal(cell(role("postal")), terr)
    raise ValueError(choice)


def _commune(terr: Territory, coded: bool) -> Column:
    """Code of the one member commune that the deciding role of a kept row names, else null.

    A code names it by its first five characters, unless the file's codes are postal
    codes; a town by its name. A postal code or a department alone names none.
    """
    by_name = F.when(F.col("_role").isin("town", "postal+town"), terr.member_code_of_name(name_norm(cell(role("town")))))
    if not coded:
        return by_name.alias("commune")
    five = F.substring("_code", 1, 5)
    by_code = F.when(terr.is_member_code(five) & ~F.col("nature").eqNullSafe("cp"), five)
    return F.when(F.col("_role") == "code", by_code).otherwise(by_name).alias("commune")


def kept_rows(rows: DataFrame, terr: Territory, order=HARVEST_ORDER, registry: DataFrame | None = None,
              natures: DataFrame | None = None, file_count: int | None = None, tied: bool = False) -> DataFrame:
    """Rows (with a `roles` map column) that lie in the territory, tagged with the deciding role.

    With `tied`, the column `commune` holds the code of the member commune that the deciding
    role names, if it names one.

    One pass over the rows. Every per-row value (the rebuilt code, its class, the
    verdict of the other roles) is projected once, below the broadcast join to the
    per-file natures; the final filter needs both sides of that join, so the
    optimizer keeps it above and never inlines those values into it again. Copies
    are not removed here. `registry` (column `siren`) is needed only when `order`
    holds the company role; that branch is a semi-join.
    """
    keep_cols = rows.columns
    rows = rows.withColumn("_role", chosen_role(order)).filter(F.col("_role").isNotNull())
    parts = []
    simple = [r for r in order if r not in ("company", "code")]
    if simple or "code" in order:
        main = rows.filter(F.col("_role") != "company") if "company" in order else rows
        ok = None
        for r in simple:
            ok = (F.when(F.col("_role") == r, F.coalesce(_predicate(r, terr), F.lit(False))) if ok is None
                  else ok.when(F.col("_role") == r, F.coalesce(_predicate(r, terr), F.lit(False))))
        main = main.withColumn("_ok", ok.otherwise(F.lit(False)) if ok is not None else F.lit(False))
        if "code" in order:
            if natures is None:
                natures = code_natures(rows, terr)
            is_code = F.col("_role") == "code"
            code_v = F.when(is_code & not_blank(cell(role("code"))), cell(role("code")))
            main = with_code_class(main, code_v, terr, F.when(is_code, _town_cell()),
                                   F.when(is_code, _department_cell()), out="_class")
            main = sized_join(main, natures, "file_id", "left", bound=file_count)
            keep = (is_code & (F.col("_code") != "") & keep_class(F.col("_class"), F.col("nature"))) | (
                ~is_code & F.col("_ok"))
        else:
            keep = F.col("_ok")
        parts.append(main.filter(keep).select(*keep_cols, "_role", *([_commune(terr, "code" in order)] if tied else [])))
    if "company" in order:
        if registry is None:
            raise ValueError("the company role needs a registry")
        comp = rows.filter(F.col("_role") == "company").withColumn("_siren", company_siren(cell(role("company"))))
        comp = comp.filter(F.col("_siren").isNotNull()).join(
            registry.select(F.col("siren").alias("_siren")).distinct(), "_siren", "left_semi")
        parts.append(comp.select(*keep_cols, "_role", *([F.lit(None).cast("string").alias("commune")] if tied else [])))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumnRenamed("_role", "role")


def accepted_roles(triage_log: DataFrame) -> DataFrame:
    """Roles of each dataset: the roles map of its latest accept decision (ts, then event_id).

    A null roles map counts as an empty one (nothing is kept).
    """
    acc = triage_log.filter(F.lower(strip_ws(F.col("decision"))) == "accept")
    acc = first_per_key(acc, ["dataset_id"], [F.col("ts").desc(), F.col("event_id").desc()])
    return acc.select("dataset_id", F.coalesce(F.col("roles"), F.create_map().cast("map<string,string>")).alias("roles"))


def is_archive_junk(member: Column) -> Column:
    return F.coalesce(member.contains("__MACOSX"), F.lit(False))


def harvest_files(landed_files: DataFrame, roles: DataFrame) -> DataFrame:
    """Files to harvest: every landed file of a dataset with accepted roles, archive junk skipped."""
    files = landed_files.filter(~is_archive_junk(F.col("member"))).select("file_id", "dataset_id", "resource_id")
    return files.join(roles, "dataset_id")


def file_rows(cells: DataFrame, files: DataFrame, file_count: int | None = None) -> DataFrame:
    """Cells rows of the given files, carrying each file's dataset, resource and roles.

    `files` is a per-file table, broadcast when its size allows, so the large
    `cells` side is not shuffled for this join then.
    """
    return sized_join(cells, files, "file_id", bound=file_count)


def harvest_rows(cells: DataFrame, landed_files: DataFrame, triage_log: DataFrame, terr: Territory,
                 file_count: int | None = None) -> DataFrame:
    """Every landed row of an accepted dataset that lies in the territory, copies once."""
    rows = file_rows(cells, harvest_files(landed_files, accepted_roles(triage_log)), file_count)
    kept = kept_rows(rows, terr, HARVEST_ORDER, file_count=file_count)
    return distinct_rows(kept.select("dataset_id", "resource_id", "file_id", "row_no", "record"))


def coverage(rows: DataFrame, terr: Territory, order=HARVEST_ORDER, registry: DataFrame | None = None,
             file_count: int | None = None) -> DataFrame:
    """Per file: distinct rows, rows kept, and the code nature (null without a code role).

    Two passes over the rows: the first removes copies once and counts, per file, the
    rows and the votes of the code column; the second keeps the rows in the territory
    (natures broadcast) and counts the kept ones.
    """
    has_code = role("code").isNotNull()
    base = distinct_rows(rows.select("file_id", "row_no", has_code.alias("_has"),
                                     F.when(has_code, cell(role("code"))).alias("_v")))
    v = F.coalesce(strip_ws(F.col("_v")), F.lit(""))
    i = terr.is_any_code(v) & ~terr.is_any_postal(v)
    p = terr.is_any_postal(v) & ~terr.is_any_code(v)
    votes = base.groupBy("file_id").agg(
        F.count("*").alias("total"), F.bool_or("_has").alias("_has"),
        F.count_if(F.col("_has") & i).alias("_i"), F.count_if(F.col("_has") & p).alias("_p"))
    verdict = (F.when(F.col("_i") >= 3 * F.greatest(F.col("_p"), F.lit(1)), "insee")
               .when(F.col("_p") >= 3 * F.greatest(F.col("_i"), F.lit(1)), "cp").otherwise("inconnue"))
    votes = votes.select("file_id", "total", F.when(F.col("_has"), verdict).alias("nature"))
    natures = votes.filter(F.col("nature").isNotNull()).select("file_id", "nature")
    kept = kept_rows(rows, terr, order, registry, natures, file_count)
    matched = distinct_rows(kept.select("file_id", "row_no")).groupBy("file_id").agg(F.count("*").alias("matched"))
    out = votes.join(matched, "file_id", "left")
    return out.select("file_id", "total", F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"), "nature")


# Rows of one file that one task writes.
WRITTEN_ROWS = 1_000_000


def write_by_resource(kept: DataFrame, out_dir: str, fmt: str = "json") -> None:
    """Write kept rows as one folder per resource id (`resource_id=<id>/`).

    Partitioning by the resource id, never by a slug of its title, keeps two
    resources with the same title apart. Large files are dealt out in blocks of rows.
    `out_dir` must be new: nothing is overwritten.
    """
    (kept.repartition("resource_id", "file_id", F.floor(F.col("row_no") / WRITTEN_ROWS))
     .write.mode("errorifexists").partitionBy("resource_id").format(fmt).save(out_dir))


def resource_counts(files: DataFrame, cells: DataFrame, kept: DataFrame, file_count: int | None = None) -> DataFrame:
    """Per (dataset, resource): distinct rows read and rows kept, for the saved state."""
    total = distinct_rows(file_rows(cells, files, file_count).select("dataset_id", "resource_id", "file_id", "row_no"))
    total = total.groupBy("dataset_id", "resource_id").agg(F.count("*").alias("total_rows"))
    got = kept.groupBy("dataset_id", "resource_id").agg(F.count("*").alias("kept_rows"))
    res = files.select("dataset_id", "resource_id").distinct()
    return (res.join(total, ["dataset_id", "resource_id"], "left").join(got, ["dataset_id", "resource_id"], "left")
            .select("dataset_id", "resource_id", F.coalesce("total_rows", F.lit(0)).alias("total_rows"),
                    F.coalesce("kept_rows", F.lit(0)).alias("kept_rows")))


def failed_datasets(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Datasets with a file that has no readable row (no row in cells): their state must not advance."""
    readable = cells.select("file_id").distinct()
    return files.join(readable, "file_id", "left_anti").select("dataset_id").distinct()
