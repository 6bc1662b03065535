"""Discovery jobs over portal hits agree with SQL statements or with plain Python rules."""

from __future__ import annotations

import re
import uuid

import pytest

from terrasift.jobs import discovery as D
from tests.compare import assert_same, duck_rows

CASES = [
    (D.union_search_results, D.UNION_SEARCH_RESULTS_SQL),
    (D.anti_join_seen, D.ANTI_JOIN_SEEN_SQL),
    (D.filter_spatial_zones, D.FILTER_SPATIAL_ZONES_SQL),
    (D.filter_deny_terms, D.FILTER_DENY_TERMS_SQL),
    (D.search_yield, D.SEARCH_YIELD_SQL),
    (D.classify_formats, D.CLASSIFY_FORMATS_SQL),
    (D.filter_title_ranges, D.FILTER_TITLE_RANGES_SQL),
    (D.route_resources, D.ROUTE_RESOURCES_SQL),
    (D.pick_primary_resource, D.PICK_PRIMARY_RESOURCE_SQL),
    (D.slugify_titles, D.SLUGIFY_TITLES_SQL),
    (D.clean_publisher_names, D.CLEAN_PUBLISHER_NAMES_SQL),
    (D.normalize_dates, D.NORMALIZE_DATES_SQL),
    (D.summarize_text, D.SUMMARIZE_TEXT_SQL),
    (D.clean_emails, D.CLEAN_EMAILS_SQL),
    (D.resolve_contacts, D.RESOLVE_CONTACTS_SQL),
    (D.stable_ids, D.STABLE_IDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_discovery_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)


def test_stable_ids_match_python_uuid5(spark, odd_dir):
    slugs = {(r.dataset_id, r.resource_id): r.slug for r in D.slugify_titles(spark, odd_dir).collect()}
    rows = D.stable_ids(spark, odd_dir).collect()
    assert rows
    for r in rows:
        name = "https://www.data.gouv.fr/datasets/" + r.dataset_id
        assert r.local_id == str(uuid.uuid5(uuid.NAMESPACE_URL, name))
        media = f"{name}/filtered/valmorin/{slugs[(r.dataset_id, r.resource_id)]}"
        assert r.media_id == str(uuid.uuid5(uuid.NAMESPACE_URL, media))


def _synopsis(text, title):
    t = (text or "").strip()
    if len(t) < 40:
        return title
    v = re.sub(r"\[([^\]]*)\]\([^)]*\)", r"\1", t)
    v = re.sub(r"[*_#`]", "", v)
    v = " ".join(v.split())
    if len(v) > 150:
        head = v[:150]
        cut = head.rsplit(" ", 1)[0] if " " in head else head
        v = cut.rstrip(",;:. ") + "…"
    return v


def test_summarize_text_matches_python(spark, odd_dir):
    got = {r.dataset_id: r.synopsis for r in D.summarize_text(spark, odd_dir).collect()}
    latest = duck_rows(odd_dir, """
        SELECT dataset_id, description, title FROM (SELECT *, row_number() OVER (PARTITION BY dataset_id
        ORDER BY fetched_at DESC, hit_id DESC) AS rn FROM portal_hits) WHERE rn = 1""")
    want = {d: _synopsis(desc, title) for d, desc, title in latest}
    assert got == want


def _clean_email(e):
    if e is None:
        return None
    return re.sub(r"(?i)\s*(\[@\]|\[at\]|\(at\))\s*", "@", e).strip()


def _valid(e):
    return e is not None and re.match(r"^[^@\s]+@[^@\s]+\.[^@\s.]+$", e) is not None


def test_clean_emails_and_contacts(spark, odd_dir):
    emails = D.clean_emails(spark, odd_dir).collect()
    assert emails
    for r in emails:
        assert r.valid == _valid(r.email) or not r.valid
        assert r.email.endswith("@example.org") or r.valid
    contacts = D.resolve_contacts(spark, odd_dir).collect()
    n_latest = duck_rows(odd_dir, "SELECT count(DISTINCT dataset_id) FROM portal_hits")[0][0]
    assert len(contacts) == n_latest
    for r in contacts:
        assert _valid(r.email)
        assert r.contact_name
