"""Screens of publishers, titles and markers on small made-up datasets."""

from __future__ import annotations

from pyspark.sql import functions as F

from terrasift.jobs import screening as S
from terrasift.jobs.common import load
from terrasift.operators import screening as SC


def _terr(spark, odd_dir):
    return load(spark, odd_dir)[1]


HIT = "organization struct<name string, slug string>, title string, want boolean"


def test_foreign_publishers(spark, odd_dir):
    terr = _terr(spark, odd_dir)
    member = sorted(terr.member_names)[0]
    # Made-up publishers for the test.
    rows = [
        ("Département de l'Orvelle", "departement-de-l-orvelle-61", False),
        ("Département du Morvel", "departement-du-morvel-29", True),
        ("Département du Morvel", None, True),
        ("Région Armorique Nord", "region-armorique-nord", False),
        ("Métropole de Valmorin", "metropole-de-valmorin", False),
        (f"Ville de {member}", "ville-x", False),
        ("Ville de Nulle-Part-Ailleurs", "ville-y", True),
        ("Commune de Nulle-Part", None, True),
        ("Syndicat des eaux", None, False),
        ("DDT 44", "ddt-44", True),
        ("DDTM 61", "ddtm-61", False),
        ("Observatoire de Normandie", "obs", True),
        ("Association Vélo Libre", "velo-libre", False),
        (None, None, False),
    ]
    df = spark.createDataFrame([((name, slug), f"Commune de {member} : budget", want) for name, slug, want in rows], HIT)
    for r in SC.with_foreign_flags(df, terr, S.MARKERS).collect():
        assert r.foreign_publisher == r.want, r


def test_foreign_titles(spark, odd_dir):
    terr = _terr(spark, odd_dir)
    member = sorted(terr.member_names)[0]
    outside = next(n for n in sorted(terr.name_to_code) if n not in terr.member_names)
    # Made-up titles for the test.
    rows = [
        (f"Commune de {member} : budget", False),
        ("Commune de Nulle-Part : budget", True),
        ("Carte de la ville : budget", False),
        ("Qualité de l'air en Île-de-France", True),
        ("Bus et parkings", False),
        (f"Bus - {outside}", True),
        (f"Bus - {member}", False),
        (None, False),
    ]
    df = spark.createDataFrame([((None, None), *r) for r in rows], HIT)
    for r in SC.with_foreign_flags(df, terr, S.MARKERS).collect():
        assert r.foreign_title == r.want, r


def test_markers(spark, odd_dir):
    terr = _terr(spark, odd_dir)
    df = spark.createDataFrame([("Code INSEE", True), ("nom_commune", True), ("valeur", False), ("latitude", True),
                                ("montant", False)], "header string, want boolean")
    for r in df.select("want", SC.is_marker_header(F.col("header")).alias("got")).collect():
        assert r.got == r.want
    texts = [("Bus", "Chiffres par commune.", True), (f"Bus à {sorted(terr.member_names)[0].upper()}", None, True), ("Bus", "Budget", False), (None, None, False)]
    df = spark.createDataFrame(texts, "title string, description string, want boolean")
    for r in df.select("want", SC.names_territory(F.col("title"), F.col("description"), terr, S.MARKERS).alias("got")).collect():
        assert r.got == r.want


def test_every_status_occurs_and_decisions_stay(spark, data_root, tmp_path):
    tables, state = f"{data_root}/sf0.1", str(tmp_path / "state")
    first = spark.read.parquet(S.write_discovery(spark, tables, state, "1"))
    found = {r.dataset_id: r for r in first.collect()}
    assert len(found) == first.count() == S.screen_datasets(spark, tables).count()
    assert {r.status for r in found.values()} == {"seen", "candidate", "service", "excluded", "backlog"}
    for r in found.values():
        assert (r.status == "seen") == (r.marker is None) and (r.status != "candidate" or r.rows > 0) and (r.status != "service" or r.layers > 0)
    again = spark.read.parquet(S.write_discovery(spark, tables, state, "2"))
    assert {r.dataset_id: r for r in again.collect()} == found and again.count() == len(found)


def test_backlog_with_matching_rows_is_promoted(spark, sf_mid):
    rows = S.retriage_backlog(spark, sf_mid).collect()
    assert rows and len({r.dataset_id for r in rows}) == len(rows)
    assert all((r.new_status == "candidate") == (r.matched > 0) for r in rows)


def test_pick_download_link(spark, odd_dir, tmp_path):
    # Made-up pages for the test: links to archives, one historical, one preferred CSV archive.
    pages = spark.createDataFrame([
        (1, "https://stats.example.org/p/1",
         '<a href="/fichier/1/data_histo.zip">old</a><a href="/fichier/1/data_xls.zip">x</a>'
         '<a href="/fichier/1/data_csv.zip">c</a>'),
        (2, "https://stats.example.org/p/2", '<a href="/fichier/2/a.zip">a</a><a href=\'/fichier/2/b.zip\'>b</a>'),
        (3, "https://stats.example.org/p/3", '<a href="/fichier/3/histo.zip">h</a><a href="/x.pdf">p</a>'),
    ], "page_id bigint, url string, html string")
    d = tmp_path / "t"
    pages.write.parquet(str(d / "pages.parquet"))
    spark.read.parquet(f"{odd_dir}/communes.parquet").write.parquet(str(d / "communes.parquet"))
    got = {r.page_id: (r.link, r.is_csv) for r in S.pick_download_link(spark, str(d)).collect()}
    assert got == {1: ("/fichier/1/data_csv.zip", True), 2: ("/fichier/2/a.zip", False)}
