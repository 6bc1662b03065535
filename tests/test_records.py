"""Record mapping rules: themes, licences, titles, keywords, media order, generated text."""

from __future__ import annotations

from pyspark.sql import functions as F
from terrasift.jobs import records as RJ
from terrasift.operators import records as R


def test_themes(spark):
    df = spark.createDataFrame([("Fréquentation du métro et des bus", "transportation"), ("zzz", "society"),
                                ("Écoles et collèges", "education"), (None, "society")], "title string, want string")
    got = R.with_theme(df, R.theme_corpus(F.col("title"))).collect()
    for r in got:
        assert r.theme == r.want


def test_licences(spark):
    df = spark.createDataFrame([("lov2",), ("cc-by",), ("odc-odbl",), (None,)], "l string")
    got = {r.l: r.lic for r in df.select("l", R.licence_struct(F.col("l")).alias("lic")).collect()}
    assert got["lov2"].licence_label == "etalab-2.0" and got["lov2"].licence_type == "STANDARD"
    assert got["cc-by"].licence_type == "CUSTOM" and got["cc-by"].custom_licence_label[0].text == "cc-by"
    assert got["odc-odbl"].licence_label == "odbl-1.0"
    assert got[None].licence_label == "etalab-2.0"


def test_title_cut_and_generated_text(spark):
    df = spark.createDataFrame([("x" * 200,)], "t string")
    cut = df.select(R.cut_title(F.col("t")).alias("c")).first().c
    assert len(cut) == 150 and cut.endswith("…")
    cols = spark.createDataFrame([(["a", "b", "c", "d", "e", "f", "g", "h", "i", "j"],)], "cols array<string>")
    text = cols.select(R.generated_description(F.lit("transportation"), F.lit("Ville"), "Valmorin Métropole",
                                               columns=F.col("cols")).alias("d")).first().d
    assert text == "Données du thème transports pour Valmorin Métropole, fournies par Ville. Colonnes : a, b, c, d, e, f, g, h et 2 de plus."


def test_dataset_records(spark, odd_dir):
    recs = RJ.map_dataset_records(spark, odd_dir).collect()
    assert recs
    ids = [r.local_id for r in recs]
    assert len(ids) == len(set(ids))
    again = {r.local_id for r in RJ.map_dataset_records(spark, odd_dir).collect()}
    assert again == set(ids)
    for r in recs:
        types = [m.media_type for m in r.available_formats]
        assert types == sorted(types, key=lambda x: x != "FILE")
        assert len(r.keywords) == len(set(r.keywords))
        assert len(r.resource_title) <= 150
        assert r.contacts and r.contacts[0].email


def test_classify_themes_matches_sql(spark, odd_dir, sf_mid):
    from tests.compare import assert_same

    for folder in (odd_dir, sf_mid):
        assert_same(RJ.classify_themes(spark, folder), folder, RJ.CLASSIFY_THEMES_SQL)


def test_services_have_each_layer_once(spark, sf_mid):
    for r in RJ.map_service_records(spark, sf_mid).collect():
        names = [m.media_name for m in r.available_formats if m.media_type == "FILE"]
        assert len(names) == len(set(names))
        assert r.available_formats[-1].media_type == "SERVICE"
