"""Target metadata records: themes, licences, generated text, and the record struct.

Everything is a column expression over one row per dataset (or service), so mapping
a catalogue is one projection; media lists are built with array functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from terrasift.functions.text import GENERATED_MARKER, strip_accents

# Themes of published records: French label, and beginnings of words (without accents) that speak for them.
THEMES = {
    "agriculture": ("agriculture", ("agric", "elevage", "ferme", "verger", "vigne")),
    "citizenship": ("vie publique", ("citoyen", "deliberation", "elect", "scrutin", "vote")),
    "culture": ("culture et tourisme", ("bibliotheque", "camping", "concert", "cultur", "musee", "tourisme")),
    "economy": ("économie", ("budget", "commerc", "economi", "emploi", "entreprise", "subvention")),
    "education": ("enseignement", ("cantine", "college", "ecole", "enseign", "lycee", "universit")),
    "energyNetworks": ("énergie et réseaux", ("chaleur", "electri", "energ", "fibre", "gaz ", "reseau")),
    "environment": ("environnement", ("arbre", "biodivers", "climat", "crue", "dechet", "eau ", "environnement", "riviere")),
    "health": ("santé", ("deces", "hopita", "medecin", "pharmac", "sante", "vaccin")),
    "housing": ("habitat", ("bailleur", "habitat", "locataire", "logement", "loyer")),
    "mobility": ("déplacements", ("covoitur", "cycl", "deplacement", "mobilite", "pieton", "trajet", "velo")),
    "society": ("société", ("demograph", "famille", "menage", "naissance", "population", "recensement", "social")),
    "sport": ("sport", ("club", "gymnase", "piscine", "sport", "stade")),
    "transportation": ("transports", ("bus ", "gare ", "metro", "parking", "route", "trafic", "train", "tram", "transport")),
    "urbanPlanning": ("urbanisme", ("amenagement", "batiment", "cadastr", "construction", "permis", "urbanis")),
}
DEFAULT_THEME = "society"

# Portal licence slugs with a standard licence: slug -> (label, uri).
STANDARD_LICENCES = {
    "lov2": ("etalab-2.0", "https://www.etalab.gouv.fr/licence-ouverte-open-licence"),
    "odc-odbl": ("odbl-1.0", "https://opendatacommons.org/licenses/odbl/1-0"),
}
DEFAULT_LICENCE = STANDARD_LICENCES["lov2"]

MAX_TITLE = 150


# Signs that part words.
SIGNS = "-_'’.,;:()/"


def theme_corpus(*texts: Column, tags: Column | None = None) -> Column:
    """Words of a dataset in lower case, without accents, each between spaces."""
    parts = [F.coalesce(t, F.lit("")) for t in texts]
    if tags is not None:
        parts.append(F.array_join(F.coalesce(tags, F.array().cast("array<string>")), " "))
    text = F.translate(strip_accents(F.lower(F.concat_ws(" ", *parts))), SIGNS, " " * len(SIGNS))
    return F.concat(F.lit(" "), text, F.lit(" "))


def _theme_scores_sql(corpus: str) -> str:
    parts = []
    for rank, (theme, (_, words)) in enumerate(THEMES.items()):
        score = " + ".join(f"regexp_count({corpus}, ' {w}')" for w in words)
        parts.append(f"named_struct('score', {score}, 'rank', {-rank}, 'theme', '{theme}')")
    return "array(" + ", ".join(parts) + ")"


def theme_scores(corpus_column: str) -> Column:
    """Array of (score, -rank, theme) over a corpus column: the score counts words with a theme's beginnings.

    Built as one SQL expression (parsed once) rather than hundreds of column objects.
    """
    return F.expr(_theme_scores_sql(f"`{corpus_column}`"))


def with_theme(df, corpus: Column, out: str = "theme"):
    """Add the winning theme (and its score as `<out>_score`); the scores are projected once."""
    df = df.withColumn("_corpus", corpus).withColumn("_best", F.array_max(theme_scores("_corpus")))
    return df.withColumn(out, F.when(F.col("_best.score") > 0, F.col("_best.theme")).otherwise(F.lit(DEFAULT_THEME))
                         ).withColumn(out + "_score", F.col("_best.score").cast("bigint")).drop("_best", "_corpus")


def theme_label(theme: Column) -> Column:
    m = F.create_map(*[x for k, (v, _) in THEMES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, theme), theme)


def generated_description(theme: Column, producer: Column, zone: str, columns: Column | None = None,
                          layers: Column | None = None, keywords: Column | None = None) -> Column:
    """A sentence on theme, publisher and zone, then one that lists columns, layers or keywords.

    The first list that isn't empty is taken; after eight entries it only tells how many follow.
    """
    none = F.array().cast("array<string>")
    about = F.concat(F.lit(f"{GENERATED_MARKER} "), theme_label(theme), F.lit(f" pour {zone}"),
                     F.coalesce(F.concat(F.lit(", fournies par "), producer), F.lit("")), F.lit("."))
    lists = [("Colonnes", columns), ("Couches", layers), ("Sujets", keywords)]
    told = F.coalesce(*[
        F.when(F.size(x) > 0, F.concat(
            F.lit(f" {name} : "), F.array_join(F.slice(x, 1, 8), ", "),
            F.when(F.size(x) > 8, F.format_string(" et %d de plus", F.size(x) - 8)).otherwise(F.lit("")), F.lit(".")))
        for name, given in lists if given is not None for x in [F.coalesce(given, none)]], F.lit(""))
    return F.concat(about, told)


def licence_struct(licence: Column) -> Column:
    """Standard licence for known slugs; anything else is a custom licence with its text."""
    slug = F.lower(F.trim(F.coalesce(licence, F.lit(""))))
    label_map = F.create_map(*[x for k, (lab, _) in STANDARD_LICENCES.items() for x in (F.lit(k), F.lit(lab))])
    uri_map = F.create_map(*[x for k, (_, uri) in STANDARD_LICENCES.items() for x in (F.lit(k), F.lit(uri))])
    known = F.try_element_at(label_map, slug)
    blank = slug == ""
    return F.struct(
        F.when(known.isNotNull() | blank, F.lit("STANDARD")).otherwise(F.lit("CUSTOM")).alias("licence_type"),
        F.when(blank, F.lit(DEFAULT_LICENCE[0])).otherwise(known).alias("licence_label"),
        F.when(blank, F.lit(DEFAULT_LICENCE[1])).otherwise(F.try_element_at(uri_map, slug)).alias("licence_uri"),
        F.when(known.isNull() & ~blank, F.array(F.struct(F.lit("fr").alias("lang"), licence.alias("text"))))
        .alias("custom_licence_label"),
        F.lit(None).cast("string").alias("custom_licence_uri"),
    )


def cut_title(title: Column) -> Column:
    return F.when(F.length(title) > MAX_TITLE, F.concat(F.substring(title, 1, MAX_TITLE - 1), F.lit("…"))).otherwise(
        title)


def text_list(text: Column) -> Column:
    return F.array(F.struct(F.lit("fr").alias("lang"), text.alias("text")))


def media(media_id: Column, media_type: str, name: Column, caption: Column, url: Column,
          contract: Column | str, params: Column | None = None) -> Column:
    contract = F.lit(contract) if isinstance(contract, str) else contract
    empty = F.array().cast("array<struct<key:string,value:string>>")
    return F.struct(media_id.alias("media_id"), F.lit(media_type).alias("media_type"), name.alias("media_name"),
                    caption.alias("media_caption"),
                    F.struct(url.alias("url"), contract.alias("interface_contract"),
                             (params if params is not None else empty).alias("connector_parameters")).alias("connector"))


def bbox_struct(bbox: tuple[float, float, float, float]) -> Column:
    lon_min, lat_min, lon_max, lat_max = bbox
    return F.struct(F.struct(F.lit(lon_min).alias("west_longitude"), F.lit(lon_max).alias("east_longitude"),
                             F.lit(lat_min).alias("south_latitude"), F.lit(lat_max).alias("north_latitude"))
                    .alias("bounding_box"))
