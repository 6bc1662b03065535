"""Jobs over the capability documents of map services: the layers to harvest and whom to ask about them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.functions.text import deobfuscate_email, fallback_email, is_valid_email, strip_ws
from terrasift.jobs.common import load
from terrasift.jobs.discovery import dataset_contacts
from terrasift.jobs.services import concerning_layers
from terrasift.operators import portal as P
from terrasift.plans.select import first_per_key
from terrasift.sources.capabilities import scan_documents


def latest_documents(documents: DataFrame) -> DataFrame:
    """Each service's latest document, read; one that can't be read still counts as the latest."""
    latest = first_per_key(documents, ["resource_id"], [F.col("fetched_at").desc(), F.col("doc_id").desc()])
    read = scan_documents(latest).withColumnRenamed("doc_id", "read_id")
    return latest.drop("body").join(read, F.col("doc_id") == F.col("read_id")).drop("read_id")


def _selected(services: DataFrame) -> DataFrame:
    layers = services.select("resource_id", "probed_layers", F.inline("layers")).select(
        "*", F.struct("west", "east", "south", "north").alias("bbox"), F.array_contains("probed_layers", F.col("layer_name")).alias("probe_has_data"))
    return concerning_layers(layers).select("resource_id", "layer_name", "layer_title", "west", "south", "east", "north", "reason")


def scan_service_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every layer of every map service, from its latest capability document."""
    t, _ = load(spark, tables_dir)
    return latest_documents(t.service_documents).select("resource_id", "dataset_id", "service_type", "fetched_at", F.inline("layers"))


def register_map_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The layers of all map services that concern the territory. `report_services` tells what became of each service."""
    t, _ = load(spark, tables_dir)
    return _selected(latest_documents(t.service_documents))


def report_services(services: DataFrame) -> DataFrame:
    """(resource_id, status, layers, selected): selected, excluded (no layer concerns the territory) or unreadable."""
    chosen = _selected(services).groupBy("resource_id").agg(F.count("*").alias("selected"))
    status = F.when(F.col("service_type").isNull(), "unreadable").when(F.col("selected") > 0, "selected").otherwise("excluded")
    return services.join(chosen, "resource_id", "left").select(
        "resource_id", status.alias("status"), F.coalesce(F.size("layers"), F.lit(0)).cast("bigint").alias("layers"), F.coalesce("selected", F.lit(0)).alias("selected"))


def write_registry(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Read all documents once and write the selected layers and the report on the services; returns both paths."""
    t, _ = load(spark, tables_dir)
    out = out_dir.rstrip("/")
    latest_documents(t.service_documents).write.mode("errorifexists").parquet(f"{out}/services")
    services = spark.read.parquet(f"{out}/services")
    _selected(services).write.mode("errorifexists").parquet(f"{out}/layers")
    report_services(services).write.mode("errorifexists").parquet(f"{out}/report")
    return {"layers": f"{out}/layers", "report": f"{out}/report"}


def resolve_service_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A name and a valid address for every readable map service: from its document, else from its dataset."""
    t, _ = load(spark, tables_dir)
    services = latest_documents(t.service_documents).filter("service_type is not null")
    publishers = P.latest_hits(t.new_hits).select("dataset_id", F.col("organization.name").alias("publisher"))
    hits = services.join(publishers, "dataset_id", "left").join(dataset_contacts(t.new_hits), "dataset_id", "left")
    address = deobfuscate_email(F.col("document_email"))
    valid = is_valid_email(address)
    named = [F.when(strip_ws(F.col(c)) != "", F.col(c)) for c in ("document_name", "publisher")]
    source = F.when(valid, "document").when(~F.col("fallback"), "dataset").otherwise("fallback")
    return hits.select(
        "resource_id", F.when(valid, F.coalesce(*named, F.lit("Contact"))).otherwise(F.coalesce("contact_name", F.lit("Contact"))).alias("contact_name"),
        F.when(valid, address).otherwise(F.coalesce("email", fallback_email(F.lit("Contact")))).alias("email"), source.alias("source"))
