"""Small tables for tests that need rows of their own."""

from __future__ import annotations

COMMUNES = [
    # code, name, postal codes, whether in the territory
    ("61001", "Saint-Orvé", ["61100"], True),
    ("61100", "Valmorin", ["61000"], True),
    ("61300", "Ailleurs", ["61400"], False),
]


def write_tables(spark, folder, cells, sirens=()) -> str:
    """Write `cells` rows (file_id, row_no, record), a small gazetteer and companies made up for the test."""
    communes = [(c, n, p, "61", "246100417", inside) for c, n, p, inside in COMMUNES]
    tables = {
        "cells": (cells, "file_id bigint, row_no bigint, record map<string,string>"),
        "communes": (communes, "code string, name string, postal_codes array<string>, department string, epci string, in_territory boolean"),
        "landed_files": ([(f,) for f in sorted({c[0] for c in cells})], "file_id bigint"),
        "establishments": ([(s, "61001") for s in sirens], "siren string, commune_code string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
