"""Builders of small survey rows for tests. Every value here is made up."""

from __future__ import annotations

from pyspark.sql import types as T

from townpulse.sources.tables import SEEKER_COLUMNS

SEEKER_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in SEEKER_COLUMNS]
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("file_row", T.IntegerType(), True),
        T.StructField("load_batch_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)

# A valid made-up national ID (13 digits, Luhn check passes) and an invalid one.
VALID_ID = "8001015009087"
INVALID_ID = "1234567890123"

BASE = {
    "respondent_id": "R1", "consent_given": "Yes", "consent_date": "2026-01-10",
    "first_name": "Test", "last_name": "Person", "id_number": VALID_ID, "date_of_birth": "1990-05-05",
    "gender": "Female", "township": "SOWETO", "ward_number": "12", "suburb": "Phase 1",
    "gps_latitude": "-26.25", "gps_longitude": "27.85", "nqf_level": "4", "currently_employed": "No",
    "months_unemployed": "6", "seeking_work": "Yes", "has_smartphone": "Yes", "has_internet_access": "no",
    "willing_to_relocate": "no", "training_interest": "yes", "survey_date": "2026-03-01",
    "highest_qualification": "Matric", "digital_literacy_level": "Basic", "transport_mode": "Taxi",
    "preferred_sector": "retail", "source_channel": "WhatsApp", "surveyor_name": "Made Up",
}


def seeker_rows(spark, overrides: list[dict], batch: int = 1, received: str = "2026-03-02 08:00:00"):
    import datetime as dt

    rows = []
    for i, o in enumerate(overrides, start=1):
        rec = {**BASE, **o}
        values = [rec.get(c) for c in SEEKER_COLUMNS]
        values += [
            rec.get("source_file", f"landing/js/file{batch}.csv"),
            rec.get("file_row", i),
            rec.get("load_batch_id", batch),
            dt.datetime.fromisoformat(rec.get("received_at", received)),
        ]
        rows.append(values)
    return spark.createDataFrame(rows, SEEKER_SCHEMA)


def townships(spark):
    codes = ["SOWETO", "DIEPSLOOT", "ALEXANDRA", "ORANGE_FARM", "PROTEA_GLEN", "TEMBISA", "KATLEHONG", "VOSLOORUS", "KAGISO"]
    return spark.createDataFrame(
        [(c, c.title().replace("_", " "), "Metro", "Province") for c in codes],
        "township_code string, township_name string, municipality string, province string",
    )
