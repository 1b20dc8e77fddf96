import hashlib
import hmac

from pyspark.sql import functions as F

from townpulse.functions import crypto, dates, numbers, text


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_flag_dialects(spark):
    df = spark.createDataFrame([(v,) for v in ["True", " y ", "NO", "maybe", None, "1", "0"]], "v string")
    rows = df.select(
        "v",
        text.flag_two_valued("v").alias("two"),
        text.flag_three_valued("v", stripped=False).alias("silver"),
        text.flag_three_valued("v").alias("stripped"),
    ).collect()
    got = {r["v"]: (r["two"], r["silver"], r["stripped"]) for r in rows}
    assert got["True"] == (True, True, True)
    assert got[" y "] == (True, None, True)
    assert got["NO"] == (False, False, False)
    assert got["maybe"] == (False, None, None)
    assert got[None] == (False, None, None)
    assert got["0"] == (False, False, False)


def test_date_formats_and_impossible_dates(spark):
    df = spark.createDataFrame([(v,) for v in ["2026-01-05", "2026/01/05", "05/01/2026", "1999-02-29", "2026-1-5", "n/a"]], "v string")
    got = [r["d"] for r in df.select(dates.parse_date("v").alias("d")).collect()]
    assert [str(x) if x else None for x in got] == ["2026-01-05", "2026-01-05", "2026-01-05", None, None, None]


def test_two_age_methods_differ_on_leap_birthdays(spark):
    df = spark.createDataFrame([("2012-02-29",), ("2000-07-01",), ("2000-06-30",)], "b string").select(F.col("b").cast("date").alias("b"))
    rows = df.select(dates.age_years("b", "2026-02-28").alias("y"), dates.age_months_method("b", "2026-02-28").alias("m")).collect()
    assert (rows[0]["y"], rows[0]["m"]) == (13, 14)
    rows = df.select(dates.age_years("b", "2026-06-30").alias("y")).collect()
    assert [r["y"] for r in rows][1:] == [25, 26]


def test_integer_parsing(spark):
    df = spark.createDataFrame([(v,) for v in ["6.5", "-3", " 4 ", "4.0", "x", "2 years", None]], "v string")
    rows = df.select(text.integer_part("v").alias("i"), text.strict_integer("v").alias("s")).collect()
    assert [r["i"] for r in rows] == [6, -3, 4, 4, None, None, None]
    assert [r["s"] for r in rows] == [None, -3, 4, None, None, None, None]


def test_pct_half_up_in_integers(spark):
    df = spark.createDataFrame([(23, 160), (1, 3), (0, 0), (2, 3)], "n long, d long")
    got = [r["p"] for r in df.select(numbers.pct_half_up("n", "d").alias("p")).collect()]
    assert got == [14.38, 33.33, 0.0, 66.67]


def test_hmac_matches_python(spark):
    secret = "unit-test-secret-91"  # made up for the test
    got = one(spark, crypto.hmac_sha256_hex(F.col("v"), secret), "  ABC@Mail.Test ")
    want = hmac.new(secret.encode(), b"abc@mail.test", hashlib.sha256).hexdigest()
    assert got == want
    assert one(spark, crypto.hmac_sha256_hex(F.col("v"), secret), "   ") is None


def test_missing_or_placeholder_secret_raises(spark):
    import pytest

    for bad in (None, "", "changeme-please", "xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx"):
        with pytest.raises(crypto.MissingSecretError):
            crypto.hmac_sha256_hex(F.col("v"), bad)
    with pytest.raises(crypto.MissingSecretError):
        crypto.encrypt_text(F.col("v"), "too-short-key-123")


def test_unkeyed_hash_ignores_case(spark):
    a = one(spark, crypto.sha256_hex(F.col("v")), "ABC")
    b = one(spark, crypto.sha256_hex(F.col("v")), " abc ")
    assert a == b == hashlib.sha256(b"abc").hexdigest()


def test_national_id_screen(spark):
    df = spark.createDataFrame([(v,) for v in ["8001015009087", " 8001015009087 ", "1234567890123", "800101500908", None, "80010150090a7"]], "v string")
    got = [r["ok"] for r in df.select(crypto.national_id_valid("v").alias("ok")).collect()]
    assert got == [True, True, False, False, False, False]


def test_aes_round_trip_and_randomness(spark):
    key = "A1b2C3d4E5f6G7h8I9j0K1l2M3n4O5p6"  # made up for the test
    df = spark.createDataFrame([(" Thandi ",), ("Thandi",), ("  ",)], "v string")
    enc = df.select("v", crypto.encrypt_text("v", key).alias("c"))
    rows = enc.select("c", crypto.decrypt_text("c", key).alias("p")).collect()
    assert rows[0]["p"] == "Thandi" and rows[1]["p"] == "Thandi"
    assert bytes(rows[0]["c"]) != bytes(rows[1]["c"])
    assert rows[2]["c"] is None


def test_mask_keeps_leading_space(spark):
    df = spark.createDataFrame([(" ann",), ("Émile",), ("",), (None,)], "v string")
    got = [r["m"] for r in df.select(text.first_char_mask("v").alias("m")).collect()]
    assert got == [" ***", "É***", "***", None]


def test_unicode_spaces_around_a_township_are_removed(spark):
    from townpulse.functions.text import township_code

    rows = [("soweto\u00a0",), (" \tSOWETO\u2003\x1f",), ("orange\u00a0farm",)]
    found = spark.createDataFrame(rows, "township string").select(township_code("township")).collect()
    assert [r[0] for r in found] == ["SOWETO", "SOWETO", "ORANGE\u00a0FARM"]


def test_form_integers_take_a_minus_but_no_plus(spark):
    from townpulse.functions.text import strict_integer

    found = spark.createDataFrame([("5",), ("-5",), ("+5",)], "n string").select(strict_integer("n")).collect()
    assert [r[0] for r in found] == [5, -5, None]


def test_csv_export_keeps_outer_spaces(spark, tmp_path):
    from townpulse.sources.sinks import export_csv, read_exported_csv

    rows = spark.createDataFrame([(" R1 ", 'a "b", c')], "id string, note string")
    export_csv(rows, str(tmp_path / "out"))
    assert read_exported_csv(spark, str(tmp_path / "out"), rows.schema).collect() == rows.collect()
