import io
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from helpers import seeker_rows, townships
from townpulse.operators import validation as v
from townpulse.operators import warehouse as wh
from townpulse.operators.privacy import restrict_to_user


def _star(spark):
    # Person P1 answers in two townships with both statuses; P2 once; P3 is 60 years old.
    raw = seeker_rows(spark, [
        {"respondent_id": "a", "currently_employed": "no", "months_unemployed": "14", "date_of_birth": "2000-01-01"},
        {"respondent_id": "b", "currently_employed": "yes", "township": "TEMBISA", "months_unemployed": "0", "date_of_birth": "2000-01-01"},
        {"respondent_id": "c", "id_number": "9001015009086", "currently_employed": "no", "months_unemployed": None, "nqf_level": "3", "date_of_birth": "1990-01-01"},
        {"respondent_id": "d", "id_number": "6601015009086", "currently_employed": "yes", "date_of_birth": "1966-01-01", "highest_qualification": None},
    ])
    subs = wh.typed_submissions(v.accepted_submissions(raw, townships(spark)), townships(spark))
    return subs, wh.person_dimension(wh.merge_persons(None, subs))


def test_row_level_access(spark):
    facts = spark.createDataFrame([("1", "SOWETO"), ("2", "TEMBISA"), ("3", "KAGISO")], "submission_key string, township_code string")
    # Made-up access list: mixed case, padding, a repeated row and an unlisted code.
    access = spark.createDataFrame([
        (" Lead@Agency.test ", "Manager", "tembisa", "township"), ("lead@agency.test", "Manager", "TEMBISA", "TOWNSHIP"),
        ("lead@agency.test", "Manager", "MIDRAND", "TOWNSHIP"), ("boss@agency.test", "Admin", None, "ALL"),
    ], "user_email string, role_name string, township_code string, access_level string")
    assert sorted(r["submission_key"] for r in restrict_to_user(facts, access, "LEAD@agency.test").collect()) == ["2"]
    assert restrict_to_user(facts, access, "boss@agency.test").count() == 3
    assert restrict_to_user(facts, access, "nobody@agency.test").count() == 0


def _workbook(path, rows):
    def cell(ref, value):
        return "" if value is None else f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'

    body = "".join(
        f'<row r="{i}">' + "".join(cell(f"{chr(65 + j)}{i}", val) for j, val in enumerate(row)) + "</row>"
        for i, row in enumerate(rows, start=1)
    )
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets><sheet name="S" sheetId="1" r:id="rId1"/><sheet name="N" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Type="t" Target="worksheets/sheet1.xml"/><Relationship Id="rId2" Type="t" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>respondent_id</t></is></c></row><row r="2"><c r="A2" t="inlineStr"><is><t>IGNORED</t></is></c></row></sheetData></worksheet>')
