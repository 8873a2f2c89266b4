"""Jobs over export files, against rows written by hand.  All exports are made up."""

import datetime as dt

import pytest

from dialmerge.jobs import records

T0 = dt.datetime(2024, 3, 1)
HEADERS = {
    1: ["\ufeffCall_Date", "phone_number", "Phone_Number_Dialed", "Lead_ID", "vendor_lead_code", "Status", "status "],
    2: ["status", "call date", "first_name"],
    3: ["call_date", "LeadID", "first_name", "campaign_id", "list_id", "comments"],
    4: None,
}
CELLS = {
    (1, 1): ["2024-03-02 11:02:00", "5550001", "", "", " 77 ", "OLD", "SALE"],
    (1, 2): ["soon", "5550002"],
    (1, 3): ["2024-03-02 11:03:00", "5550003", "(555) 0004", " ", "78", "A"],
    (2, 1): ["NA", "2024-03-02 11:02:00", "Ann"],
    (3, 1): ["2024-03-02 11:02:00", "9", " Bo\u00a0", "", "L1", "free text", "surplus"],
    (3, 2): [],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    names = {1: "call-exports/a.csv", 2: "call-exports/b.csv", 3: "other/c.csv", 4: "call-exports/empty.csv"}
    spark.createDataFrame([(i, "bkt", names[i], T0, h) for i, h in HEADERS.items()],
                          "file_id long, bucket string, object_name string, uploaded_at timestamp, header array<string>") \
        .write.parquet(f"{folder}/export_files.parquet")
    spark.createDataFrame([(*k, v) for k, v in CELLS.items()], "file_id long, row_no int, cells array<string>") \
        .write.parquet(f"{folder}/export_rows.parquet")
    return str(folder)


def rows(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_the_last_header_of_a_name_wins(spark, tables):
    got = [r for r in rows(records.align_headers(spark, tables), "file_id", "position", "name", "wins") if r[0] == 1]
    assert got == [(1, 1, "call_date", True), (1, 2, "phone_number", True), (1, 3, "phone_number_dialed", True),
                   (1, 4, "lead_id", True), (1, 5, "vendor_lead_code", True), (1, 6, "status", False), (1, 7, "status", True)]


def test_aliases_name_the_cell_that_supplies_a_field(spark, tables):
    got = rows(records.resolve_aliases(spark, tables), "file_id", "row_no", "target", "position", "source_header", "value")
    assert [r[2:] for r in got if r[:2] == (1, 1)] == [
        ("call_date", 1, HEADERS[1][0], "2024-03-02 11:02:00"), ("phone", 3, "Phone_Number_Dialed", ""), ("status", 7, "status ", "SALE")]
    # a short record ends before the winning header, and the one it hides supplies nothing
    assert [r[2:] for r in got if r[:2] == (1, 3)] == [
        ("call_date", 1, HEADERS[1][0], "2024-03-02 11:03:00"), ("phone", 3, "Phone_Number_Dialed", "(555) 0004")]
    assert [r[2:] for r in got if r[:2] == (1, 2)] == [("call_date", 1, HEADERS[1][0], "soon"), ("phone", 2, "phone_number", "5550002")]


def test_the_first_lead_id_that_is_not_empty_counts(spark, tables):
    assert rows(records.resolve_lead_id(spark, tables), "file_id", "row_no", "LeadID") == [
        (1, 1, "77"), (1, 2, None), (1, 3, None), (2, 1, None), (3, 1, "9")]


def test_calls_are_projected_to_business_columns(spark, tables):
    got = rows(records.project_calls(spark, tables), "file_id", "row_no", "FirstName", "Phone", "LeadID", "ListID", "Disposition",
               "TalkTime", "SiteName", "Source")
    assert got == [(1, 1, None, None, "77", None, "SALE", None, None, None), (1, 3, None, "5550004", None, None, None, None, None, None),
                   (3, 1, "Bo", None, "9", "L1", None, None, None, None)]
