"""License notices that differ in a word or two."""

from dialmerge.llm import licenses


def test_every_notice_is_reported_under_its_own_license_only(spark):
    around = " ".join(f"word{i}" for i in range(60))
    rows = [(i, f"{around} {text} {around}", name) for i, (name, text) in enumerate(licenses.NOTICES)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, expected string")
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(docs, "doc_id").collect()}
    long = {i for i, (_, text) in enumerate(licenses.NOTICES) if len(text.split()) >= 5}
    assert found == {(i, name) for i, _, name in rows if i in long}
    assert {"GPL-2.0-or-later", "LGPL-2.1-or-later", "AGPL-3.0-or-later", "CC-BY-SA-4.0", "CC-BY-NC-4.0"} <= {n for _, n in found}
