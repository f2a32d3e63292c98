import random
import re

from paperlake.llm.licenses import scan_licenses
from paperlake.llm.queries import LICENSE_NOTICES, licensed_documents, table

TEMPLATES = [("short", "Released under the Free License."), ("long", "This work may be copied, changed and shared by anyone under the terms of the Free License, version 2"), ("word", "free")]


def test_notices_are_found_wherever_they_stand(spark):
    rng = random.Random(6)
    docs, want = [], set()
    for i in range(300):
        words = [rng.choice(["the", "of", "license", "under", "tree", "stone", "released", "work"]) for _ in range(rng.randrange(0, 400))]
        if i % 3:
            name, text = TEMPLATES[i % 3 - 1]
            at = rng.randrange(len(words) + 1)
            words[at:at] = text.upper().split()
            want.add((i, name))
        docs.append((i, " ".join(words), "clash"))
    docs += [(900, None, ""), (901, "", ""), (902, "released under a free license", ""), (None, "Released under the  free-license", "")]
    frame = spark.createDataFrame([*docs, docs[1]], "doc_id long, text string, license string")
    templates = spark.createDataFrame([*TEMPLATES, ("none", None)], "license string, text string")
    got = scan_licenses(frame, templates).collect()
    assert {(r.doc_id, r.license) for r in got} == want | {(None, "short")} and len(got) == len(want) + 1
    assert scan_licenses(frame.limit(0), templates).count() == 0 == scan_licenses(frame, templates.limit(0)).count()


def test_every_kind_of_licence_line_is_found(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    line = re.compile(r"^.*(?:licen[sc]e|rights reserved).*$", re.IGNORECASE | re.MULTILINE)
    want = {r.doc_id for r in table(spark, folder, "documents").collect() if line.search(r.text or "")}
    got = licensed_documents(spark, folder).collect()
    assert {r.doc_id for r in got} == want and "All-Rights-Reserved" in {r.license for r in got} <= set(LICENSE_NOTICES)


def test_a_notice_does_not_hide_a_damaged_one_beside_it(spark):
    templates = spark.createDataFrame([(n, LICENSE_NOTICES[n]) for n in ("MIT", "Apache-2.0", "CC-BY-4.0", "CC-BY-NC-4.0")], "license string, text string")
    apache = "Licensed under the Apache License, Version 2"
    docs = [(i, f"{'x ' * i}{LICENSE_NOTICES['MIT']} {apache}") for i in range(30)] + [(99, LICENSE_NOTICES["CC-BY-NC-4.0"])]
    got = {(r.doc_id, r.license) for r in scan_licenses(spark.createDataFrame(docs, "doc_id long, text string"), templates).collect()}
    assert got == {(i, name) for i in range(30) for name in ("MIT", "Apache-2.0")} | {(99, "CC-BY-NC-4.0")}
