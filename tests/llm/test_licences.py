import re
import textwrap

from vitrine.llm import licences


def wrapped(text, width):
    """Each paragraph with its lines broken anew."""
    parts = re.split(r"\n\s*\n", text)
    return "\n\n".join(" ".join(p.split()) if width is None else textwrap.fill(" ".join(p.split()), width) for p in parts)


def test_known_texts_match_however_wrapped(spark):
    texts = sorted(set(licences.known_texts()))
    rows = [(name, wrapped(text, width)) for name, text in texts for width in (60, 80, 100, None)]
    rows += [(name, " ".join(text.split())) for name, text in texts]
    docs = spark.createDataFrame([(i, t, "x") for i, (_, t) in enumerate(rows)], "doc_id long, text string, licence string")
    found = {r.doc_id: r.licence for r in licences.find_licences(docs, licences.known_licences(spark)).collect()}
    assert {(rows[i][0], name) for i, name in found.items() if name != rows[i][0]} == set()


def test_notices_and_odd_rows(spark):
    mit = licences.KNOWN["MIT"]
    # Made-up holders for the test.
    rows = [f"MIT License\n\nCopyright (c) 2019-2021 Jo Doe\nCopyright 2022 A. Smith\n\n{mit}", f"© 2020 Jo Doe\n\n{mit.upper()}",
            f"Copyright is a right.\n\n{mit}", f"{mit} And more.", None, "", " ?! ", mit, mit]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    known = licences.known_licences(spark)
    found = [r.licence for r in sorted(licences.find_licences(docs, known).collect())]
    assert found == ["MIT", "MIT", None, None, None, None, None, "MIT", "MIT"]
    assert licences.find_licences(docs.limit(0), known).count() == 0
