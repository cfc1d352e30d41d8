"""Raw exports in several encodings, and files that no encoding decodes."""

from vitrine.sources.csv_files import read_raw_csv


def test_undecodable_files_are_reported(spark, tmp_path):
    # made up for the test: the last file ends in bytes that are neither UTF-8 nor GBK
    folder = tmp_path / "museum exports"
    folder.mkdir()
    files = {"a.csv": "﻿title,medium\n青銅鼎,\"bronze,\ncast\"\n".encode(), "b.csv": "title,medium\n青铜鼎,铜\n".encode("gbk"),
             "c.csv": b"title,medium\nplain,clay\n\xff\xff,\xff\n", "d.csv": b"", "e.csv": b"title,medium\n"}
    for name, content in files.items():
        (folder / name).write_bytes(content)
    rows, unreadable = read_raw_csv(spark, [str(folder)])
    got = [tuple(r["values"].values()) for r in rows.orderBy("file_row").collect()]
    assert got == [("青銅鼎", "bronze,\ncast"), ("青铜鼎", "铜")]
    assert [r.path.rsplit("/", 1)[1] for r in unreadable.collect()] == ["c.csv"]
