import glob
import os

import numpy as np

from vitrine.llm import shards


def test_permutation_is_a_bijection_with_an_inverse():
    for n in (1, 2, 3, 17, 1000, 4097):
        slots = shards.permute(np.arange(n), n, key=7)
        assert sorted(slots) == list(range(n))
        assert (shards.permute(slots, n, key=7, inverse=True) == np.arange(n)).all()
    assert (shards.permute(np.arange(1000), 1000, 1) != shards.permute(np.arange(1000), 1000, 2)).any()


def test_shards_hold_every_text_at_its_slot(spark, tmp_path):
    texts = [None, "", "short", "a\nb \x00 é", "a\nb \x00 é", *(f"text {i} " * i for i in range(60))]
    source = str(tmp_path / "docs")
    spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, slot int"
                          ).repartition(3).write.parquet(source)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    out = str(tmp_path / "shards")
    places = shards.write_shards(spark.read.parquet(source), ranks, out, length=16, per_shard=40).collect()
    records = {}
    for k in range(len(glob.glob(out + "/records/shard=*"))):
        (path,) = glob.glob(f"{out}/records/shard={k}/part-*")
        with open(path, "rb") as file:
            data = file.read()
        assert len(data) % 33 == 0
        records |= {(k, i): r for i, r in enumerate(shards.read_records(data, 16))}
    assert sorted(p.slot for p in places) == list(range(len(records)))
    with open(ranks, "rb") as file:
        encoding = shards._encoding(file.read())
    found = {}
    for p in sorted(places, key=lambda p: (p.doc_id, p.part)):
        found.setdefault(p.doc_id, []).extend(int(t) for t in records[p.shard, p.record][:p.n_tokens])
    assert {i: encoding.decode(t[:-1]) for i, t in found.items()} == {i: t or "" for i, t in enumerate(texts)}


def test_empty_table(spark, tmp_path):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert shards.write_shards(docs, ranks, str(tmp_path / "none")).count() == 0
