import gc
import random
import weakref

import pytest
from tokenizers import Tokenizer

from vitrine.llm import bpe
from vitrine.llm.transducer import Transducer, compile_words


@pytest.fixture(scope="module")
def config():
    with open(bpe.default_tokenizer(), encoding="utf-8") as file:
        return file.read()


def test_transducer_knows_its_words_only():
    draw = random.Random(5)
    words = {bytes(draw.choices(b"abc\xc3", k=draw.randint(1, 7))): [draw.randrange(9)] * draw.randint(1, 3)
             for _ in range(900)}
    image = compile_words(words)
    found = Transducer(image)
    assert all(found.get(w) == ids for w, ids in words.items())
    assert all(found.get(w + b"c") == words.get(w + b"c") for w in words) and found.get(b"zz") is None
    shared = compile_words({a + b"ation": [1] for a in (b"n", b"st", b"rel")})
    assert len(shared) < len(compile_words({a + b: [1] for a, b in ((b"n", b"ation"), (b"st", b"uvwxy"), (b"rel", b"lmopq"))}))


def test_every_character_like_the_library(config):
    ours, library = bpe.WordEncoder(config), Tokenizer.from_str(config)
    texts = ["".join(f"a{chr(c)}b {chr(c)} " for c in range(start, start + 256) if not 0xD800 <= c < 0xE000)
             for start in [*range(0, 0x20000, 256), 0xE0000, 0x10FF00]]
    for text, want in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert ours.encode(text) == want.ids


def test_one_encoder_and_bounded_memory(config, monkeypatch):
    first = weakref.ref(bpe._encoder(config, None))
    assert bpe._encoder(config, None) is first()
    second = bpe._encoder(config, compile_words({b"word": [1]}))
    gc.collect()
    assert first() is None and bpe._encoder(config, compile_words({b"word": [1]})) is second
    memory = bpe.Memory(10_000)
    for i in range(1000):
        assert memory.keep(str(i), (i,)) == (i,) and len(memory) < 80
    memory.keep("x" * 20_000, (1,))
    assert list(memory) == ["x" * 20_000]


def test_documents_like_the_library(spark, config, tables):
    library = Tokenizer.from_str(config)
    texts = [None, "", "  ", "It's <|endoftext|>x<|startoftext|>", "a" * 3000, "ΑΣ İ é  x", "don't 123 #!?"] + [
        r.text for r in spark.read.parquet(f"{tables}/documents.parquet").limit(150).collect()]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, ids int")
    rows = bpe.encode(docs, lexicon_size=500, decoded=True).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == want and r.decoded == library.decode(want, skip_special_tokens=False)
    assert bpe.encode(docs.limit(0)).count() == 0


def test_a_plain_word_is_merged_and_remembered_once(config):
    encoder = bpe.WordEncoder(config, compile_words({b"word": [1]}))
    merged, merge = [], encoder.merge
    encoder.merge = lambda word: merged.append(word) or merge(word)
    assert encoder.encode("walrus Walrus, walrus") == Tokenizer.from_str(config).encode("walrus Walrus, walrus").ids
    assert merged == ["walrus", ","]
    assert set(encoder._seen) == {"walrus", "Walrus,", ","} and not encoder._known
