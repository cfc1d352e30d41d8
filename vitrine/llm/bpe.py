"""Byte-pair encoding and decoding of whole documents.

Frequent words, counted over the corpus, are compiled with their ids into a
transducer (see ``transducer``); every other word is merged from its bytes
by the rank of its pairs.  Ids are those of the tokenizers library for the
same file: BPE over byte letters with a word-end suffix, special tokens
recognised in the text, no decoder.
"""

from __future__ import annotations

import json
import os
import unicodedata
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrine.llm.text import sha256_text
from vitrine.llm.transducer import Transducer, compile_words
from vitrine.sources.tables import read_table

#: Bytes a worker may spend on remembering the ids of chunks between spaces and of ASCII
#: words, and those of other words.
REMEMBERED, REMEMBERED_WORDS = 80 << 20, 16 << 20


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Memory(dict):
    """Text to ids, emptied when it has taken about ``limit`` bytes."""

    def __init__(self, limit: int):
        super().__init__()
        self._limit, self._taken = limit, 0

    def keep(self, text: str, ids: tuple[int, ...]) -> tuple[int, ...]:
        self._taken += 190 + 2 * len(text) + 8 * len(ids)  # with the objects and the entry itself
        if self._taken > self._limit:
            self.clear()
            self._taken = 0
        self[text] = ids
        return ids


class WordEncoder:
    """Text to ids and back for one tokenizer file, given as its JSON text."""

    def __init__(self, config: str, lexicon: bytes | None = None):
        parsed = json.loads(config)
        model, splitter = parsed["model"], parsed["pre_tokenizer"]["pretokenizers"][0]
        self._special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self._marks = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")")
        self._words = regex.compile(splitter["pattern"]["Regex"])
        self._library = Tokenizer.from_str(config)
        self._letters = byte_letters()
        self._bytes = {letter: b for b, letter in enumerate(self._letters)}
        self._tokens = {i: t for t, i in (model["vocab"] | self._special).items()}
        self._lexicon = Transducer(lexicon) if lexicon else None
        self._seen, self._known = Memory(REMEMBERED), Memory(REMEMBERED_WORDS)
        self._assigned: set[str] = set()  # characters met so far that Unicode has assigned

    def _normalize(self, text: str) -> str:
        if "Σ" in text:  # its lower case depends on the neighbours in Python, but not in the library
            return self._library.normalizer.normalize_str(text)
        return unicodedata.normalize("NFC", text).lower()

    def split(self, text: str) -> list[str]:
        """The normalised words of a text without special tokens."""
        if text.isascii():
            text = text.lower()
            return [text] if text.isalpha() else self._words.findall(text)
        if not self._assigned.issuperset(text):
            self._assigned.update(c for c in text if unicodedata.category(c) != "Cn")
        if self._assigned.issuperset(text):
            return self._words.findall(self._normalize(text))
        # Characters newer than some Unicode tables: only the library's own steps agree with it.
        pieces = self._library.pre_tokenizer.pre_tokenize_str(self._library.normalizer.normalize_str(text))
        return [bytes(self._bytes[c] for c in piece).decode() for piece, _ in pieces]

    def merge(self, word: str) -> list[int]:
        """The exact ids of one word, merged pair by pair from its letters."""
        # Printable ASCII characters other than the space stand for themselves.
        plain = word.isascii() and word.isprintable() and " " not in word
        letters = word if plain else "".join(self._letters[b] for b in word.encode())
        return [t.id for t in self._library.model.tokenize(letters)]

    def _word_ids(self, word: str) -> tuple[int, ...]:
        # An ASCII word is the same when it stands alone between spaces.
        memory = self._seen if word.isascii() else self._known
        ids = memory.get(word)
        if ids is None:
            # the lexicon has words of letters only
            found = self._lexicon.get(word.encode()) if self._lexicon and word.isalpha() else None
            ids = memory.keep(word, tuple(self.merge(word) if found is None else found))
        return ids

    def _chunk_ids(self, chunk: str) -> tuple[int, ...]:
        words = self.split(chunk)
        if words == [chunk] and chunk.isascii():
            return self._word_ids(chunk)
        return self._seen.keep(chunk, tuple(chain.from_iterable(map(self._word_ids, words))))

    def encode(self, text: str) -> list[int]:
        ids, seen = [], self._seen.get
        for part in self._marks.split(text):
            if part in self._special:
                ids.append(self._special[part])
                continue
            for chunk in part.replace("\n", " ").split(" "):  # no word reaches across a space
                found = seen(chunk)
                ids += self._chunk_ids(chunk) if found is None else found
        return ids

    def decode(self, ids: list[int]) -> str:
        """Tokens joined by a space, as the library does without a decoder."""
        return " ".join(map(self._tokens.__getitem__, ids))


_latest: dict[tuple[str, bytes | None], WordEncoder] = {}


def _encoder(config: str, lexicon: bytes | None) -> WordEncoder:
    """The process's only encoder; one for other arguments goes before a new one is built."""
    if (config, lexicon) not in _latest:
        _latest.clear()
        _latest[config, lexicon] = WordEncoder(config, lexicon)
    return _latest[config, lexicon]


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def build_lexicon(docs: DataFrame, config: str, size: int, text: str = "text") -> bytes:
    """Compile the ``size`` most frequent words of all documents with their ids."""
    # Which words are compiled decides speed alone, so a plain split at spaces will do.
    found = docs.select(F.explode(F.split(F.col(text).cast("string"), " ")).alias("word")).groupBy("word").count()
    words = (found.where(F.col("word").rlike("^\\p{L}+$")).groupBy(F.lower("word").alias("word"))
             .agg(F.sum("count").alias("count")).orderBy(F.desc("count"), "word").limit(size).collect())
    encoder = _encoder(config, None)
    return compile_words({r.word.encode(): encoder.merge(r.word) for r in words if encoder.split(r.word) == [r.word]})


def encode(docs: DataFrame, tokenizer: str | None = None, lexicon_size: int = 20_000, id_col: str = "doc_id",
           text: str = "text", decoded: bool = False) -> DataFrame:
    """``(doc_id, ids)`` for every row, with the text decoded again if asked for.

    ``tokenizer`` is a path on the driver; its content travels to the tasks.
    A null text counts as empty and has no ids; repeated rows are encoded
    each; an empty table gives none; other columns are left out.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        config = file.read()
    lexicon = build_lexicon(docs, config, lexicon_size, text)
    shared = docs.sparkSession.sparkContext.broadcast((config, lexicon))

    def run(batches):
        encoder = _encoder(*shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [encoder.encode(t or "") for t in part.column(1).to_pylist()]
                columns = [part.column(0), pa.array(ids, pa.list_(pa.int32()))]
                if decoded:
                    columns.append(pa.array(map(encoder.decode, ids), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"][:len(columns)])
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, ids array<int>" + ", decoded string" * decoded)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    coded = encode(read_table(spark, tables_dir, "documents"), decoded=True)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        sha256_text(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
                        sha256_text(F.col("decoded")).alias("decoded_sha256"))
