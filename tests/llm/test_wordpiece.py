import random

from vitrine.llm.wordpiece import WORD_START, PieceCounter, count_pieces


def plain_count(word, pieces):
    """Longest piece first, again and again; 0 if nothing fits."""
    rest, n = WORD_START + word, 0
    while rest:
        size = next((k for k in range(len(rest), 0, -1) if rest[:k] in pieces), 0)
        if not size:
            return 0
        rest, n = rest[size:], n + 1
    return n


def test_counts_equal_longest_match():
    draw = random.Random(2)
    for _ in range(60):
        pieces = {"".join(draw.choices("abc" + WORD_START, k=draw.randint(1, 6))) for _ in range(25)} | {WORD_START}
        counter = PieceCounter(sorted(pieces))
        for _ in range(200):
            word = "".join(draw.choices("abcd", weights=[9, 9, 9, 1], k=draw.randint(1, 14)))
            assert counter[word] == plain_count(word, pieces)


def test_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, " \n", 0), (3, "ab ab x", 0), (3, "ab ab x", 0)],
                                 "doc_id long, text string, n_words int")
    rows = sorted(tuple(r) for r in count_pieces(docs, [WORD_START, "a", "b", WORD_START + "a"]).collect())
    assert rows == [(1, 0, 0, 0), (2, 0, 0, 0), (3, 3, 5, 1), (3, 3, 5, 1)]
    assert count_pieces(docs.limit(0), ["a"]).count() == 0
