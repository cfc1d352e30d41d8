import pytest
from pyspark.sql import functions as F

from vitrine.operators.translate import BatchedServiceBackend, RetryLater, SplitBatch, StopService, send, translate_pending


def service(busy=0, longest=99, lines=lambda text: [text.upper()], stop=None):
    """A made-up service and the requests it has had."""
    asked = []

    def answer(request):
        asked.append(request)
        if stop and stop in request:
            raise StopService()
        if asked.count(request) <= busy:
            raise RetryLater()
        if any(len(t) > longest for t in request.split("\n")):
            raise SplitBatch()
        return "\n".join(line for text in request.split("\n") for line in lines(text))
    return answer, asked


@pytest.mark.parametrize("options, want, requests", [
    ({}, [("a", "A", "ok"), ("bb", "BB", "ok"), ("c", "C", "ok")], 1),
    ({"busy": 2}, [("a", "A", "ok"), ("bb", "BB", "ok"), ("c", "C", "ok")], 3),
    ({"busy": 3}, [("a", "a", "fallback"), ("bb", "bb", "fallback"), ("c", "c", "fallback")], 3),
    ({"longest": 1}, [("a", "A", "ok"), ("bb", "bb", "fallback"), ("c", "C", "ok")], 1 + 1 + 3 + 1),
    ({"lines": lambda t: list(t)}, [("a", "a", "ok"), ("bb", "b b", "ok"), ("c", "c", "ok")], 1 + 3),
    ({"stop": "a"}, [("a", None, "stopped"), ("bb", None, "stopped"), ("c", None, "stopped")], 1),
])
def test_rules_of_one_request(options, want, requests):
    answer, asked = service(**options)
    assert send(answer, ["a", "bb", "c"], 3) == want and len(asked) == requests


def test_stop_while_texts_go_alone():
    def answer(request):
        if request == "b":
            raise StopService()
        return request if request == "a" else "too\nmany\nlines\nhere"
    assert send(answer, ["a", "b", "c"], 3) == [("a", "a", "ok"), ("b", None, "stopped"), ("c", None, "stopped")]


def test_stop_ends_all_waves_and_a_second_run_finishes(spark):
    cells = spark.range(60).select(F.col("id").alias("_seq"), F.format_string("text %02d", "id").alias("text"))

    def limited(request):
        if request == "text 25":
            raise StopService()
        return request.upper()
    first = translate_pending(cells, BatchedServiceBackend(limited, budget=10, wave=10), ["_seq"]).checkpoint()
    found = {r._seq: (r.target_text, r.status) for r in first.collect()}
    finished = {i for i, (_, status) in found.items() if status == "ok"}
    assert set(range(20)) <= finished <= set(range(30)) - {25}  # later waves were never sent
    assert all(found[i] == (None, "stopped") for i in set(range(60)) - finished)
    rest = translate_pending(cells, BatchedServiceBackend(str.upper), ["_seq"], progress=first).collect()
    assert {r._seq: r.target_text for r in rest} == {i: f"TEXT {i:02d}" for i in range(60)}
    assert translate_pending(cells.limit(0), BatchedServiceBackend(str.upper), ["_seq"]).count() == 0


@pytest.mark.parametrize("budget", [30, 5500])
def test_batching_changes_no_row(spark, budget):
    cells = spark.createDataFrame([(1, "a;b"), (2, "plain"), (3, "x" * 40), (4, "plain"), (5, " line\nbreak ")], "_seq long, text string")

    def answer(request):
        if any(len(t) > 20 for t in request.split("\n")):
            raise SplitBatch()
        return "\n".join("[zh]" + part for part in request.replace("\n", ";").split(";"))
    rows = translate_pending(cells, BatchedServiceBackend(answer, budget), ["_seq"]).orderBy("_seq").collect()
    assert [(r.target_text, r.status) for r in rows] == [
        ("[zh]a [zh]b", "ok"), ("[zh]plain", "ok"), ("x" * 40, "fallback"), ("[zh]plain", "ok"), ("[zh]line break", "ok")]
