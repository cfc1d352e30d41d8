"""Translating catalogue text through a pluggable backend.

Texts are prepared (line breaks flattened, stripped, cut), made distinct and
checked against a translation memory, so each distinct text reaches the
backend once.  Backend results are saved before they are joined back,
because a retried task would otherwise call the service again.  A backend
reports a status per text: ``ok``, ``fallback`` (the service failed and the
prepared source text stands in) or ``stopped`` (the service refused further
work, e.g. no credit left; such texts are sent again on the next run).
"""

from __future__ import annotations

import sys
from typing import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import is_blank, prepare_text, text_cost
from vitrine.operators.hot_keys import join_spread
from vitrine.operators.ids import assign_ids
from vitrine.operators.packing import pack_by_chars
from vitrine.session import materialize
from vitrine.sources.warehouse import new_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Source column -> translated twin, per catalogue export.
PAIRS = {
    "met": [("title", "title_zh"), ("medium", "medium_zh"), ("artist", "artist_zh")],
    "pma": [("title", "title_zh"), ("medium", "medium_zh"), ("category", "type_zh"),
            ("summary", "description_zh"), ("artist", "artist_zh")],
    "aam": [("title", "title_zh"), ("medium", "medium_zh"), ("classifications", "type_zh"),
            ("artist", "artist_zh")],
}
RESULT_SCHEMA = "text string, target_text string, status string"


def pending(df: DataFrame, pairs: list[tuple[str, str]], key: str = "_seq") -> DataFrame:
    """Long table ``(key, column_name, text)`` of cells awaiting translation:
    source not blank and target null (an absent target column counts as
    null).  Absent source columns are skipped."""
    parts = []
    for src, dst in pairs:
        if src not in df.columns:
            continue
        target_null = F.col(dst).isNull() if dst in df.columns else F.lit(True)
        parts.append(F.when(~is_blank(src) & target_null,
                            F.struct(F.lit(src).alias("column_name"), F.col(src).alias("text"))))
    if not parts:
        return df.sparkSession.createDataFrame([], f"{key} bigint, column_name string, text string")
    long = df.select(key, F.explode(F.array(*parts)).alias("_p")).where(F.col("_p").isNotNull())
    return long.select(key, "_p.column_name", "_p.text")


class GlossaryBackend:
    """Backend answering from a glossary table ``(src, dst)``: an exact
    lookup done as a join.  When ``src`` repeats, the first row in
    ``order_col`` order wins.  ``quota`` optionally limits how many distinct
    texts are answered (in text order) before the backend signals stop."""

    def __init__(self, glossary: DataFrame, order_col: str | None = None, quota: int | None = None):
        g = glossary if order_col else glossary.withColumn("_g_order", F.monotonically_increasing_id())
        o = order_col or "_g_order"
        self.table = g.groupBy("src").agg(F.min_by("dst", o).alias("dst"))
        self.quota = quota

    def translate(self, texts: DataFrame) -> DataFrame:
        j = texts.join(self.table, texts.text == self.table.src, "left")
        out = j.select("text", F.coalesce(F.col("dst"), F.col("text")).alias("target_text"),
                       F.when(F.col("dst").isNotNull(), "ok").otherwise("fallback").alias("status"))
        if self.quota is None:
            return out
        ranked = assign_ids(out, ["text"], 1, "_g_rank")
        stop = F.col("_g_rank") > self.quota
        return ranked.select("text", F.when(stop, F.lit(None)).otherwise(F.col("target_text")).alias("target_text"),
                             F.when(stop, "stopped").otherwise(F.col("status")).alias("status"))


class SplitBatch(Exception):
    """The service wants the texts of a request one at a time."""


class RetryLater(Exception):
    """The service is busy; try again after a pause."""


class StopService(Exception):
    """The service refuses further work (for example, no credit left)."""


def _is(error: Exception, signal: type) -> bool:
    """By name: a service from a module of its own raises the class that it has
    imported, not the copy that travels to the tasks with this code."""
    return signal.__name__ in [c.__name__ for c in type(error).__mro__]


def _ask(service, request: list[str], attempts: int, pause) -> list[str] | None:
    """The lines of the reply, or None if every attempt failed."""
    for attempt in range(attempts):
        try:
            return service("\n".join(request)).split("\n")
        except Exception as error:
            if _is(error, RetryLater):
                if pause:
                    pause(attempt)
            elif not _is(error, SplitBatch):
                raise
            elif len(request) > 1:
                return []
    return None


def send(service, request: list[str], attempts: int, pause=None) -> list[tuple[str, str | None, str]]:
    """``(text, target_text, status)`` for each text of one request.

    Texts go alone if the service asks for that or its lines do not match them;
    several lines for one text are joined with a space.  A text that fails at
    every attempt stands for itself.  After a stop signal nothing more is sent."""
    try:
        lines = _ask(service, request, attempts, pause)
    except Exception as error:
        if not _is(error, StopService):
            raise
        return [(text, None, "stopped") for text in request]
    if lines is None:
        return [(text, text, "fallback") for text in request]
    if len(request) == 1:
        return [(request[0], " ".join(lines), "ok")]
    if len(lines) == len(request):
        return [(text, line, "ok") for text, line in zip(request, lines)]
    results = []
    for text in request:
        stopped = bool(results) and results[-1][2] == "stopped"
        results += [(text, None, "stopped")] if stopped else send(service, [text], attempts, pause)
    return results


class BatchedServiceBackend:
    """Backend calling a remote service, which takes and returns lines of text, in
    greedy character batches (see ``pack_by_chars``).

    The service may raise ``RetryLater``, up to ``attempts`` times a request,
    ``SplitBatch`` or ``StopService`` (see ``send``).  Batches go out in waves of
    ``wave`` batches, spread over the cluster.  The replies of a wave are saved
    before the next one starts, and a stop signal from any task ends sending:
    its own task stops at once, the others at the end of the wave.  Texts
    without a reply are ``stopped``."""

    def __init__(self, service: Callable[[str], str], budget: int = 5500, attempts: int = 3,
                 pause: Callable[[int], None] | None = None, wave: int = 10_000):
        self.service, self.budget, self.attempts, self.pause, self.wave = service, budget, attempts, pause, wave

    def translate(self, texts: DataFrame) -> DataFrame:
        spark = texts.sparkSession
        numbered = assign_ids(texts, ["text"], 0, "_t_seq").withColumn("_t_cost", text_cost(F.col("text")))
        packed = pack_by_chars(numbered.select("_t_seq", "_t_cost"), "_t_seq", "_t_cost", self.budget)
        batches = materialize(numbered.join(packed.select("_t_seq", "batch"), "_t_seq").select("batch", "_t_seq", "text"))
        last = batches.agg(F.max("batch")).first()[0]
        service, attempts, pause, folder = self.service, self.attempts, self.pause, new_folder(spark, "service-replies")

        def call(frames):
            import pandas as pd
            stopped, number, request = False, None, []

            def answer():
                nonlocal stopped
                rows = [] if stopped or not request else send(service, request, attempts, pause)
                stopped = stopped or any(status == "stopped" for _, _, status in rows)
                return pd.DataFrame(rows, columns=["text", "target_text", "status"])
            for frame in frames:  # a batch may go on in the next frame
                for batch, text in zip(frame["batch"], frame["text"]):
                    if batch != number:
                        yield answer()
                        number, request = batch, []
                    request.append(text)
            yield answer()
        saved = spark.createDataFrame([], RESULT_SCHEMA)
        for start in range(0, -1 if last is None else last + 1, self.wave):
            wave = (batches.where(F.col("batch").between(start, start + self.wave - 1)).repartition("batch")
                    .sortWithinPartitions("batch", "_t_seq"))
            wave.mapInPandas(call, RESULT_SCHEMA).write.parquet(f"{folder}/wave={start}")
            saved = spark.read.schema(RESULT_SCHEMA).parquet(f"{folder}/wave=*")
            if not saved.where("status = 'stopped'").isEmpty():
                break
        return batches.select("text").join(saved, "text", "left").select(
            "text", "target_text", F.coalesce("status", F.lit("stopped")).alias("status"))


def translate_pending(cells: DataFrame, backend, key_cols: list[str], memory: DataFrame | None = None,
                      progress: DataFrame | None = None) -> DataFrame:
    """Translate pending cells ``(*key_cols, text)``.

    ``memory`` is a table ``(text, target_text)`` of earlier ok results, whose
    texts are not sent again and get the status ``memory``;
    ``progress`` holds saved results ``(*key_cols, target_text, status)``
    of an interrupted run, matched by key: cells with an ok or fallback
    result keep it and are not sent again.  Returns ``(*key_cols,
    source_text, target_text, status)``.
    """
    prepared = cells.withColumn("source_text", prepare_text(F.col("text")))
    done = None
    if progress is not None:
        done = progress.where(F.col("status").isin("ok", "fallback")).select(
            *key_cols, F.col("target_text").alias("_p_target"), F.col("status").alias("_p_status"))
        prepared = prepared.join(done, key_cols, "left")
        todo = prepared.where(F.col("_p_status").isNull())
    else:
        todo = prepared
    texts = todo.select(F.col("source_text").alias("text")).distinct()
    if memory is not None:
        mem = memory.select("text", F.col("target_text").alias("_m_target")).dropDuplicates(["text"])
        texts = texts.join(mem, "text", "left_anti")
    # saved before joining back: a retried task must not call the service again
    results = materialize(backend.translate(texts))
    if memory is not None:
        results = results.unionByName(mem.select("text", F.col("_m_target").alias("target_text"),
                                                 F.lit("memory").alias("status")))
    # many cells may hold the same text
    j = join_spread(prepared, results.withColumnRenamed("text", "source_text"), "source_text", key_cols, "left")
    if done is not None:
        j = j.withColumn("target_text", F.coalesce(F.col("_p_target"), F.col("target_text"))) \
             .withColumn("status", F.coalesce(F.col("_p_status"), F.col("status")))
    return j.select(*key_cols, "source_text", "target_text", "status")


def memory_rows(results: DataFrame) -> DataFrame:
    """The translation-memory rows of a run: ok results only."""
    return results.where(F.col("status") == "ok").select(
        F.col("source_text").alias("text"), "target_text").distinct()


def overlay(current: DataFrame, saved: DataFrame, key_cols: list[str], cols: list[str]) -> DataFrame:
    """Saved non-null cells replace the current ones by key."""
    s = saved.select(*key_cols, *[F.col(c).alias(f"_s_{c}") for c in cols])
    j = current.join(s, key_cols, "left")
    for c in cols:
        j = j.withColumn(c, F.coalesce(F.col(f"_s_{c}"), F.col(c)))
    return j.select(*current.columns)
