"""Loading the cleaned catalogues into the relational warehouse.

Six tables: artifacts, museums, dynasties, artists, artifact_images and the
artifact-artist bridge.  The load is a union of the three cleaned sources,
typed and checked against the artifacts table contract; refused rows go to
a quarantine with their reasons while the rest load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import rules
from vitrine.functions.sql_text import artist_name_sql, markup_sql, name_key_sql, sql_blank, sql_strip
from vitrine.functions.text import artist_name, is_blank, name_key, strip, strip_markup
from vitrine.operators.conform import clip, conform, enforce_contract
from vitrine.operators.hot_keys import join_spread
from vitrine.operators.ids import assign_ids
from vitrine.operators.merge import fill_missing, update_from
from vitrine.plans.catalogue import CANONICAL, CLEAN_AAM_CATALOGUE_SQL, CLEAN_PMA_CATALOGUE_SQL, canonical_sql, clean_source
from vitrine.session import materialize
from vitrine.sources.tables import read_table
from vitrine.sources.warehouse import new_folder, reload_table, write_table

LIMITS = dict(rules.ARTIFACT_LIMITS)
SOURCE_ORDER = {"pma": 0, "met": 1, "aam": 2}
ARTIFACT_SCHEMA = [(c, t) for c, t in CANONICAL if c not in ("id", "_seq", "_raw_id")]
SOURCE_KEYS = [("_src_id", "bigint"), ("_raw_id", "string")]


def clean_sources(spark: SparkSession, tables_dir: str, run_date=None) -> dict[str, DataFrame]:
    """Each source's cleaned catalogue, built once so that every branch of a
    job (artifacts, artist bridge, graph edges) reads the same written table."""
    return {source: clean_source(spark, tables_dir, source, run_date) for source in SOURCE_ORDER}


def conformed_union(spark: SparkSession, tables_dir: str, run_date=None, raw: dict | None = None,
                    cleaned_sources: dict[str, DataFrame] | None = None) -> DataFrame:
    """The three cleaned catalogues, typed, with PMA text clipped to limits.

    Carries ``_src`` (load order of the source) and ``_src_id`` (the
    source's own id) for numbering, and ``_raw_id``, the crawled record's id.  ``raw`` optionally replaces the raw
    tables (used for incremental loads); ``cleaned_sources`` passes
    catalogues already cleaned by the caller."""
    out = None
    for source in ("pma", "met", "aam"):
        if cleaned_sources is not None:
            cleaned = cleaned_sources[source]
        elif raw is None:
            cleaned = clean_source(spark, tables_dir, source, run_date)
        else:
            from vitrine.plans.catalogue import clean
            dyn = read_table(spark, tables_dir, "dynasties") if source == "aam" else None
            cleaned = clean(source, raw[source], dyn, run_date)
        typed = conform(cleaned.withColumn("_src_id", F.col("id")), ARTIFACT_SCHEMA + SOURCE_KEYS) \
            .withColumn("_src", F.lit(SOURCE_ORDER[source]))
        if source == "pma":
            typed = clip(typed, LIMITS, rules.PMA_CLIPPED)
        out = typed if out is None else out.unionByName(typed)
    return out


def split_contract(union: DataFrame):
    ok, bad = enforce_contract(union, rules.ARTIFACT_REQUIRED, LIMITS)
    return ok, bad


def load_artifacts(spark: SparkSession, tables_dir: str, run_date=None,
                   cleaned_sources: dict[str, DataFrame] | None = None):
    """(artifacts, rejects): accepted rows numbered from 1 in source order
    (PMA, MET, AAM) then source id."""
    ok, bad = split_contract(conformed_union(spark, tables_dir, run_date, cleaned_sources=cleaned_sources))
    artifacts = materialize(assign_ids(ok, ["_src", "_src_id"], 1, "id", small_groups=1))
    return artifacts, bad


def reload_artifacts(previous: DataFrame | None, accepted: DataFrame, run: int) -> DataFrame:
    """Artifacts after load number ``run``: keys ``(museum_id, detail_url)``
    already loaded keep their id and first load; new keys get ids after the
    previous maximum in source then source-id order; earlier rows whose key
    the new input no longer has stay, since a load only appends.  Rerunning
    over the same input returns the same rows."""
    key = ["museum_id", "detail_url"]
    if previous is None:
        numbered = assign_ids(accepted, ["_src", "_src_id"], 1, "id", small_groups=1) \
            .withColumn("first_load", F.lit(run))
    else:
        prev = previous.select(*key, "id", "first_load")
        old = accepted.join(prev, key, "inner")
        new = accepted.join(prev.select(*key), key, "left_anti")
        start = previous.agg(F.coalesce(F.max("id"), F.lit(0)) + 1).first()[0]
        fresh = assign_ids(new, ["_src", "_src_id"], int(start), "id", small_groups=1) \
            .withColumn("first_load", F.lit(run))
        kept = previous.join(accepted.select(*key), key, "left_anti")
        numbered = old.unionByName(fresh.select(*old.columns)).unionByName(kept.select(*old.columns))
    return materialize(numbered.withColumn("first_load", F.col("first_load").cast("int")))


ARTIFACT_COLUMNS = ["id", "object_id", "museum_id", "title_en", "dynasty_id", "type", "material",
                    "description", "detail_url", "image_url"]


def load_catalogue_warehouse(spark: SparkSession, tables_dir: str, run_date=None, out_dir: str | None = None) -> DataFrame:
    """The artifacts table loaded from the three cleaned catalogues.

    Under ``out_dir`` (a new folder by default) it leaves ``artifacts``, the refused
    rows with their reasons in ``quarantine`` and a row per museum in ``audit``.
    Loading the same input again gives the same tables."""
    out_dir = out_dir or new_folder(spark, "warehouse")
    loaded, refused = load_artifacts(spark, tables_dir, run_date)
    artifacts = reload_table(loaded.drop("_src", "_src_id", "_raw_id"), f"{out_dir}/artifacts")
    quarantine = reload_table(refused.drop("_src", "_src_id", "_raw_id"), f"{out_dir}/quarantine", keep_if_empty=False)
    write_table(audit(artifacts, quarantine), f"{out_dir}/audit", "truncate")
    return artifacts.select(*ARTIFACT_COLUMNS)


def artifact_contract_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the artifacts contract refuses, with every reason."""
    _, bad = split_contract(conformed_union(spark, tables_dir))
    return bad.select("museum_id", "object_id", "reasons")


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per museum: total, inserted, failed, with/without description, max id."""
    return audit(*load_artifacts(spark, tables_dir))


def audit(artifacts: DataFrame, bad: DataFrame) -> DataFrame:
    museums = artifacts.sparkSession.createDataFrame([(v,) for v in sorted(rules.MUSEUM_IDS.values())], "museum_id bigint")
    acc = artifacts.groupBy("museum_id").agg(
        F.count(F.lit(1)).alias("inserted"),
        F.count_if(~is_blank("description")).alias("with_description"),
        F.max("id").alias("max_id"))
    rej = bad.groupBy("museum_id").agg(F.count(F.lit(1)).alias("failed"))
    j = museums.join(acc, "museum_id", "left").join(rej, "museum_id", "left")
    ins, fail = F.coalesce(F.col("inserted"), F.lit(0)), F.coalesce(F.col("failed"), F.lit(0))
    wd = F.coalesce(F.col("with_description"), F.lit(0))
    return j.select("museum_id", (ins + fail).cast("bigint").alias("total"), ins.cast("bigint").alias("inserted"),
                    fail.cast("bigint").alias("failed"), wd.cast("bigint").alias("with_description"),
                    (ins - wd).cast("bigint").alias("without_description"),
                    F.coalesce(F.col("max_id"), F.lit(0)).cast("bigint").alias("max_id"))


def derive_artifact_images(spark: SparkSession, tables_dir: str, start: int = 1) -> DataFrame:
    """One primary image row per loaded artifact with an image URL."""
    artifacts, _ = load_artifacts(spark, tables_dir)
    imgs = artifacts.where(~is_blank("image_url")).select(
        F.col("id").alias("_artifact_id"), F.col("object_id").alias("artifact_id"), "image_url")
    out = assign_ids(imgs, ["_artifact_id"], start, "id")
    return out.select("id", "artifact_id", "image_url", F.lit(None).cast("string").alias("image_path"),
                      F.lit(1).cast("tinyint").alias("is_primary"), F.lit(1).cast("int").alias("sort_order"))


def fill_missing_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded artifacts with an empty description take their material."""
    artifacts, _ = load_artifacts(spark, tables_dir)
    return fill_missing(artifacts, "description", "material").select("id", "description")


def update_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned PMA descriptions overwritten from the raw summaries by uuid."""
    target = clean_source(spark, tables_dir, "pma")
    raw = read_table(spark, tables_dir, "pma_raw", ["uuid", "summary", "_seq"]) \
        .withColumn("_value", strip_markup(F.col("summary")))
    out = update_from(target, raw, "accession_number", "uuid", "_value", "description")
    return out.select("id", "accession_number", "description")


# ------------------------------------------------------------------ artists

def artist_candidates(aam_raw: DataFrame) -> DataFrame:
    names = aam_raw.select("_seq", artist_name(F.col("artist")).alias("name"))
    names = names.where(F.col("name").isNotNull()).withColumn("match_key", name_key(F.col("name")))
    return names.groupBy("match_key").agg(F.min_by("name", "_seq").alias("name_en"))


def existing_keys(artists: DataFrame) -> DataFrame:
    return artists.select("id", name_key(artist_name(F.col("name_en"))).alias("match_key"))


def build_artists(aam_raw: DataFrame, artists: DataFrame) -> DataFrame:
    """New artists: one per name key, first spelling kept, existing keys
    skipped, ids after the current maximum in ascending key order."""
    return new_artists(aam_raw, existing_keys(artists))


def new_artists(aam_raw: DataFrame, known_keys: DataFrame) -> DataFrame:
    """As ``build_artists``, with the existing artists as ``(id, match_key)``."""
    cand = artist_candidates(aam_raw)
    known = known_keys.where(F.col("match_key").isNotNull()).select("match_key").distinct()
    new = cand.join(known, "match_key", "left_anti")
    start = known_keys.agg(F.coalesce(F.max("id"), F.lit(0)) + 1).first()[0]
    return assign_ids(new, ["match_key"], int(start), "id").select("id", "name_en", "match_key")


def build_artist_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artists to add to the dimension from AAM artist names."""
    return build_artists(read_table(spark, tables_dir, "aam_raw", ["_seq", "artist"]),
                         read_table(spark, tables_dir, "artists", ["id", "name_en"]))


def attach_artist(cleaned_aam: DataFrame, aam_raw: DataFrame) -> DataFrame:
    """Each cleaned AAM artifact with the artist of the last raw row sharing
    its stripped accession number (blank included); no match gives null."""
    last = (aam_raw.groupBy(strip(F.col("object_number")).alias("_acc"))
            .agg(F.max_by("artist", "_seq").alias("artist")))
    j = cleaned_aam.join(last, strip(cleaned_aam["accession_number"]) == last["_acc"], "left")
    return j.drop("_acc")


def attach_aam_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = clean_source(spark, tables_dir, "aam")
    raw = read_table(spark, tables_dir, "aam_raw", ["object_number", "artist", "_seq"])
    return attach_artist(cleaned, raw).select("id", "accession_number", "artist")


def artist_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existing artists plus the new ones, with match keys."""
    artists = read_table(spark, tables_dir, "artists", ["id", "name_en", "name_zh"])
    new = build_artist_dimension(spark, tables_dir)
    old = existing_keys(artists).join(artists.select("id", "name_en", "name_zh"), "id")
    return old.unionByName(new.withColumn("name_zh", F.lit(None).cast("string")))


def ready_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ready-made links, whose ``object_id`` is a crawled record's id, with
    their file order as ``_order``."""
    order = F.struct(F.lit(0).alias("a"), F.col("_file.file").alias("b"), F.col("_file.row").alias("c"))
    return read_table(spark, tables_dir, "artist_links", order_col="_file").select(
        "object_id", "artist_id", "relationship_type", order.alias("_order"))


def aam_links(spark: SparkSession, tables_dir: str, dimension: DataFrame | None = None,
              cleaned_aam: DataFrame | None = None, aam_raw: DataFrame | None = None) -> DataFrame:
    """Links of AAM artifacts to the artists that share their artist's name;
    they sort after the ready-made ones."""
    cleaned = cleaned_aam if cleaned_aam is not None else clean_source(spark, tables_dir, "aam")
    raw = aam_raw if aam_raw is not None else read_table(spark, tables_dir, "aam_raw", ["object_number", "artist", "_seq"])
    with_artist = attach_artist(cleaned, raw).withColumn("match_key", name_key(artist_name(F.col("artist"))))
    dimension = dimension if dimension is not None else artist_dimension(spark, tables_dir)
    dim = dimension.where(F.col("match_key").isNotNull()).select(
        F.col("id").alias("artist_id"), "match_key")
    # one name, such as "unknown", may stand for a large share of all artifacts
    return join_spread(with_artist, dim, "match_key", ["id"]).select(
        "object_id", "artist_id", F.lit("creator").alias("relationship_type"),
        F.struct(F.lit(1).alias("a"), F.lit("").alias("b"), F.col("id").alias("c")).alias("_order"))


def link_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artifact-artist bridge rows: ready-made rows plus AAM name matches."""
    links = ready_links(spark, tables_dir).unionByName(aam_links(spark, tables_dir))
    return links.select("object_id", "artist_id", "relationship_type").distinct()


# ------------------------------------------------------------ reference SQL

def loaded_sql() -> str:
    """CTEs ``checked`` (the conformed union with its contract reasons) and
    ``loaded`` (accepted rows numbered in source then source-id order)."""
    parts = []
    for source, order in SOURCE_ORDER.items():
        cols = []
        for c, t in ARTIFACT_SCHEMA:
            v = c
            if t == "string":
                v = f"CASE WHEN {sql_strip(c)} IN ('', 'nan') THEN NULL ELSE {sql_strip(c)} END"
                if source == "pma" and c in rules.PMA_CLIPPED:
                    v = f"substring({v}, 1, {LIMITS[c]})"
            cols.append(f"{v} AS {c}")
        parts.append(f"  SELECT {', '.join(cols)}, id AS _src_id, _raw_id, {order} AS _src FROM ({canonical_sql(source)})")
    checks = []
    for c, _ in ARTIFACT_SCHEMA:
        if c in rules.ARTIFACT_REQUIRED:
            checks.append(f"CASE WHEN {c} IS NULL THEN 'null:{c}' END")
        if c in LIMITS:
            checks.append(f"CASE WHEN length({c}) > {LIMITS[c]} THEN 'length:{c}' END")
    union = "\n  UNION ALL\n".join(parts)
    return f"""
WITH conformed AS (
{union}),
checked AS (
  SELECT *, list_filter([{', '.join(checks)}], lambda x: x IS NOT NULL) AS reasons FROM conformed),
loaded AS (
  SELECT row_number() OVER (ORDER BY _src, _src_id) AS id, * FROM checked WHERE len(reasons) = 0)"""


LOAD_CATALOGUE_WAREHOUSE_SQL = loaded_sql() + f"""
SELECT {', '.join(ARTIFACT_COLUMNS)} FROM loaded
"""

ARTIFACT_CONTRACT_REJECTS_SQL = loaded_sql() + """
SELECT museum_id, object_id, reasons FROM checked WHERE len(reasons) > 0
"""

LOAD_AUDIT_SQL = loaded_sql() + f""",
museums AS (SELECT * FROM (VALUES {', '.join(f'({v})' for v in sorted(rules.MUSEUM_IDS.values()))}) m(museum_id)),
accepted AS (
  SELECT museum_id, count(*) AS inserted, count(*) FILTER (WHERE NOT {sql_blank('description')}) AS with_description,
    max(id) AS max_id
  FROM loaded GROUP BY museum_id),
refused AS (SELECT museum_id, count(*) AS failed FROM checked WHERE len(reasons) > 0 GROUP BY museum_id)
SELECT m.museum_id::BIGINT AS museum_id,
  coalesce(a.inserted, 0) + coalesce(r.failed, 0) AS total, coalesce(a.inserted, 0) AS inserted,
  coalesce(r.failed, 0) AS failed, coalesce(a.with_description, 0) AS with_description,
  coalesce(a.inserted, 0) - coalesce(a.with_description, 0) AS without_description,
  coalesce(a.max_id, 0) AS max_id
FROM museums m LEFT JOIN accepted a USING (museum_id) LEFT JOIN refused r USING (museum_id)
"""

DERIVE_ARTIFACT_IMAGES_SQL = loaded_sql() + f"""
SELECT row_number() OVER (ORDER BY id) AS id, object_id AS artifact_id, image_url, NULL::VARCHAR AS image_path,
  1::TINYINT AS is_primary, 1::INT AS sort_order
FROM loaded WHERE NOT {sql_blank('image_url')}
"""

FILL_MISSING_DESCRIPTIONS_SQL = loaded_sql() + f"""
SELECT id, CASE WHEN {sql_blank('description')} AND NOT {sql_blank('material')} THEN material ELSE description END
  AS description
FROM loaded
"""

NEW_ARTISTS_SQL = f"""
new_artist_names AS (
  SELECT _seq, {artist_name_sql('artist')} AS name FROM aam_raw),
candidates AS (
  SELECT {name_key_sql('name')} AS match_key, arg_min(name, _seq) AS name_en
  FROM new_artist_names WHERE name IS NOT NULL GROUP BY 1),
known_keys AS (SELECT id, {name_key_sql(artist_name_sql('name_en'))} AS match_key FROM artists),
new_artists AS (
  SELECT (SELECT coalesce(max(id), 0) FROM artists) + row_number() OVER (ORDER BY match_key) AS id, name_en, match_key
  FROM candidates c
  WHERE NOT EXISTS (SELECT 1 FROM known_keys k WHERE k.match_key = c.match_key))"""

BUILD_ARTIST_DIMENSION_SQL = f"""
WITH {NEW_ARTISTS_SQL}
SELECT id, name_en, match_key FROM new_artists
"""

_AAM_WITH_ARTIST_SQL = f"""
last_artist AS (
  SELECT {sql_strip('object_number')} AS acc, arg_max_null(artist, _seq) AS artist FROM aam_raw GROUP BY 1),
aam_with_artist AS (
  SELECT c.id, c.object_id, c.accession_number, l.artist
  FROM ({CLEAN_AAM_CATALOGUE_SQL}) c LEFT JOIN last_artist l ON {sql_strip('c.accession_number')} = l.acc)"""

ATTACH_AAM_ARTIST_SQL = f"""
WITH {_AAM_WITH_ARTIST_SQL}
SELECT id, accession_number, artist FROM aam_with_artist
"""

BRIDGE_SQL = f"""{NEW_ARTISTS_SQL},
{_AAM_WITH_ARTIST_SQL},
dimension AS (SELECT id, match_key FROM known_keys UNION ALL SELECT id, match_key FROM new_artists),
aam_links AS (
  SELECT a.object_id, d.id AS artist_id, 'creator' AS relationship_type
  FROM aam_with_artist a JOIN dimension d ON d.match_key = {name_key_sql(artist_name_sql('a.artist'))})"""

LINK_ARTISTS_SQL = f"""
WITH {BRIDGE_SQL}
SELECT DISTINCT object_id, artist_id, relationship_type FROM (
  SELECT object_id, artist_id, relationship_type FROM artist_links UNION ALL SELECT * FROM aam_links)
"""

UPDATE_DESCRIPTIONS_SQL = f"""
WITH summaries AS (SELECT uuid, _seq, {markup_sql('summary')} AS value FROM pma_raw),
usable AS (
  SELECT uuid, arg_max(value, _seq) AS value FROM summaries
  WHERE value IS NOT NULL AND {sql_strip('value')} NOT IN ('', 'nan') GROUP BY uuid)
SELECT t.id, t.accession_number, coalesce(u.value, t.description) AS description
FROM ({CLEAN_PMA_CATALOGUE_SQL}) t LEFT JOIN usable u ON u.uuid = t.accession_number
"""
