"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each query reads the tables registered as views under their own names.  The
texts share a few building blocks (hit deduplication, ISO-8601 parsing, the
cleaning stage), composed below as common table expressions.  DuckDB's RE2
has no look-behind, so whole-word tests use explicit neighbour classes.
"""

from __future__ import annotations

# Accepted ISO-8601 shape and the canonical form after the basic forms get separators.
ISO_SHAPE = (r"^(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8})(?:[T ](?:[0-9]{2}(?::[0-9]{2}"
             r"(?::[0-9]{2}(?:[.,][0-9]+)?)?)?|[0-9]{6}(?:[.,][0-9]+)?)"
             r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$")
ISO_PARTS = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2})(?::([0-9]{2})"
             r"(?::([0-9]{2})(?:[.,]([0-9]+))?)?)?(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$")
JUNK = r"(?i)^[^\pL\pN_]*$|aaa|\.odl|in\n?$"
STRIP = r"^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x1c-\x1f]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x1c-\x1f]+$"


def parse_iso(src: str) -> str:
    """SQL expression: ``src`` parsed as an ISO-8601 instant (TIMESTAMP, UTC)."""
    c = (f"regexp_replace(regexp_replace({src}, '^([0-9]{{4}})([0-9]{{2}})([0-9]{{2}})', "
         f"'\\1-\\2-\\3'), '^(.{{10}}[T ])([0-9]{{2}})([0-9]{{2}})([0-9]{{2}})', '\\1\\2:\\3:\\4')")

    def g(i: int) -> str:
        return f"regexp_extract({c}, '{ISO_PARTS}', {i})"

    def num(i: int) -> str:
        return f"coalesce(TRY_CAST(nullif({g(i)}, '') AS BIGINT), 0)"

    off = g(8)
    digits = f"regexp_replace({off}, '[^0-9]', '', 'g')"
    off_h = f"coalesce(TRY_CAST(nullif(substr({digits}, 1, 2), '') AS BIGINT), 0)"
    off_m = f"coalesce(TRY_CAST(nullif(substr({digits}, 3, 2), '') AS BIGINT), 0)"
    sign = f"(CASE WHEN substr({off}, 1, 1) = '-' THEN -1 ELSE 1 END)"
    frac = f"coalesce(TRY_CAST(nullif(rpad(substr({g(7)}, 1, 6), 6, '0'), '') AS BIGINT), 0)"
    day = f"TRY_CAST({g(1)} || '-' || {g(2)} || '-' || {g(3)} AS DATE)"
    micros = (f"(({day} - DATE '1970-01-01') * 86400000000 + ({num(4)} * 3600 + {num(5)} * 60 "
              f"+ {num(6)}) * 1000000 + {frac} - {sign} * ({off_h} * 3600 + {off_m} * 60) "
              f"* 1000000)")
    valid = (f"coalesce(regexp_matches({src}, '{ISO_SHAPE}'), false) AND {day} IS NOT NULL "
             f"AND TRY_CAST({g(1)} AS INT) >= 1 AND {num(4)} <= 23 AND {num(5)} <= 59 "
             f"AND {num(6)} <= 59 AND {off_h} <= 23 AND {off_m} <= 59")
    return f"(CASE WHEN {valid} THEN make_timestamp({micros}) END)"


HITS = """hits AS (
  SELECT DISTINCT ON (_index || '/' || _id) _index || '/' || _id AS hit_key, _index, _id,
    _source."@timestamp" AS ts_raw, _source.message AS message, _source.doc_id AS doc_id,
    _source.metadata.template AS template, _source.metadata.sample_first AS sample_first,
    _source.metadata.sample_last AS sample_last, _source.metadata.tpl_hash AS meta_tpl_hash,
    _source.metadata.cluster_size AS cluster_size, _source.metadata.tpl_count AS tpl_count,
    _source.metadata.device_id AS device_id, _source.metadata.source_file AS source_file,
    _source.features.tpl_hash AS feat_tpl_hash, _source.features.tpl_text AS tpl_text,
    _source.features.hour AS hour_raw, _source.features.msg_len AS msg_len,
    _source.features.is_dynamic AS is_dynamic, _source.features.has_numbers AS has_numbers,
    _source.features.tpl_len AS tpl_len, _source.features.var_cnt AS var_cnt,
    _source.features.tpl_complexity AS tpl_complexity, _source.features.word_count AS word_count
  FROM log_hits)"""

PARSED = f"""parsed AS (
  SELECT *, {parse_iso('ts_raw')} AS ts,
         coalesce(feat_tpl_hash, meta_tpl_hash, 'unknown_tpl') AS tpl_hash FROM hits)"""

REPAIRED = f"""repaired AS (
  SELECT * REPLACE (CASE WHEN coalesce(regexp_replace(template, '{STRIP}', '', 'g'), '') IN ('', '<*>')
      THEN coalesce(nullif(sample_first, ''), nullif(sample_last, ''), 'unknown_template')
      ELSE regexp_replace(template, '{STRIP}', '', 'g') END AS template)
  FROM parsed WHERE ts IS NOT NULL)"""

CLEAN = f"""clean AS (SELECT * FROM repaired WHERE NOT regexp_matches(template, '{JUNK}'))"""

LOADED_COLS = ("hit_key, ts, tpl_hash, template, sample_first, sample_last, cluster_size, "
               "device_id, doc_id, message")

BASE = f"WITH {HITS},\n{PARSED},\n{REPAIRED},\n{CLEAN}"

NORMALIZE_TIMESTAMPS = f"WITH {HITS},\n{PARSED}\nSELECT hit_key, ts_raw AS raw, ts FROM parsed"

LOAD_HITS = f"""WITH {HITS},\n{PARSED}
SELECT {LOADED_COLS} FROM parsed WHERE ts IS NOT NULL"""

INVALID_TIME_HITS = f"""WITH {HITS},\n{PARSED}
SELECT hit_key, ts_raw AS raw, doc_id, device_id FROM parsed WHERE ts IS NULL"""

REPAIR_TEMPLATE = f"WITH {HITS},\n{PARSED},\n{REPAIRED}\nSELECT hit_key, template FROM repaired"

JUNK_TEMPLATE_ROWS = f"""WITH {HITS},\n{PARSED},\n{REPAIRED}
SELECT hit_key, template,
  CASE WHEN regexp_matches(template, '^[^\\pL\\pN_]*$') THEN 'no_word'
       WHEN regexp_matches(template, '(?i)aaa') THEN 'aaa'
       WHEN regexp_matches(template, '(?i)\\.odl') THEN 'odl' ELSE 'in_end' END AS reason
FROM repaired WHERE regexp_matches(template, '{JUNK}')"""

CLEAN_HITS = f"{BASE}\nSELECT {LOADED_COLS} FROM clean"

FLAG_SAMPLE_MISMATCH = f"""{BASE}
SELECT hit_key, CAST(CASE WHEN sample_first IS NOT DISTINCT FROM sample_last THEN 0 ELSE 1 END AS INT)
  AS template_mismatch_flag FROM clean"""

EXTRACT_CODE_TEXT = f"""{BASE}
SELECT hit_key, coalesce(nullif(tpl_hash, ''), sample_first) AS extracted_code,
       coalesce(nullif(tpl_text, ''), sample_first) AS extracted_text FROM clean"""

FLAG_KEYWORDS = f"""{BASE}
SELECT hit_key, coalesce(contains(lower(template), 'critical') OR contains(lower(template), 'crash'), false)
  OR coalesce(contains(lower(sample_first), 'critical') OR contains(lower(sample_first), 'crash'), false)
  OR coalesce(contains(lower(sample_last), 'critical') OR contains(lower(sample_last), 'crash'), false)
  AS keyword_flag FROM clean"""

_SEVERITY = r"(?i)(?:^|[^\pL\pN_])(debug|info|warn|error|critical|notice|trace)(?:[^\pL\pN_]|$)"
_DEVICE = r"(?:^|[^\pL\pN_])L([0-7])(?:[^\pL\pN_]|$)"


def _level_select(source: str) -> str:
    return f"""{source},
lt AS (
  SELECT hit_key, CASE WHEN coalesce(template, '') <> '' THEN template
      WHEN sample_first IS NOT NULL AND sample_last IS NOT NULL THEN sample_first
      ELSE coalesce(nullif(sample_first, ''), nullif(sample_last, ''), nullif(message, ''), '') END AS t,
    CASE WHEN coalesce(template, '') = '' AND sample_first IS NOT NULL AND sample_last IS NOT NULL
      AND sample_first <> sample_last THEN 1 ELSE 0 END AS mm
  FROM src)
SELECT hit_key,
  CASE WHEN regexp_matches(t, '{_SEVERITY}') THEN 'Unknown'
       WHEN regexp_matches(t, '{_DEVICE}') THEN 'L' || regexp_extract(t, '{_DEVICE}', 1)
       ELSE 'Unknown' END AS log_level_code,
  CASE WHEN regexp_matches(t, '{_SEVERITY}') THEN
         upper(substr(regexp_extract(t, '{_SEVERITY}', 1), 1, 1))
         || lower(substr(regexp_extract(t, '{_SEVERITY}', 1), 2))
       WHEN regexp_matches(t, '{_DEVICE}') THEN 'DeviceLevel' || regexp_extract(t, '{_DEVICE}', 1)
       ELSE 'Unknown' END AS log_level_text,
  CAST(mm AS INT) AS log_level_mismatch
FROM lt"""


EXTRACT_LOG_LEVEL = _level_select(
    f"WITH {HITS},\n{PARSED},\nsrc AS (SELECT * FROM parsed WHERE ts IS NOT NULL)")

DEVICE_LEVEL_COUNTS = f"""WITH levels AS ({_level_select(BASE + ", src AS (SELECT * FROM clean)")}),
{HITS.replace('hits AS', 'h2 AS', 1)}
SELECT c.device_id, l.log_level_text, count(*) AS hits, CAST(coalesce(sum(c.cluster_size), 0) AS BIGINT) AS lines
FROM levels l JOIN ({BASE} SELECT * FROM clean) c USING (hit_key)
GROUP BY c.device_id, l.log_level_text"""

TEMPLATE_DAILY_VOLUME = f"""{BASE}
SELECT tpl_hash, CAST(ts AS DATE) AS day, count(*) AS hits,
       CAST(coalesce(sum(cluster_size), 0) AS BIGINT) AS lines, count(DISTINCT device_id) AS devices
FROM clean GROUP BY tpl_hash, CAST(ts AS DATE)"""

REPEATED_DOC_IDS = f"""WITH {HITS}
SELECT doc_id, count(*) AS hits, min(_index) AS first_index, max(_index) AS last_index
FROM hits WHERE doc_id IS NOT NULL GROUP BY doc_id HAVING count(*) >= 2"""

ROLLING = f"""rolled AS (
  SELECT a.hit_key, a.tpl_hash, CAST(sum(b.cluster_size) AS BIGINT) AS burst_count
  FROM clean a JOIN clean b ON a.tpl_hash = b.tpl_hash
   AND b.ts > a.ts - INTERVAL 5 MINUTE AND (b.ts < a.ts OR (b.ts = a.ts AND b.hit_key <= a.hit_key))
  GROUP BY a.hit_key, a.tpl_hash)"""

ROLLING_BURST_COUNT = f"{BASE},\n{ROLLING}\nSELECT * FROM rolled"

THRESHOLDS = """thr AS (
  SELECT tpl_hash, count(burst_count) AS n, avg(burst_count) AS mean_burst,
         stddev_samp(burst_count) AS std_burst,
         avg(burst_count) + 3 * stddev_samp(burst_count) AS threshold
  FROM rolled GROUP BY tpl_hash)"""

TEMPLATE_THRESHOLDS = f"{BASE},\n{ROLLING},\n{THRESHOLDS}\nSELECT * FROM thr"

FLAG_BURSTS = f"""{BASE},\n{ROLLING},\n{THRESHOLDS}
SELECT r.hit_key, r.burst_count, t.threshold,
       CAST(CASE WHEN r.burst_count > t.threshold THEN 1 ELSE 0 END AS INT) AS burst_flag
FROM rolled r LEFT JOIN thr t USING (tpl_hash)"""

IDS = """ids AS (SELECT tpl_hash, CAST(row_number() OVER (ORDER BY tpl_hash COLLATE "C") - 1 AS INT) AS tpl_id
             FROM (SELECT DISTINCT tpl_hash FROM clean))"""

TRANSITIONS = """tr AS (
  SELECT c.hit_key, c.ts, c.tpl_hash, i.tpl_id,
         CAST(lag(i.tpl_id) OVER (ORDER BY c.ts, c.hit_key COLLATE "C") AS INT) AS prev_tpl_id
  FROM clean c JOIN ids i USING (tpl_hash)),
tb AS (SELECT *, coalesce(CAST(prev_tpl_id AS VARCHAR), 'start') || '->' || CAST(tpl_id AS VARCHAR)
                 AS tpl_bigram FROM tr)"""

TEMPLATE_IDS = f"{BASE},\n{IDS}\nSELECT * FROM ids"

TEMPLATE_TRANSITIONS = f"""{BASE},\n{IDS},\n{TRANSITIONS}
SELECT hit_key, tpl_id, prev_tpl_id, tpl_bigram FROM tb"""

TRANSITION_COUNTS = f"""{BASE},\n{IDS},\n{TRANSITIONS}
SELECT tpl_bigram, count(*) AS n FROM tb GROUP BY tpl_bigram"""

FLAG_RARE_TRANSITIONS = f"""{BASE},\n{IDS},\n{TRANSITIONS}
SELECT hit_key, tpl_bigram,
       CAST(CASE WHEN count(*) OVER (PARTITION BY tpl_bigram) > 5 THEN 0 ELSE 1 END AS INT) AS sequence_flag
FROM tb"""

LABEL_COUNTS = """SELECT anomaly_label_iforest, count(*) AS n FROM label_index
WHERE anomaly_label_iforest IS NOT NULL GROUP BY 1 ORDER BY n DESC, anomaly_label_iforest"""

_BLANK = f"(doc_id IS NULL OR regexp_replace(doc_id, '{STRIP}', '', 'g') = '')"

PREPARE_LABEL_UPDATES = f"""SELECT update_seq, doc_id, CAST(anomaly_label_iforest AS INT) AS anomaly_label_iforest,
  CAST(anomaly_label_autoencoder AS INT) AS anomaly_label_autoencoder, explanation_text
FROM label_updates WHERE NOT {_BLANK}"""

UPSERT_LABELS = f"""WITH u AS (
  SELECT * FROM ({PREPARE_LABEL_UPDATES}) QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY update_seq DESC) = 1)
SELECT coalesce(t.doc_id, u.doc_id) AS doc_id,
  CASE WHEN u.doc_id IS NOT NULL THEN u.anomaly_label_iforest ELSE t.anomaly_label_iforest END AS anomaly_label_iforest,
  CASE WHEN u.doc_id IS NOT NULL THEN u.anomaly_label_autoencoder ELSE t.anomaly_label_autoencoder END
    AS anomaly_label_autoencoder,
  CASE WHEN u.doc_id IS NOT NULL THEN u.explanation_text ELSE t.explanation_text END AS explanation_text,
  t.device_id, t.indexed_at
FROM label_index t FULL OUTER JOIN u ON t.doc_id = u.doc_id"""

FIRST_HITS = f"""{BASE}
SELECT CAST(row_number() OVER (ORDER BY ts, hit_key COLLATE "C") AS INT) AS rank,
       hit_key, ts, tpl_hash, template, device_id
FROM clean ORDER BY ts, hit_key COLLATE "C" LIMIT 5000"""

KEYWORD_ALERTS = f"""WITH levels AS ({_level_select(BASE + ", src AS (SELECT * FROM clean)")}),
kw AS ({FLAG_KEYWORDS}),
c AS ({CLEAN_HITS})
SELECT c.hit_key, c.ts, c.device_id, c.template, l.log_level_text
FROM c JOIN levels l ON l.hit_key = c.hit_key JOIN kw k ON k.hit_key = c.hit_key
WHERE k.keyword_flag"""

BURST_EVENTS = f"""{BASE},\n{ROLLING},\n{THRESHOLDS}
SELECT c.hit_key, c.ts, c.tpl_hash, c.template, c.device_id, c.cluster_size, r.burst_count, t.threshold
FROM rolled r JOIN thr t ON t.tpl_hash = r.tpl_hash JOIN clean c ON c.hit_key = r.hit_key
WHERE r.burst_count > t.threshold"""

FREQUENT_TRANSITIONS = f"""{BASE},\n{IDS},\n{TRANSITIONS}
SELECT tpl_bigram, count(*) AS n FROM tb GROUP BY tpl_bigram HAVING count(*) > 5"""

RARE_TRANSITION_EVENTS = f"""{BASE},\n{IDS},\n{TRANSITIONS},
prev AS (SELECT *, lag(tpl_hash) OVER (ORDER BY ts, hit_key COLLATE "C") AS prev_tpl_hash FROM tb),
flagged AS (SELECT *, count(*) OVER (PARTITION BY tpl_bigram) AS pair_n FROM prev)
SELECT hit_key, ts, tpl_bigram, tpl_hash, prev_tpl_hash FROM flagged WHERE pair_n <= 5"""

HITS_FOR_DEVICE = f"""SELECT * FROM ({LOAD_HITS})
WHERE device_id = 'ap-00c1' AND ts >= TIMESTAMP '2024-03-10 00:00:00' AND ts < TIMESTAMP '2024-03-17 00:00:00'"""

FLAG_ABNORMAL_TIMESTAMPS = f"""WITH {HITS},\n{PARSED}
SELECT hit_key, ts, (ts IS NULL OR ts < TIMESTAMP '2010-01-01 00:00:00'
                     OR ts > TIMESTAMP '2030-01-01 00:00:00') AS suspicious FROM parsed"""

COERCE_CATEGORICAL = f"""{BASE}
SELECT hit_key,
  CASE WHEN device_id IS NULL OR device_id = 'Unknown' THEN '' ELSE device_id END AS device_id,
  CASE WHEN source_file IS NULL OR source_file = 'Unknown' THEN '' ELSE source_file END AS source_file,
  CASE WHEN coalesce(nullif(tpl_hash, ''), sample_first) IS NULL
         OR coalesce(nullif(tpl_hash, ''), sample_first) = 'Unknown' THEN ''
       ELSE coalesce(nullif(tpl_hash, ''), sample_first) END AS extracted_code
FROM clean"""

AUDIT_COUNTS = f"""SELECT
  (SELECT count(DISTINCT _index || '/' || _id) FROM log_hits) AS hits,
  (SELECT count(*) FROM ({INVALID_TIME_HITS})) AS bad_timestamps,
  (SELECT count(*) FROM ({JUNK_TEMPLATE_ROWS})) AS junk_templates,
  (SELECT count(*) FROM ({CLEAN_HITS})) AS kept_hits,
  (SELECT count(*) FROM label_updates WHERE {_BLANK}) AS skipped_updates,
  (SELECT count(DISTINCT doc_id) FROM label_updates WHERE NOT {_BLANK}) AS upserted_keys,
  (SELECT count(DISTINCT u.doc_id) FROM label_updates u
    WHERE NOT (u.doc_id IS NULL OR regexp_replace(u.doc_id, '{STRIP}', '', 'g') = '')
      AND NOT EXISTS (SELECT 1 FROM label_index t WHERE t.doc_id = u.doc_id)) AS inserted_keys"""

# Every leaf of a hit under its dotted name, one row per stored row (copies kept).
FLATTEN_HITS = """SELECT _id, _index, _source."@timestamp" AS "@timestamp", _source.message AS message,
  _source.doc_id AS doc_id,
  _source.metadata.template AS "metadata.template", _source.metadata.sample_first AS "metadata.sample_first",
  _source.metadata.sample_last AS "metadata.sample_last", _source.metadata.tpl_hash AS "metadata.tpl_hash",
  _source.metadata.cluster_size AS "metadata.cluster_size", _source.metadata.tpl_count AS "metadata.tpl_count",
  _source.metadata.device_id AS "metadata.device_id", _source.metadata.source_file AS "metadata.source_file",
  _source.features.tpl_hash AS "features.tpl_hash", _source.features.tpl_text AS "features.tpl_text",
  _source.features.tpl_len AS "features.tpl_len", _source.features.var_cnt AS "features.var_cnt",
  _source.features.tpl_complexity AS "features.tpl_complexity", _source.features.hour AS "features.hour",
  _source.features.msg_len AS "features.msg_len", _source.features.word_count AS "features.word_count",
  _source.features.is_dynamic AS "features.is_dynamic", _source.features.has_numbers AS "features.has_numbers"
FROM log_hits"""

FLAG_RARE_DEVICE_TRANSITIONS = f"""{BASE},\n{IDS},
dev AS (
  SELECT c.hit_key, c.device_id, i.tpl_id,
         lag(i.tpl_id) OVER (PARTITION BY c.device_id ORDER BY c.ts, c.hit_key COLLATE "C") AS prev_id
  FROM clean c JOIN ids i USING (tpl_hash)),
pairs AS (SELECT *, coalesce(CAST(prev_id AS VARCHAR), 'start') || '->' || CAST(tpl_id AS VARCHAR)
                    AS tpl_bigram FROM dev)
SELECT hit_key, device_id, tpl_bigram, count(*) OVER (PARTITION BY tpl_bigram) AS n,
       CAST(CASE WHEN count(*) OVER (PARTITION BY tpl_bigram) <= 5 THEN 1 ELSE 0 END AS INT)
         AS sequence_flag
FROM pairs"""

LABEL_ENCODE = f"""WITH cats AS ({COERCE_CATEGORICAL})
SELECT hit_key,
  CAST(dense_rank() OVER (ORDER BY device_id COLLATE "C") - 1 AS INT) AS device_code,
  CAST(dense_rank() OVER (ORDER BY source_file COLLATE "C") - 1 AS INT) AS source_code,
  CAST(dense_rank() OVER (ORDER BY extracted_code COLLATE "C") - 1 AS INT) AS extracted_code_code
FROM cats"""

ONE_HOT_ENCODE = f"""WITH cats AS ({COERCE_CATEGORICAL}),
long AS (
  SELECT hit_key, 'device_id' AS feature, device_id AS value FROM cats
  UNION ALL SELECT hit_key, 'source_file' AS feature, source_file AS value FROM cats)
SELECT hit_key, feature, value,
  CAST(dense_rank() OVER (PARTITION BY feature ORDER BY value COLLATE "C") - 1 AS INT) AS slot,
  CAST(count(DISTINCT value) OVER (PARTITION BY feature) AS INT) AS width
FROM long"""

LOCAL_HOUR = f"""{BASE}
SELECT hit_key,
  CAST(hour(timezone('America/Chicago', timezone('UTC', {parse_iso('hour_raw')}))) AS INT) AS hour_cst
FROM clean"""

# Entry lines that are complete JSON objects with a text template.
_ENTRY_OBJECTS = """entries AS (
  SELECT line_no, body, json_extract_string(body, '$.template') AS template
  FROM entry_lines
  WHERE coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.template') = 'VARCHAR')"""

TEMPLATE_SHA1 = f"""WITH {_ENTRY_OBJECTS}
SELECT line_no, template, sha1(template) AS template_id,
  coalesce(json_type(body, '$.template_id') = 'VARCHAR'
           AND json_extract_string(body, '$.template_id') = sha1(template), false) AS id_matches
FROM entries"""


def _json_text(field: str) -> str:
    return (f"CASE WHEN json_type(body, '$.{field}') = 'VARCHAR' "
            f"THEN json_extract_string(body, '$.{field}') END")


INGEST_ENTRIES = f"""SELECT line_no,
  {_json_text('template_id')} AS template_id,
  {_json_text('template')} AS template,
  CASE WHEN json_type(body, '$.cluster_size') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(body, '$.cluster_size') AS BIGINT) END AS cluster_size,
  CASE WHEN json_type(body, '$.timestamp') = 'VARCHAR'
         THEN {parse_iso("json_extract_string(body, '$.timestamp')")}
       WHEN json_type(body, '$.timestamp') IN ('BIGINT', 'UBIGINT')
         THEN make_timestamp(TRY_CAST(json_extract(body, '$.timestamp') AS BIGINT) * 1000000) END AS ts,
  {_json_text('device_id')} AS device_id,
  {_json_text('sample_first')} AS sample_first,
  coalesce(json_type(body, '$.tags') = 'ARRAY', false) AS has_tags
FROM entry_lines
WHERE coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'"""

TEMPLATE_REGISTRY = f"""SELECT sha1(template) AS template_id, count(*) AS count,
  strftime(min(ts), '%Y-%m-%dT%H:%M:%S.%fZ') AS first_seen,
  strftime(max(ts), '%Y-%m-%dT%H:%M:%S.%fZ') AS last_seen
FROM ({INGEST_ENTRIES}) WHERE template IS NOT NULL GROUP BY sha1(template)"""

_BATCH_IDS = f"""batch AS (
  SELECT sha1(template) AS template_id, count(*) AS n, min(ts) AS lo, max(ts) AS hi
  FROM ({INGEST_ENTRIES}) WHERE template IS NOT NULL GROUP BY sha1(template))"""

TRACK_TEMPLATES = f"""WITH {_BATCH_IDS}
SELECT coalesce(s.template_id, b.template_id) AS template_id,
  CAST(coalesce(s.count, 0) + coalesce(b.n, 0) AS BIGINT) AS count,
  CASE WHEN s.template_id IS NOT NULL THEN s.first_seen ELSE b.lo END AS first_seen,
  greatest(s.last_seen, b.hi) AS last_seen,
  s.template_id IS NULL AS is_new
FROM template_state s FULL OUTER JOIN batch b ON s.template_id = b.template_id"""

NEW_TEMPLATES = f"""WITH typed AS (SELECT sha1(template) AS tid, * FROM ({INGEST_ENTRIES}) WHERE template IS NOT NULL)
SELECT tid AS template_id, line_no, template, cluster_size, ts, device_id, sample_first
FROM typed WHERE tid NOT IN (SELECT template_id FROM template_state)
QUALIFY row_number() OVER (PARTITION BY tid ORDER BY line_no) = 1"""

STALE_TEMPLATES = f"""WITH ids AS (SELECT DISTINCT template_id FROM ({TEMPLATE_SHA1}))
SELECT s.template_id, s.count, s.last_seen,
  CAST(floor(date_diff('microsecond', s.last_seen, TIMESTAMP '2024-04-01 00:00:00') / 86400000000.0)
       AS BIGINT) AS idle_days
FROM template_state s WHERE s.template_id NOT IN (SELECT template_id FROM ids)"""

# The streaming jobs end in the same tables as their batch counterparts.
INGEST_ENTRY_STREAM = f"""SELECT line_no, template_id, template, cluster_size, ts, device_id, sample_first
FROM ({INGEST_ENTRIES})"""
UPSERT_LABELS_STREAM = UPSERT_LABELS

COERCE_BOOLEAN = f"""{BASE},\n{ROLLING},\n{THRESHOLDS},\n{IDS},\n{TRANSITIONS},
fb AS (SELECT r.hit_key, CASE WHEN r.burst_count > t.threshold THEN 1 ELSE 0 END AS bf
       FROM rolled r LEFT JOIN thr t ON t.tpl_hash = r.tpl_hash),
fr AS (SELECT hit_key, CASE WHEN count(*) OVER (PARTITION BY tpl_bigram) > 5 THEN 0 ELSE 1 END AS sf
       FROM tb)
SELECT c.hit_key, coalesce(c.is_dynamic, false) AS is_dynamic,
  coalesce(c.has_numbers, false) AS has_numbers,
  coalesce(fb.bf = 1, false) AS burst_flag, coalesce(fr.sf = 1, false) AS sequence_flag
FROM clean c LEFT JOIN fb ON fb.hit_key = c.hit_key LEFT JOIN fr ON fr.hit_key = c.hit_key"""

_DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

COERCE_NUMERIC = f"""{BASE},\n{ROLLING}
SELECT c.hit_key,
  coalesce(CAST(c.tpl_len AS DOUBLE), 0.0) AS tpl_len,
  coalesce(CAST(c.var_cnt AS DOUBLE), 0.0) AS var_cnt,
  CASE WHEN regexp_matches(c.tpl_complexity, '{_DECIMAL}')
       THEN coalesce(TRY_CAST(trim(c.tpl_complexity) AS DOUBLE), 0.0) ELSE 0.0 END AS tpl_complexity,
  coalesce(CAST(hour(timezone('America/Chicago', timezone('UTC', {parse_iso('c.hour_raw')}))) AS DOUBLE),
           0.0) AS hour,
  coalesce(CAST(c.msg_len AS DOUBLE), 0.0) AS msg_len,
  coalesce(CAST(c.word_count AS DOUBLE), 0.0) AS word_count,
  coalesce(CAST(c.cluster_size AS DOUBLE), 0.0) AS cluster_size,
  coalesce(CAST(c.tpl_count AS DOUBLE), 0.0) AS tpl_count,
  coalesce(CAST(r.burst_count AS DOUBLE), 0.0) AS burst_count
FROM clean c LEFT JOIN rolled r ON r.hit_key = c.hit_key"""

# Masking in RE2, which has no look-behind: the characters beside a match are
# captured and put back, and each pattern runs twice, because a match can use
# up the character that the next match needs in front of it.
_MASK_TIME = (r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2})?(?:\.[0-9]+)?"
              r"(?:Z|[+-][0-9]{2}:[0-9]{2})?")
_MASK_IPV4 = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"
_MASK_NUMBER = r"[0-9]+(?:\.[0-9]+)?"


def _mask(src: str) -> str:
    out = f"regexp_replace({src}, '{_MASK_TIME}', '<*>', 'g')"
    for core in (_MASK_IPV4, _MASK_NUMBER):
        pattern = f"(^|[^\\pL\\pN_.])({core})([^\\pL\\pN_.]|$)"
        for _ in range(2):
            out = f"regexp_replace({out}, '{pattern}', '\\1<*>\\3', 'g')"
    return f"regexp_replace({out}, '{STRIP}', '', 'g')"


MASK_VARIABLES = f"""SELECT DISTINCT ON (record_id) record_id, {_mask('message')} AS template
FROM raw_lines"""

RAW_TEMPLATE_REGISTRY = f"""WITH m AS (
  SELECT DISTINCT ON (record_id) record_id, ts, {_mask('message')} AS template FROM raw_lines)
SELECT sha1(template) AS template_id, template, count(*) AS count, min(ts) AS first_seen,
       max(ts) AS last_seen
FROM m WHERE template IS NOT NULL AND template <> '' GROUP BY template"""

TRACK_TEMPLATES_STREAM = RAW_TEMPLATE_REGISTRY

_WS = r"[\s\x0b\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x1c-\x1f]+"

_MINED_LINES = f"""WITH m AS (
  SELECT DISTINCT ON (record_id) record_id, ts, message, {_mask('message')} AS template FROM raw_lines),
lines AS (
  SELECT record_id, ts, message, regexp_split_to_array(template, '{_WS}') AS tok
  FROM m WHERE template IS NOT NULL AND template <> ''),
blocked AS (SELECT *, len(tok) AS n, tok[1] AS t0, tok[2] AS t1 FROM lines),
texts AS (SELECT DISTINCT n, t0, t1, tok FROM blocked),
words AS (SELECT n, t0, t1, unnest(generate_series(1, len(tok))) AS pos, unnest(tok) AS w FROM texts),
positions AS (SELECT n, t0, t1, pos, min(w) = max(w) AS same, min(w) AS w FROM words GROUP BY n, t0, t1, pos),
blocks AS (
  SELECT n, t0, t1, count_if(same) >= n * 0.5 AS general,
         string_agg(CASE WHEN same THEN w ELSE '<*>' END, ' ' ORDER BY pos) AS block_template
  FROM positions GROUP BY n, t0, t1),
lt AS (
  SELECT b.record_id, b.ts, b.message,
         CASE WHEN k.general THEN k.block_template ELSE array_to_string(b.tok, ' ') END AS template
  FROM blocked b JOIN blocks k
    ON b.n = k.n AND b.t0 IS NOT DISTINCT FROM k.t0 AND b.t1 IS NOT DISTINCT FROM k.t1)"""

MINE_TEMPLATES = f"""{_MINED_LINES},
sizes AS (SELECT template, count(DISTINCT record_id) AS cluster_size FROM lt GROUP BY template),
firsts AS (SELECT template, message AS sample_first FROM lt
           QUALIFY row_number() OVER (PARTITION BY template ORDER BY ts ASC NULLS LAST, record_id) = 1),
lasts AS (SELECT template, message AS sample_last FROM lt
          QUALIFY row_number() OVER (PARTITION BY template ORDER BY ts DESC NULLS FIRST, record_id DESC) = 1)
SELECT sha1(s.template) AS template_id, s.template, s.cluster_size, f.sample_first, l.sample_last
FROM sizes s JOIN firsts f ON f.template = s.template JOIN lasts l ON l.template = s.template"""

_WORD = r"[^\s\x0b\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"

BUILD_LOG_DOCUMENTS = f"""{_MINED_LINES},
placed AS (
  SELECT lt.*, r.device_id, time_bucket(INTERVAL 5 MINUTE, lt.ts) AS window_start
  FROM lt JOIN (SELECT DISTINCT record_id, device_id FROM raw_lines) r ON r.record_id = lt.record_id
  WHERE lt.ts IS NOT NULL),
documents AS (
  SELECT template, device_id, window_start, min(ts) AS ts, count(*) AS cluster_size,
         first(message ORDER BY ts, record_id) AS sample_first, last(message ORDER BY ts, record_id) AS sample_last
  FROM placed GROUP BY template, device_id, window_start)
SELECT sha1(template) AS tpl_hash, device_id, window_start, ts, template, sample_first, sample_last, cluster_size,
  length(template) AS tpl_len, CAST((length(template) - length(replace(template, '<*>', ''))) / 3 AS BIGINT) AS var_cnt,
  length(sample_first) AS msg_len, len(regexp_extract_all(sample_first, '{_WORD}')) AS word_count,
  regexp_matches(sample_first, '[0-9]') AS has_numbers
FROM documents"""

MALFORMED_ENTRIES = """SELECT line_no, body FROM entry_lines
WHERE CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) <> 'OBJECT' ELSE true END"""

LABELLED_HITS = f"""WITH h AS ({LOAD_HITS}), m AS ({UPSERT_LABELS})
SELECT h.hit_key, h.ts, h.doc_id, h.device_id, m.doc_id IS NOT NULL AS labelled,
       m.anomaly_label_iforest, m.anomaly_label_autoencoder, m.explanation_text
FROM h LEFT JOIN m ON m.doc_id = h.doc_id"""

LOAD_DAILY_INDEXES = f"""{BASE},
r AS (SELECT _index, count(*) AS rows_read FROM log_hits GROUP BY _index),
p AS (SELECT _index, count(*) AS n, count_if(ts IS NULL) AS bad FROM parsed GROUP BY _index),
c AS (SELECT _index, count(*) AS n, count(DISTINCT CAST(ts AS DATE)) AS days FROM clean GROUP BY _index)
SELECT r._index, r.rows_read, r.rows_read - p.n AS copies, p.bad AS bad_timestamps,
       p.n - p.bad - coalesce(c.n, 0) AS junk_templates, coalesce(c.n, 0) AS written, coalesce(c.days, 0) AS event_days
FROM r JOIN p ON p._index = r._index LEFT JOIN c ON c._index = r._index"""

# What a chain of daily runs must end in, stated without the chain.
MERGE_DAILY_REGISTRY = f"""{BASE},
daily AS (SELECT _index, tpl_hash, count(*) AS n, min(ts) AS lo, max(ts) AS hi
          FROM parsed WHERE ts IS NOT NULL AND tpl_hash <> 'unknown_tpl' GROUP BY _index, tpl_hash),
seen AS (SELECT tpl_hash, sum(n) AS n, arg_min(lo, _index) AS lo, max(hi) AS hi FROM daily GROUP BY tpl_hash)
SELECT coalesce(s.template_id, d.tpl_hash) AS template_id,
  CAST(coalesce(s.count, 0) + coalesce(d.n, 0) AS BIGINT) AS count,
  CASE WHEN s.template_id IS NOT NULL THEN s.first_seen ELSE d.lo END AS first_seen,
  greatest(s.last_seen, d.hi) AS last_seen
FROM template_state s FULL OUTER JOIN seen d ON s.template_id = d.tpl_hash"""

ALERT_INCIDENTS = f"""WITH c AS ({CLEAN_HITS}), k AS ({FLAG_KEYWORDS}), b AS ({FLAG_BURSTS}),
alerts AS (
  SELECT c.*, k.keyword_flag, b.burst_count, b.burst_flag
  FROM c JOIN k ON k.hit_key = c.hit_key JOIN b ON b.hit_key = c.hit_key WHERE k.keyword_flag OR b.burst_flag = 1),
starts AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY tpl_hash ORDER BY ts) < INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS starts
  FROM alerts),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY tpl_hash ORDER BY ts) AS incident FROM starts)
SELECT tpl_hash, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS hits, count_if(burst_flag = 1) AS burst_hits,
  count_if(keyword_flag) AS keyword_hits, CAST(coalesce(sum(cluster_size), 0) AS BIGINT) AS lines,
  count(DISTINCT device_id) AS devices, max(burst_count) AS peak_burst
FROM numbered GROUP BY tpl_hash, incident"""

CRASH_PRECURSORS = f"""WITH c AS ({CLEAN_HITS}), k AS ({FLAG_KEYWORDS}),
h AS (SELECT c.*, k.keyword_flag FROM c JOIN k ON k.hit_key = c.hit_key WHERE c.device_id NOT IN ('', 'Unknown')),
judged AS (
  SELECT tpl_hash, device_id, EXISTS (
    SELECT 1 FROM h a WHERE a.keyword_flag AND a.device_id = h.device_id
      AND a.ts > h.ts AND a.ts < h.ts + INTERVAL 5 MINUTE) AS follows
  FROM h WHERE NOT keyword_flag),
counted AS (
  SELECT tpl_hash, count(*) AS hits, count_if(follows) AS precursors,
         count(DISTINCT CASE WHEN follows THEN device_id END) AS devices
  FROM judged GROUP BY tpl_hash)
SELECT *, precursors / hits AS rate,
  (precursors / hits) / nullif(sum(precursors) OVER () / sum(hits) OVER (), 0) AS lift
FROM counted"""

ORACLES: dict[str, str] = {
    "normalize_timestamps": NORMALIZE_TIMESTAMPS,
    "load_hits": LOAD_HITS,
    "invalid_time_hits": INVALID_TIME_HITS,
    "repair_template": REPAIR_TEMPLATE,
    "junk_template_rows": JUNK_TEMPLATE_ROWS,
    "clean_hits": CLEAN_HITS,
    "flag_sample_mismatch": FLAG_SAMPLE_MISMATCH,
    "extract_code_text": EXTRACT_CODE_TEXT,
    "flag_keywords": FLAG_KEYWORDS,
    "extract_log_level": EXTRACT_LOG_LEVEL,
    "template_daily_volume": TEMPLATE_DAILY_VOLUME,
    "repeated_doc_ids": REPEATED_DOC_IDS,
    "rolling_burst_count": ROLLING_BURST_COUNT,
    "template_thresholds": TEMPLATE_THRESHOLDS,
    "flag_bursts": FLAG_BURSTS,
    "template_ids": TEMPLATE_IDS,
    "template_transitions": TEMPLATE_TRANSITIONS,
    "transition_counts": TRANSITION_COUNTS,
    "flag_rare_transitions": FLAG_RARE_TRANSITIONS,
    "label_counts": LABEL_COUNTS,
    "prepare_label_updates": PREPARE_LABEL_UPDATES,
    "upsert_labels": UPSERT_LABELS,
    "first_hits": FIRST_HITS,
    "device_level_counts": DEVICE_LEVEL_COUNTS,
    "keyword_alerts": KEYWORD_ALERTS,
    "burst_events": BURST_EVENTS,
    "frequent_transitions": FREQUENT_TRANSITIONS,
    "rare_transition_events": RARE_TRANSITION_EVENTS,
    "hits_for_device": HITS_FOR_DEVICE,
    "flag_abnormal_timestamps": FLAG_ABNORMAL_TIMESTAMPS,
    "coerce_categorical": COERCE_CATEGORICAL,
    "audit_counts": AUDIT_COUNTS,
    "flatten_hits": FLATTEN_HITS,
    "flag_rare_device_transitions": FLAG_RARE_DEVICE_TRANSITIONS,
    "label_encode": LABEL_ENCODE,
    "one_hot_encode": ONE_HOT_ENCODE,
    "local_hour": LOCAL_HOUR,
    "template_sha1": TEMPLATE_SHA1,
    "ingest_entries": INGEST_ENTRIES,
    "template_registry": TEMPLATE_REGISTRY,
    "track_templates": TRACK_TEMPLATES,
    "new_templates": NEW_TEMPLATES,
    "stale_templates": STALE_TEMPLATES,
    "ingest_entry_stream": INGEST_ENTRY_STREAM,
    "upsert_labels_stream": UPSERT_LABELS_STREAM,
    "coerce_boolean": COERCE_BOOLEAN,
    "coerce_numeric": COERCE_NUMERIC,
    "mask_variables": MASK_VARIABLES,
    "raw_template_registry": RAW_TEMPLATE_REGISTRY,
    "track_templates_stream": TRACK_TEMPLATES_STREAM,
    "mine_templates": MINE_TEMPLATES,
    "build_log_documents": BUILD_LOG_DOCUMENTS,
    "malformed_entries": MALFORMED_ENTRIES,
    "labelled_hits": LABELLED_HITS,
    "load_daily_indexes": LOAD_DAILY_INDEXES,
    "merge_registry": MERGE_DAILY_REGISTRY,
    "alert_incidents": ALERT_INCIDENTS,
    "crash_precursors": CRASH_PRECURSORS,
}
