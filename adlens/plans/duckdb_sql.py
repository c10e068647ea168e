"""DuckDB statements of what several reports return.

Each constant computes one report from the input tables registered as views
under their own names (``ad_log``, ``raw_log_lines``, ``app_dict_lines``,
``app_dict_store``).  The test suite runs them in DuckDB and compares the
results with the Spark jobs; they are independent statements of the same
semantics, not used by the jobs themselves.
"""

from __future__ import annotations

from adlens.schema import LOG_FIELD_CODES

# Conditions of the KPI rules: a NULL makes each one false.
_BID = "coalesce(iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid <> 0, false)"
_WIN = "coalesce(iseffective = 1 AND isbilling = 1 AND iswin = 1, false)"


def _kpis(win_cond: str = _WIN, money_cond: str = _WIN,
          raw_cond: str = "processnode >= 1", eff_cond: str = "processnode >= 2") -> str:
    return f"""
  count(*) FILTER (WHERE requestmode = 1 AND {raw_cond}) AS rawReq,
  count(*) FILTER (WHERE requestmode = 1 AND {eff_cond}) AS effReq,
  count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS adReq,
  count(*) FILTER (WHERE {_BID}) AS rtbReq,
  count(*) FILTER (WHERE {win_cond}) AS winReq,
  count(*) FILTER (WHERE iseffective = 1 AND requestmode = 2) AS adShow,
  count(*) FILTER (WHERE iseffective = 1 AND requestmode = 3) AS adClick,
  coalesce(sum(CASE WHEN {money_cond} THEN coalesce(winprice, 0) ELSE 0 END), 0) / 1000.0 AS adCost,
  coalesce(sum(CASE WHEN {money_cond} THEN coalesce(adpayment, 0) ELSE 0 END), 0) / 1000.0 AS adPayment"""


KPIS_INDEPENDENT = _kpis()
KPIS_EXCLUSIVE = _kpis(win_cond=f"{_WIN} AND NOT {_BID}")
KPIS_NARROW = _kpis(win_cond=f"{_WIN} AND NOT {_BID}", money_cond=f"{_WIN} AND NOT {_BID}",
                    raw_cond="processnode IN (1, 2, 3)", eff_cond="processnode IN (2, 3)")

# A requestdate of the exact shape yyyy-MM-dd HH:mm:ss naming a real time.
EVENT_TIME = (
    "CASE WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') END")

AREA_KPIS_INDEPENDENT_SQL = f"""
SELECT provincename, cityname, {KPIS_INDEPENDENT}
FROM ad_log GROUP BY provincename, cityname
"""

AREA_KPIS_EXCLUSIVE_SQL = f"""
SELECT provincename AS provinceName, cityname AS cityName, {KPIS_EXCLUSIVE}
FROM ad_log GROUP BY provincename, cityname
"""

AREA_KPIS_NARROW_SQL = f"""
SELECT provincename, cityname, {KPIS_NARROW}
FROM ad_log GROUP BY provincename, cityname
"""

AREA_KPIS_DISTINCT_ROWS_SQL = f"""
SELECT provincename, cityname, {KPIS_INDEPENDENT}
FROM (SELECT DISTINCT * FROM ad_log) GROUP BY provincename, cityname
"""

REGION_ROW_COUNTS_SQL = """
SELECT count(*) AS ct, provincename, cityname FROM ad_log GROUP BY provincename, cityname
"""

REGION_ROW_COUNTS_KEYS_FIRST_SQL = """
SELECT provincename AS provinceName, cityname AS cityName, count(*) AS ct
FROM ad_log GROUP BY provincename, cityname
"""

EVENT_KPI_VALUES_SQL = f"""
SELECT sessionid,
  CAST(coalesce(requestmode = 1 AND processnode >= 1, false) AS INT) AS rawReq,
  CAST(coalesce(requestmode = 1 AND processnode >= 2, false) AS INT) AS effReq,
  CAST(coalesce(requestmode = 1 AND processnode = 3, false) AS INT) AS adReq,
  CAST({_BID} AS INT) AS rtbReq,
  CAST({_WIN} AS INT) AS winReq,
  CAST(coalesce(iseffective = 1 AND requestmode = 2, false) AS INT) AS adShow,
  CAST(coalesce(iseffective = 1 AND requestmode = 3, false) AS INT) AS adClick,
  CASE WHEN {_WIN} THEN coalesce(winprice, 0) / 1000.0 ELSE 0 END AS adCost,
  CASE WHEN {_WIN} THEN coalesce(adpayment, 0) / 1000.0 ELSE 0 END AS adPayment
FROM ad_log
"""

KPI_GRAND_TOTALS_SQL = f"""
SELECT count(*) AS log_rows, {KPIS_INDEPENDENT} FROM ad_log
"""

WIN_RULE_DIFF_BY_REGION_SQL = f"""
SELECT provincename, cityname,
  count(*) FILTER (WHERE {_WIN}) AS win_independent,
  count(*) FILTER (WHERE {_WIN} AND NOT {_BID}) AS win_exclusive,
  count(*) FILTER (WHERE {_WIN} AND {_BID}) AS bid_and_win
FROM ad_log GROUP BY provincename, cityname
"""

HOURLY_AREA_KPIS_SQL = f"""
SELECT date_trunc('hour', {EVENT_TIME}) AS event_hour, provincename, cityname, {KPIS_INDEPENDENT}
FROM ad_log GROUP BY ALL
"""

ADSPACE_KPIS_SQL = f"""
SELECT adspacetype, adspacetypename, {KPIS_INDEPENDENT} FROM ad_log GROUP BY ALL
"""

DEVICE_OS_KPIS_SQL = f"""
SELECT client, devicetype, {KPIS_INDEPENDENT} FROM ad_log GROUP BY ALL
"""

ISP_NETWORK_KPIS_SQL = f"""
SELECT ispname, networkmannername, {KPIS_INDEPENDENT} FROM ad_log GROUP BY ALL
"""

APP_PROVINCE_KPIS_SQL = f"""
SELECT appid, provincename, {KPIS_INDEPENDENT} FROM ad_log GROUP BY ALL
"""

# --- App dictionary ----------------------------------------------------------

DICT_ENTRIES = """
SELECT line_id, batch, string_split(value, chr(9))[5] AS appid,
       string_split(value, chr(9))[2] AS appname
FROM app_dict_lines WHERE len(string_split(value, chr(9))) >= 5
"""

FILE_DICT_LATEST_SQL = f"""
SELECT appid, arg_max(appname, line_id) AS appname
FROM ({DICT_ENTRIES}) WHERE batch = 1 GROUP BY appid
"""

CLEAN_DICT_LATEST_SQL = f"""
SELECT appid, arg_max(appname, line_id) AS appname
FROM ({DICT_ENTRIES}) WHERE appid <> '' AND appname <> '' GROUP BY appid
"""

_BATCH_UPDATES = f"""
SELECT appid, appname FROM (
  SELECT appid, appname,
         row_number() OVER (PARTITION BY appid ORDER BY batch DESC, line_id DESC) AS rn
  FROM ({DICT_ENTRIES}) WHERE appid <> '' AND appname <> '') WHERE rn = 1
"""

PUBLISHED_STORE_SQL = f"""
WITH upd AS ({_BATCH_UPDATES})
SELECT s.appid, s.appname FROM app_dict_store s
WHERE NOT EXISTS (SELECT 1 FROM upd WHERE upd.appid = s.appid)
UNION ALL SELECT appid, appname FROM upd
"""

BATCH_2_CHANGES_SQL = f"""
WITH upd AS (
  SELECT appid, arg_max(appname, line_id) AS appname FROM ({DICT_ENTRIES})
  WHERE batch = 2 AND appid <> '' AND appname <> '' GROUP BY appid)
SELECT u.appid, CASE WHEN s.appid IS NULL THEN 'added' ELSE 'renamed' END AS change,
       s.appname AS old_name, u.appname AS new_name
FROM upd u LEFT JOIN app_dict_store s ON s.appid = u.appid
WHERE s.appid IS NULL OR s.appname IS DISTINCT FROM u.appname
"""

DICT_NAME_CONFLICTS_SQL = f"""
SELECT appid, count(*) AS n_lines, count(DISTINCT appname) AS n_names,
       arg_max(appname, line_id) AS last_name
FROM ({DICT_ENTRIES}) WHERE appid <> '' GROUP BY appid HAVING count(DISTINCT appname) >= 2
"""

APP_NAME_SOURCE_COUNTS_SQL = f"""
SELECT outcome, count(*) AS rows FROM (
  SELECT CASE WHEN coalesce(appname <> '', false) THEN 'own'
              WHEN EXISTS (SELECT 1 FROM ({DICT_ENTRIES}) d WHERE d.batch = 1 AND d.appid = l.appid)
              THEN 'dictionary' ELSE 'id' END AS outcome
  FROM ad_log l WHERE appid <> '' OR appname <> '') GROUP BY outcome
"""

UNKNOWN_APP_IDS_SQL = f"""
SELECT appid, count(*) AS rows FROM ad_log l
WHERE appid IS NOT NULL AND appid <> ''
  AND NOT EXISTS (SELECT 1 FROM ({DICT_ENTRIES}) d WHERE d.batch = 1 AND d.appid = l.appid)
  AND NOT EXISTS (SELECT 1 FROM app_dict_store s WHERE s.appid = l.appid)
GROUP BY appid
"""

MEDIA_KPIS_FILE_DICT_SQL = f"""
WITH d AS ({FILE_DICT_LATEST_SQL})
SELECT coalesce(nullif(l.appname, ''), d.appname, l.appid) AS appName, {KPIS_EXCLUSIVE}
FROM ad_log l LEFT JOIN d ON l.appid = d.appid
WHERE l.appid <> '' OR l.appname <> ''
GROUP BY 1
"""

MEDIA_KPIS_STORED_DICT_SQL = f"""
SELECT coalesce(nullif(l.appname, ''), s.appname) AS appName, {KPIS_INDEPENDENT}
FROM ad_log l LEFT JOIN app_dict_store s ON l.appid = s.appid
WHERE l.appid <> '' OR l.appname <> ''
GROUP BY 1
"""

MEDIA_KPIS_BY_PROVINCE_SQL = f"""
SELECT l.provincename, coalesce(nullif(l.appname, ''), s.appname) AS appName, {KPIS_INDEPENDENT}
FROM ad_log l LEFT JOIN app_dict_store s ON l.appid = s.appid
WHERE l.appid <> '' OR l.appname <> ''
GROUP BY 1, 2
"""

DAILY_MEDIA_KPIS_SQL = f"""
SELECT CAST({EVENT_TIME} AS DATE) AS event_date,
       coalesce(nullif(l.appname, ''), s.appname) AS appName, {KPIS_INDEPENDENT}
FROM ad_log l LEFT JOIN app_dict_store s ON l.appid = s.appid
WHERE l.appid <> '' OR l.appname <> ''
GROUP BY 1, 2
"""

APP_NAME_OR_ID_SQL = f"""
WITH d AS ({FILE_DICT_LATEST_SQL})
SELECT l.sessionid, l.appid, l.appname,
       coalesce(nullif(l.appname, ''), d.appname, l.appid) AS app_name
FROM ad_log l LEFT JOIN d ON l.appid = d.appid
"""

APP_NAME_OR_NULL_SQL = """
SELECT l.sessionid, l.appid, l.appname, coalesce(nullif(l.appname, ''), s.appname) AS app_name
FROM ad_log l LEFT JOIN app_dict_store s ON l.appid = s.appid
"""

LOG_PREVIEW = ("sessionid, adorderid, requestmode, requestdate, appid, appname, provincename, "
               "cityname, winprice, bidfloor, title, mediatype")

IDENTIFIED_APP_ROWS_SQL = f"""
SELECT {LOG_PREVIEW} FROM ad_log WHERE appid <> '' OR appname <> ''
"""

# --- Ingest ------------------------------------------------------------------


_INT_OK = "(regexp_full_match({f}, '[+-]?[0-9]+') AND TRY_CAST({f} AS INTEGER) IS NOT NULL)"
_DOUBLE_OK = (
    "regexp_full_match({f}, '[\\x00-\\x20]*[+-]?(NaN|Infinity|(([0-9]+\\.?[0-9]*|\\.[0-9]+)"
    "([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\\.?|[0-9a-fA-F]*\\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)"
    "[fFdD]?)[\\x00-\\x20]*')")


def _typed(pos: int, code: str) -> str:
    f = f"f[{pos + 1}]"
    if code == "s":
        return f
    if code == "i":
        return f"CASE WHEN {_INT_OK.format(f=f)} THEN CAST({f} AS INTEGER) ELSE 0 END"
    stripped = f"regexp_replace(trim({f}, chr(0) || chr(9) || chr(10) || chr(13) || ' '), '[fFdD]$', '')"
    return f"CASE WHEN {_DOUBLE_OK.format(f=f)} THEN TRY_CAST({stripped} AS DOUBLE) ELSE 0 END"


def _bad(pos: int, code: str) -> str:
    f = f"f[{pos + 1}]"
    ok = _INT_OK if code == "i" else _DOUBLE_OK
    return f"CASE WHEN {ok.format(f=f)} THEN 0 ELSE 1 END"


_POS = {name: i for i, (name, _) in enumerate(LOG_FIELD_CODES)}
_CODE = dict(LOG_FIELD_CODES)
_PREVIEW = [c.strip() for c in LOG_PREVIEW.split(",")]
_BAD_SUM = " + ".join(_bad(i, c) for i, (_, c) in enumerate(LOG_FIELD_CODES) if c != "s")
_SPLIT_LINES = "SELECT *, string_split(value, ',') AS f FROM raw_log_lines"

LENIENT_INGEST_PREVIEW_SQL = (
    "SELECT " + ", ".join(f"{_typed(_POS[c], _CODE[c])} AS {c}" for c in _PREVIEW)
    + f" FROM ({_SPLIT_LINES}) WHERE len(f) >= 85")

LENIENT_INGEST_WITH_LINEAGE_SQL = (
    "SELECT file_name, line_no, "
    + ", ".join(f"{_typed(_POS[c], _CODE[c])} AS {c}" for c in _PREVIEW)
    + f" FROM ({_SPLIT_LINES}) WHERE len(f) >= 85")

QUARANTINED_LINES_SQL = f"""
SELECT file_name, line_no, CASE WHEN len(f) < 85 THEN 'short' ELSE 'bad_number' END AS reason,
       CAST(CASE WHEN len(f) < 85 THEN 0 ELSE {_BAD_SUM} END AS INTEGER) AS bad_fields
FROM ({_SPLIT_LINES})
WHERE len(f) < 85 OR ({_BAD_SUM}) > 0
"""

RAW_LINE_WIDTHS_SQL = """
SELECT file_name, line_no, CAST(len(string_split(value, ',')) AS INTEGER) AS n_fields,
       len(string_split(value, ',')) >= 85 AS kept
FROM raw_log_lines
"""

RAW_FILE_AUDIT_SQL = f"""
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE k) AS kept,
       count(*) FILTER (WHERE NOT k) AS dropped,
       count(*) FILTER (WHERE k AND bad > 0) AS bad_number,
       count(*) FILTER (WHERE k) - count(DISTINCT CASE WHEN k THEN value END) AS repeated
FROM (SELECT file_name, value, len(f) >= 85 AS k,
             CASE WHEN len(f) >= 85 THEN {_BAD_SUM} ELSE 0 END AS bad
      FROM ({_SPLIT_LINES}))
GROUP BY file_name
"""

_FIELD_TIME = (
    "CASE WHEN regexp_full_match(f[12], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(f[12], '%Y-%m-%d %H:%M:%S') END")
_FILE_HOUR = ("strptime(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/[^/]*$', 1) "
              "|| ' ' || regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/[^/]*$', 2), "
              "'%Y-%m-%d %H')")

LATE_LINES_PER_FILE_SQL = f"""
SELECT file_name, count(*) AS kept_lines, count(*) FILTER (WHERE t IS NULL) AS undated,
       count(*) FILTER (WHERE t < fh) AS late_lines,
       CAST(max(CASE WHEN t < fh THEN date_diff('hour', date_trunc('hour', t), fh) END) AS INTEGER)
         AS max_late_hours
FROM (SELECT file_name, {_FIELD_TIME} AS t, {_FILE_HOUR} AS fh FROM ({_SPLIT_LINES}) WHERE len(f) >= 85)
GROUP BY file_name
"""

LOG_PREVIEW_SQL = f"SELECT {LOG_PREVIEW} FROM ad_log"

DISTINCT_LOG_PREVIEW_SQL = f"SELECT {LOG_PREVIEW} FROM (SELECT DISTINCT * FROM ad_log)"

LOG_PREVIEW_WITH_EVENT_DATE_SQL = f"""
SELECT {LOG_PREVIEW}, CAST({EVENT_TIME} AS DATE) AS event_date FROM ad_log
"""

# --- Devices, prices, rankings, audits ----------------------------------------

DISTINCT_DEVICES_PER_APP_SQL = """
SELECT appid, count(DISTINCT nullif(uuid, '')) AS devices, count(*) AS rows FROM ad_log GROUP BY appid
"""

DISTINCT_DEVICES_PER_REGION_SQL = """
SELECT provincename, cityname, count(DISTINCT nullif(uuid, '')) AS devices
FROM ad_log GROUP BY provincename, cityname
"""

_WIN_PRICES = f"SELECT provincename, winprice FROM ad_log WHERE {_WIN} AND winprice IS NOT NULL AND NOT isnan(winprice)"

EXACT_WINPRICE_QUANTILES_SQL = f"""
WITH p AS (SELECT provincename, winprice,
                  row_number() OVER (PARTITION BY provincename ORDER BY winprice) AS r,
                  count(*) OVER (PARTITION BY provincename) AS n FROM ({_WIN_PRICES}))
SELECT provincename, any_value(n) AS n,
       max(winprice) FILTER (WHERE r = (n + 1) // 2) AS p50,
       max(winprice) FILTER (WHERE r = (9 * n + 9) // 10) AS p90,
       max(winprice) FILTER (WHERE r = (99 * n + 99) // 100) AS p99
FROM p GROUP BY provincename
"""

ADVERTISER_ORDER_SPEND_SQL = f"""
SELECT advertisersid, adorderid,
  count(*) FILTER (WHERE {_BID}) AS rtbReq,
  count(*) FILTER (WHERE {_WIN}) AS winReq,
  coalesce(sum(CASE WHEN {_WIN} THEN coalesce(winprice, 0) ELSE 0 END), 0) / 1000.0 AS adCost,
  coalesce(sum(CASE WHEN {_WIN} THEN coalesce(adpayment, 0) ELSE 0 END), 0) / 1000.0 AS adPayment
FROM ad_log GROUP BY advertisersid, adorderid
"""

APP_RATES_SQL = f"""
SELECT appid, rtbReq, winReq, adShow, adClick,
       winReq / nullif(rtbReq, 0) AS win_rate, adClick / nullif(adShow, 0) AS ctr
FROM (SELECT appid,
        count(*) FILTER (WHERE {_BID}) AS rtbReq,
        count(*) FILTER (WHERE {_WIN}) AS winReq,
        count(*) FILTER (WHERE iseffective = 1 AND requestmode = 2) AS adShow,
        count(*) FILTER (WHERE iseffective = 1 AND requestmode = 3) AS adClick
      FROM ad_log GROUP BY appid)
"""

TOP_20_APPS_BY_PAYMENT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY adPayment DESC, appid ASC) AS INTEGER) AS rank,
       appid, adPayment, winReq
FROM (SELECT appid,
        coalesce(sum(CASE WHEN {_WIN} THEN coalesce(adpayment, 0) ELSE 0 END), 0) / 1000.0 AS adPayment,
        count(*) FILTER (WHERE {_WIN}) AS winReq
      FROM ad_log WHERE appid IS NOT NULL AND appid <> '' GROUP BY appid)
ORDER BY adPayment DESC, appid ASC LIMIT 20
"""

TOP_3_CITIES_PER_PROVINCE_SQL = """
SELECT provincename, CAST(rank AS INTEGER) AS rank, cityname, rawReq FROM (
  SELECT provincename, cityname, rawReq,
         row_number() OVER (PARTITION BY provincename ORDER BY rawReq DESC, cityname ASC NULLS LAST) AS rank
  FROM (SELECT provincename, cityname,
               count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS rawReq
        FROM ad_log GROUP BY provincename, cityname))
WHERE rank <= 3
"""

DUPLICATE_SESSIONS_SQL = """
WITH r AS (SELECT sessionid, count(*) AS rows FROM ad_log GROUP BY sessionid HAVING count(*) >= 2),
     d AS (SELECT sessionid, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM ad_log) GROUP BY sessionid)
SELECT r.sessionid, r.rows, d.distinct_rows, d.distinct_rows > 1 AS conflicting
FROM r JOIN d ON r.sessionid = d.sessionid
"""

_PROFILE_PARTS = []
for _i, (_name, _code) in enumerate(LOG_FIELD_CODES):
    _empty = f"\"{_name}\" = ''" if _code == "s" else f"\"{_name}\" = 0"
    _PROFILE_PARTS.append(
        f"SELECT '{_name}' AS column_name, {_i} AS position, "
        f"count(*) FILTER (WHERE \"{_name}\" IS NULL) AS null_count, "
        f"count(*) FILTER (WHERE {_empty}) AS empty_count, "
        f"count(DISTINCT \"{_name}\") AS distinct_count FROM ad_log")

LOG_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_PROFILE_PARTS)

# --- Ingest followed by reports ----------------------------------------------

_KPI_INPUTS = ["provincename", "cityname", "appid", "appname", "requestmode", "processnode",
               "iseffective", "isbilling", "isbid", "iswin", "adorderid", "winprice", "adpayment"]
_TYPED_LINES = ("SELECT " + ", ".join(f"{_typed(_POS[c], _CODE[c])} AS {c}" for c in _KPI_INPUTS)
                + f" FROM ({_SPLIT_LINES}) WHERE len(f) >= 85")

INGESTED_AREA_KPIS_SQL = f"""
SELECT provincename, cityname, {KPIS_INDEPENDENT} FROM ({_TYPED_LINES}) GROUP BY provincename, cityname
"""

INGESTED_REGION_COUNTS_SQL = f"""
SELECT count(*) AS ct, provincename, cityname FROM ({_TYPED_LINES}) GROUP BY provincename, cityname
"""

INGESTED_MEDIA_KPIS_PUBLISHED_STORE_SQL = f"""
WITH s AS ({PUBLISHED_STORE_SQL})
SELECT coalesce(nullif(l.appname, ''), s.appname) AS appName, {KPIS_INDEPENDENT}
FROM ({_TYPED_LINES}) l LEFT JOIN s ON l.appid = s.appid
WHERE l.appid <> '' OR l.appname <> ''
GROUP BY 1
"""

INGESTED_MEDIA_KPIS_GIVEN_STORE_SQL = f"""
SELECT coalesce(nullif(l.appname, ''), s.appname) AS appName, {KPIS_INDEPENDENT}
FROM ({_TYPED_LINES}) l LEFT JOIN app_dict_store s ON l.appid = s.appid
WHERE l.appid <> '' OR l.appname <> ''
GROUP BY 1
"""

DISTINCT_LINES_INGEST_PREVIEW_SQL = (
    "SELECT " + ", ".join(f"{_typed(_POS[c], _CODE[c])} AS {c}" for c in _PREVIEW)
    + " FROM (SELECT string_split(value, ',') AS f FROM (SELECT DISTINCT value FROM raw_log_lines))"
    + " WHERE len(f) >= 85")

LATE_LINE_FLAGS_SQL = f"""
SELECT file_name, line_no, f[1] AS sessionid, f[12] AS requestdate,
       date_diff('second', {_FIELD_TIME}, {_FILE_HOUR}) > 3600 AS is_late
FROM ({_SPLIT_LINES}) WHERE len(f) >= 85
"""

DAILY_AREA_KPIS_SQL = f"""
SELECT CAST({EVENT_TIME} AS DATE) AS event_date, provincename, cityname, {KPIS_INDEPENDENT}
FROM ad_log GROUP BY ALL
"""

# --- Added reports -----------------------------------------------------------

AREA_KPIS_WITH_SUBTOTALS_SQL = f"""
SELECT CASE GROUPING(provincename, cityname) WHEN 0 THEN 'city' WHEN 1 THEN 'province'
            ELSE 'total' END AS level,
       provincename, cityname, {KPIS_INDEPENDENT}
FROM ad_log GROUP BY ROLLUP (provincename, cityname)
"""

STORE_NAME_HISTORY_SQL = f"""
WITH per_batch AS (
  SELECT appid, batch, arg_max(appname, line_id) AS appname FROM ({DICT_ENTRIES})
  WHERE appid <> '' AND appname <> '' GROUP BY appid, batch),
states AS (SELECT appid, 0 AS batch, appname FROM app_dict_store
           UNION ALL SELECT appid, batch, appname FROM per_batch),
marked AS (SELECT *, lag(appname) OVER (PARTITION BY appid ORDER BY batch) AS prev,
                  row_number() OVER (PARTITION BY appid ORDER BY batch) AS rn FROM states),
changes AS (SELECT * FROM marked WHERE rn = 1 OR appname IS DISTINCT FROM prev)
SELECT appid, appname, batch AS from_batch,
       lead(batch) OVER (PARTITION BY appid ORDER BY batch) - 1 AS to_batch
FROM changes
"""

# --- Identity graph -----------------------------------------------------------

_ID_KINDS = ["imei", "androidid", "mac", "idfa", "openudid"]


def _valid_id(kind: str) -> str:
    cond = f"{kind} IS NOT NULL AND {kind} <> '' AND NOT regexp_full_match({kind}, '[0:\\-]+')"
    if kind == "mac":
        cond += " AND mac <> '02:00:00:00:00:00'"
    return cond


_ROW_NODES = " UNION ALL ".join(
    f"SELECT rid, appid, '{k}:' || {k} AS node FROM ids WHERE {_valid_id(k)}" for k in _ID_KINDS)

_IDENTITY_CLOSURE = f"""
ids AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM ad_log),
row_nodes AS ({_ROW_NODES}),
edges AS (SELECT DISTINCT a.node AS src, b.node AS dst
          FROM row_nodes a JOIN row_nodes b ON a.rid = b.rid),
reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src),
comp AS (SELECT src AS node, min(dst) AS component FROM reach GROUP BY src)
"""

IDENTITY_COMPONENTS_SQL = f"""
WITH RECURSIVE {_IDENTITY_CLOSURE},
sizes AS (SELECT component, count(*) AS component_size FROM comp GROUP BY component)
SELECT split_part(c.node, ':', 1) AS id_kind, substr(c.node, strpos(c.node, ':') + 1) AS id_value,
       c.component, s.component_size
FROM comp c JOIN sizes s ON c.component = s.component
"""

STITCHED_DEVICES_PER_APP_SQL = f"""
WITH RECURSIVE {_IDENTITY_CLOSURE},
anchors AS (SELECT rid, any_value(appid) AS appid, min(node) AS node FROM row_nodes GROUP BY rid)
SELECT a.appid, count(DISTINCT c.component) AS devices, count(*) AS rows
FROM anchors a JOIN comp c ON a.node = c.node
GROUP BY a.appid
"""

# --- Nightly run ---------------------------------------------------------------

_NIGHTLY_LOG = (f"SELECT provincename, cityname, appid, appname FROM ad_log UNION ALL "
                f"SELECT provincename, cityname, appid, appname FROM ({LENIENT_INGEST_PREVIEW_SQL})")

NIGHTLY_OUTPUT_ROWS_SQL = f"""
WITH store AS ({PUBLISHED_STORE_SQL}), log AS ({_NIGHTLY_LOG}),
regions AS (SELECT DISTINCT provincename, cityname FROM log),
names AS (SELECT coalesce(nullif(l.appname, ''), s.appname) AS app_name
          FROM log l LEFT JOIN store s ON l.appid = s.appid
          WHERE l.appid <> '' OR l.appname <> '' GROUP BY 1)
SELECT 'log_day' AS output, (SELECT count(*) FROM ({LENIENT_INGEST_PREVIEW_SQL})) AS rows
UNION ALL SELECT 'app_dict_store', (SELECT count(*) FROM store)
UNION ALL SELECT 'region_counts', (SELECT count(*) FROM regions)
UNION ALL SELECT 'area_kpis', (SELECT count(*) FROM regions)
UNION ALL SELECT 'media_kpis', (SELECT count(*) FROM names)
"""

# --- Schema check ---------------------------------------------------------------

_TYPE_WORDS = {"s": "string", "i": "int", "d": "double"}
_EXPECTED_COLUMNS = ", ".join(
    f"({i}, '{name}', '{_TYPE_WORDS[code]}')"
    for i, (name, code) in enumerate(LOG_FIELD_CODES))

LOG_SCHEMA_CHECK_SQL = f"""
WITH expected(position, column_name, expected_type) AS (VALUES {_EXPECTED_COLUMNS}),
found AS (
  SELECT lower(column_name) AS name, ordinal_position - 1 AS pos,
         CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                        WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END AS found_type
  FROM information_schema.columns WHERE table_name = 'ad_log')
SELECT CAST(e.position AS INTEGER) AS position, e.column_name, e.expected_type, f.found_type,
       coalesce(f.found_type = e.expected_type AND f.pos = e.position, false) AS ok
FROM expected e LEFT JOIN found f ON f.name = lower(e.column_name)
"""

CHANNEL_KPIS_SQL = f"""
SELECT channelid, adplatformproviderid, {KPIS_INDEPENDENT} FROM ad_log GROUP BY ALL
"""

# --- Devices and campaigns ----------------------------------------------------------

_TAG_COLUMNS = ("appid", "provincename", "cityname", "adspacetypename", "networkmannername", "channelid")
_ROW_TAGS = " UNION ALL ".join(
    [f"SELECT rid, '{c}' AS tag_kind, {c} AS tag FROM ids" for c in _TAG_COLUMNS]
    + ["SELECT DISTINCT rid, 'keywords', unnest(string_split(keywords, '|')) FROM ids"])

DEVICE_TAG_WEIGHTS_SQL = f"""
WITH RECURSIVE {_IDENTITY_CLOSURE},
anchors AS (SELECT rid, min(node) AS node FROM row_nodes GROUP BY rid),
tags AS ({_ROW_TAGS})
SELECT c.component, t.tag_kind, t.tag, count(*) AS weight
FROM tags t JOIN anchors a ON a.rid = t.rid JOIN comp c ON c.node = a.node
WHERE t.tag <> '' GROUP BY ALL
"""

REACH_FREQUENCY_SQL = """
WITH per_device AS (
  SELECT adorderid, uuid, count(*) AS frequency FROM ad_log
  WHERE requestmode = 2 AND iseffective = 1 AND adorderid <> 0 AND uuid <> '' GROUP BY ALL)
SELECT a.adorderid, a.frequency, count(*) AS devices,
       (SELECT count(*) FROM per_device b WHERE b.adorderid = a.adorderid AND b.frequency >= a.frequency)
         AS devices_at_least,
       sum(a.frequency) AS impressions
FROM per_device a GROUP BY a.adorderid, a.frequency
"""

HASHED_IDS_SQL = "WITH " + ", ".join(
    f"{k}_{h} AS (SELECT '{k}' AS id_kind, '{h}' AS hash_kind, {k}{h} AS hash_value, "
    f"(SELECT min(r.{k}) FROM ad_log r WHERE r.{k} <> '' AND {h}(r.{k}) = lower(l.{k}{h})) AS raw_value, "
    f"count(*) AS rows FROM ad_log l WHERE {k}{h} <> '' GROUP BY ALL)"
    for k in _ID_KINDS for h in ("md5", "sha1")) + " " + " UNION ALL ".join(
    f"SELECT * FROM {k}_{h}" for k in _ID_KINDS for h in ("md5", "sha1"))

def _credited_clicks(in_reach: str) -> str:
    return f"""
WITH events AS (
  SELECT row_number() OVER () AS rid, sessionid, uuid, adorderid, requestmode, {EVENT_TIME} AS t
  FROM ad_log WHERE iseffective = 1 AND requestmode IN (2, 3)),
credited AS (
  SELECT c.rid, i.sessionid, i.t, row_number() OVER (PARTITION BY c.rid ORDER BY i.t DESC, i.sessionid) AS n
  FROM events c JOIN events i ON c.uuid = i.uuid AND c.adorderid = i.adorderid AND {in_reach}
  WHERE c.requestmode = 3 AND i.requestmode = 2 AND c.uuid <> '' AND c.adorderid <> 0)
SELECT c.sessionid, c.adorderid, c.t AS click_time, i.sessionid AS impression_sessionid, i.t AS impression_time
FROM events c LEFT JOIN credited i ON i.rid = c.rid AND i.n = 1 WHERE c.requestmode = 3
"""


CLICK_ATTRIBUTION_SQL = _credited_clicks("i.t <= c.t")
CLICK_ATTRIBUTION_WITHIN_A_DAY_SQL = _credited_clicks("i.t BETWEEN c.t - INTERVAL 24 HOURS AND c.t")

CAPPED_IMPRESSIONS_SQL = f"""
WITH seen AS (
  SELECT file_name, line_no, {_typed(_POS["uuid"], "s")} AS uuid, {_typed(_POS["adorderid"], "i")} AS adorderid,
         {_FIELD_TIME} AS t
  FROM ({_SPLIT_LINES})
  WHERE len(f) >= 85 AND {_typed(_POS["requestmode"], "i")} = 2 AND {_typed(_POS["iseffective"], "i")} = 1)
SELECT file_name, line_no, uuid, adorderid, CAST(t AS DATE) AS event_date,
       row_number() OVER (PARTITION BY uuid, adorderid, CAST(t AS DATE) ORDER BY file_name, line_no) AS shown, shown > 3 AS over_cap
FROM seen WHERE adorderid <> 0 AND uuid <> '' AND abs(date_diff('second', {_FILE_HOUR}, t)) <= 48 * 3600
"""

# --- Journeys, audiences and places -----------------------------------------

_SECOND = f"epoch({EVENT_TIME})"

DEVICE_SESSIONS_SQL = f"""
WITH e AS (SELECT uuid, iseffective, requestmode, {EVENT_TIME} AS t FROM ad_log WHERE uuid <> ''),
s AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY uuid ORDER BY t) > INTERVAL 30 MINUTE, true) AS starts FROM e WHERE t IS NOT NULL),
n AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY uuid ORDER BY t) AS session FROM s)
SELECT uuid, min(t) AS session_start, max(t) AS session_end, count(*) AS rows,
       count(*) FILTER (WHERE iseffective = 1 AND requestmode = 2) AS adShow, count(*) FILTER (WHERE iseffective = 1 AND requestmode = 3) AS adClick
FROM n GROUP BY uuid, session
"""

CONVERSION_FUNNEL_SQL = f"""
WITH e AS (SELECT row_number() OVER () AS rid, uuid, appid, requestmode, processnode, iseffective, {_SECOND} AS s FROM ad_log
           WHERE uuid <> '' AND appid <> '' AND {EVENT_TIME} IS NOT NULL),
r AS (SELECT * FROM e WHERE requestmode = 1 AND processnode >= 1),
i AS (SELECT r.rid, r.s AS asked, i.uuid, i.appid, i.s FROM r JOIN e i USING (uuid, appid)
      WHERE i.requestmode = 2 AND i.iseffective = 1 AND i.s BETWEEN r.s AND r.s + 86400),
c AS (SELECT DISTINCT i.rid FROM i JOIN e c USING (uuid, appid)
      WHERE c.requestmode = 3 AND c.iseffective = 1 AND c.s BETWEEN i.s AND i.asked + 86400)
SELECT appid, count(*) AS requests, count(*) FILTER (WHERE rid IN (SELECT rid FROM i)) AS with_impression,
       count(*) FILTER (WHERE rid IN (SELECT rid FROM c)) AS with_click
FROM r GROUP BY appid
"""

EXACT_AUDIENCE_OVERLAP_SQL = """
WITH s AS (SELECT DISTINCT advertisersid, adorderid, uuid FROM ad_log
           WHERE requestmode = 2 AND iseffective = 1 AND adorderid <> 0 AND uuid <> '' AND advertisersid IS NOT NULL),
n AS (SELECT advertisersid, adorderid, count(*) AS n FROM s GROUP BY ALL),
b AS (SELECT x.advertisersid, x.adorderid AS a, y.adorderid AS b, count(*) AS n
      FROM s x JOIN s y ON x.advertisersid = y.advertisersid AND x.uuid = y.uuid AND x.adorderid < y.adorderid GROUP BY ALL)
SELECT x.advertisersid, x.adorderid AS order_a, y.adorderid AS order_b, x.n + y.n - coalesce(b.n, 0) AS in_either,
       coalesce(b.n, 0) AS in_both, x.n - coalesce(b.n, 0) AS only_a, y.n - coalesce(b.n, 0) AS only_b
FROM n x JOIN n y ON x.advertisersid = y.advertisersid AND x.adorderid < y.adorderid
LEFT JOIN b ON b.advertisersid = x.advertisersid AND b.a = x.adorderid AND b.b = y.adorderid
"""

SIMILAR_DEVICES_SQL = """
WITH u AS (SELECT DISTINCT uuid, appid FROM ad_log WHERE uuid <> '' AND appid <> ''),
n AS (SELECT uuid, count(*) AS n FROM u GROUP BY uuid HAVING count(*) >= 3),
p AS (SELECT x.uuid AS device_a, y.uuid AS device_b, count(*) AS shared
      FROM u x JOIN u y ON x.appid = y.appid AND x.uuid < y.uuid GROUP BY ALL)
SELECT device_a, device_b, shared AS shared_apps, shared / (x.n + y.n - shared) AS similarity
FROM p JOIN n x ON x.uuid = device_a JOIN n y ON y.uuid = device_b WHERE 2 * shared >= x.n + y.n - shared
"""

DEVICES_ON_ONE_NETWORK_SQL = f"""
WITH e AS (SELECT DISTINCT ip, uuid, {EVENT_TIME} AS t FROM ad_log WHERE uuid <> '' AND ip <> '')
SELECT x.uuid AS device_a, y.uuid AS device_b, count(DISTINCT x.ip) AS ips, min(least(x.t, y.t)) AS first_met, max(greatest(x.t, y.t)) AS last_met
FROM e x JOIN e y ON x.ip = y.ip AND x.uuid < y.uuid AND x.t BETWEEN y.t - INTERVAL 1 HOUR AND y.t + INTERVAL 1 HOUR
GROUP BY x.uuid, y.uuid
"""


def _km(a: str, b: str) -> str:
    return (f"2 * 6371 * asin(sqrt(least(1, pow(sin(radians({b}.lat - {a}.lat) / 2), 2) "
            f"+ cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2))))")


_DECIMAL = "regexp_full_match({0}, '-?[0-9]+(\\.[0-9]+)?') AND abs(TRY_CAST({0} AS DOUBLE)) <= {1}"

MISPLACED_ROWS_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS rid, sessionid, trim(cityname, ' ') AS city, TRY_CAST("long" AS DOUBLE) AS lon, TRY_CAST(lat AS DOUBLE) AS lat
           FROM ad_log WHERE {_DECIMAL.format('"long"', 180)} AND {_DECIMAL.format("lat", 90)} AND trim(cityname, ' ') <> ''),
c AS (SELECT city, quantile_disc(lon, 0.5) AS lon, quantile_disc(lat, 0.5) AS lat FROM p GROUP BY city),
d AS (SELECT p.rid, p.sessionid, p.city, c.city AS other, {_km("p", "c")} AS km FROM p, c),
r AS (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY km, other <> city, other) AS n FROM d)
SELECT r.sessionid, r.city, d.km AS city_km, r.other AS nearest_city, r.km AS nearest_km, r.other <> r.city AS misplaced
FROM r JOIN d ON d.rid = r.rid AND d.other = d.city WHERE r.n = 1
"""

BID_LANDSCAPE_SQL = f"""
WITH b AS (SELECT adspacetype, coalesce(iswin = 1, false) AS won, CASE WHEN iswin = 1 THEN winprice ELSE bidprice END AS price
           FROM ad_log WHERE {_BID}),
l AS (SELECT adspacetype, price, count(*) FILTER (WHERE won) AS wins, count(*) AS n FROM b WHERE isfinite(price) GROUP BY ALL),
r AS (SELECT *, CAST(sum(n) OVER (PARTITION BY adspacetype ORDER BY price DESC) AS BIGINT) AS at_risk FROM l)
SELECT adspacetype, price, wins, at_risk, 1 - product(1 - wins / at_risk) OVER (PARTITION BY adspacetype ORDER BY price) AS win_share
FROM r WHERE wins > 0
"""

_CORRECTED_COLUMNS = ["provincename", "cityname", "uuid", "iseffective", "isbilling", "iswin", "winprice", "adpayment"]
CORRECTED_AREA_REPORT_SQL = f"""
WITH bad AS (SELECT sessionid FROM (SELECT DISTINCT * FROM ad_log) GROUP BY sessionid HAVING count(*) > 1),
x AS (SELECT {", ".join(_CORRECTED_COLUMNS)} FROM ad_log WHERE sessionid NOT IN (SELECT sessionid FROM bad)
      UNION ALL SELECT {", ".join(_typed(_POS[c], _CODE[c]) for c in _CORRECTED_COLUMNS)} FROM ({_SPLIT_LINES}) WHERE len(f) >= 85)
SELECT provincename, cityname, count(*) AS rows, count(DISTINCT nullif(uuid, '')) AS devices, count(*) FILTER (WHERE {_WIN}) AS winReq,
       coalesce(sum(winprice) FILTER (WHERE {_WIN}), 0) / 1000 AS adCost, coalesce(sum(adpayment) FILTER (WHERE {_WIN}), 0) / 1000 AS adPayment
FROM x GROUP BY provincename, cityname
"""
