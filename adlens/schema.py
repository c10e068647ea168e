"""The typed ad log schema and the names shared by every report."""

from __future__ import annotations

from pyspark.sql import types as T

# The 85 columns of the typed ad event log, in file order, with their types
# (s = string, i = int, d = double).  Spellings such as ``adppprice``,
# ``uuidunknow`` and ``lomarkrate`` are part of the format and must not change.
_LOG_FIELDS = """
sessionid s, advertisersid i, adorderid i, adcreativeid i, adplatformproviderid i,
sdkversion s, adplatformkey s, putinmodeltype i, requestmode i, adprice d, adppprice d,
requestdate s, ip s, appid s, appname s, uuid s, device s, client i, osversion s,
density s, pw i, ph i, long s, lat s, provincename s, cityname s, ispid i, ispname s,
networkmannerid i, networkmannername s, iseffective i, isbilling i, adspacetype i,
adspacetypename s, devicetype i, processnode i, apptype i, district s, paymode i, isbid i,
bidprice d, winprice d, iswin i, cur s, rate d, cnywinprice d, imei s, mac s, idfa s,
openudid s, androidid s, rtbprovince s, rtbcity s, rtbdistrict s, rtbstreet s, storeurl s,
realip s, isqualityapp i, bidfloor d, aw i, ah i, imeimd5 s, macmd5 s, idfamd5 s,
openudidmd5 s, androididmd5 s, imeisha1 s, macsha1 s, idfasha1 s, openudidsha1 s,
androididsha1 s, uuidunknow s, userid s, iptype i, initbidprice d, adpayment d,
agentrate d, lomarkrate d, adxrate d, title s, keywords s, tagid s, callbackdate s,
channelid s, mediatype i
"""

_TYPE_CODES = {"s": T.StringType(), "i": T.IntegerType(), "d": T.DoubleType()}
TYPE_NAMES = {"s": "string", "i": "int", "d": "double"}


def _parse_fields(text: str) -> list[tuple[str, str]]:
    out = []
    for item in text.replace("\n", " ").split(","):
        item = item.strip()
        if item:
            name, code = item.split()
            out.append((name, code))
    return out


LOG_FIELD_CODES: list[tuple[str, str]] = _parse_fields(_LOG_FIELDS)
LOG_COLUMNS: list[str] = [name for name, _ in LOG_FIELD_CODES]
LOG_WIDTH = len(LOG_COLUMNS)
LOG_SCHEMA = T.StructType(
    [T.StructField(name, _TYPE_CODES[code], True) for name, code in LOG_FIELD_CODES]
)
INT_COLUMNS = [n for n, c in LOG_FIELD_CODES if c == "i"]
DOUBLE_COLUMNS = [n for n, c in LOG_FIELD_CODES if c == "d"]
STRING_COLUMNS = [n for n, c in LOG_FIELD_CODES if c == "s"]

# The nine KPI columns of every KPI report, in report order: seven counts
# (bigint) then two amounts (double).
COUNT_KPIS = ["rawReq", "effReq", "adReq", "rtbReq", "winReq", "adShow", "adClick"]
AMOUNT_KPIS = ["adCost", "adPayment"]
KPI_COLUMNS = COUNT_KPIS + AMOUNT_KPIS

# Columns shown by jobs that return typed log rows (the full rows are written).
LOG_PREVIEW_COLUMNS = [
    "sessionid", "adorderid", "requestmode", "requestdate", "appid", "appname",
    "provincename", "cityname", "winprice", "bidfloor", "title", "mediatype",
]

# Report table names used by the JDBC sink.
REGION_REPORT_TABLE = "rpt_provinceCity_analysis"
AREA_REPORT_TABLE = "rpt_area_analysis"
MEDIA_REPORT_TABLE = "rpt_media_analysis"

# Columns of the raw line table: one row per line of a raw log file.
RAW_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("value", T.StringType(), False),
])

# Columns of the dictionary line table.
DICT_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("batch", T.IntegerType(), False),
    T.StructField("value", T.StringType(), False),
])

STORE_SCHEMA = T.StructType([
    T.StructField("appid", T.StringType(), False),
    T.StructField("appname", T.StringType(), True),
])
