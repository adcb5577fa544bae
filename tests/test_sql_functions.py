"""The SQL-function forms agree with the column functions."""

from pyspark.sql import functions as F

from trackwash.functions.sql import register_sql_functions
from trackwash.plans import cleanse as C
from trackwash.plans import configured_sql as Q
from trackwash.plans.common import Inputs


def test_configured_sql_equals_dataframe_job(spark, sf0001):
    a = Q.configured_sql_transform_job(spark, sf0001)
    b = C.cleanse_events_job(spark, sf0001)
    assert a.columns == b.columns
    ja = a.select(F.to_json(F.struct("*")).alias("j"))
    jb = b.select(F.to_json(F.struct("*")).alias("j"))
    assert ja.exceptAll(jb).count() == 0 and jb.exceptAll(ja).count() == 0


def test_sql_functions_spot_values(spark, sf0001):
    register_sql_functions(spark, Inputs(spark, sf0001).lookup().ranges)
    r = spark.sql(
        "SELECT ip_number('255.255.255.255') a, ip_number('1.2.3') b, parse_gender(0) c, parse_gender(7) d, "
        "parse_time(1572969599)['minute'] e, event_time_text(0) f, parse_ab('{\"x\":{\"val\":1}}') g, "
        "parse_path('https://h/p/q?tid=3&ver=') h, parse_region('n/a') i"
    ).first()
    assert r.a == 4294967295 and r.b is None and r.c == "女" and r.d == "ukn"
    assert r.e == 59 and r.f == "1970-01-01 08:00:00" and r.g == {"x": "1"}
    assert r.h == {"itf": "/p/q", "channel": None, "_imei": None, "ver": "", "tid": "3"}
    assert r.i == {"cip": "n/a", "country": "unknown", "province": "unknown", "city": "unknown"}
