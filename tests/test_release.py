"""The research extract against its SQL statement; patient codes against Python's own HMAC."""

import hashlib
import hmac

import pytest
from table_checks import assert_same, data_dir

from carepath.plans.release import RELEASED_ROWS_SQL, keyed_code, release_research_extract
from carepath.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extract_matches_sql(spark, folder):
    # A secret made up for the test.
    extract = release_research_extract(spark, data_dir(folder), "rosemary")
    assert_same(extract.drop("patient_code"), RELEASED_ROWS_SQL, data_dir(folder))
    keys = [r[0] for r in read_table(spark, data_dir(folder), "encounters").select("patient_key").distinct().collect()]
    codes = {hmac.new(b"rosemary", key.encode(), hashlib.sha256).hexdigest() for key in keys}
    assert {r[0] for r in extract.select("patient_code").distinct().collect()} <= codes
    assert spark.table("research_extract").count() == extract.count()


def test_codes_need_the_secret(spark):
    people = spark.createDataFrame([("p1",), ("P1",), ("",), ("é" * 100,)], "patient_key string")
    coded = [keyed_code(people, "patient_key", secret, "code") for secret in ("one", "two", "one")]
    one, two, again = ({r.patient_key: r.code for r in rows.collect()} for rows in coded)
    assert one == again and len({*one.values(), *two.values()}) == 8
    plan = coded[0]._jdf.queryExecution().toString().lower()
    assert "sha2" in plan and bytes(b ^ 0x36 for b in b"one").hex() not in plan
    long = {r.patient_key: r.code for r in keyed_code(people, "patient_key", "x" * 65, "code").collect()}
    assert long == {key: hmac.new(b"x" * 65, key.encode(), hashlib.sha256).hexdigest() for key in one}
    with pytest.raises(ValueError):
        keyed_code(people, "patient_key", "", "code")
