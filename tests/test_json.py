import json

from pyspark.sql import functions as F

from tributary.functions.json import json_object, json_type, member_texts, one_json_value, string_member


def texts_of(spark, *texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    exact = rows.select("i", member_texts(F.col("t"), "data", "old").alias("m")).orderBy("i")
    return [r.m for r in exact.collect()]


def test_member_texts_keep_every_digit(spark):
    out, = texts_of(spark, '{"data":{"a":41.0,"b":12345678901234567890.123456789,"c":"x","d":null,'
                           '"e":{"z":1.50, "y":[1, 2.50]},"f":true, "g" : -2E+5}}')
    assert out["data"] == {"a": "41.0", "b": "12345678901234567890.123456789", "c": "x", "d": None,
                           "e": '{"z":1.50,"y":[1,2.50]}', "f": "true", "g": "-2E+5"}
    assert out["data_json"] == ('{"a":41.0,"b":12345678901234567890.123456789,"c":"x","d":null,'
                                '"e":{"z":1.50,"y":[1,2.50]},"f":true,"g":-2E+5}')
    assert out["old"] is None and out["old_json"] is None


def test_numbers_inside_strings_stay_as_they_are(spark):
    values = {"a": 'say "1, 2" \\', "b": "\\", "c": '\\"3', "d": "4.50", "e": '{"x":5.0}', "f": "$1 \n é \U0001f600"}
    out, = texts_of(spark, json.dumps({"data": values}))
    assert out["data"] == values
    assert json.loads(out["data_json"]) == values


def test_rare_characters_and_json_kept_as_text(spark):
    smile = "\U0001f600"
    stored = json.dumps({"x": [smile, 1.50]})
    values = {"text": smile, "json": stored, "list": "[1, 2]", "{key": "{", "nested": {"s": smile, "n": [1.5], "json": stored}}
    for ascii_only in (True, False):
        out, = texts_of(spark, json.dumps({"data": values}, ensure_ascii=ascii_only))
        nested = json.dumps(values["nested"], ensure_ascii=False, separators=(",", ":"))
        assert out["data"] == values | {"nested": nested}
        assert out["data_json"] == json.dumps(values, ensure_ascii=False, separators=(",", ":"))


def test_member_texts_of_long_and_cut_off_values(spark):
    many = {f"k{i}": "\n\"" * 50 for i in range(5000)}
    long, cut = texts_of(spark, json.dumps({"data": many | {"last": 1.5}}), '{"data":{"a":"\\ud83d","b":1.0}}')
    assert long["data"] == many | {"last": "1.5"}
    assert cut["data"] == {"a": "?", "b": "1.0"}


def test_member_texts_non_objects(spark):
    array, null, empty, missing = texts_of(spark, '{"data":[1]}', '{"data":null}', '{"data":{}}', None)
    assert array["data"] is None and array["data_json"] is None
    assert null["data"] is None and missing["data"] is None
    assert empty["data"] == {} and empty["data_json"] == "{}"


def test_one_value_and_object_checks(spark):
    texts = ['{"a":1}', '{"a":1} junk', "[1]", "42", "", "  ", '{"a":1', "{'a':1}", "1, 2", ' \n{"a":"b"}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(
        "t", one_json_value(F.col("t")).isNotNull().alias("one"), json_object(F.col("t")).isNotNull().alias("obj")
    ).collect()
    res = {r.t: (r.one, r.obj) for r in got}
    assert res['{"a":1}'] == (True, True)
    assert res['{"a":1} junk'] == (False, False)
    assert res["[1]"] == (True, False)
    assert res["42"] == (True, False)
    assert res[""] == (False, False)
    assert res['{"a":1'] == (False, False)
    assert res["{'a':1}"] == (False, False)
    assert res["1, 2"] == (False, False)
    assert res[' \n{"a":"b"}'] == (True, True)


def test_member_typing(spark):
    df = spark.createDataFrame([('{"s":"x","n":1,"f":1.5,"z":null,"o":{},"a":[]}',)], "t string")
    v = F.parse_json("t")
    r = df.select(
        string_member(v, "s").alias("s"), string_member(v, "n").alias("n"),
        *[json_type(F.try_variant_get(v, f"$.{k}", "variant")).alias(k + "_t") for k in "snfzoa"],
    ).first()
    assert r.s == "x" and r.n is None
    assert [r.s_t, r.n_t, r.f_t, r.z_t, r.o_t, r.a_t] == ["string", "number", "number", "null", "object", "array"]


def test_only_one_whole_value_counts(spark):
    from pyspark.sql import functions as F

    from tributary.functions.json import json_object

    texts = ['{"a":1}', ' {"a":1}\n', '{"a":1}]', '{"a":1}] junk', '{"a":1} x', '{"a":1},2', '{"a":1},{"b":2}', "[1]", "", "{"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").where(json_object(F.col("t")).isNotNull())
    assert sorted(r.i for r in rows.collect()) == [0, 1]
