"""Line parsers and text formats on small inputs built here, odd lines included."""

import datetime

from pyspark.sql import functions as F

from plinth.functions.text import plain_double, table_line
from plinth.sources.business import unnest_business_records
from plinth.sources.lines import parse_point_lines, parse_rating_lines, parse_tagged_lines


def _lines(spark, lines):
    return spark.createDataFrame([(i, "f.dat", l) for i, l in enumerate(lines)], "line_id long, src string, line string")


def test_rating_lines_are_parsed_strictly(spark):
    # made-up rating lines covering valid and invalid shapes
    lines = [
        "1::2::3.5::100",          # valid
        " 4 :: 5 ::4.0:: 200 ",    # spaces around fields: valid
        "6::7::5::300\r",          # one trailing CR removed: valid
        "8::9::6::400",            # out of domain but valid
        "8::9::-0.5::400",         # negative: valid
        "1::2::4,5::1",            # comma
        "1::2::NaN::1",            # NaN
        "1::2::1e3::1",            # exponent
        "1::2::４::1",         # full-width digit
        "1::2::3",                 # three fields
        "1::2::3::4::5",           # five fields
        "1:2:3:4",                 # single colons
        "# comment",
        "",                        # blank
        "   ",                     # blank
        "\r",                      # blank after CR removal
        "99999999999999999999::1::1::1",  # does not fit 64 bits
        "1::2::3.::1",             # dangling point
    ]
    parsed = parse_rating_lines(_lines(spark, lines))
    rows = sorted((r.line_id, r.userid, r.movieid, r.rating) for r in parsed.rows.collect())
    assert rows == [(0, 1, 2, 3.5), (1, 4, 5, 4.0), (2, 6, 7, 5.0), (3, 8, 9, 6.0), (4, 8, 9, -0.5)]
    rejected = sorted(r.line_id for r in parsed.rejects.collect())
    assert rejected == [5, 6, 7, 8, 9, 10, 11, 12, 16, 17]
    assert [r.line for r in parsed.rejects.where("line_id = 12").collect()] == ["# comment"]


def test_point_lines_accept_exponents_and_reject_other_shapes(spark):
    # made-up point lines
    lines = ["1,2.5,-3", "2, 1.234e+01 , 5\r", "3,1,5,60", "1.5,2.5", "4,,5", "5,abc,1", "", " ",
             "6,1e999,1", "7,+1.0,-2.0E-1", "x,1,2"]
    parsed = parse_point_lines(_lines(spark, lines))
    rows = sorted((r.line_id, r.id, r.x, r.y) for r in parsed.rows.collect())
    assert rows == [(0, 1, 2.5, -3.0), (1, 2, 12.34, 5.0), (9, 7, 1.0, -0.2)]
    assert sorted(r.line_id for r in parsed.rejects.collect()) == [2, 3, 4, 5, 8, 10]


def test_tagged_lines_keep_text_keys_and_verbatim_lines(spark):
    # made-up mixed-relation lines
    lines = ["R, 1, a", " R ,  01 , b", "S,1", "R,", "R", "free text", "", "  ", ",1,x", "T, 2, c, d, e"]
    parsed = parse_tagged_lines(_lines(spark, lines))
    rows = sorted((r.line_id, r.tag, r.join_key, r.line) for r in parsed.rows.collect())
    assert rows == [(0, "R", "1", "R, 1, a"), (1, "R", "01", " R ,  01 , b"), (2, "S", "1", "S,1"),
                    (9, "T", "2", "T, 2, c, d, e")]
    assert sorted(r.line_id for r in parsed.rejects.collect()) == [3, 4, 5, 8]


def test_business_records_unnest_with_positions(spark):
    # made-up business documents
    docs = spark.createDataFrame([
        (1, '{"BusinessRecords": [{"business_id": "a", "name": "N\\u00e9", "city": " Tempe ", "categories": ["Food"],'
            ' "latitude": 33.4, "longitude": -111.9, "stars": 4, "review_count": null, "open": true, "hours": {"x": 1}},'
            ' {"business_id": "b", "categories": []}]}'),
        (2, 'not json'),
        (3, '{"Other": []}'),
    ], "doc_id long, body string")
    rows = unnest_business_records(docs).orderBy("doc_id", "record_pos").collect()
    assert [(r.doc_id, r.record_pos, r.business_id) for r in rows] == [(1, 0, "a"), (1, 1, "b")]
    assert rows[0].name == "Né" and rows[0].city == " Tempe " and rows[0].stars == 4.0
    assert rows[0].review_count is None and rows[0].is_open is True
    assert rows[1].categories == [] and rows[1].latitude is None


def test_plain_double_has_no_exponent(spark):
    values = [100.0, 18.58, -3.5, 0.0, 12345678.0, 1.5e-5, -2.5e20, 0.001, 123456789.125]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(plain_double(F.col("v"))).collect()]
    assert got == ["100.0", "18.58", "-3.5", "0.0", "12345678.0", "0.000015", "-250000000000000000000.0",
                   "0.001", "123456789.125"]


def test_table_line_quotes_strings_and_prints_none(spark):
    df = spark.createDataFrame(
        [(2, "bbb", 101.0, None, datetime.datetime(2020, 1, 2, 3, 4, 5), "it's \\ ok")],
        "a long, b string, c double, d long, t timestamp, s string")
    line = df.select(table_line(df).alias("l")).first()[0]
    assert line == "2,'bbb',101.0,None,'2020-01-02 03:04:05','it\\'s \\\\ ok',"


def test_business_record_with_mistyped_field_keeps_its_document(spark):
    # made-up documents with values of unexpected types
    docs = spark.createDataFrame([
        (1, '{"BusinessRecords": [{"business_id": "a", "review_count": 7, "latitude": "x"}, 5,'
            ' {"business_id": "c", "open": false, "categories": "Food"}]}'),
        (2, '{"BusinessRecords": {"business_id": "z"}}'),
    ], "doc_id long, body string")
    rows = unnest_business_records(docs).orderBy("record_pos").collect()
    assert [(r.doc_id, r.record_pos, r.business_id) for r in rows] == [(1, 0, "a"), (1, 1, None), (1, 2, "c")]
    assert rows[0].review_count == 7 and rows[0].latitude is None
    assert rows[2].is_open is False and rows[2].categories is None


def test_line_breaks_inside_fields_are_rejected(spark):
    # made-up lines with stray carriage returns and line feeds
    ratings = parse_rating_lines(_lines(spark, ["1::2::3.5::100\r\r", "1::2\r::3.5::100", "1::2::3.5\n::100"]))
    assert ratings.rows.count() == 0 and ratings.rejects.count() == 3
    points = parse_point_lines(_lines(spark, ["1\r,2.5,3", "1,2.5\n,3", "1,2.5,3\r\r"]))
    assert points.rows.count() == 0 and points.rejects.count() == 3


def test_text_export_keeps_one_row_for_a_string_with_a_line_break(spark, tmp_out):
    from plinth.plans.table_jobs import export_table_text_purchases

    spark.createDataFrame([(1, "F\nO"), (2, None)], "purchase_id long, status string").write.parquet(f"{tmp_out}/purchases.parquet")
    got = sorted(r.line for r in export_table_text_purchases(spark, tmp_out, f"{tmp_out}/out").collect())
    assert len(got) == 2 and "F\nO" in got[0]
