"""Sources and sinks: CSV scans and exports, appends, insert-ignore, merges, text lines.

All rows here are made up for the tests.
"""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from reviewlake import schemas as S
from reviewlake.plans import loading, staging
from reviewlake.sinks.files import read_headerless_csv, write_headerless_csv
from reviewlake.sinks.tables import insert_ignore, refresh_table
from reviewlake.sources.files import read_csv, read_text_lines

from inputs import GOLDEN_LINES, REVIEWS_DDL, write_inputs


def _path(scratch, name):
    return str(scratch / f"{name}-{uuid.uuid4().hex[:8]}")


def test_csv_binds_by_header_name_and_decodes_latin1(spark, scratch):
    folder = _path(scratch, "csv")
    (scratch / folder).mkdir(parents=True)
    text = ('reviews,user_id,products\n3,100,12\n,101,NA\n2,102,"4"\n')
    (scratch / folder / "users.csv").write_text(text, encoding="utf-8")
    rows = sorted(tuple(r) for r in read_csv(spark, folder, S.RAW_USERS_SCHEMA).collect())
    assert rows == [(100, 12, 3), (101, None, None), (102, 4, 2)]

    games = _path(scratch, "games-csv")
    (scratch / games).mkdir(parents=True)
    header = ",".join(S.STG_GAMES_SCHEMA.fieldNames())
    body = '1,"Café, ""Deluxe""\nEdition",2020-01-01,true,false,false,Mixed,50,3,1.5,,0,true\n'
    (scratch / games / "g.csv").write_text(header + "\n" + body, encoding="utf-8")
    row = read_csv(spark, games, S.STG_GAMES_SCHEMA).first()
    assert row.title == 'CafÃ©, "Deluxe"\nEdition'
    assert row.price_final == 1.5 and row.price_original is None and row.steam_deck is True


def test_headerless_csv_round_trip(spark, scratch):
    rows = [(1, 0, 0, "2022-01-01 10:11:12", " TRUE", 2.5, 100, 1),
            (2, 1, 0, None, "maybe", float("nan"), 101, 2),
            (3, 0, 2, "2022-02-30", None, None, 102, 3)]
    df = staging.stage_reviews(spark.createDataFrame(rows, "app_id bigint, helpful bigint, funny bigint, "
                                                     "date string, is_recommended string, hours double, "
                                                     "user_id bigint, review_id bigint"))
    target = _path(scratch, "export")
    write_headerless_csv(df, target)
    back = read_headerless_csv(spark, target, S.STG_REVIEWS_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    text = "".join(p.read_text() for p in (scratch / target).glob("part-*"))
    assert "2022-01-01 10:11:12" in text and ",true," in text and "2,1,0,,,," in text


def test_append_creates_then_appends(spark, scratch):
    folder = _path(scratch, "users-csv")
    (scratch / folder).mkdir(parents=True)
    (scratch / folder / "u.csv").write_text("user_id,products,reviews\n1,2,3\n1,2,3\n4,5,6\n")
    table = f"work.append_{uuid.uuid4().hex[:8]}"
    loading.append_csv_file(spark, folder, table, S.RAW_USERS_SCHEMA)
    out = loading.append_csv_file(spark, folder, table, S.RAW_USERS_SCHEMA)
    assert sorted(tuple(r) for r in out.collect()) == sorted([(1, 2, 3)] * 4 + [(4, 5, 6)] * 2)


def test_insert_ignore_keeps_existing_and_is_idempotent(spark):
    table = f"work.keyed_{uuid.uuid4().hex[:8]}"
    refresh_table(spark.createDataFrame([(1, ["old"])], "app_id bigint, tags array<string>"), table)
    new = spark.createDataFrame([(1, ["new"]), (2, ["b"])], "app_id bigint, tags array<string>")
    insert_ignore(new, table, "app_id")
    out = insert_ignore(new, table, "app_id")
    assert sorted((r.app_id, r.tags) for r in out.collect()) == [(1, ["old"]), (2, ["b"])]


def test_merge_review_delivery_adds_only_unseen_reviews(spark, scratch):
    raw = [(1, 0, 0, "2022-01-01", "true", 1.0, 10, 1), (1, 0, 0, "2022-01-01", "true", 1.0, 10, 1),
           (2, 0, 0, "2022-01-02", "false", 2.0, 11, 2), (3, 0, 0, "bad", "x", None, 12, 3)]
    delivery = spark.createDataFrame(raw, "app_id bigint, helpful bigint, funny bigint, date string, "
                                     "is_recommended string, hours double, user_id bigint, review_id bigint")
    table = f"work.merged_{uuid.uuid4().hex[:8]}"
    existing = staging.stage_reviews(delivery.filter(F.col("review_id") == 2)).withColumn("hours", F.lit(9.0))
    refresh_table(existing, table)
    loading.merge_review_delivery(delivery, table)
    out = loading.merge_review_delivery(delivery, table)
    got = sorted((r.review_id, r.hours) for r in out.collect())
    assert got == [(1, 1.0), (2, 9.0), (3, None)]


def test_text_lines_keep_file_order_across_splits(spark, scratch):
    folder = scratch / f"lines-{uuid.uuid4().hex[:8]}"
    folder.mkdir()
    lines = [line for _, line in GOLDEN_LINES]
    (folder / "a.jsonl").write_text("\n".join(lines[:5]) + "\n")
    (folder / "b.jsonl").write_text("\n".join(lines[5:]) + "\n")
    read = read_text_lines(spark, str(folder)).repartition(3)
    ordered = [r.line for r in read.orderBy("line_order").collect()]
    assert ordered == lines
    staged = {r.app_id: r.tags for r in staging.stage_metadata(read, order="line_order").collect()}
    assert sorted(staged) == [1, 2, 3, 5, 6, 7, 9] and staged[5] == []


def test_export_job_reads_back_staged_rows(spark, scratch):
    folder = write_inputs(spark, scratch, reviews=[(1, 0, 0, "2022-01-01", "true", 1.5, 1, 1),
                                                    (2, 0, 0, None, None, None, 2, 2)])
    out = loading.export_reviews_csv(spark, folder, _path(scratch, "job-export"))
    assert sorted(tuple(r)[:2] + (r.hours,) for r in out.collect()) == [(1, 0, 1.5), (2, 0, None)]


def test_csv_keeps_edge_spaces_in_text(spark, scratch):
    df = spark.createDataFrame([(1, "  padded  ", None), (2, "", "x")], "id int, a string, b string")
    target = _path(scratch, "spaces")
    write_headerless_csv(df, target)
    back = read_headerless_csv(spark, target, df.schema)
    assert sorted(map(tuple, back.collect())) == [(1, "  padded  ", None), (2, "", "x")]


def test_view_reflects_new_rows_of_its_table(spark, scratch):
    from reviewlake.plans import jobs
    from reviewlake.sinks.tables import append_table

    folder = write_inputs(spark, scratch, reviews=[(1, 0, 0, "2022-01-01", "true", 2.0, 1, 1)])
    view = jobs.avg_hours_view_job(spark, folder)
    assert [tuple(r) for r in view.collect()] == [(1, 2.0)]
    extra = staging.stage_reviews(spark.createDataFrame(
        [(1, 0, 0, "2022-01-02", "false", 4.0, 2, 2), (2, 0, 0, None, None, None, 3, 3)],
        "app_id bigint, helpful bigint, funny bigint, date string, is_recommended string, "
        "hours double, user_id bigint, review_id bigint"))
    append_table(extra, S.STG_REVIEWS)
    again = sorted(tuple(r) for r in spark.table(S.VIEW_AVG_HOURS).collect())
    assert again == [(1, 3.0), (2, None)]


def test_a_bad_number_in_an_appended_file_fails_the_job(spark, scratch):
    folder = _path(scratch, "bad-upload")
    spark.createDataFrame([("1", "2", "3"), ("1", "x", "3")], "user_id string, products string, reviews string").coalesce(
        1).write.option("header", True).csv(folder)
    with pytest.raises(Exception):
        loading.append_csv_file(spark, folder, "work.bad_upload", S.RAW_USERS_SCHEMA)
    assert not spark.catalog.tableExists("work.bad_upload")


def test_json_lines_keep_their_values_and_fail_on_a_malformed_line(spark, scratch):
    from reviewlake.sources.files import read_jsonl

    folder = _path(scratch, "jsonl")
    lines = ['{"app_id": 1, "description": "a \\"b\\"", "tags": ["x", null]}', '{"tags": [], "app_id": 2}']
    spark.createDataFrame([(x,) for x in lines], "line string").write.text(folder)
    got = sorted((r.app_id, r.description, r.tags) for r in read_jsonl(spark, folder).collect())
    assert got == [(1, 'a "b"', ["x", None]), (2, None, [])]
    spark.createDataFrame([('{"app_id": 3, ',)], "line string").write.mode("append").text(folder)
    with pytest.raises(Exception):
        read_jsonl(spark, folder).collect()


def test_merge_looks_for_repeats_only_among_new_reviews(spark, monkeypatch):
    table = f"work.merged_{uuid.uuid4().hex[:8]}"
    delivery = spark.createDataFrame([(1, 0, 0, "2022-01-01", "true", 1.0, 1, n) for n in (1, 2, 2)], REVIEWS_DDL)
    loading.merge_review_delivery(delivery, table)
    added = []
    monkeypatch.setattr(loading, "append_table", lambda df, name: added.append(df))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        loading.merge_review_delivery(delivery, table)
        plan = added[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.rindex("Aggregate") < plan.index("Exchange")  # the plan lists the last step first
