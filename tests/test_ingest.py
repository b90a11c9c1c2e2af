import datetime as dt
import gzip
import os
import re
import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

from tableworks.plans import organizing
from tableworks.session import new_output_dir
from tableworks.sources import dump as D
from tableworks.sources import xml_records as X
from tableworks.sources.schemas import read_table
from tests.conftest import data_root
from tests.oracle import normalize

CONTROL = "".join(chr(i) for i in range(33))


def lines_frame(spark, lines, name="dumps/x/Comments.xml"):
    return spark.createDataFrame([(name, i + 1, s) for i, s in enumerate(lines)], "source_file string, line_no long, line string")


def test_documented_example_lines(spark):
    raw = [
        '<?xml version="1.0" encoding="utf-8"?>',
        "<comments>",
        '  <row Id="1" PostId="7" Text=" say &quot;hi&quot; &amp;amp; go " CreationDate="2012-05-01T09:00:00.000" UserId="1" />',
        '  <row Id="2" PostId="7" CreationDate="2012-13-45T09:00:00.000" Text="" />',
        '  <row Id="3" PostId="7" Text="broken" UserId"=8" />',
        "</comments>",
    ]
    lines = lines_frame(spark, raw)
    rows = {r.id: r for r in D.ingest_entity(lines, "comments").collect()}
    assert set(rows) == {1, 2}
    assert rows[1].text == 'say "hi" &amp; go' and rows[1].user_id == 1
    assert rows[1].creation_date == dt.datetime(2012, 5, 1, 9, 0)
    assert rows[2].text == "" and rows[2].creation_date is None and rows[2].user_id is None
    rejects = D.rejected_lines(lines).collect()
    assert [(r.line_no, r.line) for r in rejects] == [(5, raw[4])]


def test_reject_rules(spark):
    # Invented dump lines, deliberately malformed for the test.
    raw = [
        '<row Id="1" Id="2" />',
        '<row Id="1" Text="a < b" />',
        '<row Id="1" Text="a &nbsp; b" />',
        '<row Id="x1" />',
        '<row Text="no id" />',
        '<row Id="99999999999999999999" />',
        '<row Id=" 12 " Score="1x" CreationDate="2012-02-30T00:00:00.000"/>',
        "<rowing Id='5' />",
        "  <row Id='6' Text='single &#x41;&#66;' />\r",
        "",
    ]
    classified = {r.line_no: r for r in D.classify_records(lines_frame(spark, raw)).collect()}
    assert 8 not in classified and 10 not in classified
    assert [n for n in sorted(classified) if classified[n].status == "reject"] == [1, 2, 3, 4, 5, 6]
    typed = {r.id: r for r in D.ingest_entity(lines_frame(spark, raw), "comments").collect()}
    assert typed[12].score is None and typed[12].creation_date is None
    assert typed[6].text == "single AB"


def python_status(line: str):
    s = line.strip(CONTROL)
    if not re.match(r"<row[ \t\r\n/]", s):
        return None
    try:
        el = ET.fromstring(s)
    except ET.ParseError:
        return ("reject", None)
    idv = el.attrib.get("Id")
    idv = None if idv is None else idv.strip(CONTROL)
    if el.tag != "row" or len(el) or (el.text or "").strip() or idv is None or not re.fullmatch(r"-?[0-9]+", idv):
        return ("reject", None)
    v = int(idv)
    return ("ok", v) if -(2**63) <= v < 2**63 else ("reject", None)


def test_classification_agrees_with_an_xml_parser(spark):
    for folder in ("odd", "sf0.001"):
        lines = read_table(spark, os.path.join(data_root(), folder), "dump_lines")
        got = {(r.source_file, r.line_no): (r.status, r.id) for r in D.classify_records(lines).collect()}
        expected = {}
        for r in lines.collect():
            st = python_status(r.line)
            if st is not None:
                expected[(r.source_file, r.line_no)] = st
        assert got == expected


def test_attribute_names_map_to_columns():
    assert D.attribute_name("post_type_id") == "PostTypeId"
    assert D.attribute_name("id") == "Id"


def test_xml_records_round_trip_tricky_values(spark):
    # Invented values for the test: control characters, markup, quotes, emoji, empty and null.
    schema = "id bigint, post_type_id int, title string, comments array<struct<id:bigint,user_id:bigint,score:int,creation_date:timestamp_ntz,text:string>>"
    when = dt.datetime(2012, 5, 1, 9, 0, 0, 123000)
    rows = [
        (4, 1, "NUL \0, \ufffe and a \\\\u0001 that is text", []),
        (1, 1, ' a\t"b" <c> & d\r\n ', [(10, None, 3, when, "x\u0001y &amp; 😀 é"), (11, 7, None, None, "")]),
        (2, None, None, []),
        (3, 2, "", [(12, 5, -1, when, "  edge  ")]),
    ]
    df = spark.createDataFrame(rows, schema)
    path = new_output_dir(spark, "test_xml_records")
    X.write_xml_records(df, "post", "comment", path)
    back = X.read_xml_records(spark, path, df.schema, "post", "comment")
    assert sorted(back.collect()) == sorted(df.collect())
    for line in spark.read.text(path).collect():
        ET.fromstring(line.value)


def test_post_hierarchy_round_trip_on_odd_tables(spark):
    base = os.path.join(data_root(), "odd")
    nested = organizing.post_comment_hierarchy(spark, base)
    path = new_output_dir(spark, "test_xml_odd")
    X.write_xml_records(nested, "post", "comment", path)
    back = X.read_xml_records(spark, path, nested.schema, "post", "comment")
    assert normalize(back.collect()) == normalize(nested.collect())


def test_unparseable_lines_are_dropped(spark):
    path = new_output_dir(spark, "test_xml_bad")
    # Invented broken lines for the test.
    spark.createDataFrame([("<post id=\"1\"><comment id=\"2\"/></post>",), ("<post id=\"3\"><comment id=\"4\"></post>",), ("junk",)], "value string").write.text(path)
    schema = "id bigint, comments array<struct<id:bigint>>"
    back = X.read_xml_records(spark, path, spark.createDataFrame([], schema).schema, "post", "comment")
    assert [(r.id, [c.id for c in r.comments]) for r in back.collect()] == [(1, [2])]


def test_entity_names(spark):
    df = spark.createDataFrame([("a/Users.xml",), ("b/Posts.xml",), ("c/Comments.xml",), ("d/Votes.xml",)], "f string")
    assert [r.e for r in df.select(D.entity_of(F.col("f")).alias("e")).collect()] == ["users", "posts", "comments", None]


TYPED = {
    "Users.xml": {"Reputation": "int", "CreationDate": "ts", "LastAccessDate": "ts", "Views": "int", "UpVotes": "int", "DownVotes": "int", "Age": "int"},
    "Posts.xml": {
        "PostTypeId": "int", "ParentId": "long", "AcceptedAnswerId": "long", "CreationDate": "ts", "Score": "int", "ViewCount": "int",
        "OwnerUserId": "long", "LastEditorUserId": "long", "LastEditDate": "ts", "LastActivityDate": "ts", "AnswerCount": "int",
        "CommentCount": "int", "FavoriteCount": "int", "ClosedDate": "ts", "CommunityOwnedDate": "ts",
    },
    "Comments.xml": {"PostId": "long", "Score": "int", "CreationDate": "ts", "UserId": "long"},
}
BITS = {"int": 31, "long": 63}


def bad_value(kind: str, value: str) -> bool:
    if kind in BITS:
        return not re.fullmatch(r"-?[0-9]+", value) or not -(2 ** BITS[kind]) <= int(value) < 2 ** BITS[kind]
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}", value):
        return True
    try:
        dt.datetime.strptime(value, "%Y-%m-%dT%H:%M:%S.%f")
        return False
    except ValueError:
        return True


def test_ingest_summary_counts_match_an_xml_parser(spark):
    from tableworks.plans import inout

    base = os.path.join(data_root(), "odd")
    got = {(r.source_file): (r.entity, r.record_lines, r.typed_rows, r.rejects, r.rows_with_bad_values) for r in inout.dump_ingest_summary(spark, base).collect()}
    expected = {}
    for r in read_table(spark, base, "dump_lines").collect():
        st = python_status(r.line)
        if st is None:
            continue
        suffix = next((s for s in TYPED if r.source_file.endswith(s)), None)
        entity = {"Users.xml": "users", "Posts.xml": "posts", "Comments.xml": "comments"}.get(suffix)
        e = expected.setdefault(r.source_file, [entity, 0, 0, 0, 0])
        e[1] += 1
        if st[0] == "ok":
            e[2] += 1
            attrs = {k: v.strip(CONTROL) for k, v in ET.fromstring(r.line.strip(CONTROL)).attrib.items()}
            if suffix and any(v != "" and bad_value(kind, v) for k, kind in TYPED[suffix].items() if (v := attrs.get(k)) is not None):
                e[4] += 1
        else:
            e[3] += 1
    assert got == {k: tuple(v) for k, v in expected.items()}


def test_character_references_in_dump_lines(spark):
    """Deliberately corrupted lines are rejected one by one and never stop the job."""
    from tableworks.functions.xml import attribute_map, is_well_formed_element

    good = {"&#x0000000041;&#0065;": "AA", "&#x10FFFF;": "\U0010ffff", "&#xA;b": "\nb", "&amp;#0;": "&#0;"}
    bad = ["a\x01b", "a\x0bb", "a\ufffeb", "&#x110000;", "&#99999999999999999999999;", "&#0;", "&#xD800;", "&#xFFFF;", "&#11;", "&x;", "&"]
    lines = [f'<row A="{v}" />' for v in [*good, *bad]] + ['<row A="1"></row>', '<row É="1"/>', '<row A="1"></row><row/>', '<row A="<"/>']
    df = spark.createDataFrame(list(enumerate(lines)), "n int, line string").withColumn("ok", is_well_formed_element(F.col("line")))
    got = {r.n: r for r in df.withColumn("attrs", F.when(F.col("ok"), attribute_map(F.col("line")))).collect()}
    assert [got[i].attrs["A"] for i in range(len(good))] == list(good.values())
    assert [got[i].ok for i in range(len(good), len(lines))] == [False] * len(bad) + [True, True, False, False]
    assert df.select(attribute_map(F.col("line"))).where("ok OR NOT ok").count() == len(lines)


def test_anonymized_dump_keeps_values_as_written(spark):
    # Records made up for this test.
    raw = [
        '  <row Id="1" PostId="7" Text="say &quot;T=\'x\'&quot;  &amp;amp;" CreationDate="2012-05-01T09:00:00.000" UserId="9" />\r',
        "<row UserId='9' Text='a\nb \"c\"' New = 'T1' Id='x'></row>",
        '<row Id="3" Text="broken" UserId"=8" />',
        "<comments>",
        "<row />",
    ]
    orders = []
    for _ in range(2):
        path = new_output_dir(spark, "test_anonymized")
        D.write_anonymized(lines_frame(spark, raw), path, 1, 7)
        orders.append([r.value for r in spark.read.text(path).collect()])
    assert orders[0] == orders[1]
    assert sorted(orders[0]) == [
        "<row />",
        '<row PostId="7" Text="say &quot;T=\'x\'&quot;  &amp;amp;" CreationDate="2012-05-01" />',
        "<row Text='a b \"c\"' New='T1' />",
    ]
    for line in orders[0]:
        ET.fromstring(line)


def test_dump_files_of_all_kinds(spark, tmp_path):
    """Compression, line ends and the split into files make no difference. All records are made up."""
    from tableworks.plans import inout

    lines = {
        "Users.xml": ['<row Id="1" Reputation="5" LastAccessDate="2012-01-01T00:00:00.000" />', '<row Id="1" Reputation="9" LastAccessDate="2013-01-01T00:00:00.000" />', '<row Id="2" Reputation="7" />', "<row Id=3 />"],
        "Posts.xml": ['<row Id="10" OwnerUserId="1" CreationDate="2012-05-01T00:00:00.000" />', '<row Id="11" OwnerUserId="4" CreationDate="2012-13-01T00:00:00.000" />', '<row Id="12" />'],
        "Comments.xml": ['<row Id="20" UserId="1" CreationDate="2012-04-01T00:00:00.000" />', '<row Id="20" UserId="1" CreationDate="2012-04-01T00:00:00.000" />', '<row UserId="1" />'],
    }
    day = lambda m: dt.datetime(2012, m, 1)
    expected = [(1, 9, 1, 2, day(4), day(5)), (2, 7, 0, 0, None, None), (4, None, 1, 0, None, None)]
    whole = lambda name: ['<?xml version="1.0"?>', f"<{name[:-4].lower()}>", *lines[name], "", f"</{name[:-4].lower()}>"]
    layouts = {"plain": ("\n", open, "", 1), "gzip": ("\r\n", gzip.open, ".gz", 1), "split": ("\r", open, "", 2)}
    for layout, (end, opener, suffix, parts) in layouts.items():
        for name in lines:
            for part in range(parts):
                folder = tmp_path / layout / "dumps" / str(part)
                folder.mkdir(parents=True, exist_ok=True)
                with opener(folder / (name + suffix), "wb") as file:
                    file.write(end.join(whole(name)[part::parts]).encode())
        out = new_output_dir(spark, "test_dump_files")
        got = inout.dump_files_user_activity(spark, str(tmp_path / layout), out)
        assert sorted(tuple(r) for r in got.collect()) == expected
        quarantine = [(os.path.basename(r.source_file), r.line) for r in spark.read.parquet(f"{out}/quarantine").collect()]
        assert sorted(quarantine) == [("Comments.xml" + suffix, '<row UserId="1" />'), ("Users.xml" + suffix, "<row Id=3 />")]
