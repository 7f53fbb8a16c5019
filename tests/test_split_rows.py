"""Rows broken over several lines, against Python's XML parser."""

import random
import re
from xml.etree import ElementTree

import pytest

from answerscope.sources.split_rows import broken_rows

SCHEMA = "line_id long, file_name string, line_no long, line string"


def parsed(text):
    try:
        element = ElementTree.fromstring(text.strip())
    except ElementTree.ParseError:
        return None
    return element.attrib if element.tag == "row" and text.rstrip().endswith("/>") else None


def expected(lines):
    """The broken rows of ``(line_id, file_name, line_no, line)``, found by trying every end."""
    files, found = {}, {}
    for row in sorted(lines, key=lambda row: (row[1], row[2], row[0])):
        files.setdefault(row[1], []).append(row)
    for name, rows in files.items():
        for i, (line_id, _, line_no, text) in enumerate(rows):
            if not re.match("[ \t]*<row", text) or parsed(text) is not None:
                continue
            for _, _, last_line_no, line in rows[i + 1:]:
                text += "\n" + line
                if "<" in line or parsed(text) is not None:
                    break
            for key, value in (parsed(text) or {}).items():
                found[line_id, key] = (name, line_no, last_line_no, value)
    return found


def repaired(lines):
    rows = broken_rows(lines).collect()
    found = {(r.line_id, r.attribute): (r.file_name, r.line_no, r.last_line_no, r.value) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_whole_table(spark, request, scale):
    lines = spark.read.parquet(f"{request.getfixturevalue(scale)}/dump_lines.parquet").select("line_id", "file_name", "line_no", "line")
    want = expected(list(map(tuple, lines.collect())))
    assert want and repaired(lines) == want


def test_rows_cross_the_borders_of_tasks(spark):
    rng = random.Random(5)
    lines, whole = [], {}
    for number in range(400):
        value = "".join(rng.choices(["a", " ", "\n", "\t", "&", ">", "'", '"', "é", "/>", "😀"], k=rng.randrange(30)))
        quoted = value.replace("&", "&amp;").replace('"', "&quot;")
        row = f'  <row Id="{number}" Text="{quoted}"\n B=\'x\' />'.split("\n")
        start = len(lines)
        if rng.random() < .2:
            row = row[:-1]
        else:
            whole[start] = (value.replace("\n", " ").replace("\t", " "), start + len(row) - 1)
        lines += row + ["", "<!-- next -->"][:rng.randrange(3)]
    table = spark.createDataFrame([(i, "one/Posts.xml", i, line) for i, line in enumerate(lines)], SCHEMA)
    found = repaired(table.repartition(7))
    assert {key[0] for key in found} == whole.keys()
    for start, (value, end) in whole.items():
        assert found[start, "Text"] == ("one/Posts.xml", start, end, value) and found[start, "B"][3] == "x"


def test_cut_off_malformed_and_missing_rows(spark):
    rows = ['<row Id="1" A="cut', '<row Id="2"', ' A="&lt;b&#10;c"', "/> ", '<row Id="3" A="x"', 'A="twice"/>', '<row Id="4" A="&bad;', '"/>',
            '<row Id="5"/>', 'text "/>', "<row", "/> more", "<rows", "/>", '<row Id="6" A="end of file']
    lines = [(i, "a.xml", i // 2, row) for i, row in enumerate(rows)] + [(90, "b.xml", 1, 'of another"/>')]
    table = spark.createDataFrame(lines, SCHEMA)
    assert repaired(table) == {(1, "Id"): ("a.xml", 0, 1, "2"), (1, "A"): ("a.xml", 0, 1, "<b\nc")}
    assert repaired(table.limit(0)) == {}
