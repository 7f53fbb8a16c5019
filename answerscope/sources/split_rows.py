"""Rows of the XML dump that are broken over several lines.

The line-wise reader skips them, and a whole-file reader cannot be split. Here the lines of all files
are sorted in ranges over many tasks, so that one huge file is as good as many. No ``<`` may occur inside an
element, so the lines of a broken row are its first one and those without a ``<`` behind it. Which
line an unfinished row started on is carried from range to range, where it crosses a border.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from answerscope.operators.broadcast import broadcast_if_bounded
from answerscope.sources.dump_xml import CORRUPT, EMPTY_ROW_ELEMENT, attribute_schema
from answerscope.sources.files import stored

ROW_START = r"^[ \t]*+<row(?![^\s/])"
ATTRIBUTE = r"([^\s=/<>\"']+)\s*=\s*(\"[^\"]*\"|'[^']*')"
# The element with only white space before the end of its last line.
BROKEN_ROW = (r"^[ \t]*+<row(?:\s++[^\s=/<>\"']++\s*+=\s*+(?:\"[^\"<]*+\"|'[^'<]*+'))*+\s*+/>"
              r"[ \t\r\x0B\f]*+(?=\n|\z)")
XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "ignoreSurroundingSpaces": "false"}


def _in_file_order(lines: DataFrame) -> DataFrame:
    """``at, range, line_id, file_name, line_no, opens, starts, line``: ``at`` ascends in the order of the files' lines.

    Only lines that may belong to a broken row keep their text; they are few.
    """
    opens = F.col("line").contains("<")
    starts = F.col("line").rlike(ROW_START) & ~F.col("line").rlike(EMPTY_ROW_ELEMENT)
    order = ["file_name", "line_no", "line_id"]
    rows = (lines.select("line_id", "file_name", "line_no", opens.alias("opens"), starts.alias("starts"),
                         F.when(~opens | starts, F.col("line")).alias("line"))
            .repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()))
    return stored(rows, "lines_in_order").withColumn("range", F.shiftright("at", 33))


def _with_first_line(rows: DataFrame) -> DataFrame:
    """Lines of unfinished rows, with the place ``first`` of the line that each row starts on."""
    opened = F.when(F.col("opens"), F.struct("at", "starts", "file_name"))
    last = F.last(opened, ignorenulls=True)
    # One row for each range: what is still open at its end, and so at the start of those after it.
    ends = rows.groupBy("range").agg(F.max(opened).alias("open"))
    carried = broadcast_if_bounded(ends.select(
        F.col("range"), F.last("open", ignorenulls=True).over(
            Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)).alias("carried")))
    within = Window.partitionBy("range").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("open", last.over(within)).join(carried, "range")
            .withColumn("open", F.coalesce("open", "carried"))
            .where(F.col("open.starts") & (F.col("open.file_name") == F.col("file_name")))
            .select(F.col("open.at").alias("first"), "at", "line_id", "file_name", "line_no", "line"))


def broken_rows(lines: DataFrame) -> DataFrame:
    """``line_id, file_name, line_no, last_line_no, attribute, value`` for each attribute of each broken row.

    ``lines`` holds ``line_id, file_name, line_no, line``. The ids and the number are those of the line that the row
    starts on. Values are what an XML parser reads: references decoded, line breaks and tabs as spaces. Rows on
    one line, rows without an end and malformed ones give nothing.
    """
    rows = (_with_first_line(_in_file_order(lines)).groupBy("first")
            .agg(F.sort_array(F.collect_list(F.struct("at", "line_no", "line_id", "file_name", "line"))).alias("lines"))
            .where(F.size("lines") > 1))
    text = F.array_join(F.transform("lines", lambda line: line["line"]), "\n")
    rows = (rows.withColumn("element", F.regexp_extract(text, BROKEN_ROW, 0)).where("element <> ''")
            .withColumn("breaks", F.length("element") - F.length(F.replace("element", F.lit("\n"), F.lit(""))))
            .withColumn("parsed", F.from_xml(F.trim("element"), attribute_schema(["Id"]), XML_OPTIONS))
            .where(F.col("parsed").isNotNull() & F.col(f"parsed.{CORRUPT}").isNull()))
    names, values = (F.regexp_extract_all("element", F.lit(ATTRIBUTE), F.lit(group)) for group in (1, 2))
    start = F.col("lines")[0]
    attributes = rows.select(
        start["line_id"].alias("line_id"), start["file_name"].alias("file_name"), start["line_no"].alias("line_no"),
        F.col("lines")[F.col("breaks")]["line_no"].alias("last_line_no"),
        F.explode(F.arrays_zip(names.alias("name"), values.alias("quoted"))).alias("pair"))
    value = F.from_xml(F.concat(F.lit("<row value="), F.col("pair.quoted"), F.lit("/>")), attribute_schema(["value"]), XML_OPTIONS)
    return attributes.select("line_id", "file_name", "line_no", "last_line_no", F.col("pair.name").alias("attribute"),
                             value["_value"].alias("value"))
