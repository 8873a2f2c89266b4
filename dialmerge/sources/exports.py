"""Export files and their records as Spark tables.

An export's header decides which position feeds each field, so the header is
resolved once per file (a small table) and joined to the records.  Field f of
a record is the cell under the *last* header whose cleaned text is f; it is
missing when no header has that name or the record is too short.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dialmerge.functions.text import BOM, clean_header_name
from dialmerge.session import save

# Cleaned header names that feed a call field; every other column only rides in _raw.
MAPPED_FIELDS = [
    "call_date", "gmt_offset_now", "phone_number_dialed", "phone_number", "lead_id",
    "vendor_lead_code", "leadid", "first_name", "last_name", "address1", "call_notes",
    "campaign_id", "email", "list_description", "list_id", "status",
]

# Lead id candidates in the order they are tried.
LEAD_FIELDS = ["lead_id", "vendor_lead_code", "leadid"]

DEFAULT_PREFIX = "call-exports/"
BLOCK_LINES = 1 << 17  # lines that one task puts together, where the reader doesn't cut a text itself
_GLOB = re.compile(r"[\\*?\[\]{}]")  # characters that a reader takes for patterns


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def source_uri(bucket: Column, object_name: Column) -> Column:
    return F.concat(F.lit("gs://"), bucket, F.lit("/"), object_name)


def under_prefix(object_name: Column, prefix: str = DEFAULT_PREFIX) -> Column:
    """Case-sensitive, byte-for-byte prefix test on an object name."""
    return object_name.startswith(prefix)


def header_names(header: Column) -> Column:
    return F.transform(header, clean_header_name)


def last_position(names: Column, name: str) -> Column:
    """1-based position of the last occurrence of name in names, else NULL."""
    p = F.array_position(F.reverse(names), F.lit(name))
    return F.when(p > 0, F.size(names) - p + 1).cast("int")


def file_layouts(files: DataFrame) -> DataFrame:
    """One row per file with a header: its cleaned names, each mapped field's position
    and the raw JSON keys with the 0-based positions whose cells they take."""
    named = files.where(F.col("header").isNotNull()).withColumn("names", header_names(F.col("header")))
    pos = F.struct(*[last_position(F.col("names"), f).alias(f) for f in MAPPED_FIELDS])
    return named.withColumns({"pos": pos, "raw_keys": raw_keys(F.col("header"))})


def cell_at(cells: Column, position: Column) -> Column:
    """The cell at a 1-based position, NULL when the position is NULL or past the end."""
    return F.get(cells, position - 1)


def export_records(files: DataFrame, rows: DataFrame, file_columns=(),
                   keep_cells: bool = False) -> DataFrame:
    """Records with at least one cell of files with a header, one column per mapped field.

    Columns: file_id, row_no, the mapped fields (cell text exactly as written,
    NULL when missing), plus file_columns from the listing and, if keep_cells,
    the cells and the file's header and positions.
    """
    layouts = file_layouts(files)
    extra = [c for c in file_columns if c not in ("file_id",)]
    lay_cols = ["file_id", "pos", *extra]
    if keep_cells:
        lay_cols += ["header", "names", "raw_keys"]
    recs = with_parallelism(rows.where(F.size("cells") > 0).select("file_id", "row_no", "cells"))
    joined = recs.join(layouts.select(*lay_cols), "file_id")
    fields = [cell_at(F.col("cells"), F.col("pos")[f]).alias(f) for f in MAPPED_FIELDS]
    out = ["file_id", "row_no", *fields, *extra]
    if keep_cells:
        out += ["cells", "header", "names", "pos", "raw_keys"]
    return joined.select(*out)


def with_parallelism(df: DataFrame) -> DataFrame:
    """Spread a scan that came out in fewer partitions than the cluster has cores.

    A large input arrives in many splits and passes unchanged; a table held
    in one or two parquet row groups would otherwise run every later
    per-record expression in one or two tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def records_under_prefix(spark_files: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    return spark_files.where(under_prefix(F.col("object_name"), prefix))


def raw_keys(header: Column) -> Column:
    """The raw JSON keys of a header and the 0-based position each takes its cell from.

    A leading BOM of the first header is dropped; of identical header texts
    only the last position is kept.  Computed once per file.
    """
    keys = F.transform(header, lambda h, i: F.when(i == 0, F.regexp_replace(h, "^" + BOM, "")).otherwise(h))
    n = F.size(keys)
    winners = F.filter(
        F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
        lambda i: (i < n) & (n - F.array_position(F.reverse(keys), F.get(keys, i)) == i))
    return F.struct(F.transform(winners, lambda i: F.get(keys, i)).alias("keys"), winners.alias("at"),
                    n.alias("n"))


def raw_json_of(cells: Column, rk: Column) -> Column:
    """The record as a JSON object of original header text to cell (see raw_json)."""
    n = rk["n"]
    body = F.to_json(F.map_from_arrays(rk["keys"], F.transform(rk["at"], lambda i: F.get(cells, i))))
    surplus = F.to_json(F.slice(cells, n + 1, F.greatest(F.size(cells) - n, F.lit(1))))
    with_surplus = F.when(
        F.size(rk["keys"]) == 0, F.concat(F.lit('{"null":'), surplus, F.lit("}"))).otherwise(
        F.concat(F.substr(body, F.lit(1), F.length(body) - 1), F.lit(',"null":'), surplus, F.lit("}")))
    return F.when(F.size(cells) > n, with_surplus).otherwise(body)


def raw_json(cells: Column, header: Column) -> Column:
    """The record as a JSON object of original header text to cell.

    A leading BOM of the first header is dropped; of identical header texts the
    later cell wins; a short record gives nulls; surplus cells form a list
    under the key "null".
    """
    return raw_json_of(cells, raw_keys(header))


def fields_of_raw(raw: Column) -> dict[str, Column]:
    """Each mapped field's cell in a record kept as a JSON object of header to cell.

    The members in written order are the record's own header, so the last
    member whose cleaned name is the field supplies it.  All are NULL if the
    text isn't a JSON object.
    """
    members = F.from_json(raw, "map<string,string>", {"allowSingleQuotes": "false"})
    names, cells = header_names(F.map_keys(members)), F.map_values(members)
    return {f: cell_at(cells, last_position(names, f)) for f in MAPPED_FIELDS}


# CSV text as dialers write it.  Spaces before a cell are skipped.  A cell that then
# begins with a quote runs to the closing quote (two quotes mean one) and takes the
# text after it as it is; in any other cell quotes are plain text.  Possessive
# quantifiers keep the regex engine from recursing.
_QUOTED = r'"(?:[^"]++|"")*+'
_CELL = rf' *+(?:{_QUOTED}"[^,]*+|(?!")[^,]*+)'
_OPEN_END = rf'(?:{_CELL},)*+ *+{_QUOTED}\z'          # from a cell's start to the line's end inside quotes
_STILL_OPEN = rf'(?:[^"]++|"")*+(?:\z|"[^,]*+,{_OPEN_END})'  # the same from inside quotes
_ALL_QUOTED = r'^"[^"]*+"(?:,"[^"]*+")*+\z'            # quotes around every cell and nowhere else
_ENDS_CLOSED = r'^"[^",]++"(?:,"[^",]*+")*+\z'         # the same without commas in cells: closed from either start


def split_csv_record(raw: Column) -> Column:
    """Cells of one raw CSV record, unquoted.

    Most records have no quotes, or have them around every cell and nowhere
    else; these are cut at the separators.
    """
    cells = F.regexp_extract_all(F.concat(F.lit(","), raw), F.lit(rf', *+({_QUOTED}(?:"[^,]*+)?|[^,]*+)'), 1)

    def unquote(cell):
        inner = F.regexp_extract(cell, f"^{_QUOTED}", 0)
        rest = F.substr(cell, F.length(inner) + 2)
        return F.when(cell.startswith('"'), F.concat(
            F.replace(F.substr(inner, F.lit(2)), F.lit('""'), F.lit('"')), rest)).otherwise(cell)
    return (F.when(~raw.contains('"'), F.split(F.ltrim(raw), ", *"))
            .when(raw.rlike(_ALL_QUOTED), F.split(F.substr(raw, F.lit(2), F.length(raw) - 2), '","'))
            .otherwise(F.transform(cells, unquote)))


def line_effect(line: Column) -> Column:
    """What a line does to the quotes: 0 and 3 end it outside and inside them, 1 keeps the state, 2 turns it over."""
    either = 2 * line.rlike(f"^{_OPEN_END}").cast("int") + line.rlike(f"^{_STILL_OPEN}").cast("int")
    return F.when(~line.contains('"'), 1).when(line.rlike(_ENDS_CLOSED), 0).otherwise(either)


def _state(effect: Column, start) -> Column:
    """The quote state (1: inside quotes) that an effect turns the state start into."""
    return F.when(effect.isin(0, 3), effect % 2).otherwise((effect - 1 + start) % 2)


def _chained(rows: DataFrame, within: list[str], order: list[str]) -> DataFrame:
    """Add _n, the row's place, and _chain, the joint effect of all rows up to it."""
    w = Window.partitionBy(*within).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select("*", F.row_number().over(w).alias("_n"), F.count_if(F.col("_effect") == 2).over(upto).alias("_turns"))
    fixed = F.when(F.col("_effect").isin(0, 3), F.struct("_n", "_turns", (F.col("_effect") % 2).alias("state")))
    rows = rows.select("*", F.max(fixed).over(upto).alias("_fixed"))  # the last row that sets the state
    turned = F.col("_turns") - F.coalesce("_fixed._turns", F.lit(0))
    chain = F.when(F.col("_fixed").isNull(), 1 + turned % 2).otherwise(3 * ((F.col("_fixed.state") + turned) % 2))
    return rows.withColumn("_chain", chain.cast("int")).drop("_turns", "_fixed")


def csv_records(lines: DataFrame, key: str, block: str, order: str) -> DataFrame:
    """Put the lines of CSV texts together to records: key, record (from 1), cells.

    lines: key, block, order and line, a text cut at LF only.  Blocks, and the
    lines within each, follow one another by these columns.  A line break
    inside quotes belongs to its cell; the CR of a CRLF that ends a record does
    not.  An empty record has no cells.

    Whether a line ends inside quotes depends on whether it begins there.  So
    every line says what it does to either state - set it, keep it or turn it
    over - and such effects chain.  Each block is worked on by itself: it tells
    its joint effect and how many records begin in it for either state at its
    start.  Chaining the blocks then gives every block its true start, so that
    one long text is spread over as many tasks as it has blocks.

    The lines' texts stay where they are.  Only the effects are brought together
    by block, and what they come to is packed into one row for up to 64 lines
    whose order differs in the last six bits alone.
    """
    lines = save(lines.select(key, block, F.col(order).cast("long").alias("_at"), "line", line_effect(F.col("line")).alias("_effect")), "csv-lines")
    pack, place = F.expr("shiftright(_at, 6)"), F.expr("cast(_at & 63 as int)")

    marks = _chained(lines.select(key, block, "_at", "_effect"), [key, block], ["_at"])
    marks = marks.withColumn("_before", F.lag("_chain", 1, 1).over(Window.partitionBy(key, block).orderBy("_n")))

    def outside(effect: str, start: int) -> Column:
        return F.bit_or(F.when(_state(F.col(effect), start) == 0, F.expr("shiftleft(1L, cast(_at & 63 as int))")).otherwise(0))
    packs = marks.groupBy(key, block, pack.alias("_pack")).agg(F.max_by("_chain", "_n").alias("_chain"), F.array(*(
        F.struct(outside("_before", s).alias("begins"), outside("_chain", s).alias("ends")) for s in (0, 1))).alias("_lines"))
    packs = save(packs, "csv-packs")

    begun = F.array(*(F.sum(F.bit_count(F.col("_lines")[s]["begins"])) for s in (0, 1)))
    blocks = packs.groupBy(key, block).agg(F.max_by("_chain", "_pack").alias("_effect"), begun.alias("_begun"))
    blocks = _chained(blocks, [key], [block])
    by_block = Window.partitionBy(key).orderBy("_n")
    blocks = blocks.withColumn("_start", _state(F.lag("_chain", 1, 1).over(by_block), 0))
    ahead = F.sum(F.get("_begun", F.col("_start"))).over(by_block.rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select(F.col(key).alias("_key"), F.col(block).alias("_of"), "_start", F.coalesce(ahead, F.lit(0)).alias("_ahead"))

    packs = packs.join(blocks, F.col(key).eqNullSafe(F.col("_key")) & (F.col(block) == F.col("_of"))).select(
        "_key", "_of", "_pack", "_ahead", F.get("_lines", F.col("_start")).alias("_lines"))
    earlier = Window.partitionBy("_key", "_of").orderBy("_pack").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.col("_ahead") + F.coalesce(F.sum(F.bit_count("_lines.begins")).over(earlier), F.lit(0))
    # saved, so that Spark knows how small it is and doesn't move the lines to join it
    packs = save(packs.select("_key", "_of", "_pack", "_lines.begins", "_lines.ends", ahead.alias("_ahead")), "csv-numbers")

    lines = lines.join(packs, F.col(key).eqNullSafe(F.col("_key")) & (F.col(block) == F.col("_of")) & (pack == F.col("_pack")))
    upto = F.expr("bit_count(begins & shiftrightunsigned(-1L, 63 - cast(_at & 63 as int)))")
    record = (F.col("_ahead") + upto).cast("int")
    begins, ends = (F.getbit(c, place) == 1 for c in ("begins", "ends"))
    line = F.when(ends, F.regexp_replace("line", "\r$", "")).otherwise(F.col("line"))
    # most lines are a record each; only the others are brought together
    whole = lines.where(begins & ends).select(key, record.alias("record"), line.alias("_text"))
    parts = lines.where(~(begins & ends)).select(key, record.alias("record"), F.struct(block, "_at", line.alias("line")).alias("_part")) \
        .groupBy(key, "record").agg(F.array_sort(F.collect_list("_part")).alias("_parts"))
    joined = parts.select(key, "record", F.array_join(F.transform("_parts", lambda p: p["line"]), "\n").alias("_text"))
    text = F.when(F.col("record") == 1, F.regexp_replace("_text", "^" + BOM, "")).otherwise(F.col("_text"))
    return whole.unionByName(joined).select(key, "record", text.alias("_text")).select(
        key, "record", F.when(F.col("_text") == "", F.array().cast("array<string>")).otherwise(
            split_csv_record(F.col("_text"))).alias("cells"))


def read_upload_texts(uploads: DataFrame) -> DataFrame:
    """Records of CSV texts held in a column: upload_id, record_no, cells.

    The first line's record is the header, number 0, even if empty.  Later
    empty lines are no records.  An empty text has none at all.
    """
    lines = uploads.where("content != ''").select("upload_id", F.posexplode(F.split("content", "\n")).alias("_at", "line"))
    lines = lines.withColumn("_block", F.floor(F.col("_at") / BLOCK_LINES))
    records = csv_records(lines, "upload_id", "_block", "_at").where((F.col("record") == 1) | (F.size("cells") > 0))
    number = F.row_number().over(Window.partitionBy("upload_id").orderBy("record")) - 1
    return records.select("upload_id", number.alias("record_no"), "cells")


def same_path(path: Column) -> Column:
    """One spelling of a local file's path ('file:///x', 'file:/x' and '/x' alike)."""
    return F.regexp_replace(path, "^file:/+", "/")


def full_path(spark: SparkSession, path: Column) -> Column:
    """The path with the store it lies in, where it names none: the default file system."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    default = jvm.org.apache.hadoop.fs.FileSystem.getDefaultUri(conf).toString().rstrip("/")
    return F.when(path.startswith("/"), F.concat(F.lit(default), path)).otherwise(path)


def decoded(uri: Column) -> Column:
    """A file URI with its percent-encoded characters as they are in the file's name."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _lines_of_files(batches):
    """The lines of whole files, cut at LF, in order; invalid bytes become U+FFFD as in Spark's text reader."""
    import pyarrow as pa
    import pyarrow.fs as pafs
    for batch in batches:
        for path in batch.column("path").to_pylist():
            fs, name = pafs.FileSystem.from_uri(re.sub("^file:/+", "/", path))
            at, rest = 0, b""
            with fs.open_input_stream(name) as source:
                while chunk := source.read(1 << 22):
                    *lines, rest = (rest + chunk).split(b"\n")
                    if lines:
                        yield _numbered_lines(pa, path, at, lines)
                        at += len(lines)
            if rest:
                yield _numbered_lines(pa, path, at, [rest])


def _numbered_lines(pa, path, at, lines):
    text = [line.decode("utf-8", "replace") for line in lines]
    return pa.RecordBatch.from_arrays(
        [pa.array([path] * len(text)), pa.array(range(at, at + len(text)), pa.int64()), pa.array(text, pa.string())],
        ["path", "_id", "line"])


def hidden_name(path: Column) -> Column:
    """Whether Spark's file readers pass over the path: its last part begins with '_' or '.'."""
    return F.regexp_extract(path, "([^/]*)$", 1).rlike("^[_.]")


def read_lines(spark: SparkSession, listing: DataFrame, paths: list[str]) -> DataFrame:
    """path, _blk, _id and line of text files; _blk and _id order the lines of a file.

    Files whose names Spark's readers take for hidden are streamed by one task each.
    """
    hidden = listing.where(hidden_name(F.col("path"))).select("path")
    rest = [p for p in paths if p.rpartition("/")[2][:1] not in ("_", ".")]
    lines = hidden.repartition(max(1, len(paths) - len(rest))).mapInArrow(_lines_of_files, "path string, _id long, line string").select(
        "path", F.floor(F.col("_id") / BLOCK_LINES).alias("_blk"), "_id", "line")
    if rest:
        shown = spark.read.option("lineSep", "\n").text([_GLOB.sub(r"\\\g<0>", p) for p in rest]).select(
            decoded(F.col("_metadata.file_path")).alias("path"), F.col("_metadata.file_block_start").alias("_blk"),
            F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
        lines = shown.unionByName(lines) if len(rest) < len(paths) else shown
    return lines


def scan_exports(spark: SparkSession, listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Read CSV exports, each under its own header.

    listing: one row per file with file_id and path (a path Spark can read).
    Returns (files, rows): files holds file_id and header (the first record's
    cells, a leading BOM dropped), rows holds file_id, row_no (1-based record
    number after the header, empty records counted) and cells, for every
    record after the header; an empty record has no cells.  Both come from one
    saved pass over the files.

    Lines are read in file order and put together to records (see
    csv_records).  Cell counts may differ by record, so no shared
    schema can swap columns between files.  A large file is read and numbered
    in the blocks that Spark's reader cuts it into, line breaks in quotes
    across their edges included.
    """
    paths = [r["path"] for r in listing.select("path").collect()]
    if not paths:
        files = listing.select("file_id", F.lit(None).cast("array<string>").alias("header")).limit(0)
        rows = files.select("file_id", F.lit(0).alias("row_no"),
                            F.lit(None).cast("array<string>").alias("cells"))
        return files, rows
    named = save(listing.select("file_id", same_path(full_path(spark, F.col("path"))).alias("_path"),
                                F.monotonically_increasing_id().alias("_file")), "csv-files")
    lines = read_lines(spark, listing, paths).join(F.broadcast(named), same_path(full_path(spark, F.col("path"))) == F.col("_path"))
    recs = csv_records(lines, "_file", "_blk", "_id").join(F.broadcast(named), "_file").select("file_id", "record", "cells")
    recs = save(recs, "csv-records")
    files = recs.where(F.col("record") == 1).select("file_id", F.col("cells").alias("header"))
    rows = recs.where(F.col("record") > 1).select(
        "file_id", (F.col("record") - 1).cast("int").alias("row_no"), "cells")
    return files, rows
