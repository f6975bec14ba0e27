"""Loading CSV files that land as rows of a ``landing_files`` table.

Each landing row is one file: ``folder``, ``file_name``, ``content`` (bytes) and
``modified_at``.  Everything that touches the data is a Spark expression:

* decoding picks, per file, the first of UTF-8, UTF-8 with BOM, cp1252 and
  Latin-1 that decodes all of it (``is_valid_utf8``; a Latin-1 decode plus a
  ``translate`` of the cp1252 letters in 0x80-0x9F);
* records and fields are cut at the line breaks and commas outside quotes, so
  quoted cells may hold both, at any length;
* ``posexplode`` turns a file into one row per record, so the rows of a large
  file spread over tasks after the first stage;
* header cleaning and de-duplication are higher-order array expressions;
* type inference is one aggregation over the exploded cells, combined on
  the map side.

Each file is decoded once; its records are written to the checkpoint folder and
read from there. Only per-file metadata (names, types, status) reaches the
driver, which then writes one table per loaded file.
"""

from __future__ import annotations

import codecs
import hashlib
import warnings

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.plans.publish import current_table, new_run_id, publish_table, record_all, register

# Cell values read as missing: the markers spreadsheet and dataframe exports
# write for missing values (the default set of the pandas CSV reader), plus the
# empty cell.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Bytes 0x80-0x9F that cp1252 maps to letters other than the Latin-1 control
# characters, derived from the codec; a file holding any other byte of that
# range cannot be cp1252 and is read as Latin-1.
_CP1252_FROM, _CP1252_TO, _CP1252_UNDEFINED = "", "", ""
for _b in range(0x80, 0xA0):
    try:
        _CP1252_TO += codecs.decode(bytes([_b]), "cp1252")
        _CP1252_FROM += chr(_b)
    except UnicodeDecodeError:
        _CP1252_UNDEFINED += chr(_b)

# So many lines of a file are written by one task.
TASK_LINES = 50_000

_INTEGER = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def decode_content(content: Column) -> Column:
    """File bytes as text in the first encoding that decodes all of them; BOM removed."""
    raw = content.cast("string")
    utf8 = F.when(F.is_valid_utf8(raw), F.decode(content, "UTF-8"))
    latin1 = F.decode(content, "ISO-8859-1")
    cp1252 = F.when(~latin1.rlike(f"[{_CP1252_UNDEFINED}]"),
                    F.translate(latin1, _CP1252_FROM, _CP1252_TO))
    return F.regexp_replace(F.coalesce(utf8, cp1252, latin1), "^\ufeff", "")


# Noncharacters of Unicode, which no text holds, in place of the breaks between records and fields.
_RECORD, _FIELD = "\uffff", "\ufffe"


def clean_name(c: Column) -> Column:
    """Upper-case; runs outside A-Z0-9 become '_'; outer '_' stripped; 'COL' rules."""
    s = F.regexp_replace(F.upper(F.coalesce(c, F.lit(""))), "[^A-Z0-9]+", "_")
    s = F.regexp_replace(s, "^_+|_+$", "")
    s = F.when(s == "", F.lit("COL")).otherwise(s)
    return F.when(s.rlike("^[0-9]"), F.concat(F.lit("COL_"), s)).otherwise(s)


def unique_names(names: Column) -> Column:
    """Keep the first use of a name; repeats take the smallest free suffix _1, _2, ..."""
    return F.aggregate(
        names, F.array().cast("array<string>"),
        lambda acc, x: F.concat(acc, F.array(F.filter(
            F.transform(F.sequence(F.lit(0), F.size(acc) + 1),
                        lambda k: F.when(k == 0, x).otherwise(F.concat(x, F.lit("_"), k.cast("string")))),
            lambda cand: ~F.array_contains(acc, cand))[0])))


def clean_header(cell: Column, place: Column) -> Column:
    """A column name from a header cell; an empty cell is named by its place from 0."""
    return F.when(cell == "", F.concat(F.lit("UNNAMED_"), place.cast("string"))).otherwise(clean_name(cell))


def _marked(text: Column) -> Column:
    """The text with its record and field breaks replaced; those between quotes stay."""
    def outside(part: Column) -> Column:
        return F.translate(F.regexp_replace(part, r"\r\n?", "\n"), "\n,", _RECORD + _FIELD)

    # Every second part between quote signs lies inside a quoted cell.
    return F.array_join(F.transform(F.split(text, '"', -1), lambda part, i: F.when(i % 2 == 0, outside(part)).otherwise(part)), '"')


def _cells(record: Column) -> Column:
    """The fields of a record without their quotes."""
    def unquoted(cell: Column) -> Column:
        return F.when(cell.startswith('"'), F.replace(F.regexp_replace(cell, '^"|"$', ""), F.lit('""'), F.lit('"'))).otherwise(cell)

    return F.transform(F.split(record, _FIELD, -1), unquoted)


def landing_records(landing: DataFrame) -> DataFrame:
    """One row per record of every '.csv' file: (folder, file_name, modified_at, n_cols, pos, record).

    ``pos`` 0 is the header, the first line that is not blank, and ``n_cols``
    its number of fields. A file without any such line keeps one row with a NULL
    record so that it can be reported.
    """
    files = landing.where(F.col("file_name").endswith(".csv"))
    files = files.select("folder", "file_name", "modified_at", _marked(decode_content(F.col("content"))).alias("text"))
    text = F.regexp_replace("text", f"^{_RECORD}+|{_RECORD}$", "")
    files = files.select("folder", "file_name", "modified_at", F.when(text != "", F.split(text, _RECORD, -1)).alias("records"))
    return files.select("folder", "file_name", "modified_at",
                        F.size(F.split(F.get("records", F.lit(0)), _FIELD, -1)).alias("n_cols"),
                        F.posexplode_outer("records").alias("pos", "record"))


def stored_records(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """The records of stored '.csv' files of any size, as ``landing_records`` gives them.

    ``path`` names the files, or folders ``<name>.csv`` that hold one file each.
    Spark reads a file in blocks, so no task holds all of it. A line break between
    quotes belongs to its cell: the quote signs of each block are counted first,
    which tells whether the next block begins inside a cell. Lines end with a line
    feed; a file with carriage returns only is one line.
    """
    # A data file within a folder is named after the folder.
    name = F.regexp_extract(F.url_decode(F.replace(F.col("path"), F.lit("+"), F.lit("%2B"))), r"([^/]+\.csv)(/[^/]+)?$", 1)
    # Spark reads no rows from an empty file, so files are listed apart from their times.
    files = spark.createDataFrame([(p,) for p in spark.read.text(path).inputFiles()], "path string").select(name.alias("file_name"))
    times = spark.read.format("binaryFile").load(path).select(F.col("_metadata.file_path").alias("path"), "modificationTime").select(
        name.alias("file_name"), F.col("modificationTime").alias("modified_at"))
    files = files.where("file_name <> ''").join(times, "file_name", "left").withColumn("folder", F.lit(folder))
    latin1 = F.decode(F.col("value").cast("binary"), "ISO-8859-1")
    plain = F.is_valid_utf8("value") & (F.octet_length("value") == F.char_length("value"))
    quotes = F.octet_length("value") - F.octet_length(F.replace(F.col("value"), F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), "value", quotes.alias("quotes"),
        F.is_valid_utf8("value").alias("utf8"),
        F.when(plain, False).otherwise(latin1.rlike(f"[{_CP1252_UNDEFINED}]")).alias("beyond_cp1252"))
    # Counts up to a line, within its block; a record begins where an even number of quote signs lies before.
    so_far = Window.partitionBy("path", "block").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumn("odd", (F.sum("quotes").over(so_far) - F.col("quotes")) % 2)
    lines = lines.withColumn("begun_odd", F.sum("odd").over(so_far)).withColumn("begun_even", F.sum(1 - F.col("odd")).over(so_far))
    blocks = lines.groupBy("path", "block").agg(
        (F.sum("quotes") % 2).alias("quotes"), F.sum("odd").alias("odd"), F.sum(1 - F.col("odd")).alias("even"),
        F.bool_and("utf8").alias("utf8"), F.bool_or("beyond_cp1252").alias("beyond_cp1252"))
    # One row for each block, so these windows are small.
    whole = Window.partitionBy("path")
    before = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("inside", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
    blocks = blocks.select(
        "path", "block", "inside", F.coalesce(F.sum(F.when(F.col("inside") == 1, F.col("odd")).otherwise(F.col("even"))).over(before), F.lit(0)).alias("begun"),
        F.when(F.bool_and("utf8").over(whole), "UTF-8").when(F.bool_or("beyond_cp1252").over(whole), "ISO-8859-1").otherwise("cp1252").alias("encoding"))
    lines = lines.drop("utf8", "beyond_cp1252").join(F.broadcast(blocks), ["path", "block"])
    text = F.when(F.col("encoding") == "UTF-8", F.col("value")).when(
        F.col("encoding") == "cp1252", F.translate(latin1, _CP1252_FROM, _CP1252_TO)).otherwise(latin1)
    lines = lines.select(
        "path", "block", "line", text.alias("text"), (F.col("begun") + F.when(F.col("inside") == 1, F.col("begun_odd")).otherwise(F.col("begun_even"))).alias("number"),
        ((F.col("odd") == F.col("inside")) & (F.col("quotes") % 2 == 0)).alias("whole"))
    parts = lines.where(~F.col("whole")).groupBy("path", "number").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("block", "line", "text"))), lambda x: x["text"]), "\n").alias("text"))
    texts = lines.where("whole").select("path", "number", "text").unionByName(parts.select("path", "number", "text"))
    text = F.when(F.col("number") == 1, F.regexp_replace("text", "^\ufeff", "")).otherwise(F.col("text"))
    marked = F.regexp_replace(_marked(text), f"{_RECORD}$", "")
    records = texts.select(F.lit(folder).alias("folder"), name.alias("file_name"), "number", F.posexplode(F.split(marked, _RECORD, -1)).alias("part", "record"))
    records = records.where("record <> ''")
    place = F.struct("number", "part")
    headers = records.groupBy("file_name").agg(F.min(place).alias("first"), F.min_by("record", place).alias("header"))
    headers = files.join(headers, "file_name", "left").select("folder", "file_name", "modified_at", "first", "header",
                                                               F.size(F.split("header", _FIELD, -1)).alias("n_cols"))
    same_line = F.col("number") == F.col("first.number")
    data = records.drop("folder").join(F.broadcast(headers), "file_name").where(place > F.col("first"))
    pos = F.col("number") - F.col("first.number") + F.col("part") - F.when(same_line, F.col("first.part")).otherwise(0)
    columns = ["folder", "file_name", "modified_at", "n_cols"]
    return headers.select(*columns, F.lit(0).cast("long").alias("pos"), F.col("header").alias("record")).unionByName(
        data.select(*columns, pos.cast("long").alias("pos"), "record"))


def parse_files(landing: DataFrame):
    """Parse every '.csv' landing file, given whole or already cut into records.

    Returns ``(files, rows)``: ``files`` has one row per file with its table
    name, raw headers, clean unique names, status and kept row count;
    ``rows`` has one row per data line with its ``line_number`` (from 1), the
    cells after missing-value markers became NULL, and ``kept`` (not all NULL).
    """
    ensure_checkpoint_dir(landing.sparkSession)
    records = (landing if "record" in landing.columns else landing_records(landing)).checkpoint()
    headers = records.where(F.coalesce(F.col("pos"), F.lit(0)) == 0).select(
        "folder", "file_name", "modified_at", _cells(F.col("record")).alias("raw_headers"))
    headers = headers.withColumn(
        "columns", F.when(F.col("raw_headers").isNotNull(), unique_names(F.transform("raw_headers", clean_header))))

    n_cols = F.col("n_cols")
    data = records.where(F.col("pos") > 0).select(
        "folder", "file_name", F.col("pos").alias("line_number"), F.col("record").alias("line"), "n_cols",
        _cells(F.col("record")).alias("cells"))
    tokens = F.array(*[F.lit(t) for t in MISSING_TOKENS])
    # A short record is filled up with missing cells.
    padded = F.concat(F.slice("cells", 1, n_cols), F.array_repeat(F.lit(""), F.greatest(n_cols - F.size("cells"), F.lit(0))))
    values = F.transform(padded,
                         lambda v: F.when(~F.array_contains(tokens, F.coalesce(v, F.lit(""))), v))
    blank = F.coalesce(F.col("line"), F.lit("")) == ""
    rows = data.select(
        "folder", "file_name", "line_number", blank.alias("blank"),
        (F.size("cells") > n_cols).alias("too_wide"),
        values.alias("values"),
    ).withColumn("kept", ~F.col("blank") & F.exists("values", lambda v: v.isNotNull()))

    per_file = rows.groupBy("folder", "file_name").agg(
        F.count_if(~F.col("blank")).alias("data_lines"),
        F.count_if(F.col("kept")).alias("kept_rows"),
        F.max(F.col("too_wide") & ~F.col("blank")).alias("too_wide"))
    files = headers.join(per_file, ["folder", "file_name"], "left").select(
        "folder", "file_name", "modified_at",
        clean_name(F.regexp_replace("file_name", r"\.csv$", "")).alias("table_name"),
        "raw_headers", "columns",
        F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
        F.coalesce("kept_rows", F.lit(0)).alias("kept_rows"),
        F.coalesce("too_wide", F.lit(False)).alias("too_wide"))

    readable = F.col("raw_headers").isNotNull() & ~F.col("too_wide")
    candidate = readable & (F.col("data_lines") > 0)
    # Byte order of names within a folder decides which file claims a table name.
    first = Window.partitionBy("folder", "table_name", candidate).orderBy("file_name")
    files = files.withColumn("claim", F.row_number().over(first))
    status = (F.when(~readable, "failed").when(F.col("data_lines") == 0, "skipped")
              .when(F.col("claim") > 1, "failed").otherwise("loaded"))
    files = files.withColumn("status", status).withColumn(
        "rows", F.when(status == "loaded", F.col("kept_rows").cast("bigint"))
        .when(status == "skipped", F.lit(0).cast("bigint")))
    return files, rows.where(F.col("kept"))


def infer_types(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Per loaded file and column position: the inferred type of its kept values."""
    loaded = files.where(F.col("status") == "loaded").select("folder", "file_name", "columns")
    cells = rows.join(loaded.select("folder", "file_name"), ["folder", "file_name"]).select(
        "folder", "file_name", F.posexplode("values").alias("position0", "v"))
    v = F.col("v")
    stats = cells.groupBy("folder", "file_name", "position0").agg(
        F.count(v).alias("present"), F.count(F.lit(1)).alias("all_rows"),
        # An integer beyond 64 bits can only be stored as a double.
        F.bool_and(v.isNull() | (v.rlike(_INTEGER) & v.try_cast("bigint").isNotNull())).alias("ints"),
        F.bool_and(F.coalesce(v.rlike(_NUMBER), F.lit(True))).alias("nums"),
        F.bool_and(F.coalesce(F.lower(v).isin("true", "false"), F.lit(True))).alias("bools"))
    kind = (F.when(F.col("present") == 0, "double").when(F.col("ints"), "bigint")
            .when(F.col("nums"), "double")
            .when(F.col("bools") & (F.col("present") == F.col("all_rows")), "boolean")
            .otherwise("string"))
    positions = loaded.select("folder", "file_name",
                              F.posexplode("columns").alias("position0", "column_name"))
    return positions.join(stats.select("folder", "file_name", "position0", kind.alias("t")),
                          ["folder", "file_name", "position0"], "left").select(
        "folder", "file_name", "position0", "column_name",
        F.coalesce(F.col("t"), F.lit("double")).alias("inferred_type"))


def csv_schema_inference(landing: DataFrame) -> DataFrame:
    """One row per column of every loaded file: position, raw header, name, type."""
    files, rows = parse_files(landing)
    types = infer_types(files, rows)
    heads = files.where(F.col("status") == "loaded").select(
        "folder", "file_name", F.posexplode("raw_headers").alias("position0", "raw_header"))
    return types.join(heads, ["folder", "file_name", "position0"]).select(
        "folder", "file_name", (F.col("position0") + 1).cast("bigint").alias("position"),
        "raw_header", "column_name", "inferred_type")


def typed_value(v: Column, kind: str) -> Column:
    if kind == "bigint":
        return v.cast("bigint")
    if kind == "double":
        return v.cast("double")
    if kind == "boolean":
        return F.lower(v) == "true"
    return v


def _typed_columns(cols: list) -> list[Column]:
    return [typed_value(F.col("values")[c["position0"]], c["inferred_type"]).alias(c["column_name"]) for c in cols]


def _file_digest(entry) -> str:
    return hashlib.md5(f"{entry['folder']}/{entry['file_name']}".encode()).hexdigest()


def write_replaced(spark: SparkSession, stored: DataFrame, replaced: list, root: str, database: str, run_id: str) -> dict[int, str]:
    """Write the table versions that a later file of the same load replaces; return their paths by number.

    Nobody reads them from the catalog in between, so all files with the same
    columns are written by one job, each into its own folder, and recorded at once.
    Files whose job fails are left to be written one by one.
    """
    alike = {}
    for i, entry in replaced:
        alike.setdefault(tuple(tuple(c) for c in entry["cols"]), []).append((i, entry))
    written = {}
    for k, group in enumerate(alike.values()):
        path = f"{root.rstrip('/')}/{database}/_replaced/v-{run_id}-{k:05d}"
        # No cleaned column name holds a hyphen.
        rows = stored.where(F.col("file_id").isin([_file_digest(entry) for _, entry in group])).select(
            F.col("file_id").alias("file-id"), *_typed_columns(group[0][1]["cols"]))
        try:
            rows.write.partitionBy("file-id").parquet(path)
        except PySparkException as error:
            warnings.warn(f"{len(group)} files are written one by one: {error}", stacklevel=2)
            continue
        written |= {i: f"{path}/file-id={_file_digest(entry)}" for i, entry in group}
    written = dict(sorted(written.items()))
    names = {i: entry["table_name"] for i, entry in replaced}
    record_all(spark, root, [(database, names[i], path, f"{run_id}-{i:05d}") for i, path in written.items()])
    return written


def load_csv_folders(spark: SparkSession, landing: DataFrame, root: str,
                     folders: list[str] | None = None, database: str = "staging") -> DataFrame:
    """Load every '.csv' file of the given folders into one raw table per file.

    Folders are loaded in ascending order, files within a folder in byte order
    of their names; a later load replaces a table of the same name.  A folder
    that has no landing rows at all raises an error.  A file whose table cannot
    be written is reported as failed, its table stays as it was, and the next
    file is loaded.  Returns the per-file report (folder, file_name, table_name,
    status, rows).
    """
    if folders is not None:
        landing = landing.where(F.col("folder").isin(list(folders)))
        known = {r[0] for r in landing.select("folder").distinct().collect()}
        if missing := sorted(set(folders) - known):
            raise FileNotFoundError(f"landing folder not found: {missing}")
    files, rows = parse_files(landing)
    files = files.checkpoint()
    types = infer_types(files, rows)
    plan = (files.where(F.col("status") == "loaded")
            .join(types.groupBy("folder", "file_name").agg(
                F.sort_array(F.collect_list(F.struct("position0", "column_name", "inferred_type")))
                .alias("cols")), ["folder", "file_name"])
            .select("folder", "file_name", "table_name", "cols", "rows")
            .orderBy("folder", "file_name").collect())
    run_id = new_run_id()
    # The parsed rows go into one folder for each file, so that a table reads its own rows only.
    parsed = f"{ensure_checkpoint_dir(spark)}/csv-rows-{run_id}"
    file_id = F.md5(F.concat_ws("/", "folder", "file_name"))
    # A large file is dealt out in blocks of lines.
    (rows.select(file_id.alias("file_id"), "values", F.floor(F.col("line_number") / TASK_LINES).alias("block"))
     .repartition("file_id", "block").drop("block").write.partitionBy("file_id").parquet(parsed))
    stored = spark.read.schema("values array<string>, file_id string").parquet(parsed)
    newest = {entry["table_name"]: i for i, entry in enumerate(plan)}
    replaced = [(i, entry) for i, entry in enumerate(plan) if i < newest[entry["table_name"]] and entry["rows"]]
    written = write_replaced(spark, stored, replaced, root, database, run_id)
    failed = []
    for i, entry in enumerate(plan):
        if i in written:
            continue
        own = _file_digest(entry)
        try:
            publish_table(spark, stored.where(F.col("file_id") == own).select(*_typed_columns(entry["cols"])),
                          root, database, entry["table_name"], f"{run_id}-{i:05d}")
        except PySparkException as error:
            warnings.warn(f"{entry['folder']}/{entry['file_name']} was not loaded: {error}", stacklevel=2)
            failed.append(own)
            # The table then holds the file loaded before this one.
            if before := [path for j, path in written.items() if j < i and plan[j]["table_name"] == entry["table_name"]]:
                register(spark, database, entry["table_name"], before[-1])
    broken = file_id.isin(failed) if failed else F.lit(False)
    return files.select("folder", "file_name", "table_name", F.when(broken, "failed").otherwise(F.col("status")).alias("status"),
                        F.when(~broken, F.col("rows")).alias("rows"))


MATCH_TABLE = "ODI_MATCHES_DATA"
MERGED_MATCHES = "landed_matches"


def match_key_text(v: Column) -> Column:
    """A match ID cell as key text: trimmed, empty NULL, whole numbers without decimals."""
    t = F.nullif(F.trim(v, F.lit(" ")), F.lit(""))
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)\.0*$", 1)
    return F.when(whole != "", whole).otherwise(t)


def landed_match_versions(landing: DataFrame) -> DataFrame:
    """Every row of every loaded match file, keyed by its match ID text."""
    # Other files are not even decoded.
    files, rows = parse_files(landing.where(clean_name(F.regexp_replace("file_name", r"\.csv$", "")) == MATCH_TABLE))
    matches = files.where(F.col("status") == "loaded") \
        .select("folder", "file_name", "modified_at", "columns")
    j = rows.join(matches, ["folder", "file_name"])
    pos = F.array_position("columns", F.lit("MATCH_ID"))
    key = match_key_text(F.when(pos > 0, F.element_at("values", pos.cast("int"))))
    return j.select(key.alias("match_id"), "folder", "file_name",
                    F.col("line_number").cast("bigint").alias("line_number"), "modified_at",
                    F.map_from_arrays("columns", "values").alias("record")) \
        .where(F.col("match_id").isNotNull())


def latest_per_match(versions: DataFrame) -> DataFrame:
    """The version of each match from the file applied last, then the later line.

    A ``max`` over an ordered struct: it combines partially on the map side,
    so a match ID repeated across many files never gathers in one task.
    """
    order = F.struct("modified_at", "folder", "file_name", "line_number")
    version = F.struct("folder", "file_name", "line_number", "modified_at", "record")
    best = versions.groupBy("match_id").agg(F.max_by(version, order).alias("v"))
    return best.select("match_id", "v.folder", "v.file_name", "v.line_number", "v.modified_at",
                       "v.record")


def upsert_landed_matches(spark: SparkSession, landing: DataFrame, root: str,
                          database: str = "staging") -> DataFrame:
    """Merge landed match files into the stored match table keyed by match ID.

    The merge is a pure function of the stored table and the landed versions
    (latest by file order, then line), so applying a batch a second time, or
    rerunning after a stop, leaves the table unchanged.
    """
    incoming = landed_match_versions(landing)
    stored = current_table(spark, root, database, MERGED_MATCHES)
    merged = latest_per_match(incoming if stored is None else stored.unionByName(incoming))
    path = publish_table(spark, merged, root, database, MERGED_MATCHES, new_run_id())
    return spark.read.parquet(path).select("match_id", "folder", "file_name", "line_number")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder named by the session (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir")
    if not configured:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    sc.setCheckpointDir(configured)
    return configured
