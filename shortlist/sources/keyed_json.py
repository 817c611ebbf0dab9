"""Read UTF-8 files that each contain a single JSON object mapping codes to records.

Spark's JSON reader parses such a file in one task, so only small files are read whole. Large files
are read in parallel as text fragments, which are reassembled into one small object per record.
A record with a long array can be split further into *segments* between the objects of that array.
Oversized records in an entries table are handled the same way, each treated as a separate file.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortlist.functions.arrays import evaluate_once
from shortlist.functions.json_limits import quote_json_string
from shortlist.functions.json_values import (
    allow_duplicate_keys,
    as_list,
    is_large_json_object,
    members_as_text,
    members_as_written,
    with_json_object,
)
from shortlist.operators.exports import FIRST_POSITION
from shortlist.operators.joins import broadcast_if_small
from shortlist.operators.ordered import (
    RunningAggregate,
    running_max,
    with_running_aggregates,
    with_sequential_ids,
)
from shortlist.session import materialize, create_indexed_df
from shortlist.sources.files import staged

MAX_WHOLE_FILE_BYTES = 32 * 1024 * 1024
SLICE_BYTES = 4 * 1024 * 1024

# Spark's size limit for a single variant value.
_MAX_RECORD_BYTES = 128 * 1024 * 1024

# `entry_no` stores the offset within the file in this many low bits, and the file number above.
_OFFSET_BITS = 42

# Prefix that turns mid-file text such as `, "code": {...}` into the start of a JSON object.
_OBJECT_PREFIX = '{"": null'
# Prefix and suffix for a segment that starts or ends in the middle of a record's array.
_SEGMENT_PREFIX = _OBJECT_PREFIX + ', "": {"": ['
_SEGMENT_SUFFIX = "]}}"


def read_keyed_json(
    spark: SparkSession,
    path: str,
    code: str,
    largest_whole_file: int = MAX_WHOLE_FILE_BYTES,
    slice_bytes: int | None = None,
) -> DataFrame:
    """Read entries from a file, directory or glob as ``entry_no``, ``code`` and ``record_json``.

    ``entry_no`` increases across files in name order, and duplicate codes are not deduplicated.
    Files are read eagerly, and a missing or malformed file raises an error that names it.

    With ``slice_bytes``, a record's arrays can be any length. For large files, the entry then holds
    about that many bytes of each array and additional rows hold the rest; see ``FIRST_POSITION``.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .withColumn("file", F.input_file_name())
    )
    file_sizes = _file_sizes(files, path)
    file_numbers = create_indexed_df(spark, sorted(file_sizes), "file_no", "file")
    json_objects = files.filter(files.length <= largest_whole_file).selectExpr(
        "file", "0L AS start", "bigint(NULL) AS segment", "string(content) AS text"
    )
    if max(file_sizes.values()) <= largest_whole_file:
        return _entries(json_objects.join(file_numbers, "file"), code).drop(
            "record", "segment"
        )

    raw_fragments = spark.read.text(path, lineSep="}").filter(
        f"_metadata.file_size > {largest_whole_file}"
    )
    metadata_columns = (
        F.input_file_name().alias("file"),
        "_metadata.file_size",
        "_metadata.file_block_start",
    )
    with staged(
        _add_fragment_stats(raw_fragments.select(*metadata_columns, "value"))
    ) as fragments:
        _validate_byte_counts(fragments)
        json_objects = json_objects.union(_reassemble_records(fragments, slice_bytes))
        entries = _entries(json_objects.join(file_numbers, "file"), code)
    return _union_whole_and_sliced(entries, code)


def slice_long_entries(
    entries: DataFrame,
    code: str,
    largest_whole_entry: int = MAX_WHOLE_FILE_BYTES,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Split the arrays of a table's oversized entries into slices, like :func:`read_keyed_json`.

    The task that reads an oversized entry only validates it and splits it on closing braces.
    Parsing is then distributed, so its arrays can exceed the size limit for one JSON value. Other
    entries, including malformed ones, are unchanged. A table with no oversized entries costs one
    scan.
    """
    is_oversized = F.octet_length("record_json") > largest_whole_entry
    valid_oversized = entries.filter(
        F.when(is_oversized, is_large_json_object("record_json"))
    )
    keys, key_count = with_sequential_ids(
        valid_oversized.select("entry_no", code), "file_no", 0
    )
    if not key_count:
        return entries

    keys = broadcast_if_small(
        keys.withColumn("file", F.concat(F.lit("entry "), "entry_no")), key_count
    )
    with staged(
        _add_fragment_stats(_split_at_braces(entries.join(keys, "entry_no")))
    ) as fragments:
        segmented = _entries(
            _reassemble_records(fragments, slice_bytes).join(keys, "file"), code
        )
    sliced = (
        _union_whole_and_sliced(segmented, code)
        .withColumn("file_no", F.shiftright("entry_no", _OFFSET_BITS))
        .drop("entry_no", code)
        .join(keys, "file_no")
        .drop("file_no", "file")
    )
    return entries.join(keys, "entry_no", "left_anti").unionByName(
        sliced, allowMissingColumns=True
    )


def _split_at_braces(records: DataFrame) -> DataFrame:
    """Split each record into fragments as if it were a keyed JSON file, and repartition them."""
    prefixed_json = F.concat(F.lit('{"":'), "record_json")
    file_size = (F.octet_length(prefixed_json) + 1).alias("file_size")
    fragment = F.posexplode_outer("pieces").alias("file_block_start", "value")
    return (
        records.select("file", file_size, F.split(prefixed_json, r"\}").alias("pieces"))
        .select("file", "file_size", fragment)
        .repartition("file", "file_block_start")
    )


def _union_whole_and_sliced(entries: DataFrame, code: str) -> DataFrame:
    whole_entries = entries.filter("segment IS NULL").drop("record", "segment")
    segments = entries.filter("segment IS NOT NULL")
    if segments.isEmpty():
        return whole_entries
    return whole_entries.unionByName(
        _segments_to_slices(segments, code), allowMissingColumns=True
    )


def _file_sizes(files: DataFrame, path: str) -> dict[str, int]:
    """Return file sizes by name, raising on empty files, which Spark would silently skip."""
    sizes = dict(files.select("file", "length").collect())
    if empty_files := set(files.inputFiles()).difference(sizes):
        raise ValueError(f"Malformed export file: {min(empty_files)} is empty")
    if not sizes:
        raise FileNotFoundError(f"No export files at {path}")
    return sizes


def _entries(json_objects: DataFrame, code: str) -> DataFrame:
    """Explode JSON objects into one entry per member.

    Only the last member of a segment belongs to a split record.
    """
    allow_duplicate_keys(json_objects)
    unsegmented_members = F.when(F.col("segment").isNull(), members_as_text("text"))
    members = F.coalesce(
        unsegmented_members.otherwise(members_as_written("text")), _raise_malformed()
    )
    entries = (
        json_objects.withColumn("text", F.try_validate_utf8("text"))
        .select(
            "file_no", "start", "segment", F.explode(F.array(members)).alias("members")
        )
        .withColumn("last", F.size("members") - 1)
        .select("*", F.posexplode("members").alias("position", "member"))
        .filter("start = 0 AND coalesce(segment, 0) = 0 OR position > 0")
        .withColumn("record", F.col("file_no") * 2**_OFFSET_BITS + F.col("start"))
        .selectExpr(
            "record + position AS entry_no",
            f"member.name AS {code}",
            "member.json AS record_json",
            "record",
            "IF(position = last, segment, NULL) AS segment",
        )
    )
    return materialize(entries)


def _segments_to_slices(segments: DataFrame, code: str) -> DataFrame:
    """Convert each record's segments into one entry, plus one row per additional array slice.

    The first member of each later segment continues the last member of the previous one. A running
    total of array lengths gives each slice its start position. The JSON payloads are dropped before
    the window functions, so only a record's metadata is shuffled to a single task.
    """
    member = F.posexplode(members_as_text("record_json")).alias("place", "member")
    members = segments.select("record", "segment", "entry_no", code, member).select(
        "*", "member.*"
    )
    wrapped = members.withColumn(
        "text", F.concat(F.lit('{"list":'), "json", F.lit("}"))
    )
    array_length = F.array_size(as_list(F.col("parsed")["list"])).alias("length")
    join_keys = ["record", "segment", "place"]
    members = with_json_object(wrapped, "text", "parsed", key="entry_no")
    members = materialize(
        members.select(*join_keys, "entry_no", code, "name", "json", array_length)
    )

    record_window = Window.partitionBy("record").orderBy("segment", "place")
    member_window = Window.partitionBy("record", "member_no").orderBy("segment")
    is_member_start = (F.col("segment") == 0) | (F.col("place") > 0)
    indexed_members = (
        members.drop("json")
        .withColumns(
            {name: F.first(name).over(record_window) for name in ("entry_no", code)}
        )
        .withColumn("member_no", F.count_if(is_member_start).over(record_window))
        .withColumn("name", F.first("name").over(member_window))
        .withColumn("earlier", F.sum("length").over(member_window) - F.col("length"))
        .withColumn(
            "standing", F.max("member_no").over(Window.partitionBy("record", "name"))
        )
        .filter("member_no = standing")
        .join(members.select(*join_keys, "json").hint("merge"), join_keys)
        .withColumn("text", F.concat(quote_json_string("name"), F.lit(":"), "json"))
    )

    def to_record_json(text: Column | str) -> Column:
        return F.concat(F.lit("{"), text, F.lit("}")).alias("record_json")

    member_texts = F.sort_array(F.collect_list(F.struct("member_no", "text")))["text"]
    entries = (
        indexed_members.filter(is_member_start)
        .groupBy("entry_no", code)
        .agg(to_record_json(F.array_join(member_texts, ",")))
    )
    slices = indexed_members.filter(~is_member_start).select(
        "entry_no",
        code,
        to_record_json("text"),
        F.col("earlier").cast("int").alias(FIRST_POSITION),
    )
    return materialize(entries.unionByName(slices, allowMissingColumns=True))


def _raise_malformed(detail: str = "") -> Column:
    return F.raise_error(
        F.concat(F.lit("Malformed export file: "), "file", F.lit(detail))
    )


def _add_fragment_stats(fragments: DataFrame) -> DataFrame:
    """Add byte, quote and bracket counts to each fragment of text between closing braces.

    Fragments are processed independently and may start inside or outside a string literal, so open
    brackets are counted for both cases.
    """

    def count_brackets(unquoted: Column) -> Column:
        open_arrays = F.regexp_count(unquoted, F.lit(r"\[")) - F.regexp_count(
            unquoted, F.lit(r"\]")
        )
        return F.struct(
            F.regexp_count(unquoted, F.lit(r"\{")).alias("objects"),
            open_arrays.alias("lists"),
        )

    def count_unquoted_brackets(parity: int) -> Column:
        unquoted = F.array_join(
            F.filter("spans", lambda _, index: index % 2 == parity), ""
        )
        return evaluate_once(unquoted, count_brackets)

    spans = F.split(F.regexp_replace("value", r"\\.", ""), '"')
    return fragments.withColumn("spans", spans).select(
        "file",
        "file_size",
        "file_block_start",
        F.monotonically_increasing_id().alias("piece_id"),
        (F.octet_length("value") + 1).alias("bytes"),
        (F.size("spans") - 1).alias("quotes"),
        F.array(count_unquoted_brackets(0), count_unquoted_brackets(1)).alias("opened"),
        F.col("value").rlike(r"\A\s*+,\s*+\{").alias("goes_on_a_list"),
        "value",
    )


def _validate_byte_counts(fragments: DataFrame) -> None:
    """Raise if a file's fragment sizes sum to less than the file size.

    The final closing brace is inferred from these sizes. They fall short when the text reader
    strips a byte-order mark, which is not valid JSON and is also rejected in small files.
    """
    size_checks = fragments.groupBy("file").agg(
        (F.sum("bytes") < F.max("file_size")).alias("short")
    )
    if file_name := size_checks.filter("short").agg(F.min("file")).first()[0]:
        raise ValueError(
            f"Malformed export file: {file_name} begins with a byte-order mark"
        )


def _reassemble_records(fragments: DataFrame, slice_bytes: int | None) -> DataFrame:
    """Concatenate fragments into JSON objects that each end with a record, with ``start`` offsets.

    ``segment`` increases across the parts of a split record and is null for other records.
    """
    is_continuation = F.col("segment") > 0
    # Splitting removed each fragment's closing brace, except for trailing text at the end of a file.
    restored_fragment = "struct(end, value || IF(end <= file_size, '}', '') AS text)"
    body = F.expr(f"array_join(sort_array(collect_list({restored_fragment})).text, '')")
    prefixed_body = (
        F.when(
            is_continuation,
            F.concat(F.lit(_SEGMENT_PREFIX), F.regexp_replace(body, r"\A(\s*),", "$1")),
        )
        .when(F.col("start") > 0, F.concat(F.lit(_OBJECT_PREFIX), body))
        .otherwise(body)
    )
    ends_before_eof = F.max("end") < F.max("file_size")
    ends_in_array = ends_before_eof & (F.max_by("depth", "end") > 1)
    suffix = (
        F.when(ends_in_array, _SEGMENT_SUFFIX).when(ends_before_eof, "}").otherwise("")
    )
    return (
        _assign_fragments_to_records(fragments.drop("value"), slice_bytes)
        .join(fragments.select("piece_id", "value"), "piece_id")
        .groupBy("file", "start", "segment")
        .agg(
            F.concat(prefixed_body, suffix).alias("text"),
            (is_continuation | ends_in_array).alias("is_cut"),
        )
        .selectExpr("file", "start", "IF(is_cut, segment, NULL) AS segment", "text")
    )


def _assign_fragments_to_records(
    fragments: DataFrame, slice_bytes: int | None
) -> DataFrame:
    """Add each fragment's record ``start`` offset, ``segment`` and nesting ``depth`` at its end.

    A running quote count identifies braces inside string literals. Running totals of the remaining
    brackets show where nesting returns to the top level, or to an array directly inside a record.
    """
    with_offsets = with_running_aggregates(
        fragments,
        ["file"],
        ["file_block_start", "piece_id"],
        end=RunningAggregate("bytes"),
        all_quotes=RunningAggregate("quotes"),
    ).selectExpr(
        "*",
        "int((all_quotes - quotes) % 2) AS in_string",
        "opened[in_string].lists AS list_step",
        "list_step + opened[in_string].objects - IF(all_quotes % 2 = 0, 1, 0) AS step",
    )
    with_depth = with_running_aggregates(
        with_offsets,
        ["file"],
        ["end"],
        depth=RunningAggregate("step"),
        lists=RunningAggregate("list_step"),
    )

    def last_offset_where(condition: str) -> RunningAggregate:
        return running_max(F.expr(f"IF(in_string = 0 AND {condition}, end - bytes, 0)"))

    is_element_boundary = (
        "depth - step = 3 AND lists - list_step = 1 AND goes_on_a_list"
    )
    with_boundaries = with_running_aggregates(
        with_depth,
        ["file"],
        ["end"],
        start=last_offset_where("depth - step = 1"),
        cut=last_offset_where(is_element_boundary if slice_bytes else "false"),
    ).withColumn("cut", F.greatest("cut", "start"))
    # Without a size limit, an unclosed bracket would merge the rest of the file into one record.
    is_within_limit = F.col("end") - F.col("cut") <= _MAX_RECORD_BYTES
    segment = F.expr(f"(cut - start) div {slice_bytes or 1}")
    size_error = _raise_malformed(" has over 128 MiB that cannot be cut")
    return with_boundaries.withColumn(
        "segment", F.when(is_within_limit, segment).otherwise(size_error)
    )
