"""Flatten the three nested exports: applicants, vacancies and the candidacies for each vacancy.

An export is a table of entries with ``entry_no``, a code and ``record_json``. Codes are not unique;
the *current* entry for a code is the readable one with the highest ``entry_no``.

A long list may be split across rows. The entry holds the start of the list, and the rest is stored
in *slices*: additional rows with the same ``entry_no`` whose record contains only the chunk
starting at offset ``FIRST_POSITION``. That column is null for the entries themselves and is
optional in tables without slices.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.domain import (
    APPLICANT_CODE,
    EXPORT_FIELD_NAMES,
    JOB_CODE,
    LISTING_TITLE,
    STATUS,
)
from shortlist.functions.arrays import array_literal
from shortlist.functions.json_values import (
    as_list,
    as_object,
    as_text,
    as_text_or_blank,
    with_json_object,
)
from shortlist.functions.text import or_blank
from shortlist.operators.joins import (
    broadcast_if_small,
    broadcast_or_shuffle,
    force_shuffle_join,
)
from shortlist.session import collect_at_most, materialize, repartition_small_input

# JSON sections to flatten. If a field appears in several, the first section takes precedence.
APPLICANT_SECTIONS = ("informacoes_pessoais", "infos_basicas")
JOB_SECTIONS = ("perfil_vaga", "informacoes_basicas")

CANDIDACY_KEY = (JOB_CODE, "list_position")

CV_COLUMN = "cv_completo"
HISTORY_COLUMN = "historico_profissional_texto"
LISTING_MODALITY = "modalidade_vaga_prospect"
OTHER_FIELDS = "other_fields"
FIRST_POSITION = "first_position"

_FIELD_TYPES = {"idade": "bigint"}
_MAX_PLAN_COLUMNS = 50_000


@dataclass(frozen=True)
class OtherFields:
    """Catch-all for fields without a dedicated column, except ``withheld`` (case-insensitive)."""

    withheld: Collection[str] = ()


# Maps each output column to its source field, or to the catch-all for the remaining fields.
Fields = Mapping[str, str | OtherFields]

# A row-wise transform that replaces the entries' columns but preserves the code and ``entry_no``.
Derivation = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Exports:
    """The entries of the three exports."""

    applicants: DataFrame
    vacancies: DataFrame
    prospects: DataFrame

    def stacked(self) -> DataFrame:
        """Union all entries, adding ``export_name`` and renaming each key column to ``code``."""
        tagged_dfs = [
            entries.select(F.lit(name), "entry_no", key_col, "record_json")
            for name, entries, key_col in (
                ("applicants", self.applicants, APPLICANT_CODE),
                ("vacancies", self.vacancies, JOB_CODE),
                ("prospects", self.prospects, JOB_CODE),
            )
        ]
        return reduce(DataFrame.union, tagged_dfs).toDF(
            "export_name", "entry_no", "code", "record_json"
        )

    def first_and_later(self) -> tuple["Exports", "Exports"]:
        """Split the exports into each code's earliest readable entry and all remaining entries."""

        def split_entries(entries: DataFrame, key_col: str) -> list[DataFrame]:
            by_code = filter_readable_entries(entries).groupBy(key_col)
            earliest = materialize(
                by_code.agg(F.min("entry_no").alias("entry_no")).drop(key_col)
            )
            earliest = broadcast_or_shuffle(earliest, earliest.count())
            return [
                entries.join(earliest, "entry_no", how)
                for how in ("left_semi", "left_anti")
            ]

        first, later = map(
            Exports,
            split_entries(self.applicants, APPLICANT_CODE),
            split_entries(self.vacancies, JOB_CODE),
            split_entries(self.prospects, JOB_CODE),
        )
        return first, later


def unreadable_entries(entries: DataFrame) -> DataFrame:
    """Return the entries whose record is null, malformed or not a JSON object."""
    return _with_parsed_record(entries).filter("record IS NULL").drop("record")


def filter_readable_entries(entries: DataFrame) -> DataFrame:
    """Return the readable entries and any slices, always with a ``FIRST_POSITION`` column."""
    readable = _with_parsed_record(entries).filter("record IS NOT NULL").drop("record")
    readable = readable.withColumn(FIRST_POSITION, F.lit(None).cast("int"))
    if FIRST_POSITION not in entries.columns:
        return readable
    return readable.unionByName(entries.filter(F.col(FIRST_POSITION).isNotNull()))


def current(
    entries: DataFrame,
    key_col: str,
    exprs: Mapping[str, Column],
    derive: Derivation | None = None,
) -> DataFrame:
    """Deduplicate to one row per code, evaluating ``exprs`` on its current entry's ``record``.

    The expressions are evaluated before the shuffle, and Spark prunes any unused downstream.
    ``derive`` also runs before the shuffle, on every readable entry, and its output columns replace
    those of ``exprs``.
    """
    readable, order_key = _with_parsed_record(entries).filter(
        "record IS NOT NULL"
    ), F.col("entry_no")
    if derive is not None:
        # If every ``entry_no`` of a code is null, its columns are derived from null values.
        projections = [
            F.when(order_key.isNotNull(), expr).alias(name)
            for name, expr in exprs.items()
        ]
        readable, order_key = derive(
            readable.select(key_col, order_key, *projections)
        ), F.struct(order_key)
        exprs = {
            name: F.col(name) for name in readable.drop(key_col, "entry_no").columns
        }
    return readable.groupBy(key_col).agg(
        *[F.max_by(expr, order_key).alias(name) for name, expr in exprs.items()]
    )


def get_current_codes(entries: DataFrame, key_col: str) -> DataFrame:
    """Return the distinct codes that have a readable entry."""
    return (
        _with_parsed_record(entries)
        .filter("record IS NOT NULL")
        .select(key_col)
        .distinct()
    )


def get_record_field(name: str) -> Column:
    """Return a top-level field of ``record``."""
    return F.col("record")[name]


def extract_section_fields(
    sections: Sequence[str], fields: Fields
) -> dict[str, Column]:
    """Map each column to its field in the first section containing it, even if set to null."""
    section_maps = [as_object(get_record_field(section)) for section in sections]
    return _build_field_columns(section_maps, fields, _FIELD_TYPES)


def get_source_field_names(*columns: str) -> dict[str, str]:
    """Map column names to their source field names in the exports."""
    return {column: EXPORT_FIELD_NAMES.get(column, column) for column in columns}


def extract_career_texts() -> dict[str, Column]:
    """Extract an applicant's CV and their work history descriptions, joined by spaces."""
    descriptions = F.transform(
        as_list(get_record_field("historico_profissional")),
        lambda job: F.try_variant_get(job, "$.descricao_atividades", "string"),
    )
    return {
        CV_COLUMN: as_text_or_blank(get_record_field("cv")),
        HISTORY_COLUMN: or_blank(F.array_join(descriptions, " ", null_replacement="")),
    }


def flatten_applicants(
    entries: DataFrame, fields: Fields, derive: Derivation | None = None
) -> DataFrame:
    """Return one row per applicant, with the given fields, CV and work history as columns.

    If ``derive`` is given, its output replaces those columns; see :func:`current`.
    """
    exprs = extract_section_fields(APPLICANT_SECTIONS, fields) | extract_career_texts()
    return current(entries, APPLICANT_CODE, exprs, derive)


def flatten_jobs(entries: DataFrame, fields: Fields) -> DataFrame:
    """Return one row per job, with the given fields as columns."""
    return current(entries, JOB_CODE, extract_section_fields(JOB_SECTIONS, fields))


def listing_titles(entries: DataFrame) -> DataFrame:
    """Return each job's title from the prospects export."""
    return current(
        entries, JOB_CODE, {LISTING_TITLE: as_text_or_blank(get_record_field("titulo"))}
    )


def flatten_candidacies(entries: DataFrame, fields: Fields | None = None) -> DataFrame:
    """Return one row per candidacy in the prospects export, with its status and extra fields."""
    slices = _get_current_candidacy_slices(
        entries,
        {
            LISTING_TITLE: as_text_or_blank(get_record_field("titulo")),
            LISTING_MODALITY: as_text_or_blank(get_record_field("modalidade")),
        },
        trimmed=not fields,
    )
    exploded = F.posexplode(as_list(F.col("listed"))).alias("offset", "candidacy")
    selected_fields = {APPLICANT_CODE: "codigo", STATUS: STATUS, **(fields or {})}
    field_exprs = _build_field_columns([F.col("members")], selected_fields, types={})
    candidacies = (
        slices.select("*", exploded)
        .withColumn("members", as_object(F.col("candidacy")))
        .select(
            JOB_CODE,
            (F.col(FIRST_POSITION) + F.col("offset")).alias("list_position"),
            *[expr.alias(name) for name, expr in field_exprs.items()],
            LISTING_TITLE,
            LISTING_MODALITY,
        )
    )
    # Repartition to avoid skew: one job's list may hold a large share of all candidacies, and it
    # is exploded in a single task.
    return candidacies.repartition(*CANDIDACY_KEY)


def discover_applicant_fields(
    entries: DataFrame, expected: Sequence[str] = (), max_columns: int | None = None
) -> Fields:
    """Map column names to all fields of current applicants, plus the ``expected`` fields.

    If ``max_columns`` is set, only that many of the most frequent fields are added to the expected
    ones, and the rest go into the ``OTHER_FIELDS`` map column.
    """
    names_df = _get_section_field_names(entries, APPLICANT_CODE, APPLICANT_SECTIONS)
    return _assign_column_names(
        names_df,
        get_source_field_names(*expected),
        (APPLICANT_CODE, CV_COLUMN, HISTORY_COLUMN),
        max_columns,
    )


def discover_job_fields(
    entries: DataFrame, expected: Sequence[str] = (), max_columns: int | None = None
) -> Fields:
    """Map column names to the fields of current jobs; see :func:`discover_applicant_fields`."""
    names_df = _get_section_field_names(entries, JOB_CODE, JOB_SECTIONS)
    return _assign_column_names(
        names_df, get_source_field_names(*expected), (JOB_CODE,), max_columns
    )


def discover_candidacy_fields(
    entries: DataFrame, max_columns: int | None = None
) -> Fields:
    """Map column names to the fields of current candidacies, except the applicant code and status.

    See :func:`discover_applicant_fields` for ``max_columns``.
    """
    keys_per_candidacy = F.transform(as_list(F.col("listed")), _get_json_keys)
    extra_keys = F.array_except(
        F.flatten(keys_per_candidacy), F.lit(["codigo", STATUS])
    )
    names_df = _get_current_candidacy_slices(entries, {}).select(
        extra_keys.alias("names")
    )
    reserved = (
        JOB_CODE,
        APPLICANT_CODE,
        STATUS,
        "list_position",
        LISTING_TITLE,
        LISTING_MODALITY,
    )
    return _assign_column_names(names_df, {}, reserved, max_columns)


def get_latest_records(exports: Exports) -> DataFrame:
    """Return the latest record, its keys and the readable ``occurrences`` per export and code."""
    if FIRST_POSITION in exports.prospects.columns:
        raise ValueError(
            "Whole records are needed here, so read the exports without slices"
        )
    readable = _with_parsed_record(exports.stacked()).filter("record IS NOT NULL")
    member_names = F.array_join(F.sort_array(F.map_keys("record")), ",")
    return readable.groupBy("export_name", "code").agg(
        F.count("*").alias("occurrences"),
        F.max_by(member_names, "entry_no").alias("member_names"),
        F.max_by("record_json", "entry_no").alias("record_json"),
    )


def profile_fields(exports: Exports) -> DataFrame:
    """Count the records or candidacies where each section's fields are present, null or empty."""
    record_exprs = {"unit": F.col("record")}
    slices = _get_current_candidacy_slices(exports.prospects, {})
    candidacies = slices.select(F.explode(as_list(F.col("listed"))).alias("candidacy"))
    records_by_export = {
        "applicants": current(exports.applicants, APPLICANT_CODE, record_exprs),
        "vacancies": current(exports.vacancies, JOB_CODE, record_exprs),
        "prospects": candidacies.selectExpr("map('prospects', candidacy) AS unit"),
    }
    all_records = reduce(
        DataFrame.union,
        [
            df.select(F.lit(name).alias("export_name"), "unit")
            for name, df in records_by_export.items()
        ],
    )
    # Outer explodes preserve empty records. Each record yields exactly one row with no position
    # above 0, so counting those rows gives the record total.
    sections = F.posexplode_outer("unit").alias("section_no", "section", "content")
    fields = F.posexplode_outer(as_object(F.col("content"))).alias(
        "field_no", "field", "value"
    )
    field_values = all_records.select("export_name", sections).select("*", fields)
    counts = materialize(
        field_values.groupBy("export_name", "section", "field").agg(
            F.count("*").alias("present"),
            F.count_if(F.is_variant_null("value")).alias("null_values"),
            F.count_if(as_text(F.col("value")) == "").alias("empty_values"),
            F.expr("count_if(greatest(section_no, field_no, 0) = 0)").alias(
                "opened_units"
            ),
        )
    )
    totals = counts.groupBy("export_name").agg(F.sum("opened_units").alias("units"))
    return (
        counts.filter("field IS NOT NULL")
        .join(broadcast_if_small(totals, len(records_by_export)), "export_name")
        .withColumn("present_share", F.col("present") / F.col("units"))
        .drop("opened_units", "units")
    )


def _get_current_candidacy_slices(
    entries: DataFrame, job_exprs: Mapping[str, Column], trimmed: bool = False
) -> DataFrame:
    """Return each job's current candidacies as ``listed`` chunks with ``FIRST_POSITION`` offsets.

    If ``trimmed``, candidacies are pruned to the applicant code and status before the
    deduplication shuffle.
    """
    prospects = get_record_field("prospects")
    first_chunk = (
        _project_json_fields(prospects, "codigo", STATUS) if trimmed else prospects
    )
    current_entries = current(
        entries,
        JOB_CODE,
        {**job_exprs, "entry_no": F.col("entry_no"), "listed": first_chunk},
    )
    first_slices = current_entries.withColumn(FIRST_POSITION, F.lit(0))
    if FIRST_POSITION not in entries.columns:
        return first_slices
    # Joining on ``entry_no`` alone would send all of an entry's slices to one task, so only the
    # slice keys go through that join.
    join_keys = ["entry_no", FIRST_POSITION]
    slices = entries.filter(F.col(FIRST_POSITION).isNotNull()).drop(JOB_CODE)
    current_keys = (
        slices.select(*join_keys)
        .distinct()
        .join(force_shuffle_join(current_entries.drop("listed")), "entry_no")
    )
    extra_slices = slices.hint("merge").join(current_keys, join_keys)
    extra_slices = with_json_object(
        extra_slices, "record_json", "record", key="entry_no"
    )
    return first_slices.unionByName(
        extra_slices.withColumn("listed", prospects).select(*first_slices.columns)
    )


def _project_json_fields(json_array: Column, *field_names: str) -> Column:
    """Project each JSON array element to the given fields as strings, preserving positions."""

    def project_element(element: Column) -> Column:
        values = [
            F.try_variant_get(element, f"$.{name}", "string").alias(name)
            for name in field_names
        ]
        return F.struct(*values)

    return F.to_variant_object(F.transform(as_list(json_array), project_element))


def _with_parsed_record(entries: DataFrame) -> DataFrame:
    if FIRST_POSITION in entries.columns:
        entries = entries.filter(F.col(FIRST_POSITION).isNull()).drop(FIRST_POSITION)
    entries = repartition_small_input(entries, source=entries)
    return with_json_object(entries, "record_json", "record", key="entry_no")


def _get_json_keys(value: Column) -> Column:
    return F.coalesce(F.map_keys(as_object(value)), F.array())


def _get_section_field_names(
    entries: DataFrame, key_col: str, sections: Sequence[str]
) -> DataFrame:
    names = [_get_json_keys(get_record_field(section)) for section in sections]
    return current(entries, key_col, {"names": F.concat(*names)})


def _build_field_columns(
    sections: Sequence[Column], fields: Fields, types: Mapping[str, str]
) -> dict[str, Column]:
    def build_column(field: str | OtherFields) -> Column:
        if isinstance(field, OtherFields):
            mapped_fields = [name for name in fields.values() if isinstance(name, str)]
            return _build_other_fields_map(sections, mapped_fields, field.withheld)
        raw_value = F.coalesce(*[section[field] for section in sections])
        return raw_value.try_cast(types.get(field, "string"))

    return {column: build_column(field) for column, field in fields.items()}


def _build_other_fields_map(
    sections: Sequence[Column],
    mapped_fields: Collection[str],
    excluded_fields: Collection[str],
) -> Column:
    """Build a string map of the remaining fields, each from the first section containing it."""
    map_type = "map<string, string>"
    mapped_names = array_literal(mapped_fields, "string")
    excluded_names = array_literal(excluded_fields, "string")

    def merge_section(acc: Column, section: Column) -> Column:
        def should_include(name: Column, _: Column) -> Column:
            is_duplicate = F.array_contains(mapped_names, name) | F.map_contains_key(
                acc, name
            )
            return ~is_duplicate & ~F.array_contains(excluded_names, F.lower(name))

        return F.coalesce(
            F.map_concat(acc, F.map_filter(section, should_include).cast(map_type)), acc
        )

    return F.aggregate(F.array(*sections), F.create_map().cast(map_type), merge_section)


def _assign_column_names(
    names_df: DataFrame,
    known_fields: Mapping[str, str],
    reserved: Collection[str],
    max_columns: int | None,
) -> Fields:
    """Extend ``known_fields`` with a unique, sanitized column name per new field in ``names``."""
    field_counts = (
        names_df.select(F.explode("names").alias("field")).groupBy("field").count()
    )
    if max_columns is not None:
        field_counts = field_counts.orderBy(F.desc("count"), "field").limit(max_columns)
    error_hint = "fields; set max_columns to keep the rarer ones in a map"
    fields = {
        row.field
        for row in collect_at_most(field_counts, _MAX_PLAN_COLUMNS, error_hint)
    }
    catch_all = {} if max_columns is None else {OTHER_FIELDS: OtherFields()}
    columns = dict(known_fields)
    # Process names that need no sanitizing first, so they take priority in a collision.
    for field in sorted(
        fields - {*known_fields.values()},
        key=lambda name: (_sanitize_column_name(name) != name, name),
    ):
        column = _sanitize_column_name(field)
        while (
            not column or column in columns or column in reserved or column in catch_all
        ):
            column += "_field"
        columns[column] = field
    return columns | catch_all


def _sanitize_column_name(field: str) -> str:
    return "".join(char if char.isalnum() else "_" for char in field.lower()).strip("_")
