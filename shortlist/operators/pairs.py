"""Join candidacies to their applicants and jobs, and label them for training."""

from collections import Counter
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.domain import (
    APPLICANT,
    APPLICANT_CODE,
    CATEGORICAL_COLUMNS,
    PAIR_KEY_COLUMNS,
    JOB,
    JOB_CODE,
    LABEL,
    LISTING_TITLE,
    SIDES,
    STATUS,
    WordLists,
)
from shortlist.functions.text import collapse_whitespace, join_texts, or_blank
from shortlist.operators import exports as flat
from shortlist.operators.exports import Exports
from shortlist.operators.joins import salted_lookup_join, force_shuffle_join
from shortlist.session import materialize, reusable

EXCLUDED = "excluded"
HIRED = "hired"
NOT_HIRED = "not_hired"

# Export fields that must not be used for training.
EXCLUDED_FIELDS = (
    # Identity and contact details
    "codigo_vaga",
    "codigo_profissional",
    "nome",
    "cpf",
    "email",
    "email_secundario",
    "telefone",
    "telefone_recado",
    "telefone_celular",
    "endereco",
    "skype",
    "url_linkedin",
    "facebook",
    "download_cv",
    # Demographics
    "idade",
    "data_nascimento",
    "faixa_etaria",
    "sexo",
    "estado_civil",
    "pcd",
    "vaga_especifica_para_pcd",
    # Staff and clients
    "recrutador",
    "inserido_por",
    "analista_responsavel",
    "requisitante",
    "superior_imediato",
    "nome_substituto",
    "cliente",
    "solicitante_cliente",
    "empresa_divisao",
    # Dates
    "data_candidatura",
    "ultima_atualizacao",
    "data_criacao",
    "data_atualizacao",
    "data_aceite",
    "data_requicisao",
    "data_inicial",
    "data_final",
    # Sourcing and terms of employment
    "sabendo_de_nos_por",
    "fonte_indicacao",
    "origem_vaga",
    "prioridade_vaga",
    "tipo_contratacao",
    "prazo_contratacao",
    "local_trabalho",
    "horario_trabalho",
    "viagens_requeridas",
    "equipamentos_necessarios",
)


def classify_status(word_lists: WordLists) -> Column:
    """Map a candidacy's status to its training class. Null and unknown statuses are 'not_hired'."""
    status = F.col(STATUS)
    return (
        F.when(status.isin(*word_lists.excluded_statuses), EXCLUDED)
        .when(status.isin(*word_lists.hired_statuses), HIRED)
        .otherwise(NOT_HIRED)
    )


def build_applicant_profiles(
    exports: Exports,
    extra_fields: flat.Fields | None = None,
    transform: flat.Derivation | None = None,
) -> DataFrame:
    """Return each applicant's model inputs (normalized text and location) and any extra fields.

    If given, ``transform`` is applied to the profiles during flattening and its output is returned
    instead, so the text is never shuffled.
    """
    fields = flat.get_source_field_names(
        "objetivo_profissional", *APPLICANT.categories
    ) | dict(extra_fields or {})
    text = collapse_whitespace(join_texts(APPLICANT.text_members)).alias(APPLICANT.text)
    profile_columns_to_select = [
        APPLICANT_CODE,
        text,
        *APPLICANT.categories,
        *(extra_fields or ()),
    ]
    if transform is None:
        return flat.flatten_applicants(exports.applicants, fields).select(
            *profile_columns_to_select
        )
    return flat.flatten_applicants(
        exports.applicants,
        fields,
        lambda entries: transform(
            entries.select("entry_no", *profile_columns_to_select)
        ),
    )


def build_job_profiles(exports: Exports, listed: bool = False) -> DataFrame:
    """Return each job's model inputs: the normalized text and the categorical columns.

    Jobs come from the vacancies export or, if ``listed`` is set, from the prospects export.
    """
    vacancy_fields = [
        name for name in (*JOB.text_members, *JOB.categories) if name != LISTING_TITLE
    ]
    jobs = flat.flatten_jobs(
        exports.vacancies, flat.get_source_field_names(*vacancy_fields)
    )
    titles = flat.listing_titles(exports.prospects)
    jobs_with_titles = jobs.join(
        force_shuffle_join(titles), JOB_CODE, "right" if listed else "left"
    )
    text = collapse_whitespace(join_texts(JOB.text_members))
    return jobs_with_titles.select(JOB_CODE, text.alias(JOB.text), *JOB.categories)


def join_export_tables(
    rows: DataFrame,
    lookups: Mapping[str, DataFrame],
    row_key: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Run :func:`salted_lookup_join` without broadcasting, as the tables grow with the exports."""
    hinted_lookups = {key: force_shuffle_join(table) for key, table in lookups.items()}
    return salted_lookup_join(rows, hinted_lookups, row_key, how)


def join_applicants_and_jobs(
    candidacies: DataFrame, applicants: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Left join candidacies to their applicant and job, flagging whether each was found.

    Non-key columns in more than one table are suffixed ``_prospect``, ``_applicant`` or ``_job``.
    """
    name_counts = Counter(
        candidacies.columns + applicants.columns + jobs.columns
    ) - Counter(PAIR_KEY_COLUMNS)
    duplicate_names = {name for name, count in name_counts.items() if count > 1}

    def add_suffix(rows: DataFrame, suffix: str, join_keys: Sequence[str]) -> DataFrame:
        return rows.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in duplicate_names - set(join_keys)}
        )

    found_flags = {side: f"{side.name}_found" for side in SIDES}
    lookups = {
        side.code: add_suffix(df, side.name, [side.code]).withColumn(
            found_flags[side], F.lit(True)
        )
        for side, df in ((APPLICANT, applicants), (JOB, jobs))
    }
    joined = join_export_tables(
        add_suffix(candidacies, "prospect", PAIR_KEY_COLUMNS),
        lookups,
        flat.CANDIDACY_KEY,
    )
    return joined.fillna(False, list(found_flags.values()))


def training_pairs(
    candidacies: DataFrame,
    exports: Exports,
    word_lists: WordLists,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one labelled row per non-excluded candidacy, passing through the ``keep`` columns.

    Only model inputs are selected, so no name, contact, demographic, staff or date field can leak
    into training, even if an export gains new fields. Unmatched applicants and jobs get blank inputs.
    """
    eligible = candidacies.filter(classify_status(word_lists) != EXCLUDED)
    joined = join_applicants_and_jobs(
        eligible,
        build_applicant_profiles(exports),
        build_job_profiles(exports, listed=True),
    )
    return joined.select(
        _pair_id(),
        *[
            or_blank(name).alias(name)
            for name in (APPLICANT.text, JOB.text, *CATEGORICAL_COLUMNS)
        ],
        (classify_status(word_lists) == HIRED).cast("int").alias(LABEL),
        *keep,
    )


def build_pair_details(
    exports: Exports,
    excluded_fields: Collection[str] = EXCLUDED_FIELDS,
    max_columns: int | None = None,
) -> DataFrame:
    """Return one row per ``pair_id`` with a column for every non-excluded export field.

    Intended for exploring candidate features. ``max_columns`` limits the number of columns
    discovered in each export; the remaining fields go into a map column.
    """

    def drop_excluded(fields: flat.Fields) -> flat.Fields:
        return {
            column: (
                field if isinstance(field, str) else flat.OtherFields(excluded_fields)
            )
            for column, field in fields.items()
            if not (isinstance(field, str) and field.lower() in excluded_fields)
        }

    candidacy_fields = flat.discover_candidacy_fields(exports.prospects, max_columns)
    applicant_fields = flat.discover_applicant_fields(
        exports.applicants, (), max_columns
    )
    job_fields = flat.discover_job_fields(
        exports.vacancies, JOB.categories, max_columns
    )
    joined = join_applicants_and_jobs(
        reusable(
            flat.flatten_candidacies(exports.prospects, drop_excluded(candidacy_fields))
        ),
        flat.flatten_applicants(exports.applicants, drop_excluded(applicant_fields)),
        flat.flatten_jobs(exports.vacancies, drop_excluded(job_fields)),
    )
    internal_columns = (
        *PAIR_KEY_COLUMNS,
        "list_position",
        "applicant_found",
        "job_found",
        flat.LISTING_MODALITY,
    )
    return joined.select(_pair_id(), "*").drop(*internal_columns)


def summarize_statuses(candidacies: DataFrame, word_lists: WordLists) -> DataFrame:
    """Return each status's training class, candidacy and job counts, and share of candidacies."""
    counts = materialize(
        candidacies.groupBy(STATUS).agg(
            F.count("*").alias("candidacies"), F.count_distinct(JOB_CODE).alias("jobs")
        )
    )
    return counts.select(
        F.col(STATUS).alias("status"),
        classify_status(word_lists).alias("treatment"),
        "candidacies",
        "jobs",
        (F.col("candidacies") / counts.agg(F.sum("candidacies")).scalar()).alias(
            "share"
        ),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type and its total, non-null and empty (null or '') counts."""

    def profile_column(name: str, data_type: str) -> Column:
        column = df[f"`{name}`"]
        is_empty = or_blank(column) == "" if data_type == "string" else column.isNull()
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("total_rows"),
            F.count(column).alias("non_null"),
            F.count_if(is_empty).alias("empty_cells"),
        )

    profiles = F.array(
        *[profile_column(name, data_type) for name, data_type in df.dtypes]
    )
    return df.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def preview_pairs(pairs: DataFrame, rows: int = 5) -> DataFrame:
    """Return the first ``rows`` pairs, sorted by ``pair_id``."""
    return pairs.orderBy("pair_id").limit(rows)


def _pair_id() -> Column:
    return F.concat_ws(":", *flat.CANDIDACY_KEY).alias("pair_id")
