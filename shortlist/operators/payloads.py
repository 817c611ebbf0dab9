"""Parse the model's inputs from the JSON payloads of the prediction log."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.domain import CATEGORICAL_COLUMNS, EXPORT_FIELD_NAMES, SIDES, PairSide
from shortlist.functions.json_values import SENTINEL_FIELD, projected
from shortlist.functions.text import join_texts
from shortlist.session import repartition_small_input


def with_parsed_payload(
    rows: DataFrame, side: PairSide, text: bool = True
) -> DataFrame:
    """Parse a side's payload into a struct for :func:`with_categories` and, optionally, its text.

    All fields of an unparseable payload are treated as missing.
    """
    field_names = (
        SENTINEL_FIELD,
        *CATEGORICAL_COLUMNS,
        *EXPORT_FIELD_NAMES.values(),
        *(side.text_members if text else ()),
    )
    fields_ddl = ", ".join(f"`{name}`: string" for name in field_names)
    payload_struct = projected(side.payload, f"struct<{fields_ddl}>")
    categories_sql = ", ".join(
        f"{_category_field_path(name)} AS {name}" for name in CATEGORICAL_COLUMNS
    )
    new_columns = {
        _categories_column_name(side): F.expr(
            f"IF(_members IS NULL, NULL, struct({categories_sql}))"
        )
    }
    if text:
        new_columns[side.text] = join_texts(
            f"_members.{name}" for name in side.text_members
        )
    # The generator blocks predicate pushdown, so downstream filters do not re-parse the JSON.
    parsed = rows.withColumn("_members", F.explode(F.array(payload_struct)))
    return parsed.withColumns(new_columns).drop("_members")


def is_payload_readable(side: PairSide) -> Column:
    """Return whether a side's payload was a JSON object. Requires :func:`with_parsed_payload`."""
    return F.col(_categories_column_name(side)).isNotNull()


def with_categories(rows: DataFrame) -> DataFrame:
    """Coalesce both parsed payloads into the categorical columns and add ``payloads_readable``.

    The applicant's value takes precedence over the job's. If both are missing, the value is ''.
    """
    applicant, job = map(_categories_column_name, SIDES)
    category_exprs = [
        f"coalesce({applicant}.{name}, {job}.{name}, '') AS {name}"
        for name in CATEGORICAL_COLUMNS
    ]
    readable_expr = (
        f"{applicant} IS NOT NULL AND {job} IS NOT NULL AS payloads_readable"
    )
    return rows.selectExpr("*", *category_exprs, readable_expr).drop(applicant, job)


def decode_payloads(log: DataFrame, texts: Collection[PairSide] = SIDES) -> DataFrame:
    """Replace both payloads with the categories, ``payloads_readable`` and the requested texts."""
    df = repartition_small_input(log)
    for side in SIDES:
        df = with_parsed_payload(df, side, text=side in texts).drop(side.payload)
    return with_categories(df)


def _categories_column_name(side: PairSide) -> str:
    return f"_{side.name}_categories"


def _category_field_path(name: str) -> str:
    if name in EXPORT_FIELD_NAMES:
        return f"coalesce(_members.`{EXPORT_FIELD_NAMES[name]}`, _members.{name})"
    return f"_members.{name}"
