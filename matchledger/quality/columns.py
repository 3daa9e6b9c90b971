"""Generic column checks. Each scans a model once and uses one shuffle for all models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchledger.functions.expressions import named_columns
from matchledger.operators.frames import union_all
from matchledger.quality.expectations import (
    ACCEPTED_VALUES,
    FOREIGN_KEYS,
    REQUIRED_COLUMNS,
    SUM_CONSTRAINTS,
)
from matchledger.schemas import MARTS

Models = Mapping[str, DataFrame]
MART_KEYS = {mart.name: mart.key for mart in MARTS}


def count_nulls(
    models: Models, required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return row and null counts for every required column, including those with no nulls."""
    model_names = list(required)
    flag_columns = [
        f"null_{index}" for index in range(max(map(len, required.values())))
    ]

    def select_null_flags(model: str) -> DataFrame:
        flag_exprs = {
            flag: f"{column} IS NULL"
            for flag, column in zip(flag_columns, required[model])
        }
        return models[model].select(
            *named_columns(
                number=str(model_names.index(model)), is_row="true", **flag_exprs
            )
        )

    # Placeholder rows ensure that empty models get a group without affecting the counts.
    spark = models[model_names[0]].sparkSession
    placeholders = spark.range(len(model_names), numPartitions=1).selectExpr(
        "int(id) AS number"
    )
    null_counts_expr = (
        f"array({', '.join(f'count_if({flag})' for flag in flag_columns)})"
    )
    column_names = F.array(*(F.lit(list(columns)) for columns in required.values()))[
        F.col("number")
    ]
    return (
        union_all([placeholders, *map(select_null_flags, model_names)])
        .groupBy("number")
        .agg(*named_columns(n_rows="count_if(is_row)", nulls=null_counts_expr))
        .select("*", F.posexplode(column_names).alias("place", "column_name"))
        .withColumn("model", F.lit(model_names)[F.col("number")])
        .selectExpr("model", "column_name", "n_rows", "nulls[place] AS n_null")
    )


def repeated_keys(
    models: Models, keys: Mapping[str, Sequence[str]] = MART_KEYS
) -> DataFrame:
    """Find duplicate keys. Nulls compare equal in composite keys and are ignored otherwise."""

    def select_keys(model: str, key: Sequence[str]) -> DataFrame:
        df = models[model].dropna(subset=list(key)) if len(key) == 1 else models[model]
        return df.select(*key, *named_columns(model=f"'{model}'"))

    keys_df = union_all(select_keys(model, key) for model, key in keys.items())
    when_clauses = " ".join(
        f"WHEN '{model}' THEN {_key_string_expr(key)}" for model, key in keys.items()
    )
    duplicates = keys_df.groupBy(*keys_df.columns).count().where("count > 1")
    return duplicates.select(
        "model",
        *named_columns(key_text=f"CASE model {when_clauses} END", n_rows="count"),
    )


def unexpected_values(
    models: Models,
    accepted_values: Mapping[str, Mapping[str, Sequence[str]]] = ACCEPTED_VALUES,
) -> DataFrame:
    """Return values outside each column's accepted set, with row counts. Nulls always pass."""

    def unpivot_invalid_values(
        model: str, accepted_by_column: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        invalid_value_cols = [
            F.when(~F.col(column).isin(*values), F.col(column)).alias(column)
            for column, values in accepted_by_column.items()
        ]
        df = models[model].select(F.lit(model).alias("model"), *invalid_value_cols)
        return df.unpivot(
            "model", list(accepted_by_column), "column_name", "found_value"
        )

    return (
        union_all(
            unpivot_invalid_values(model, accepted_by_column)
            for model, accepted_by_column in accepted_values.items()
        )
        .where("found_value IS NOT NULL")
        .groupBy("model", "column_name", "found_value")
        .agg(*named_columns(n_rows="count(*)"))
    )


def orphaned_keys(
    models: Models,
    parents: Mapping[str, Mapping[str, str]] = FOREIGN_KEYS,
    keys: Mapping[str, Sequence[str]] = MART_KEYS,
) -> DataFrame:
    """Find foreign key values that are missing from the parent table.

    Foreign keys and parent keys are unioned and aggregated together to avoid joins.
    """
    foreign_keys = [
        (model, column)
        for model, references in parents.items()
        for column in references
    ]
    parent_models = sorted(
        {parent for references in parents.values() for parent in references.values()}
    )
    key_types = {
        parent: dict(models[parent].dtypes)[keys[parent][0]] for parent in parent_models
    }
    value_columns = {
        dtype: f"{dtype}_value" for dtype in sorted(set(key_types.values()))
    }

    def build_key_struct(parent: str, column: str, fk_index: int) -> str:
        value_exprs = (
            f"CAST({column if dtype == key_types[parent] else 'NULL'} AS {dtype}) AS {value_column}"
            for dtype, value_column in value_columns.items()
        )
        return f"struct({parent_models.index(parent)} AS parent, {', '.join(value_exprs)}, {fk_index} AS link)"

    def unpivot_keys(model: str) -> DataFrame:
        references = parents.get(model, {}).items()
        key_structs = [
            build_key_struct(parent, column, foreign_keys.index((model, column)))
            for column, parent in references
        ]
        if model in parent_models:
            key_structs.append(build_key_struct(model, *keys[model], fk_index=-1))
        return models[model].selectExpr(f"inline(array({', '.join(key_structs)}))")

    reference_counts_sql = ", ".join(
        f"struct('{model}' AS model, '{column}' AS column_name, "
        f"sum(if(link = {fk_index}, count, 0)) AS n_rows)"
        for fk_index, (model, column) in enumerate(foreign_keys)
    )
    key_value_expr = f"coalesce({', '.join(f'string({value_column})' for value_column in value_columns.values())})"
    return (
        union_all(map(unpivot_keys, dict.fromkeys([*parents, *parent_models])))
        .groupBy("parent", *value_columns.values(), "link")
        .count()
        .groupBy("parent", *value_columns.values())
        .agg(
            *named_columns(
                is_known="any(link = -1)", uses=f"array({reference_counts_sql})"
            )
        )
        .where(f"NOT is_known AND {key_value_expr} IS NOT NULL")
        .selectExpr(
            "inline(filter(uses, use -> use.n_rows > 0))",
            f"{key_value_expr} AS missing_value",
        )
        .select("model", "column_name", "missing_value", "n_rows")
    )


def overflowed_figures(
    models: Models, sums: Mapping[str, Mapping[str, Sequence[str]]] = SUM_CONSTRAINTS
) -> DataFrame:
    """Return measures that are null only because of integer overflow, with their row keys."""
    keys = MART_KEYS | {"team_form": MART_KEYS["fact_team_matches"]}

    def find_overflows(model: str) -> DataFrame:
        conditions = {
            column: " AND ".join(
                [
                    f"{column} IS NULL",
                    *(f"{operand} IS NOT NULL" for operand in operands),
                ]
            )
            for column, operands in sums[model].items()
        }
        column_names_sql = ", ".join(
            f"if({condition}, '{column}', NULL)"
            for column, condition in conditions.items()
        )
        return (
            models[model]
            .where(" OR ".join(conditions.values()))
            .select(
                *named_columns(
                    model=f"'{model}'",
                    key_text=_key_string_expr(keys[model]),
                    column_name=f"explode(array_compact(array({column_names_sql})))",
                )
            )
        )

    return union_all(find_overflows(model) for model in sums if model in models)


def _key_string_expr(key: Sequence[str]) -> str:
    parts = ", ".join(f"coalesce(string({column}), '')" for column in key)
    return f"concat_ws('|', {parts})"
